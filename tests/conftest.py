"""Shared fixtures: one local Spark session for the whole run."""

from __future__ import annotations

import os
import sys

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, REPO)
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
# Python workers started by Spark must import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [REPO] + [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from trendline.session import build_session, ensure_checkpoint_dir
    session = build_session("local[4]", "trendline-tests", shuffle_partitions=8)
    ensure_checkpoint_dir(session, str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from oracle import data_dir
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    from oracle import data_dir
    return data_dir("odd")
