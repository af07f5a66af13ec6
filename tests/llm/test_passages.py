"""Passage removal against a direct implementation over small invented texts."""

import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from trendline.llm import passages


def brute(rows, k):
    """Windows of every row; a word goes if a smaller id starts the same window."""
    order = lambda i: float("inf") if i is None else i
    first = {}
    for i, text in rows:
        w = (text or "").encode().split()
        for a in range(len(w) - k + 1):
            key = tuple(w[a:a + k])
            first[key] = min(first.get(key, float("inf")), order(i))
    out = []
    for i, text in rows:
        w = (text or "").encode().split()
        gone = set()
        for a in range(len(w) - k + 1):
            if first[tuple(w[a:a + k])] < order(i):
                gone |= set(range(a, a + k))
        out.append((i, len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    return sorted(out, key=repr)


def invented(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "b", "é", "the", "of it", "x1"])
    shared = [" ".join(word() for _ in range(40)) for _ in range(4)]
    rows = []
    for i in range(60):
        parts = [" ".join(word() for _ in range(rng.randint(0, 30)))]
        parts += rng.sample(shared, rng.randint(0, 2)) + [" ".join(word() for _ in range(rng.randint(0, 9)))]
        rows.append((i, "\n".join(parts)))
    rows += [(100, None), (101, ""), (102, " \t"), (3, rows[5][1]), (None, rows[7][1]), (None, shared[0]), (7, rows[7][1]),
             (103, "same " * 700), (104, "same " * 30), (105, shared[1] + " " + shared[1])]
    return rows


@pytest.mark.parametrize("common", [3, 1000])
def test_like_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(passages, "COMMON_RUNS", common)
    monkeypatch.setattr(passages, "BUCKET_RUNS", 50)
    monkeypatch.setattr(passages, "RUN_WINDOWS", 16)
    monkeypatch.setattr(passages, "LOOKUP_WINDOWS", 40)
    rows = invented(common)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, start int, id string").repartition(5)
    got = sorted([tuple(r) for r in passages.remove_repeated_passages(docs, window=12).collect()], key=repr)
    assert got == brute(rows, 12)


def test_colliding_hashes(spark, monkeypatch):
    """The first half of each window's key is cut to three bits, so that many windows share it."""
    keys = passages.window_keys

    def short(*args):
        key = keys(*args)
        key[:, 0] %= 8
        return key

    docs = spark.createDataFrame(invented(7), "doc_id long, text string")
    frame = passages.keyed(docs, "doc_id", "text").coalesce(1).toPandas().sort_values("id", kind="stable")
    batch = pa.RecordBatch.from_pandas(frame, preserve_index=False)
    common = np.unique(np.concatenate([passages.minimisers(w, e, 12)[1] for _, w, e in passages.word_chunks(batch)])).view(np.int64)

    def spans():
        found = pa.Table.from_batches(passages._common_windows(12, common)([batch])).to_pandas()
        found = found[found.lo < found.hi].sort_values(["w", "w2"])
        listed = SimpleNamespace(value=(found[["w", "w2"]].to_numpy(), found.lo.to_numpy()))
        return pa.Table.from_batches(passages._look_up(12, common, listed)([batch])).to_pylist()

    want = spans()
    monkeypatch.setattr(passages, "window_keys", short)
    assert want and spans() == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert passages.remove_repeated_passages(docs).collect() == []
