"""Digits from CSV files and from a stream, against the jobs over the tables."""

import os

import pyarrow.parquet as pq
import pytest

from oracle import data_dir, normalise
from trendline import jobs
from trendline.operators import models
from trendline.plans import digits
from trendline.sources import table_path
from trendline.streaming import digits as streams
from trendline.streaming.common import run_available


@pytest.fixture(scope="module")
def csv_files(tmp_path_factory):
    """Images and labels of both splits, cut into two files each at different lines."""
    root, paths = tmp_path_factory.mktemp("csv"), []
    for split in ("train", "test"):
        for table, cut in (("digit_images", 7), ("digit_labels", 3)):
            data = pq.read_table(table_path(data_dir("sf0.01"), table)).to_pandas()
            rows = data[data.split == split].sort_values("row_no").drop(columns=["split", "row_no"])
            folder = root / f"{split}-{table}"
            folder.mkdir()
            rows[:cut].to_csv(folder / "a.csv", header=False, index=False)
            rows[cut:].to_csv(folder / "b.csv", header=False, index=False)
            paths.append(str(folder))
    return paths


def test_report_from_csv_files(spark, csv_files):
    want = digits.metrics_report(spark, data_dir("sf0.01"), 20, 3)
    assert normalise(digits.knn_report_from_csv(spark, *csv_files, 20, 3).collect()) == normalise(want.collect())


def test_jobs_read_csv_files(spark, csv_files, tmp_path):
    jobs.main(["knn_report", "--digits", *csv_files, "--dims", "20", "--k", "3", "--out", str(tmp_path / "knn")])
    parts = sorted((tmp_path / "knn" / "report").glob("part-*"))
    want = digits.metrics_report(spark, data_dir("sf0.01"), 20, 3).orderBy("position").collect()
    assert "".join(p.read_text() for p in parts).splitlines() == [r.line for r in want]
    jobs.main(["tree_classify", "--digits", *csv_files, "--dims", "8", "--out", str(tmp_path / "tree")])
    assert spark.read.parquet(str(tmp_path / "tree" / "predictions")).count() == digits.digit_data(spark, data_dir("sf0.01")).count()


def test_unequal_files_are_refused(spark, csv_files):
    with pytest.raises(ValueError, match="feature rows but"):
        digits.knn_report_from_csv(spark, csv_files[0], csv_files[3], *csv_files[2:], 20, 3)


def test_stream_classifies_once_with_a_saved_model(spark, tmp_path, monkeypatch):
    base = data_dir("sf0.01")
    data = digits.digit_data(spark, base)
    model, out, checkpoint = (str(tmp_path / n) for n in ("model", "out", "checkpoint"))
    assert streams.save_model(data, model, 20)
    monkeypatch.setattr(models, "fit_pca", None)  # no later start may fit
    assert not streams.save_model(data, model, 20)
    landing = tmp_path / "landing"
    landing.mkdir()
    images = pq.read_table(table_path(base, "digit_images"))
    write = streams.write_batch_once

    def stopped(df, path):
        write(df, path)
        if path.endswith("=1"):
            monkeypatch.setattr(streams, "write_batch_once", write)
            raise RuntimeError("stopped after writing, before the checkpoint")
    monkeypatch.setattr(streams, "write_batch_once", stopped)
    for i in range(4):
        pq.write_table(images.slice(i * images.num_rows // 4, (i + 1) * images.num_rows // 4 - i * images.num_rows // 4), landing / f"{i}.parquet")
    start = lambda: run_available(streams.classify_stream(spark, str(landing), model, out, checkpoint, 3, max_files_per_trigger=1))
    with pytest.raises(Exception, match="stopped after writing"):
        start()
    start()
    start()
    monkeypatch.undo()
    got = streams.read_predictions(spark, out)
    want = digits.knn_digit_classify(spark, base, 20, 3).select("row_no", "prediction")
    assert normalise(got.collect()) == normalise(want.collect())
    assert os.path.isdir(f"{out}/batch_id=3")
