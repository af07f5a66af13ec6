"""File readers: file-order numbering survives any split of the files."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from trendline.operators import digits
from trendline.sources import read_digit_images, read_digit_labels
from trendline.sources.files import (
    read_labels_csv,
    read_matrix_csv,
    zip_by_position,
)


def write_digit_csvs(folder, split):
    base = data_dir("sf0.01")
    cols = ", ".join(f"px{i}" for i in range(784))
    con = duckdb.connect()
    con.execute(f"COPY (SELECT {cols} FROM '{base}/digit_images.parquet' WHERE split = '{split}' "
                f"ORDER BY row_no) TO '{folder}/images.csv' (HEADER false)")
    con.execute(f"COPY (SELECT label FROM '{base}/digit_labels.parquet' WHERE split = '{split}' "
                f"ORDER BY row_no) TO '{folder}/labels.csv' (HEADER false)")


@pytest.mark.parametrize("split_bytes", [None, 4096])
def test_matrix_and_labels_align_by_position(spark, tmp_path, split_bytes):
    write_digit_csvs(str(tmp_path), "train")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    if split_bytes:
        # Split only the wide file into many pieces.
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        feats = read_matrix_csv(spark, str(tmp_path / "images.csv"), 784)
        labels = read_labels_csv(spark, str(tmp_path / "labels.csv"))
        got = {r["row_no"]: (r["label"], list(r["features"]))
               for r in zip_by_position(feats, labels, "train").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want_df = digits.labelled_digits(read_digit_images(spark, data_dir("sf0.01")),
                                     read_digit_labels(spark, data_dir("sf0.01")))
    want = [(r["label"], list(r["features"])) for r in
            want_df.where(F.col("split") == "train").orderBy("row_no").collect()]
    assert [got[i] for i in range(len(want))] == want


def test_zip_refuses_unequal_counts(spark, tmp_path):
    write_digit_csvs(str(tmp_path), "test")
    feats = read_matrix_csv(spark, str(tmp_path / "images.csv"), 784)
    labels = read_labels_csv(spark, str(tmp_path / "labels.csv")).where("row_no > 0")
    with pytest.raises(ValueError):
        zip_by_position(feats, labels, "test")
