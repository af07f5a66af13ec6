"""Readers for raw file formats: CSV export files and headerless CSV
matrices, numbered in file order.

Row positions come from the scan itself: each file split is one task, and
``monotonically_increasing_id`` numbers a task's rows in reading order.  A
split's offset inside its file is a running sum over the row counts of the
earlier splits of that file, taken from a table with one row per split (not
per row).  The numbering therefore does not depend on how the files are
split or partitioned, and no step sees all rows at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T



def with_file_position(df: DataFrame) -> DataFrame:
    """Number rows by file order.

    ``df`` must come straight from a file scan.  Adds ``file_name``,
    ``line_no`` (1-based within the file) and ``line_id`` (0-based over all
    files, in file-name order).
    """
    tagged = df.select("*",
                       F.col("_metadata.file_path").alias("file_name"),
                       F.col("_metadata.file_block_start").alias("_start"),
                       F.monotonically_increasing_id().alias("_mid"))
    splits = tagged.groupBy("file_name", "_start").agg(
        F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    in_file = Window.partitionBy("file_name").orderBy("_start").rowsBetween(
        Window.unboundedPreceding, -1)
    overall = Window.orderBy("file_name", "_start").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file split; the windows run over that small table.
    offsets = splits.select(
        "file_name", "_start", "_first",
        F.coalesce(F.sum("_n").over(in_file), F.lit(0)).alias("_file_offset"),
        F.coalesce(F.sum("_n").over(overall), F.lit(0)).alias("_offset"))
    numbered = tagged.join(offsets, ["file_name", "_start"])
    local = F.col("_mid") - F.col("_first")
    return (numbered
            .withColumn("line_no", (F.col("_file_offset") + local + 1).cast("int"))
            .withColumn("line_id", F.col("_offset") + local)
            .drop("_start", "_mid", "_first", "_file_offset", "_offset"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Export files as (line_id, file_name, line_no, line), one row per line.

    A byte-order mark at the start of a file is dropped by the reader; the
    header check accepts the header with or without it.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    lines = with_file_position(raw)
    line = F.regexp_replace("value", "\r$", "")
    return lines.select("line_id", "file_name", "line_no", line.alias("line"))


def read_matrix_csv(spark: SparkSession, path: str, width: int) -> DataFrame:
    """A headerless numeric CSV as (row_no, features): row_no is the 0-based
    line position over the files, features the ``width`` values as doubles."""
    schema = T.StructType([T.StructField(f"_c{i}", T.DoubleType()) for i in range(width)])
    raw = spark.read.schema(schema).option("header", False).option("mode", "FAILFAST").csv(path)
    numbered = with_file_position(raw)
    return numbered.select(F.col("line_id").alias("row_no"),
                           F.array(*[F.col(f"_c{i}") for i in range(width)]).alias("features"))


def read_labels_csv(spark: SparkSession, path: str) -> DataFrame:
    """A one-column headerless label CSV as (row_no, label)."""
    raw = (spark.read.schema("label int").option("header", False).option("mode", "FAILFAST")
           .csv(path))
    return with_file_position(raw).select(F.col("line_id").alias("row_no"), "label")


def zip_by_position(features: DataFrame, labels: DataFrame, split: str) -> DataFrame:
    """Join a matrix and its labels on file position, refusing unequal counts.

    Returns (split, row_no, label, features).
    """
    counts = features.select(F.count("*").alias("n")).first()["n"], \
        labels.select(F.count("*").alias("n")).first()["n"]
    if counts[0] != counts[1]:
        raise ValueError(f"{counts[0]} feature rows but {counts[1]} labels")
    return (features.join(labels, "row_no")
            .select(F.lit(split).alias("split"), "row_no", "label", "features"))
