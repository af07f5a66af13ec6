"""Declared schemas and readers for the input tables.

Tables are Parquet files or folders named ``<table>.parquet`` under a base
folder.  Every reader passes an explicit schema, so a scan never infers types
and Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRENDING_LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("trending_date", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("channel_title", T.StringType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("tags", T.StringType()),
    T.StructField("views", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("dislikes", T.LongType()),
    T.StructField("comment_count", T.LongType()),
    T.StructField("thumbnail_link", T.StringType()),
    T.StructField("comments_disabled", T.BooleanType()),
    T.StructField("ratings_disabled", T.BooleanType()),
    T.StructField("video_error_or_removed", T.BooleanType()),
    T.StructField("description", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

TRENDING_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

VIDEO_CATEGORIES_SCHEMA = T.StructType([
    T.StructField("category_id", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("assignable", T.BooleanType()),
])

IMAGE_SIDE = 28
PIXELS = IMAGE_SIDE * IMAGE_SIDE
PIXEL_COLUMNS = [f"px{i}" for i in range(PIXELS)]

DIGIT_IMAGES_SCHEMA = T.StructType(
    [T.StructField("row_no", T.LongType()), T.StructField("split", T.StringType())]
    + [T.StructField(c, T.ShortType()) for c in PIXEL_COLUMNS])

DIGIT_LABELS_SCHEMA = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("label", T.IntegerType()),
])

SCHEMAS = {
    "trending_log": TRENDING_LOG_SCHEMA,
    "trending_lines": TRENDING_LINES_SCHEMA,
    "video_categories": VIDEO_CATEGORIES_SCHEMA,
    "digit_images": DIGIT_IMAGES_SCHEMA,
    "digit_labels": DIGIT_LABELS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_trending_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trending_log")


def read_trending_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trending_lines")


def read_video_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "video_categories")


def read_digit_images(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "digit_images")


def read_digit_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "digit_labels")
