"""Streaming jobs run over a table folder until its rows are drained.

Each function streams ``<base_dir>/<table>.parquet`` with an
``availableNow`` trigger into a fresh folder below the session's checkpoint
folder, waits for the stream to drain, and returns the published result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendline.plans.digits import digit_data
from trendline.session import work_path
from trendline.sources import table_path
from trendline.streaming import digits as digit_streams
from trendline.streaming import trending as streams
from trendline.streaming.common import run_available


def stream_trending_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export lines ingested as a stream: the typed records table."""
    root = work_path(spark, "stream-ingest")
    q1, q2 = streams.ingest_stream(spark, table_path(base_dir, "trending_lines"),
                                   f"{root}/records", f"{root}/quarantine", f"{root}/checkpoint")
    run_available(q1)
    run_available(q2)
    return spark.read.parquet(f"{root}/records")


def stream_view_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Growth alerts emitted once per key when its second record streams in."""
    root = work_path(spark, "stream-growth")
    run_available(streams.growth_alert_stream(
        spark, table_path(base_dir, "trending_log"), f"{root}/alerts", f"{root}/checkpoint"))
    return spark.read.schema(streams.ALERT_SCHEMA).parquet(f"{root}/alerts")


def stream_snapshot_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The snapshot maintained from a stream of log rows."""
    root = work_path(spark, "stream-snapshot")
    run_available(streams.snapshot_stream(
        spark, table_path(base_dir, "trending_log"), f"{root}/snapshot", f"{root}/checkpoint"))
    return streams.read_snapshot(spark, f"{root}/snapshot")


def stream_category_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """The US/GB category overlap kept current from a stream of log rows."""
    root = work_path(spark, "stream-overlap")
    run_available(streams.overlap_stream(
        spark, table_path(base_dir, "trending_log"), f"{root}/counts", f"{root}/checkpoint",
        publish_path=f"{root}/overlap", compacted_path=f"{root}/compacted"))
    return streams.read_published_overlap(spark, f"{root}/overlap")


def stream_daily_counts_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per country and list day, each day closed by a two-day watermark."""
    root = work_path(spark, "stream-daily")
    run_available(streams.daily_counts_stream(
        spark, table_path(base_dir, "trending_log"), f"{root}/counts", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/counts")




def stream_digit_classify(spark: SparkSession, base_dir: str, dims: int = 50, k: int = 5) -> DataFrame:
    """Test images classified as they stream in, by a model fitted and saved beforehand."""
    root = work_path(spark, "stream-digits")
    digit_streams.save_model(digit_data(spark, base_dir), f"{root}/model", dims)
    run_available(digit_streams.classify_stream(
        spark, table_path(base_dir, "digit_images"), f"{root}/model", f"{root}/predictions", f"{root}/checkpoint", k))
    return digit_streams.read_predictions(spark, f"{root}/predictions")
