"""Command-line entry points: read the tables, run one job, write its result.

    python -m trendline.jobs <job> --tables DIR --out DIR [options]

Result tables are written as Parquet below ``--out``; report jobs also write
their text lines (``report/``): overlap lines in files sorted by category,
growth lines in globally ordered files.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from trendline.operators import (
    classify,
    exports,
    growth,
    ingest,
    metrics,
    models,
    ordering,
    overlap,
    quality,
    reports,
)
from trendline.plans import digits as digit_jobs
from trendline.session import build_session
from trendline.sources import read_trending_lines, read_trending_log
from trendline.sources.files import read_text_lines
from trendline.streaming import trending as streams
from trendline.streaming.common import run_available


def trending_rows(spark: SparkSession, tables: str, exports: str | None) -> DataFrame:
    """The trending log, or the records parsed from raw export files."""
    if exports:
        return ingest.records_as_log(ingest.parse_lines(read_text_lines(spark, exports)))
    return read_trending_log(spark, tables)


def category_overlap(spark: SparkSession, tables: str, out: str, a: str, b: str,
                     exports: str | None = None) -> None:
    """Overlap of A's list with B's per category: result table and text report
    (three files hashed on category, each sorted by category)."""
    result = overlap.category_overlap(trending_rows(spark, tables, exports), a, b)
    result.write.mode("errorifexists").parquet(f"{out}/result")
    ordering.write_grouped_text(reports.overlap_lines(spark.read.parquet(f"{out}/result"), b),
                                f"{out}/report", "category", files=3)


def view_growth(spark: SparkSession, tables: str, out: str, threshold: int,
                exports: str | None = None) -> None:
    """Tenfold growth: result table sorted by position, and report lines in
    global order."""
    result = growth.view_growth(trending_rows(spark, tables, exports), threshold)
    result.orderBy("position").write.mode("errorifexists").parquet(f"{out}/result")
    lines = growth.growth_lines(spark.read.parquet(f"{out}/result"))
    ordering.write_ordered_text(lines, f"{out}/report", ["position"])


def ingest_exports(spark: SparkSession, tables: str, out: str) -> None:
    """Parse export lines: valid records and the quarantine (both appended)."""
    ingest.ingest(read_trending_lines(spark, tables), f"{out}/records", f"{out}/quarantine")


def snapshot_upsert(spark: SparkSession, tables: str, table: str) -> None:
    """Merge the trending log into the curated snapshot table (a new version)."""
    quality.upsert_snapshot_table(read_trending_log(spark, tables), table)


def stream(spark: SparkSession, job: str, source: str, out: str, once: bool) -> None:
    """Run a streaming job over a landing folder; progress lives in ``out``."""
    ckpt = f"{out}/checkpoint"
    if job == "stream_ingest":
        queries = streams.ingest_stream(spark, source, f"{out}/records", f"{out}/quarantine",
                                        ckpt, available_now=once)
    elif job == "stream_growth":
        queries = [streams.growth_alert_stream(spark, source, f"{out}/alerts", ckpt,
                                               available_now=once)]
    elif job == "stream_snapshot":
        queries = [streams.snapshot_stream(spark, source, f"{out}/snapshot", ckpt,
                                           available_now=once)]
    elif job == "stream_overlap":
        queries = [streams.overlap_stream(spark, source, f"{out}/counts", ckpt,
                                          available_now=once, publish_path=f"{out}/overlap",
                                          compacted_path=f"{out}/compacted")]
    else:
        queries = [streams.daily_counts_stream(spark, source, f"{out}/daily", ckpt,
                                               available_now=once)]
    for q in queries:
        run_available(q)


def digit_rows(spark: SparkSession, tables: str, files: list[str] | None) -> DataFrame:
    """Labelled images from the tables, or from four CSV files."""
    return digit_jobs.csv_digits(spark, *files) if files else digit_jobs.digit_data(spark, tables)


def knn_report(spark: SparkSession, files: list[str], out: str, dims: int, k: int) -> None:
    """PCA + k-NN over four CSV files: the report as text, in line order."""
    lines = digit_jobs.knn_report_from_csv(spark, *files, dims, k)
    ordering.write_ordered_text(lines, f"{out}/report", ["position"])


def load_exports(spark: SparkSession, files: str, out: str) -> None:
    """Load the export files that earlier runs have not loaded."""
    exports.load_new_files(read_text_lines(spark, files), out)


def knn_classify(spark: SparkSession, data: DataFrame, out: str, dims: int, k: int) -> None:
    """PCA + k-NN: predictions, accuracy and per-class report tables."""
    run = classify.knn_classify(data, dims or None, k)
    run.predictions.write.mode("errorifexists").parquet(f"{out}/predictions")
    preds = spark.read.parquet(f"{out}/predictions")
    metrics.accuracy(preds).write.mode("errorifexists").parquet(f"{out}/accuracy")
    metrics.class_report(preds).write.mode("errorifexists").parquet(f"{out}/class_report")


def tree_classify(spark: SparkSession, data: DataFrame, out: str, dims: int, normalize: bool) -> None:
    run = models.tree_classify(data, dims, normalize)
    run.predictions.write.mode("errorifexists").parquet(f"{out}/predictions")
    spark.createDataFrame([(run.train_accuracy, run.test_accuracy)],
                          "train_accuracy double, test_accuracy double") \
        .write.mode("errorifexists").parquet(f"{out}/accuracy")


def mlp_sweep(spark: SparkSession, data: DataFrame, out: str, sizes) -> None:
    models.mlp_sweep(data, sizes) \
        .write.mode("errorifexists").parquet(f"{out}/accuracy")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="trendline.jobs")
    parser.add_argument("job", choices=[
        "category_overlap", "view_growth", "ingest", "snapshot_upsert", "knn_classify",
        "tree_classify", "mlp_sweep", "stream_ingest", "stream_growth", "stream_snapshot",
        "stream_overlap", "stream_daily", "knn_report", "load_exports"])
    parser.add_argument("--tables", help="folder holding <table>.parquet")
    parser.add_argument("--exports", help="raw export files to read instead of the log")
    parser.add_argument("--digits", nargs=4, metavar=("TRAIN_IMAGES", "TRAIN_LABELS", "TEST_IMAGES", "TEST_LABELS"),
                        help="headerless CSV files to read instead of the digit tables")
    parser.add_argument("--source", help="landing folder of a streaming job")
    parser.add_argument("--once", action="store_true",
                        help="streaming: process what has landed, then stop")
    parser.add_argument("--out", required=True, help="output folder (must not exist)")
    parser.add_argument("--a", default="US")
    parser.add_argument("--b", default="GB")
    parser.add_argument("--threshold", type=int, default=1000)
    parser.add_argument("--dims", type=int, default=50)
    parser.add_argument("--k", type=int, default=5)
    parser.add_argument("--normalize", action="store_true")
    parser.add_argument("--sizes", default="50,75,100")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    if args.job.startswith("stream_"):
        stream(spark, args.job, args.source, args.out, args.once)
    elif args.job == "snapshot_upsert":
        snapshot_upsert(spark, args.tables, args.out)
    elif args.job == "category_overlap":
        category_overlap(spark, args.tables, args.out, args.a, args.b, args.exports)
    elif args.job == "view_growth":
        view_growth(spark, args.tables, args.out, args.threshold, args.exports)
    elif args.job == "ingest":
        ingest_exports(spark, args.tables, args.out)
    elif args.job == "load_exports":
        load_exports(spark, args.exports, args.out)
    elif args.job == "knn_report":
        knn_report(spark, args.digits, args.out, args.dims, args.k)
    elif args.job == "knn_classify":
        knn_classify(spark, digit_rows(spark, args.tables, args.digits), args.out, args.dims, args.k)
    elif args.job == "tree_classify":
        tree_classify(spark, digit_rows(spark, args.tables, args.digits), args.out, args.dims, args.normalize)
    elif args.job == "mlp_sweep":
        mlp_sweep(spark, digit_rows(spark, args.tables, args.digits), args.out, [int(s) for s in args.sizes.split(",")])


if __name__ == "__main__":
    main()
