"""Command-line jobs: they read the tables, write result tables and the text
reports in the documented file layout."""

import glob
import os

from oracle import data_dir, duckdb_rows
from trendline import jobs
from trendline.operators import quality
from trendline.operators.reports import CATEGORY_OVERLAP_REPORT_SQL


def read_parts(folder):
    files = sorted(glob.glob(os.path.join(folder, "part-*")))
    return [[line.rstrip("\n") for line in open(f, encoding="utf-8")] for f in files]


def test_overlap_report_files_sorted_by_category(spark, tmp_path):
    out = str(tmp_path / "overlap")
    jobs.main(["category_overlap", "--tables", data_dir("sf0.01"), "--out", out])
    parts = read_parts(f"{out}/report")
    for lines in parts:
        cats = [line.split("; total: ")[0] for line in lines]
        assert cats == sorted(cats)
    _, want = duckdb_rows(data_dir("sf0.01"), CATEGORY_OVERLAP_REPORT_SQL)
    assert sorted(line for lines in parts for line in lines) == sorted(r[0] for r in want)
    assert spark.read.parquet(f"{out}/result").count() == len(want)


def test_ingest_job_writes_records_and_quarantine(spark, tmp_path):
    out = str(tmp_path / "ingest")
    jobs.main(["ingest", "--tables", data_dir("odd"), "--out", out])
    records = spark.read.parquet(f"{out}/records")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    lines = spark.read.parquet(os.path.join(data_dir("odd"), "trending_lines.parquet"))
    headers = lines.where(lines.line.rlike("^\ufeff?video_id,trending_date,")).count()
    assert records.count() + quarantine.count() + headers == lines.count()
    assert set(r[0] for r in quarantine.select("reason").distinct().collect()) <= {
        "blank", "bad_quote", "too_few_fields", "too_many_fields"}


def test_snapshot_table_versions_are_idempotent(spark, tmp_path):
    from trendline.sources import read_trending_log
    table = str(tmp_path / "snapshot")
    log = read_trending_log(spark, data_dir("sf0.01"))
    first, rest = log.where("seq % 2 = 0"), log.where("seq % 2 = 1")
    assert quality.upsert_snapshot_table(rest, table) == 1
    assert quality.upsert_snapshot_table(first, table) == 2
    assert quality.upsert_snapshot_table(first, table) == 3
    v2 = spark.read.parquet(f"{table}/v=000002").select(*quality.SNAPSHOT_COLUMNS)
    v3 = quality.read_snapshot_table(spark, table).select(*quality.SNAPSHOT_COLUMNS)
    whole = quality.trending_snapshot(log)
    assert sorted(map(tuple, v3.collect()), key=repr) == sorted(map(tuple, whole.collect()),
                                                                 key=repr)
    assert v2.exceptAll(v3).count() == 0 and v3.exceptAll(v2).count() == 0


def test_classifier_jobs_write_predictions_and_scores(spark, tmp_path):
    base = data_dir("sf0.01")
    knn_out, tree_out = str(tmp_path / "knn"), str(tmp_path / "tree")
    jobs.main(["knn_classify", "--tables", base, "--out", knn_out, "--dims", "20", "--k", "3"])
    preds = spark.read.parquet(f"{knn_out}/predictions")
    acc = spark.read.parquet(f"{knn_out}/accuracy").first()
    assert acc["rows"] == preds.count() == preds.select("row_no").distinct().count()
    assert acc["correct"] == preds.where("label = prediction").count()
    assert spark.read.parquet(f"{knn_out}/class_report").count() > 0
    jobs.main(["tree_classify", "--tables", base, "--out", tree_out, "--dims", "8"])
    scores = spark.read.parquet(f"{tree_out}/accuracy").first()
    assert 0 <= scores["train_accuracy"] <= 100 and 0 <= scores["test_accuracy"] <= 100


def test_merge_passes_over_a_half_written_version(spark, sf001, tmp_path):
    log = spark.read.parquet(os.path.join(sf001, "trending_log.parquet"))
    table = tmp_path / "snapshot"
    assert quality.upsert_snapshot_table(log, str(table)) == 1
    (table / "v=000002").mkdir()
    assert quality.upsert_snapshot_table(log, str(table)) == 3
    assert quality.read_snapshot_table(spark, str(table)).count() == quality.trending_snapshot(log).count()
