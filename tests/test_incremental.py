"""Tables that grow by merges: whatever the order, the split or a stop half-way,
the result is that of one pass, and a merge touches only the days it brings."""

import datetime
import glob
import os

import pytest

from oracle import data_dir, normalise
from trendline import jobs
from trendline.operators import exports, quality
from trendline.operators.daytable import DayTable
from trendline.sources import read_trending_lines


def test_merge_rewrites_only_the_days_it_touches(spark, tmp_path):
    day = lambda d: None if d is None else datetime.date(2024, 1, d)
    frame = lambda rows: spark.createDataFrame([(k, day(d), n, v) for k, d, n, v in rows], "id string, day date, n int, value string")
    table = DayTable(str(tmp_path / "t"), ("id", "day"), ("n",), "day")
    assert table.read(spark) is None
    table.merge(frame([("a", 1, 1, "old"), ("a", 2, 5, "kept"), ("b", 2, 1, "b"), (None, None, 1, "no day")]))
    files = lambda d: sorted(glob.glob(f"{tmp_path}/t/v=*/stored_day=2024-01-{d:02}/*.parquet"))
    first = {d: files(d) for d in (1, 2)}
    table.merge(frame([("a", 1, 2, "new"), ("a", 1, 1, "older"), ("c", 3, 1, None)]))
    assert files(2) == first[2] and len(files(1)) == 2 * len(first[1])
    assert table.days(spark) == {"2024-01-01": 2, "2024-01-02": 1, "2024-01-03": 2, "none": 1}
    want = {("a", day(1), 2, "new"), ("a", day(2), 5, "kept"), ("b", day(2), 1, "b"), ("c", day(3), 1, None), (None, None, 1, "no day")}
    assert {tuple(r) for r in table.read(spark).collect()} == want
    table.merge(frame([("a", 2, 4, "late"), (None, None, 1, "no day")]))
    table.merge(frame([]))
    assert {tuple(r) for r in table.read(spark).collect()} == want


def test_snapshot_keeps_a_stopped_merge_out(spark, tmp_path, monkeypatch):
    log = spark.read.parquet(os.path.join(data_dir("odd"), "trending_log.parquet"))
    table = str(tmp_path / "snapshot")
    quality.upsert_snapshot_table(log.where("seq % 3 = 0"), table)
    before = normalise(quality.read_snapshot_table(spark, table).collect())
    # A merge that wrote its days but died before the list of days.
    quality.snapshot_table(table).winners(quality.snapshot_candidates(log)).withColumn("stored_day", quality.F.lit("2018-01-01")).write.partitionBy("stored_day").parquet(f"{table}/v=000002")
    assert normalise(quality.read_snapshot_table(spark, table).collect()) == before
    assert quality.upsert_snapshot_table(log, table) == 3
    got = quality.read_snapshot_table(spark, table).select(*quality.SNAPSHOT_COLUMNS)
    assert normalise(got.collect()) == normalise(quality.trending_snapshot(log).collect())


def test_exports_load_in_any_order_and_after_a_stop(spark, tmp_path, monkeypatch):
    lines = read_trending_lines(spark, data_dir("sf0.01")).cache()
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    exports.load_new_files(lines, whole)
    exports.load_new_files(lines.where(lines.file_name.isin(names[1::2])), parts)

    class Stop(Exception):
        pass

    def stopped(self, rows):
        merge(self, rows)
        raise Stop
    merge = DayTable.merge
    monkeypatch.setattr(DayTable, "merge", stopped)
    with pytest.raises(Stop):  # after the merge, before the ledger
        exports.load_new_files(lines, parts)
    monkeypatch.setattr(DayTable, "merge", merge)
    assert exports.load_new_files(lines, parts) is not None
    assert exports.load_new_files(lines, parts) is None
    for read in (exports.load_report, lambda s, root: exports.quarantine(s, root).drop("run"), lambda s, root: exports.curated_table(root).read(s)):
        one, other = read(spark, whole), read(spark, parts)
        assert normalise(one.collect()) == normalise(other.select(*one.columns).collect())
    lines.unpersist()


def test_load_job_reads_new_files_only(spark, tmp_path):
    lines = read_trending_lines(spark, data_dir("sf0.001")).orderBy("line_id").collect()
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    for i, name in enumerate(sorted({r.file_name for r in lines})[:3]):
        (landing / f"{i}.csv").write_text("\n".join(r.line for r in lines if r.file_name == name) + "\n", encoding="utf-8")
        jobs.main(["load_exports", "--exports", str(landing), "--out", out])
        assert exports.ledger(spark, out).count() == i + 1
    report = exports.load_report(spark, out).collect()
    assert sum(r.current_records for r in report) == exports.curated_table(out).read(spark).count() > 0
