"""Streaming jobs: rows land in several files, the job stops half way and
restarts from its checkpoint, and the final tables equal the batch jobs."""

import os

import pyarrow.parquet as pq
import pytest

from oracle import data_dir, normalise
from trendline.operators import  overlap, quality
from trendline.sources import read_trending_log, table_path
from trendline.streaming import trending as streams
from trendline.streaming.common import run_available


def land_in_parts(table: str, folder: str, parts: int, order: str):
    """Write a table as ``parts`` files ordered by ``order``, oldest first."""
    data = pq.read_table(table_path(data_dir("sf0.01"), table)).sort_by(order)
    os.makedirs(folder, exist_ok=True)
    step = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def staged(tmp_path, table, order, parts=6):
    """All parts written to a staging folder; ``release(n)`` moves n into landing."""
    stage, landing = tmp_path / "stage", tmp_path / "landing"
    paths = land_in_parts(table, str(stage), parts, order)
    landing.mkdir()

    def release(upto):
        for p in paths[:upto]:
            target = landing / os.path.basename(p)
            if not target.exists():
                os.link(p, target)
    return str(landing), release


def rows_of(df):
    return normalise(df.collect())


@pytest.mark.parametrize("parts_first", [2, 5])
def test_overlap_stream_survives_restart(spark, tmp_path, parts_first):
    landing, release = staged(tmp_path, "trending_log", "seq")
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    published = str(tmp_path / "published")
    for upto in (parts_first, 6, 6):
        release(upto)
        run_available(streams.overlap_stream(spark, landing, state, ckpt,
                                             max_files_per_trigger=1,
                                             publish_path=published, compact_every=2,
                                             compacted_path=str(tmp_path / "compacted")))
    want = overlap.category_overlap(read_trending_log(spark, data_dir("sf0.01")))
    assert rows_of(streams.read_overlap(spark, state)) == rows_of(want)
    assert rows_of(streams.read_published_overlap(spark, published)) == rows_of(want)
    assert len(os.listdir(tmp_path / "compacted")) == 3


def test_overlap_compaction_keeps_the_result(spark, tmp_path):
    landing, release = staged(tmp_path, "trending_log", "seq")
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    compacted = str(tmp_path / "compacted")
    want = rows_of(overlap.category_overlap(read_trending_log(spark, data_dir("sf0.01"))))
    release(3)
    run_available(streams.overlap_stream(spark, landing, state, ckpt, max_files_per_trigger=1))
    for batch in range(9):  # compactions that died half-way
        (tmp_path / "compacted" / f"upto={batch}").mkdir(parents=True)
    first = streams.compact_overlap_state(spark, state, compacted)
    release(6)
    run_available(streams.overlap_stream(spark, landing, state, ckpt, max_files_per_trigger=1))
    assert rows_of(streams.read_overlap(spark, state, compacted)) == want
    second = streams.compact_overlap_state(spark, state, compacted)
    assert second > first
    assert streams.compact_overlap_state(spark, state, compacted) == second
    assert rows_of(streams.read_overlap(spark, state, compacted)) == want


def test_hot_video_sends_two_records_a_task(spark):
    rows = [("US", "hot", seq, None if seq % 2 else seq) for seq in range(30_000, 0, -1)] + [(None, "x", 5, 1), ("US", "y", 7, 2)]
    frame = spark.createDataFrame(rows, "country string, video_id string, seq long, views long").coalesce(1)
    got = frame.mapInPandas(streams.first_two_of_task, frame.schema).collect()
    assert sorted(map(tuple, got), key=lambda r: r[2]) == [("US", "hot", 1, None), ("US", "hot", 2, 2), (None, "x", 5, 1), ("US", "y", 7, 2)]


def test_snapshot_stream_equals_batch_snapshot(spark, tmp_path):
    landing, release = staged(tmp_path, "trending_log", "seq")
    changes, ckpt = str(tmp_path / "changes"), str(tmp_path / "ckpt")
    for upto in (4, 6):
        release(upto)
        run_available(streams.snapshot_stream(spark, landing, changes, ckpt,
                                              max_files_per_trigger=1))
    want = quality.trending_snapshot(read_trending_log(spark, data_dir("sf0.01")))
    assert rows_of(streams.read_snapshot(spark, changes)) == rows_of(want)


def test_daily_counts_close_days_behind_the_watermark(spark, tmp_path):
    landing, release = staged(tmp_path, "trending_log", "seq")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    release(6)
    run_available(streams.daily_counts_stream(spark, landing, out, ckpt, lateness="2 days",
                                              max_files_per_trigger=1))
    got = spark.read.parquet(out)
    assert got.count() > 0
    assert got.count() == got.dropDuplicates(["country", "trending_day"]).count()
    log = quality.clean_projection(read_trending_log(spark, data_dir("sf0.01")))
    counts = log.where("video_id is not null and trending_day is not null").groupBy("country", "trending_day").count()
    assert {tuple(r) for r in got.collect()} <= {tuple(r) for r in counts.collect()}
