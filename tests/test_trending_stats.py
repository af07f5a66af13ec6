"""Statistics and quality checks of the trending log."""

import datetime as dt

import pytest

from oracle import assert_same, data_dir
from trendline.operators import quality, trending_stats
from trendline.plans import trending

LOG_COLS = ("seq long, video_id string, trending_date string, country string, category string, "
            "views long, ingested_at timestamp")


def test_streaks_split_on_missing_days(spark):
    rows = [(i, "v", d, "US", "Music", 1, dt.datetime(2026, 1, 1))
            for i, d in enumerate(["26.01.01", "26.02.01", "26.02.01", "26.04.01", "26.05.01",
                                   "26.31.02"])]
    log = spark.createDataFrame(rows, LOG_COLS)
    got = sorted((r["start_date"].isoformat(), r["end_date"].isoformat(), r["days"], r["records"])
                 for r in trending_stats.trending_streaks(log).collect())
    # 26.31.02 is not a date and belongs to no run.
    assert got == [("2026-01-01", "2026-01-02", 2, 3), ("2026-01-04", "2026-01-05", 2, 2)]


def test_cross_country_lag_signs(spark):
    rows = [(0, "v", "26.01.01", "US", "M", 1, dt.datetime(2026, 1, 1)),
            (1, "v", "26.04.01", "GB", "M", 1, dt.datetime(2026, 1, 4)),
            (2, "w", "26.02.01", "GB", "M", 1, dt.datetime(2026, 1, 2)),
            (3, "w", "26.02.01", "US", "M", 1, dt.datetime(2026, 1, 2))]
    log = spark.createDataFrame(rows, LOG_COLS)
    got = {(r["country_a"], r["country_b"]): tuple(r)[2:]
           for r in trending_stats.cross_country_lag(log).collect()}
    assert got == {("US", "GB"): (2, 1.5, 1, 1, 0), ("GB", "US"): (2, -1.5, 0, 1, 1)}


def test_snapshot_merge_is_order_free_and_idempotent(spark, sf001):
    from trendline.sources import read_trending_log
    log = read_trending_log(spark, sf001)
    whole = {tuple(r) for r in quality.trending_snapshot(log).collect()}
    first, second = log.where("seq % 3 = 0"), log.where("seq % 3 <> 0")
    merged = quality.merge_snapshot(quality.merge_snapshot(None, second), first)
    again = quality.merge_snapshot(merged, first)
    assert {tuple(r) for r in again.select(*quality.SNAPSHOT_COLUMNS).collect()} == whole


ORACLES = [
    (trending.daily_trending_counts, trending_stats.DAILY_TRENDING_COUNTS_SQL),
    (trending.category_share_by_country, trending_stats.CATEGORY_SHARE_BY_COUNTRY_SQL),
    (trending.top_channels_by_country, trending_stats.TOP_CHANNELS_BY_COUNTRY_SQL),
    (trending.engagement_by_category, trending_stats.ENGAGEMENT_BY_CATEGORY_SQL),
    (trending.tag_frequency, trending_stats.TAG_FREQUENCY_SQL),
    (trending.multi_category_videos, trending_stats.MULTI_CATEGORY_VIDEOS_SQL),
    (trending.video_country_reach, trending_stats.VIDEO_COUNTRY_REACH_SQL),
    (trending.cross_country_lag, trending_stats.CROSS_COUNTRY_LAG_SQL),
    (trending.days_to_trend, trending_stats.DAYS_TO_TREND_SQL),
    (trending.trending_streaks, trending_stats.TRENDING_STREAKS_SQL),
    (trending.trending_clean_projection, quality.TRENDING_CLEAN_PROJECTION_SQL),
    (trending.late_arrivals, quality.LATE_ARRIVALS_SQL),
    (trending.duplicate_crawls, quality.DUPLICATE_CRAWLS_SQL),
    (trending.category_label_mismatch, quality.CATEGORY_LABEL_MISMATCH_SQL),
    (trending.trending_snapshot_upsert, quality.TRENDING_SNAPSHOT_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, scale):
    base = data_dir(scale)
    assert_same(job(spark, base), base, sql)


def test_duplicate_crawls_nulls_equal_and_columns_not_swapped(spark):
    from trendline.sources.tables import TRENDING_LOG_SCHEMA
    base = [None, "v", "26.01.01", "t", "c", 1, "Music", None, "[none]", 5, 1, 0, 1, "x",
            False, False, False, None, "US", dt.datetime(2026, 1, 1)]

    def row(seq, **over):
        r = list(base)
        r[0] = seq
        names = [f.name for f in TRENDING_LOG_SCHEMA.fields]
        for k, v in over.items():
            r[names.index(k)] = v
        return tuple(r)

    rows = [row(1), row(2, ingested_at=dt.datetime(2026, 1, 3)), row(3),
            row(4, views=6),
            # Same values in two text columns, swapped: not a copy.
            row(5, title="c", channel_title="t"), row(6, title="c", channel_title="t")]
    log = spark.createDataFrame(rows, TRENDING_LOG_SCHEMA)
    got = sorted((r["first_seq"], r["copies"]) for r in quality.duplicate_crawls(log).collect())
    assert got == [(1, 3), (5, 2)]
