"""Category overlap: hand-built rows for each rule, then the whole tables
against independent DuckDB statements."""

import pytest

from oracle import assert_same
from trendline.operators import overlap
from trendline.operators.reports import CATEGORY_OVERLAP_REPORT_SQL
from trendline.plans import trending

COLS = "seq long, video_id string, category string, country string"


def hand_log(spark):
    rows = [
        ("v1", "Music", "US"), ("v1", "Music", "US"), ("v1", "Music", "GB"), ("v1", "Music", "CA"),
        ("v2", "Music", "US"), ("v2", "Comedy", "GB"),
        ("v3", "Music", "GB"),
        ("v4", "Gaming", "US"), ("v4", "Gaming", "GB"), ("v4", "Gaming", "GB"),
        ("v5", "Shows", "US"),
        # Padding is removed; lower case is another country; empty keys drop out.
        (" v5\t", "Shows ", "\tGB"), ("v4", "Gaming", "gb"), ("", "Music", "GB"),
        ("v1", None, "US"),
    ]
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], COLS)


def as_dict(df):
    return {r["category"]: tuple(r)[1:] for r in df.collect()}


def test_overlap_counts_rows(spark):
    got = as_dict(overlap.category_overlap(hand_log(spark), "US", "GB"))
    assert got == {"Gaming": (1, 2, 200.0), "Music": (3, 1, 33.33), "Shows": (1, 1, 100.0)}


def test_overlap_distinct_counts_videos(spark):
    got = as_dict(overlap.category_overlap_distinct(hand_log(spark), "US", "GB"))
    assert got == {"Gaming": (1, 1, 100.0), "Music": (2, 1, 50.0), "Shows": (1, 1, 100.0)}


def test_overlap_keeps_zero_shares_and_drops_categories_without_a(spark):
    rows = [(0, "x", "Shows", "US"), (1, "y", "Comedy", "GB"), (2, "y", "Comedy", "US"),
            (3, "z", "News", "GB")]
    df = spark.createDataFrame(rows, COLS)
    got = as_dict(overlap.category_overlap(df, "US", "GB"))
    assert got == {"Shows": (1, 0, 0.0), "Comedy": (1, 1, 100.0)}


def test_overlap_rejects_equal_countries(spark):
    with pytest.raises(ValueError):
        overlap.category_overlap(hand_log(spark), "US", "US")


def test_overlap_does_not_depend_on_partitioning(spark):
    log = hand_log(spark)
    want = as_dict(overlap.category_overlap(log, "US", "GB"))
    for n in (1, 3, 7):
        assert as_dict(overlap.category_overlap(log.repartition(n), "US", "GB")) == want


def test_all_pairs_matches_single_pairs(spark, sf001):
    from trendline.sources import read_trending_log
    log = read_trending_log(spark, sf001)
    pairs = overlap.category_overlap_all_pairs(log)
    for a, b in [("US", "GB"), ("CA", "FR"), ("DE", "US")]:
        one = {r["category"]: (r["total"], r["shared"], r["pct"])
               for r in overlap.category_overlap(log, a, b).collect()}
        sub = {r["category"]: (r["total"], r["shared"], r["pct"])
               for r in pairs.where((pairs.country_a == a) & (pairs.country_b == b)).collect()}
        assert one == sub


ORACLES = [
    (trending.category_overlap, overlap.CATEGORY_OVERLAP_SQL),
    (trending.category_overlap_distinct, overlap.CATEGORY_OVERLAP_DISTINCT_SQL),
    (trending.overlap_rows, overlap.OVERLAP_ROWS_SQL),
    (trending.distinct_videos, overlap.DISTINCT_VIDEOS_SQL),
    (trending.count_by_category, overlap.COUNT_BY_CATEGORY_SQL),
    (trending.category_overlap_all_pairs, overlap.CATEGORY_OVERLAP_ALL_PAIRS_SQL),
    (trending.category_overlap_report, CATEGORY_OVERLAP_REPORT_SQL),
    (trending.country_pair_reach, overlap.COUNTRY_PAIR_REACH_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, scale):
    from oracle import data_dir
    base = data_dir(scale)
    assert_same(job(spark, base), base, sql)


def test_approx_overlap_within_bounds(spark, sf001):
    from trendline.sources import read_trending_log
    log = read_trending_log(spark, sf001)
    exact = {r["category"]: r for r in overlap.category_overlap_distinct(log).collect()}
    approx = {r["category"]: r for r in overlap.approx_category_overlap(log).collect()}
    assert exact.keys() == approx.keys()
    for c, e in exact.items():
        a = approx[c]
        assert abs(a["total_est"] - e["total"]) <= max(2, 0.05 * e["total"])
        assert abs(a["shared_est"] - e["shared"]) <= max(2, 0.05 * e["shared"])
        assert abs(a["pct_est"] - e["pct"]) <= 5
