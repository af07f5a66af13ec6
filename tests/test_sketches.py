"""Approximate aggregates checked against exact counts and their error bounds."""

import math

from pyspark.sql import functions as F

from trendline.operators import sketches, trending_stats
from trendline.sources import read_trending_log


def test_distinct_videos_within_five_percent(spark, sf001):
    log = read_trending_log(spark, sf001)
    est = sketches.approx_distinct_videos(log)
    exact = (trending_stats.stats_rows(log)
             .withColumn("month", F.trunc("trending_day", "month"))
             .groupBy("country", "month")
             .agg(F.countDistinct("video_id").alias("n"), F.count("*").alias("records")))
    rows = est.join(exact, ["country", "month"], "full").collect()
    assert rows
    for r in rows:
        assert r["records"] is not None
        assert abs(r["videos_est"] - r["n"]) <= 0.05 * r["n"]


def test_quantiles_within_rank_bound(spark, sf001):
    log = read_trending_log(spark, sf001)
    got = {r["category"]: r for r in sketches.approx_view_quantiles(log).collect()}
    from trendline.functions import clean_key
    views = {}
    for r in log.select(clean_key("category").alias("c"), "views").collect():
        if r["c"] is not None and r["views"] is not None:
            views.setdefault(r["c"], []).append(r["views"])
    assert got.keys() == views.keys()
    for c, vs in views.items():
        vs.sort()
        n = len(vs)
        assert got[c]["n"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[c][name]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def test_misra_gries_bound_and_support(spark, sf001):
    log = read_trending_log(spark, sf001)
    occ = (trending_stats.stats_rows(log)
           .select("country", F.explode(trending_stats.tag_pieces("tags")).alias("tag"))
           .where(~F.col("tag").isin(trending_stats.EMPTY_TAG_MARKERS)))
    exact = {(r["country"], r["tag"]): r["n"]
             for r in occ.groupBy("country", "tag").agg(F.count("*").alias("n")).collect()}
    totals = {}
    for (c, _), n in exact.items():
        totals[c] = totals.get(c, 0) + n
    # A small summary forces the counter-dropping path on these tables.
    for k in (20, 2000):
        got = {(r["country"], r["tag"]): r for r in
               sketches.approx_top_tags(log.repartition(3), k=k).collect()}
        for (c, t), n in exact.items():
            if n >= 0.01 * totals[c] and k == 2000:
                assert (c, t) in got
        for (c, t), r in got.items():
            assert r["occurrences"] == totals[c]
            assert exact[(c, t)] - r["count_est"] <= totals[c] / (k + 1)
            assert r["count_est"] <= exact[(c, t)]
            if k == 2000:
                assert exact[(c, t)] >= 0.005 * totals[c]
