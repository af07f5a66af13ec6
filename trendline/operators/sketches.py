"""Approximate aggregates with bounded error, for logs too large for exact ones.

* distinct videos per country and month: HyperLogLog++
  (``approx_count_distinct``), whose partial sketches have a fixed size;
* view quantiles per category: Spark's Greenwald-Khanna based
  ``percentile_approx``, rank error ``1 / accuracy``;
* heavy-hitter tags per country: Misra-Gries summaries, one per country and
  partition, merged by adding counters.  A summary of ``k`` counters
  undercounts any tag by at most ``N / (k + 1)`` where ``N`` is the number
  of occurrences it saw, and the sum of summaries keeps that bound for the
  whole country.  Only ``k`` counters per country leave each partition.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendline.functions import clean_key
from trendline.operators.trending_stats import EMPTY_TAG_MARKERS, stats_rows, tag_pieces


def approx_distinct_videos(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(country, month, videos_est, records): HLL++ estimate, exact record count."""
    rows = stats_rows(log).withColumn("month", F.trunc("trending_day", "month"))
    return rows.groupBy("country", "month").agg(
        F.approx_count_distinct("video_id", rsd).cast("double").alias("videos_est"),
        F.count("*").alias("records"))


def approx_view_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """(category, n, p50, p90, p99) with rank error at most ``n / accuracy``."""
    rows = (log.select(clean_key("category").alias("category"), "views")
            .where(F.col("category").isNotNull() & F.col("views").isNotNull()))
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("category").agg(F.count("*").alias("n"), q.alias("_q"))
            .select("category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


SUMMARY_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("seen", T.LongType()),
])


def misra_gries(counts: pd.Series, k: int) -> pd.Series:
    """Reduce exact counts to a Misra-Gries summary of at most ``k`` counters."""
    if len(counts) <= k:
        return counts
    ordered = counts.sort_values(ascending=False, kind="stable")
    cut = int(ordered.iloc[k])
    kept = ordered.iloc[:k] - cut
    return kept[kept > 0]


def _summarise_partition(k: int):
    """Per partition and country: a Misra-Gries summary (rows with a tag) and
    the number of occurrences seen (one row with a null tag)."""
    def run(batches):
        totals: dict[str, pd.Series] = {}
        seen: dict[str, int] = {}
        for pdf in batches:
            for country, group in pdf.groupby("country", sort=False):
                counts = group["tag"].value_counts()
                if country in totals:
                    counts = totals[country].add(counts, fill_value=0)
                totals[country] = misra_gries(counts, k)
                seen[country] = seen.get(country, 0) + len(group)
        for country, counts in totals.items():
            yield pd.DataFrame({
                "country": [country] * (len(counts) + 1),
                "tag": [str(t) for t in counts.index] + [None],
                "count": [int(c) for c in counts.to_numpy()] + [0],
                "seen": [0] * len(counts) + [seen[country]],
            })
    return run


def approx_top_tags(log: DataFrame, support: float = 0.01, k: int = 2000) -> DataFrame:
    """(country, tag, count_est, occurrences): tags with at least ``support`` of
    their country's tag occurrences.

    ``count_est`` undercounts by at most ``occurrences / (k + 1)``; a tag is
    returned when ``count_est`` reaches ``support`` minus that bound, so every
    tag at or above ``support`` is returned and none below
    ``support - 1 / (k + 1)``.
    """
    occurrences = (stats_rows(log)
                   .select("country", F.explode(tag_pieces("tags")).alias("tag"))
                   .where(~F.col("tag").isin(EMPTY_TAG_MARKERS)))
    summaries = occurrences.mapInPandas(_summarise_partition(k), SUMMARY_SCHEMA)
    merged = summaries.groupBy("country", "tag").agg(
        F.sum("count").alias("count_est"), F.sum("seen").alias("seen"))
    merged = merged.withColumn("occurrences", F.sum("seen").over(Window.partitionBy("country")))
    bound = F.col("occurrences") / (k + 1)
    return (merged
            .where(F.col("tag").isNotNull()
                   & (F.col("count_est") >= F.col("occurrences") * support - bound))
            .select("country", "tag", F.col("count_est").cast("long"),
                    F.col("occurrences").cast("long")))
