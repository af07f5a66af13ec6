"""How views develop over a video's days on the list, and days without a list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendline.functions import clean_key, trending_day
from trendline.operators.quality import TRENDING_SNAPSHOT_UPSERT_SQL, trending_snapshot

#: Value ranges per doubling in which a median is looked for first.
RANGES = 64


def exact_medians(values: DataFrame, by: list[str], value: str) -> DataFrame:
    """(by..., rows, median) of a non-negative column; for an even number the mean of the middle two.

    No task sees a whole group.  Equal values are counted first, then the counts of
    value ranges show in which range the middle lies, and only that range is put in order.
    """
    counts = values.groupBy(*by, value).agg(F.count("*").alias("n"))
    place = F.coalesce(F.floor(F.log2(F.nullif(F.col(value), F.lit(0.0))) * RANGES), F.lit(-2**40))
    counts = counts.withColumn("range", place)
    group = Window.partitionBy(*by)
    ranges = (counts.groupBy(*by, "range").agg(F.sum("n").alias("in_range"))
              .withColumn("rows", F.sum("in_range").over(group))
              .withColumn("before", F.sum("in_range").over(group.orderBy("range")) - F.col("in_range"))
              .withColumn("low", F.floor((F.col("rows") + 1) / 2)).withColumn("high", F.floor((F.col("rows") + 2) / 2))
              .where((F.col("before") < F.col("high")) & (F.col("before") + F.col("in_range") >= F.col("low"))))
    on = [F.col(f"c.{c}").eqNullSafe(F.col(f"r.{c}")) for c in (*by, "range")]
    middle = counts.alias("c").join(ranges.alias("r"), on).select(*(f"c.{c}" for c in (*by, "range", value, "n")), "rows", "before", "low", "high")
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(*by, "range").orderBy(value))
    first_from = lambda position: F.min(F.when(F.col("upto") >= F.col(position), F.col(value)))
    return (middle.withColumn("upto", upto).groupBy(*by)
            .agg(F.max("rows").alias("rows"), ((first_from("low") + first_from("high")) / 2).alias("median")))


def view_growth_curve(log: DataFrame) -> DataFrame:
    """(country, day_no, videos, median_ratio): views on the nth day after a video's first
    list day in a country, as a multiple of that day's views.

    Repeated and corrected crawls of a day count once.  Videos without views on their
    first day are left out.
    """
    # A key has one row per list day here, so its window stays small.
    first = F.min(F.struct("trending_day", "views")).over(Window.partitionBy("country", "video_id"))
    ratios = (trending_snapshot(log).where(F.col("trending_day").isNotNull()).withColumn("first", first)
              .where((F.col("first.views") > 0) & F.col("views").isNotNull())
              .select("country", F.datediff("trending_day", "first.trending_day").alias("day_no"),
                      (F.col("views") / F.col("first.views")).alias("ratio")))
    return exact_medians(ratios, ["country", "day_no"], "ratio").select(
        "country", "day_no", F.col("rows").alias("videos"), F.col("median").alias("median_ratio"))


def missing_list_days(log: DataFrame) -> DataFrame:
    """(country, gap_start, gap_end, days): runs of days without any record of a country's list.

    A country is looked at from its first list day to the latest one of the whole log, so
    a crawl that stopped shows as a gap.  The window runs over one row per country and day.
    """
    days = (log.select(F.upper(clean_key("country")).alias("country"), trending_day("trending_date").alias("day"))
            .where(F.col("country").isNotNull() & F.col("day").isNotNull()).distinct())
    latest = days.agg(F.max("day")).scalar()
    following = F.coalesce(F.lead("day").over(Window.partitionBy("country").orderBy("day")), F.date_add(latest, 1))
    gaps = days.withColumn("days", F.datediff(following, "day") - 1).where(F.col("days") > 0)
    return gaps.select("country", F.date_add("day", 1).alias("gap_start"), F.date_add("day", F.col("days")).alias("gap_end"), "days")


VIEW_GROWTH_CURVE_SQL = f"""
WITH s AS ({TRENDING_SNAPSHOT_UPSERT_SQL}),
f AS (SELECT *, first_value(views) OVER w AS base, first_value(trending_day) OVER w AS first_day
      FROM s WHERE trending_day IS NOT NULL
      WINDOW w AS (PARTITION BY country, video_id ORDER BY trending_day))
SELECT country, (trending_day - first_day)::INTEGER AS day_no, count(*)::BIGINT AS videos,
       median(views::DOUBLE / base) AS median_ratio
FROM f WHERE base > 0 AND views IS NOT NULL GROUP BY 1, 2
"""

MISSING_LIST_DAYS_SQL = """
WITH d AS (
  SELECT DISTINCT upper(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) AS country,
         strptime('20' || trending_date, '%Y.%d.%m')::DATE AS day
  FROM trending_log WHERE trim(country, E' \\t\\n\\r') <> ''),
bounds AS (SELECT country, min(day) AS first_day, (SELECT max(day) FROM d) AS last_day FROM d GROUP BY 1),
missing AS (
  SELECT country, day FROM (
    SELECT country, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day FROM bounds)
  ANTI JOIN d USING (country, day)),
runs AS (SELECT *, day - row_number() OVER (PARTITION BY country ORDER BY day)::INTEGER AS run FROM missing)
SELECT country, min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS days
FROM runs GROUP BY country, run
"""
