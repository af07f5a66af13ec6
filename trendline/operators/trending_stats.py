"""Descriptive statistics of the trending log: per day, category, channel,
tag, video and country pair.

All of them share one cleaning step (``stats_rows``): outer spaces and tabs
removed from video_id, country and category (case kept), rows without a
video dropped, and the ``YY.DD.MM`` list date read as a date.  Distinct
counts go through Spark's two-level distinct aggregation, whose first level
runs before the shuffle, so a video repeated many times a day is collapsed
on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendline.functions import clean_key, percent, strip_blanks, trending_day

MAIN_COUNTRIES = ["CA", "DE", "FR", "GB", "US"]

# Tag pieces dropped after cleaning: the empty tag and the "no tags" marker.
EMPTY_TAG_MARKERS = ["", "[none]"]


def stats_rows(log: DataFrame) -> DataFrame:
    """The log with cleaned keys and ``trending_day``; rows without a video dropped."""
    return (log
            .withColumn("video_id", clean_key("video_id"))
            .withColumn("country", strip_blanks("country"))
            .withColumn("category", clean_key("category"))
            .withColumn("trending_day", trending_day("trending_date"))
            .where(F.col("video_id").isNotNull()))


def daily_trending_counts(log: DataFrame) -> DataFrame:
    """(country, trending_day, records, videos)."""
    return (stats_rows(log).groupBy("country", "trending_day")
            .agg(F.count("*").alias("records"), F.countDistinct("video_id").alias("videos")))


def category_share_by_country(log: DataFrame) -> DataFrame:
    """(country, category, records, share): share of the country's rows, in percent."""
    counts = (stats_rows(log).where(F.col("category").isNotNull())
              .groupBy("country", "category").agg(F.count("*").alias("records")))
    country_rows = F.sum("records").over(Window.partitionBy("country"))
    return counts.withColumn("share", percent(F.col("records"), country_rows))


def top_channels_by_country(log: DataFrame, top: int = 10) -> DataFrame:
    """(country, rank, channel_title, videos): channels with the most distinct videos."""
    counts = (stats_rows(log).where(F.col("channel_title").isNotNull())
              .groupBy("country", "channel_title")
              .agg(F.countDistinct("video_id").alias("videos")))
    w = Window.partitionBy("country").orderBy(F.desc("videos"), F.asc("channel_title"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("country", "rank", "channel_title", "videos"))


def engagement_by_category(log: DataFrame) -> DataFrame:
    """(category, records, like_ratio, comment_ratio) over rows with positive views."""
    rows = stats_rows(log).where(F.col("category").isNotNull())
    likes_ok = (F.col("views") > 0) & ~F.col("ratings_disabled") & F.col("likes").isNotNull()
    comments_ok = ((F.col("views") > 0) & ~F.col("comments_disabled")
                   & F.col("comment_count").isNotNull())
    sums = rows.groupBy("category").agg(
        F.count("*").alias("records"),
        F.sum(F.when(likes_ok, F.col("likes"))).alias("_likes"),
        F.sum(F.when(likes_ok, F.col("views"))).alias("_like_views"),
        F.sum(F.when(comments_ok, F.col("comment_count"))).alias("_comments"),
        F.sum(F.when(comments_ok, F.col("views"))).alias("_comment_views"))
    return sums.select(
        "category", "records",
        (F.col("_likes").cast("double") / F.col("_like_views").cast("double")).alias("like_ratio"),
        (F.col("_comments").cast("double") / F.col("_comment_views").cast("double"))
        .alias("comment_ratio"))


def tag_pieces(tags) -> "F.Column":
    """Split a ``"tag"|"tag two"`` text into cleaned, lower-cased tags (unfiltered)."""
    pieces = F.split(F.col(tags) if isinstance(tags, str) else tags, r"\|")
    return F.transform(
        pieces,
        lambda p: F.lower(F.regexp_replace(F.regexp_replace(p, r"^\s+|\s+$", ""), r'^"|"$', "")))


def video_tags(log: DataFrame) -> DataFrame:
    """(country, video_id, tag) occurrences, one per row and tag.

    The tag text is exploded in place; the distinct (country, tag, video)
    count that follows collapses a video's repeated rows on the map side,
    so long tag texts are never shuffled.
    """
    rows = stats_rows(log).select("country", "video_id", "tags")
    return (rows.select("country", "video_id", F.explode(tag_pieces("tags")).alias("tag"))
            .where(~F.col("tag").isin(EMPTY_TAG_MARKERS)))


def tag_frequency(log: DataFrame, top: int = 20) -> DataFrame:
    """(country, rank, tag, videos): the most widespread tags by distinct videos."""
    counts = (video_tags(log).groupBy("country", "tag")
              .agg(F.countDistinct("video_id").alias("videos")))
    w = Window.partitionBy("country").orderBy(F.desc("videos"), F.asc("tag"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("country", "rank", "tag", "videos"))


def multi_category_videos(log: DataFrame) -> DataFrame:
    """(video_id, categories, countries) for videos filed under two or more categories.

    Both sets are bounded by the number of categories and countries, not by
    the number of rows of a video.
    """
    per_video = stats_rows(log).groupBy("video_id").agg(
        F.array_sort(F.collect_set("category")).alias("categories"),
        F.size(F.collect_set("country")).alias("countries"))
    return per_video.where(F.size("categories") >= 2)


def video_country_reach(log: DataFrame) -> DataFrame:
    """(video_id, countries, records, first_date, last_date)."""
    return stats_rows(log).groupBy("video_id").agg(
        F.size(F.collect_set("country")).alias("countries"),
        F.count("*").alias("records"),
        F.min("trending_day").alias("first_date"),
        F.max("trending_day").alias("last_date"))


def first_days(log: DataFrame, countries=None) -> DataFrame:
    """(video_id, country, first_day): earliest list day of a video per country."""
    countries = list(countries or MAIN_COUNTRIES)
    return (stats_rows(log).where(F.col("country").isin(countries))
            .groupBy("video_id", "country").agg(F.min("trending_day").alias("first_day")))


def cross_country_lag(log: DataFrame, countries=None) -> DataFrame:
    """(country_a, country_b, videos, mean_lag, a_first, same_day, b_first).

    A video's first days per country (at most one per listed country) are
    gathered into one small array and paired inside the row, so no join of
    the log with itself is needed.
    """
    firsts = first_days(log, countries)
    per_video = firsts.groupBy("video_id").agg(
        F.collect_list(F.struct("country", "first_day")).alias("days"))
    pairs = per_video.select(F.explode(F.flatten(F.transform(
        "days", lambda a: F.transform(
            F.filter("days", lambda b: b["country"] != a["country"]),
            lambda b: F.struct(a["country"].alias("country_a"), b["country"].alias("country_b"),
                               F.datediff(b["first_day"], a["first_day"]).alias("lag")))))
    ).alias("p")).select("p.*")
    return pairs.groupBy("country_a", "country_b").agg(
        F.count("*").alias("videos"),
        F.avg("lag").alias("mean_lag"),
        F.count_if(F.col("lag") > 0).alias("a_first"),
        F.count_if(F.col("lag") == 0).alias("same_day"),
        F.count_if(F.col("lag") < 0).alias("b_first"))


def utc_date(ts) -> "F.Column":
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def days_to_trend(log: DataFrame) -> DataFrame:
    """(country, video_id, first_date, published, days)."""
    per_key = stats_rows(log).groupBy("country", "video_id").agg(
        F.min("trending_day").alias("first_date"),
        F.min_by("publish_time", "seq").alias("_published_at"))
    return per_key.select(
        "country", "video_id", "first_date",
        utc_date("_published_at").alias("published"),
        F.datediff("first_date", utc_date("_published_at")).alias("days"))


def trending_streaks(log: DataFrame) -> DataFrame:
    """(country, video_id, start_date, end_date, days, records): runs of consecutive days.

    Rows are first counted per (key, day); a day minus its rank inside the
    key is constant along a run of consecutive days, which labels the runs.
    """
    per_day = (stats_rows(log).where(F.col("trending_day").isNotNull())
               .groupBy("country", "video_id", "trending_day").agg(F.count("*").alias("n")))
    w = Window.partitionBy("country", "video_id").orderBy("trending_day")
    labelled = per_day.withColumn(
        "_run", F.date_sub("trending_day", F.row_number().over(w)))
    return (labelled.groupBy("country", "video_id", "_run").agg(
                F.min("trending_day").alias("start_date"),
                F.max("trending_day").alias("end_date"),
                F.sum("n").alias("records"))
            .select("country", "video_id", "start_date", "end_date",
                    (F.datediff("end_date", "start_date") + 1).alias("days"),
                    F.col("records").cast("long")))


STATS_CTE = """
stats AS (
  SELECT *,
         NULLIF(regexp_replace(video_id, '^[ \\t]+|[ \\t]+$', '', 'g'), '') AS vid,
         regexp_replace(country, '^[ \\t]+|[ \\t]+$', '', 'g') AS ctry,
         NULLIF(regexp_replace(category, '^[ \\t]+|[ \\t]+$', '', 'g'), '') AS cat,
         try_strptime('20' || trending_date, '%Y.%d.%m')::DATE AS day
  FROM trending_log),
rows AS (SELECT * FROM stats WHERE vid IS NOT NULL)
"""

DAILY_TRENDING_COUNTS_SQL = f"""
WITH {STATS_CTE}
SELECT ctry AS country, day AS trending_day, count(*)::BIGINT AS records,
       count(DISTINCT vid)::BIGINT AS videos
FROM rows GROUP BY 1, 2
"""

CATEGORY_SHARE_BY_COUNTRY_SQL = f"""
WITH {STATS_CTE},
c AS (SELECT ctry, cat, count(*) AS n FROM rows WHERE cat IS NOT NULL GROUP BY 1, 2)
SELECT ctry AS country, cat AS category, n::BIGINT AS records,
       ((20000 * n + sum(n) OVER (PARTITION BY ctry)) // (2 * sum(n) OVER (PARTITION BY ctry)))::DOUBLE
         / 100 AS share
FROM c
"""

TOP_CHANNELS_BY_COUNTRY_SQL = f"""
WITH {STATS_CTE},
c AS (SELECT ctry, channel_title, count(DISTINCT vid) AS videos FROM rows
      WHERE channel_title IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY ctry ORDER BY videos DESC, channel_title) AS rank
      FROM c)
SELECT ctry AS country, rank::INTEGER AS rank, channel_title, videos::BIGINT AS videos
FROM r WHERE rank <= 10
"""

ENGAGEMENT_BY_CATEGORY_SQL = f"""
WITH {STATS_CTE}
SELECT cat AS category, count(*)::BIGINT AS records,
       sum(likes) FILTER (WHERE views > 0 AND NOT ratings_disabled AND likes IS NOT NULL)::DOUBLE
       / sum(views) FILTER (WHERE views > 0 AND NOT ratings_disabled AND likes IS NOT NULL)::DOUBLE
         AS like_ratio,
       sum(comment_count) FILTER (
         WHERE views > 0 AND NOT comments_disabled AND comment_count IS NOT NULL)::DOUBLE
       / sum(views) FILTER (
         WHERE views > 0 AND NOT comments_disabled AND comment_count IS NOT NULL)::DOUBLE
         AS comment_ratio
FROM rows WHERE cat IS NOT NULL GROUP BY 1
"""

TAG_FREQUENCY_SQL = f"""
WITH {STATS_CTE},
t AS (SELECT ctry, vid, lower(regexp_replace(regexp_replace(tag, '^\\s+|\\s+$', '', 'g'),
                                             '^"|"$', '', 'g')) AS tag
      FROM rows, unnest(string_split(tags, '|')) AS u(tag)),
c AS (SELECT ctry, tag, count(DISTINCT vid) AS videos FROM t
      WHERE tag NOT IN ('', '[none]') GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY ctry ORDER BY videos DESC, tag) AS rank FROM c)
SELECT ctry AS country, rank::INTEGER AS rank, tag, videos::BIGINT AS videos
FROM r WHERE rank <= 20
"""

MULTI_CATEGORY_VIDEOS_SQL = f"""
WITH {STATS_CTE},
v AS (SELECT vid, list_sort(list(DISTINCT cat) FILTER (WHERE cat IS NOT NULL)) AS categories,
             count(DISTINCT ctry)::INTEGER AS countries
      FROM rows GROUP BY vid)
SELECT vid AS video_id, categories, countries FROM v WHERE len(categories) >= 2
"""

VIDEO_COUNTRY_REACH_SQL = f"""
WITH {STATS_CTE}
SELECT vid AS video_id, count(DISTINCT ctry)::INTEGER AS countries, count(*)::BIGINT AS records,
       min(day) AS first_date, max(day) AS last_date
FROM rows GROUP BY vid
"""

CROSS_COUNTRY_LAG_SQL = f"""
WITH {STATS_CTE},
f AS (SELECT vid, ctry, min(day) AS d FROM rows
      WHERE ctry IN ('CA', 'DE', 'FR', 'GB', 'US') GROUP BY 1, 2),
p AS (SELECT a.ctry AS country_a, b.ctry AS country_b, b.d - a.d AS lag
      FROM f a JOIN f b ON a.vid = b.vid AND a.ctry <> b.ctry)
SELECT country_a, country_b, count(*)::BIGINT AS videos, avg(lag)::DOUBLE AS mean_lag,
       count(*) FILTER (WHERE lag > 0)::BIGINT AS a_first,
       count(*) FILTER (WHERE lag = 0)::BIGINT AS same_day,
       count(*) FILTER (WHERE lag < 0)::BIGINT AS b_first
FROM p GROUP BY 1, 2
"""

DAYS_TO_TREND_SQL = f"""
WITH {STATS_CTE},
k AS (SELECT ctry, vid, min(day) AS first_date, arg_min_null(publish_time, seq) AS pub
      FROM rows GROUP BY 1, 2)
SELECT ctry AS country, vid AS video_id, first_date, pub::DATE AS published,
       (first_date - pub::DATE)::INTEGER AS days
FROM k
"""

TRENDING_STREAKS_SQL = f"""
WITH {STATS_CTE},
d AS (SELECT ctry, vid, day, count(*) AS n FROM rows WHERE day IS NOT NULL GROUP BY 1, 2, 3),
l AS (SELECT *, day - row_number() OVER (PARTITION BY ctry, vid ORDER BY day)::INTEGER AS run
      FROM d)
SELECT ctry AS country, vid AS video_id, min(day) AS start_date, max(day) AS end_date,
       (max(day) - min(day) + 1)::INTEGER AS days, sum(n)::BIGINT AS records
FROM l GROUP BY ctry, vid, run
"""
