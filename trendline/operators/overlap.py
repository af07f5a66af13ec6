"""Category overlap between two countries' trending lists.

The question: per category, how much of country A's trending list also
trends in country B?  ``total`` counts A's rows in the category and
``shared`` counts B's rows in the category whose video has an A row under
any category.  The share may exceed 100 because rows, not videos, are
counted (``category_overlap_distinct`` counts videos instead).

Plan shape.  Rows are first collapsed to one row per (video, category) with
per-country counts.  That aggregate runs partially before its shuffle, so a
video that fills a third of the log is reduced on the map side instead of
landing in one task.  Whether a video has any A row is then a window over the
already small per-video groups, and the final group-by category is tiny.
No join of raw rows and no broadcast of anything that grows with the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendline.functions import clean_key, percent, strip_blanks
from trendline.session import checkpoint_dir

MAIN_COUNTRIES = ["CA", "DE", "FR", "GB", "US"]


def clean_overlap_rows(log: DataFrame) -> DataFrame:
    """Keys without outer blanks; rows with a null or empty video or category dropped."""
    return (log.select(
                "seq",
                clean_key("video_id").alias("video_id"),
                clean_key("category").alias("category"),
                strip_blanks("country").alias("country"))
            .where(F.col("video_id").isNotNull() & F.col("category").isNotNull()))


def _check_pair(a: str, b: str) -> None:
    if a == b:
        raise ValueError("the two countries of an overlap must differ")


def video_category_counts(log: DataFrame, a: str, b: str) -> DataFrame:
    """One row per (video_id, category) with its A and B row counts, plus
    ``has_a``: whether the video has an A row under any category."""
    _check_pair(a, b)
    rows = clean_overlap_rows(log).where(F.col("country").isin(a, b))
    per_pair = rows.groupBy("video_id", "category").agg(
        F.count_if(F.col("country") == a).alias("a_rows"),
        F.count_if(F.col("country") == b).alias("b_rows"))
    return per_pair.withColumn(
        "has_a", F.max("a_rows").over(Window.partitionBy("video_id")) > 0)


def category_overlap(log: DataFrame, a: str = "US", b: str = "GB") -> DataFrame:
    """(category, total, shared, pct) counting rows; categories without A rows drop out."""
    counts = video_category_counts(log, a, b)
    return (counts.groupBy("category").agg(
                F.sum("a_rows").alias("total"),
                F.sum(F.when(F.col("has_a"), F.col("b_rows")).otherwise(0)).alias("shared"))
            .where(F.col("total") > 0)
            .select("category", F.col("total").cast("long"), F.col("shared").cast("long"),
                    percent("shared", "total").alias("pct")))


def category_overlap_distinct(log: DataFrame, a: str = "US", b: str = "GB") -> DataFrame:
    """(category, total, shared, pct) counting distinct videos instead of rows."""
    counts = video_category_counts(log, a, b)
    return (counts.groupBy("category").agg(
                F.count_if(F.col("a_rows") > 0).alias("total"),
                F.count_if((F.col("b_rows") > 0) & F.col("has_a")).alias("shared"))
            .where(F.col("total") > 0)
            .select("category", "total", "shared", percent("shared", "total").alias("pct")))


def distinct_videos(log: DataFrame, country: str = "US") -> DataFrame:
    """(video_id, records): videos with at least one row in ``country``."""
    return (clean_overlap_rows(log).where(F.col("country") == country)
            .groupBy("video_id").agg(F.count("*").alias("records")))


def overlap_rows(log: DataFrame, a: str = "US", b: str = "GB") -> DataFrame:
    """Every A row plus every B row whose video also trends in A.

    The B side is a semi-join against A's distinct video ids.  The ids are
    checkpointed first, so that both sides of the join come straight from a
    shuffle: only then can adaptive execution split a hot video's partition.
    """
    _check_pair(a, b)
    rows = clean_overlap_rows(log)
    a_rows = rows.where(F.col("country") == a)
    checkpoint_dir(log.sparkSession)
    a_videos = a_rows.select("video_id").distinct().checkpoint()
    b_rows = rows.where(F.col("country") == b).join(a_videos, "video_id", "left_semi")
    cols = ["seq", "category", "country", "video_id"]
    return a_rows.select(cols).unionByName(b_rows.select(cols))


def count_by_category(log: DataFrame, a: str = "US", b: str = "GB") -> DataFrame:
    """(category, a_rows, b_rows) with no membership test between the countries."""
    _check_pair(a, b)
    return (clean_overlap_rows(log).where(F.col("country").isin(a, b))
            .groupBy("category").agg(
                F.count_if(F.col("country") == a).alias("a_rows"),
                F.count_if(F.col("country") == b).alias("b_rows")))


def category_overlap_all_pairs(log: DataFrame, countries=None) -> DataFrame:
    """The row-counting overlap for every ordered pair of ``countries`` in one job.

    Each (video, category, country) count is computed once; a video's set of
    countries (at most ``len(countries)`` values) rides along, so every B row
    credits each A country of its video without a join per pair.
    """
    countries = list(countries or MAIN_COUNTRIES)
    rows = clean_overlap_rows(log).where(F.col("country").isin(countries))
    counts = rows.groupBy("video_id", "category", "country").agg(F.count("*").alias("n"))
    counts = counts.withColumn(
        "video_countries", F.collect_set("country").over(Window.partitionBy("video_id")))
    totals = (counts.groupBy(F.col("country").alias("country_a"), "category")
              .agg(F.sum("n").alias("total")))
    shared = (counts
              .select(F.explode("video_countries").alias("country_a"),
                      F.col("country").alias("country_b"), "category", "n")
              .where(F.col("country_a") != F.col("country_b"))
              .groupBy("country_a", "country_b", "category")
              .agg(F.sum("n").alias("shared")))
    all_b = F.array(*[F.lit(c) for c in countries])
    pairs = (totals
             .withColumn("country_b", F.explode(F.array_remove(all_b, F.col("country_a")))))
    return (pairs.join(shared, ["country_a", "country_b", "category"], "left")
            .select("country_a", "country_b", "category",
                    F.col("total").cast("long").alias("total"),
                    F.coalesce(F.col("shared"), F.lit(0)).cast("long").alias("shared"))
            .withColumn("pct", percent("shared", "total")))


def country_pair_reach(log: DataFrame, countries=None) -> DataFrame:
    """(country_a, country_b, videos, shared, pct) for every ordered pair:
    of A's distinct videos, how many also trend in B, across categories.

    Cleaning as for the category overlap.  Each video's set of countries
    (at most ``len(countries)`` values) is paired inside its row, so no join
    of the log with itself is needed.
    """
    countries = list(countries or MAIN_COUNTRIES)
    rows = clean_overlap_rows(log).where(F.col("country").isin(countries))
    per_video = rows.select("video_id", "country").distinct()
    videos = per_video.groupBy(F.col("country").alias("country_a")).agg(
        F.count("*").alias("videos"))
    sets = per_video.groupBy("video_id").agg(F.collect_set("country").alias("cs"))
    shared = (sets.select(F.explode("cs").alias("country_a"), "cs")
              .select("country_a", F.explode("cs").alias("country_b"))
              .where(F.col("country_a") != F.col("country_b"))
              .groupBy("country_a", "country_b").agg(F.count("*").alias("shared")))
    all_b = F.array(*[F.lit(c) for c in countries])
    pairs = videos.withColumn("country_b", F.explode(F.array_remove(all_b, F.col("country_a"))))
    return (pairs.join(shared, ["country_a", "country_b"], "left")
            .select("country_a", "country_b", "videos",
                    F.coalesce("shared", F.lit(0)).alias("shared"))
            .withColumn("pct", percent("shared", "videos")))


def approx_category_overlap(log: DataFrame, a: str = "US", b: str = "GB",
                            rsd: float = 0.01) -> DataFrame:
    """Distinct-video overlap estimated with HyperLogLog++ sketches.

    Per category, A's distinct videos and the distinct B videos that also
    trend in A are counted with ``approx_count_distinct`` at relative
    standard deviation ``rsd``, from partial sketches of bounded size.
    Membership in A is an exact semi-join of B's distinct (video, category)
    pairs against A's distinct video ids.
    """
    _check_pair(a, b)
    rows = clean_overlap_rows(log)
    a_rows = rows.where(F.col("country") == a)
    a_videos = a_rows.select("video_id").distinct()
    # B's distinct (video, category) pairs, reduced on the map side before
    # they meet A's videos; a hot video's many rows become one pair.
    b_pairs = (rows.where(F.col("country") == b).select("video_id", "category").distinct()
               .join(a_videos, "video_id", "left_semi"))
    totals = a_rows.groupBy("category").agg(
        F.approx_count_distinct("video_id", rsd).cast("double").alias("total_est"))
    shared = b_pairs.groupBy("category").agg(
        F.approx_count_distinct("video_id", rsd).cast("double").alias("shared_est"))
    return (totals.join(shared, "category", "left")
            .select("category", "total_est",
                    F.coalesce("shared_est", F.lit(0.0)).alias("shared_est"))
            .withColumn("pct_est", 100 * F.col("shared_est") / F.col("total_est")))


# DuckDB statements stating what the queries above return, over views named
# after the tables.  Used as independent checks.
CLEAN_OVERLAP_CTE = """
clean AS (
  SELECT seq,
         NULLIF(regexp_replace(video_id, '^[ \\t]+|[ \\t]+$', '', 'g'), '') AS video_id,
         NULLIF(regexp_replace(category, '^[ \\t]+|[ \\t]+$', '', 'g'), '') AS category,
         regexp_replace(country, '^[ \\t]+|[ \\t]+$', '', 'g') AS country
  FROM trending_log),
rows AS (SELECT * FROM clean WHERE video_id IS NOT NULL AND category IS NOT NULL)
"""

CATEGORY_OVERLAP_SQL = f"""
WITH {CLEAN_OVERLAP_CTE},
a_videos AS (SELECT DISTINCT video_id FROM rows WHERE country = 'US'),
counted AS (
  SELECT category,
         count(*) FILTER (WHERE country = 'US') AS total,
         count(*) FILTER (WHERE country = 'GB' AND video_id IN (SELECT video_id FROM a_videos)) AS shared
  FROM rows GROUP BY category)
SELECT category, total::BIGINT AS total, shared::BIGINT AS shared,
       ((20000 * shared + total) // (2 * total))::DOUBLE / 100 AS pct
FROM counted WHERE total > 0
"""

CATEGORY_OVERLAP_DISTINCT_SQL = f"""
WITH {CLEAN_OVERLAP_CTE},
a_videos AS (SELECT DISTINCT video_id FROM rows WHERE country = 'US'),
counted AS (
  SELECT category,
         count(DISTINCT video_id) FILTER (WHERE country = 'US') AS total,
         count(DISTINCT video_id) FILTER (
           WHERE country = 'GB' AND video_id IN (SELECT video_id FROM a_videos)) AS shared
  FROM rows GROUP BY category)
SELECT category, total::BIGINT AS total, shared::BIGINT AS shared,
       ((20000 * shared + total) // (2 * total))::DOUBLE / 100 AS pct
FROM counted WHERE total > 0
"""

OVERLAP_ROWS_SQL = f"""
WITH {CLEAN_OVERLAP_CTE}
SELECT seq, category, country, video_id FROM rows
WHERE country = 'US'
   OR (country = 'GB' AND video_id IN (SELECT video_id FROM rows WHERE country = 'US'))
"""

DISTINCT_VIDEOS_SQL = f"""
WITH {CLEAN_OVERLAP_CTE}
SELECT video_id, count(*)::BIGINT AS records FROM rows WHERE country = 'US' GROUP BY video_id
"""

COUNT_BY_CATEGORY_SQL = f"""
WITH {CLEAN_OVERLAP_CTE}
SELECT category,
       count(*) FILTER (WHERE country = 'US')::BIGINT AS a_rows,
       count(*) FILTER (WHERE country = 'GB')::BIGINT AS b_rows
FROM rows WHERE country IN ('US', 'GB') GROUP BY category
"""

CATEGORY_OVERLAP_ALL_PAIRS_SQL = f"""
WITH {CLEAN_OVERLAP_CTE},
countries AS (SELECT unnest(['CA', 'DE', 'FR', 'GB', 'US']) AS c),
pairs AS (SELECT x.c AS country_a, y.c AS country_b FROM countries x, countries y WHERE x.c <> y.c),
totals AS (
  SELECT country AS country_a, category, count(*) AS total
  FROM rows WHERE country IN (SELECT c FROM countries) GROUP BY 1, 2),
shared AS (
  SELECT p.country_a, p.country_b, r.category, count(*) AS shared
  FROM pairs p JOIN rows r ON r.country = p.country_b
  WHERE EXISTS (SELECT 1 FROM rows a WHERE a.video_id = r.video_id AND a.country = p.country_a)
  GROUP BY 1, 2, 3)
SELECT p.country_a, p.country_b, t.category, t.total::BIGINT AS total,
       coalesce(s.shared, 0)::BIGINT AS shared,
       ((20000 * coalesce(s.shared, 0) + t.total) // (2 * t.total))::DOUBLE / 100 AS pct
FROM pairs p JOIN totals t ON t.country_a = p.country_a
LEFT JOIN shared s ON s.country_a = p.country_a AND s.country_b = p.country_b
                  AND s.category = t.category
"""

COUNTRY_PAIR_REACH_SQL = f"""
WITH {CLEAN_OVERLAP_CTE},
countries AS (SELECT unnest(['CA', 'DE', 'FR', 'GB', 'US']) AS c),
pv AS (SELECT DISTINCT video_id, country FROM rows WHERE country IN (SELECT c FROM countries)),
v AS (SELECT country AS country_a, count(*) AS videos FROM pv GROUP BY 1),
pairs AS (SELECT v.country_a, c.c AS country_b, v.videos FROM v, countries c
          WHERE c.c <> v.country_a),
s AS (SELECT a.country AS country_a, b.country AS country_b, count(*) AS shared
      FROM pv a JOIN pv b ON a.video_id = b.video_id AND a.country <> b.country
      GROUP BY 1, 2)
SELECT p.country_a, p.country_b, p.videos::BIGINT AS videos,
       coalesce(s.shared, 0)::BIGINT AS shared,
       ((20000 * coalesce(s.shared, 0) + p.videos) // (2 * p.videos))::DOUBLE / 100 AS pct
FROM pairs p LEFT JOIN s ON s.country_a = p.country_a AND s.country_b = p.country_b
"""
