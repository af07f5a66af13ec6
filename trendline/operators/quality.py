"""Data-quality checks and the curated snapshot of the trending log.

The snapshot keeps one current record per (country, video, list day).  The
winner of a key is the record with the latest ``ingested_at``, ties going to
the highest ``seq``; taking the maximum of that ordering is commutative,
associative and idempotent, so merging batches in any order, or merging a
batch twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendline.functions import clean_key, strip_blanks, trending_day
from trendline.operators.daytable import DayTable

SNAPSHOT_KEY = ["country", "video_id", "trending_day"]
SNAPSHOT_VALUES = ["seq", "views", "likes", "dislikes", "comment_count", "category"]
SNAPSHOT_COLUMNS = SNAPSHOT_KEY + SNAPSHOT_VALUES


def clean_projection(log: DataFrame) -> DataFrame:
    """(seq, video_id, category, country, views, trending_day), one row per log row."""
    return log.select(
        "seq",
        clean_key("video_id").alias("video_id"),
        clean_key("category").alias("category"),
        clean_key("country").alias("country"),
        "views",
        trending_day("trending_date").alias("trending_day"))


def late_arrivals(log: DataFrame, max_hours: int = 48) -> DataFrame:
    """Rows that arrived more than ``max_hours`` after their list day began (UTC)."""
    day = trending_day("trending_date")
    late_micros = F.unix_micros("ingested_at") - F.unix_date(day).cast("long") * 86_400_000_000
    return (log.select("seq", "country", day.alias("trending_day"), "ingested_at",
                       late_micros.alias("_late"))
            .where(F.col("_late") > max_hours * 3_600_000_000)
            .select("seq", "country", "trending_day", "ingested_at",
                    (F.col("_late") / 3_600_000_000).alias("hours_late")))


def duplicate_crawls(log: DataFrame) -> DataFrame:
    """Groups of rows equal in every column but seq and ingested_at (nulls equal).

    Grouping the whole log by all its columns would compare every row in
    full.  Instead a 64-bit fingerprint of the content is counted first
    (8 bytes per row, reduced on the map side); only rows whose fingerprint
    occurs twice or more are grouped exactly by their content.  Equal rows
    always share a fingerprint, and rows that merely collide are told apart
    by the exact grouping.  Rows meet the repeated fingerprints in a join:
    adaptive execution broadcasts these where they are measured small, and
    otherwise shuffles the log once.
    """
    content = [c for c in log.columns if c not in ("seq", "ingested_at")]
    fingerprinted = log.withColumn("_fp", F.xxhash64(*content))
    repeated = (fingerprinted.groupBy("_fp").agg(F.count("*").alias("_n"))
                .where(F.col("_n") >= 2).select("_fp"))
    candidates = fingerprinted.join(repeated, "_fp", "left_semi")
    return (candidates.groupBy(*content)
            .agg(F.min("seq").alias("first_seq"), F.count("*").alias("copies"))
            .where(F.col("copies") >= 2)
            .select("first_seq", "copies", "video_id", "country", "trending_date"))


def category_label_mismatch(log: DataFrame, categories: DataFrame) -> DataFrame:
    """Rows whose (category_id, country) is not listed, or whose name differs.

    The category list is a small dimension (one row per category and
    country); adaptive execution broadcasts it where it is measured small.
    """
    names = (categories
             .select("category_id", strip_blanks("country").alias("country"),
                     F.col("category").alias("expected_name"))
             .dropDuplicates(["category_id", "country"]))
    rows = log.select("seq", strip_blanks("country").alias("country"), "category_id",
                      strip_blanks("category").alias("category"))
    joined = rows.join(names, ["category_id", "country"], "left")
    unknown = F.col("expected_name").isNull()
    differs = (F.col("category").isNull() | (F.col("category") == "")
               | (F.col("category") != F.col("expected_name")))
    return (joined.where(unknown | differs)
            .select("seq", "country", "category_id", "category",
                    F.when(~unknown, F.col("expected_name")).alias("expected"),
                    F.when(unknown, F.lit("unknown_id")).otherwise(F.lit("name_differs"))
                    .alias("reason")))


def snapshot_candidates(log: DataFrame) -> DataFrame:
    """Log rows in snapshot shape, with the arrival time that ranks them."""
    return (log.select(
                strip_blanks("country").alias("country"),
                clean_key("video_id").alias("video_id"),
                trending_day("trending_date").alias("trending_day"),
                "ingested_at", "seq", "views", "likes", "dislikes", "comment_count",
                strip_blanks("category").alias("category"))
            .where(F.col("video_id").isNotNull()))


def latest_per_key(candidates: DataFrame) -> DataFrame:
    """One row per snapshot key: the latest arrival, ties to the highest seq.

    ``max`` over a struct led by (ingested_at, seq) runs as a partial
    aggregate before the shuffle, so a key crawled many times is reduced
    on the map side.
    """
    ordered = F.struct("ingested_at", "seq", "views", "likes", "dislikes", "comment_count",
                       "category")
    return (candidates.groupBy(*SNAPSHOT_KEY).agg(F.max(ordered).alias("_w"))
            .select(*SNAPSHOT_KEY, "_w.ingested_at", *[f"_w.{c}" for c in SNAPSHOT_VALUES]))


def merge_snapshot(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of log rows into a snapshot table (with ``ingested_at``).

    New keys are inserted and a stored row is replaced only by a later
    arrival; merging the same batch again changes nothing.
    """
    incoming = latest_per_key(snapshot_candidates(batch))
    if current is None:
        return incoming
    cols = SNAPSHOT_KEY + ["ingested_at"] + SNAPSHOT_VALUES
    return latest_per_key(current.select(cols).unionByName(incoming.select(cols)))


def trending_snapshot(log: DataFrame) -> DataFrame:
    """The curated snapshot of a whole log, in the published column order."""
    return merge_snapshot(None, log).select(*SNAPSHOT_COLUMNS)


QUALITY_CTE = """
stats AS (
  SELECT *,
         NULLIF(regexp_replace(video_id, '^[ \\t]+|[ \\t]+$', '', 'g'), '') AS vid,
         regexp_replace(country, '^[ \\t]+|[ \\t]+$', '', 'g') AS ctry,
         regexp_replace(category, '^[ \\t]+|[ \\t]+$', '', 'g') AS cat,
         try_strptime('20' || trending_date, '%Y.%d.%m')::DATE AS day
  FROM trending_log)
"""

TRENDING_CLEAN_PROJECTION_SQL = f"""
WITH {QUALITY_CTE}
SELECT seq, vid AS video_id, NULLIF(cat, '') AS category, NULLIF(ctry, '') AS country, views,
       day AS trending_day
FROM stats
"""

LATE_ARRIVALS_SQL = f"""
WITH {QUALITY_CTE},
l AS (SELECT seq, country, day, ingested_at,
             epoch_us(ingested_at) - (day - DATE '1970-01-01')::BIGINT * 86400000000 AS late
      FROM stats)
SELECT seq, country, day AS trending_day, ingested_at, late::DOUBLE / 3600000000 AS hours_late
FROM l WHERE late > 48 * 3600000000
"""

DUPLICATE_CRAWLS_SQL = """
SELECT min(seq) AS first_seq, count(*)::BIGINT AS copies, video_id, country, trending_date
FROM trending_log
GROUP BY ALL_COLUMNS_BUT_SEQ
HAVING count(*) >= 2
""".replace("ALL_COLUMNS_BUT_SEQ", ", ".join([
    "video_id", "trending_date", "title", "channel_title", "category_id", "category",
    "publish_time", "tags", "views", "likes", "dislikes", "comment_count", "thumbnail_link",
    "comments_disabled", "ratings_disabled", "video_error_or_removed", "description", "country"]))

CATEGORY_LABEL_MISMATCH_SQL = f"""
WITH {QUALITY_CTE},
names AS (SELECT DISTINCT category_id,
                 regexp_replace(country, '^[ \\t]+|[ \\t]+$', '', 'g') AS country,
                 category AS name FROM video_categories),
j AS (SELECT s.seq, s.ctry, s.category_id, s.cat, n.name
      FROM stats s LEFT JOIN names n ON n.category_id = s.category_id AND n.country = s.ctry)
SELECT seq, ctry AS country, category_id, cat AS category,
       CASE WHEN name IS NULL THEN NULL ELSE name END AS expected,
       CASE WHEN name IS NULL THEN 'unknown_id' ELSE 'name_differs' END AS reason
FROM j
WHERE name IS NULL OR cat IS NULL OR cat = '' OR cat <> name
"""

TRENDING_SNAPSHOT_UPSERT_SQL = f"""
WITH {QUALITY_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY ctry, vid, day
                                   ORDER BY ingested_at DESC, seq DESC) AS rn
      FROM stats WHERE vid IS NOT NULL)
SELECT ctry AS country, vid AS video_id, day AS trending_day, seq, views, likes, dislikes,
       comment_count, cat AS category
FROM r WHERE rn = 1
"""


def snapshot_table(path: str) -> DayTable:
    """The curated snapshot, stored by list day."""
    return DayTable(path, tuple(SNAPSHOT_KEY), ("ingested_at", "seq"), "trending_day")


def read_snapshot_table(spark, table_path: str) -> DataFrame | None:
    """The current rows of a curated snapshot table, or None before the first merge."""
    return snapshot_table(table_path).read(spark)


def upsert_snapshot_table(log: DataFrame, table_path: str) -> int:
    """Merge log rows into the curated snapshot table at ``table_path``.

    Only the list days that ``log`` touches are read and written again.  Merging the
    same rows again changes nothing.  Returns the version number written.
    """
    return snapshot_table(table_path).merge(snapshot_candidates(log))
