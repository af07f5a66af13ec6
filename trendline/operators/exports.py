"""Load export files into a curated table, run by run.

A run loads the files that the ledger doesn't list yet: valid records are merged
into the curated table, rejected lines go to the quarantine with their reason,
and the ledger gets one row per file.  The ledger is written last.  If a run dies
before that, the next one loads the same files again: merging twice changes
nothing, and quarantined lines count only if the ledger names their run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.functions import clean_key, trending_day
from trendline.operators import ingest
from trendline.operators.daytable import DayTable

LEDGER_SCHEMA = "file_name string, records long, rejected long, run string"
QUARANTINE_SCHEMA = "line_id long, file_name string, line_no int, line string, reason string, run string"


def curated_table(root: str) -> DayTable:
    """One current record per country, video and list day: that of the latest export."""
    return DayTable(f"{root}/curated", ("country", "video_id", "trending_date"), ("file_name", "line_id"), "trending_day")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet files in all run folders below ``path``, if there are any."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    if not root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """(file_name, records, rejected, run): one row per loaded file."""
    return _read(spark, f"{root}/ledger", LEDGER_SCHEMA)


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines of the loaded files, with their reason."""
    runs = ledger(spark, root).select("run").distinct()
    return _read(spark, f"{root}/quarantine", QUARANTINE_SCHEMA).join(runs, "run", "left_semi")


def load_new_files(lines: DataFrame, root: str) -> str | None:
    """Load those files of ``lines`` that the ledger below ``root`` doesn't list.

    A file must be complete when it is first seen.  Returns the run's name, or None
    if there was nothing to load.
    """
    spark = lines.sparkSession
    new = lines.join(ledger(spark, root).select("file_name"), "file_name", "left_anti")
    classified = ingest.classify_lines(new)
    counts = classified.groupBy("file_name").agg(
        F.count_if(F.col("kind") == "valid").alias("records"), F.count_if(F.col("kind") == "rejected").alias("rejected"))
    if new.isEmpty():
        return None
    run = uuid.uuid4().hex
    ingest.rejected_from_classified(classified).write.parquet(f"{root}/quarantine/run={run}")
    records = (ingest.records_from_classified(classified, "file_name")
               .withColumns({"country": clean_key("country"), "video_id": clean_key("video_id"), "trending_day": trending_day("trending_date")})
               .where(F.col("video_id").isNotNull()))
    curated_table(root).merge(records)
    counts.coalesce(1).write.parquet(f"{root}/ledger/run={run}")
    return run


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """(file_name, records, rejected, current_records) for every loaded file;
    ``current_records`` are those that no later export has replaced."""
    files = ledger(spark, root).select("file_name", "records", "rejected")
    curated = curated_table(root).read(spark)
    if curated is None:
        return files.withColumn("current_records", F.lit(0).cast("long"))
    current = curated.groupBy("file_name").agg(F.count("*").alias("current_records"))
    return files.join(current, "file_name", "left").select(
        "file_name", "records", "rejected", F.coalesce("current_records", F.lit(0)).alias("current_records"))


EXPORT_LOAD_REPORT_SQL = f"""
WITH {ingest.CLASSIFIED_LINES_CTE},
p AS (
  SELECT k.file_name, k.line_id, parsed.trending_date,
         NULLIF(regexp_replace(country, '^\\s+|\\s+$', '', 'g'), '') AS country,
         NULLIF(regexp_replace(video_id, '^\\s+|\\s+$', '', 'g'), '') AS video_id
  FROM parsed JOIN k USING (line_id)),
w AS (
  SELECT file_name, row_number() OVER (PARTITION BY country, video_id, trending_date
                                       ORDER BY file_name DESC, line_id DESC) AS place
  FROM p WHERE video_id IS NOT NULL)
SELECT file_name,
       count(*) FILTER (NOT is_header AND reason IS NULL)::BIGINT AS records,
       count(*) FILTER (reason IS NOT NULL)::BIGINT AS rejected,
       (SELECT count(*) FROM w WHERE w.file_name = k.file_name AND place = 1)::BIGINT AS current_records
FROM k GROUP BY file_name
"""
