"""Streaming versions of the trending jobs.

Each job reads trending rows (or export lines) as a file stream, keeps
its progress and state in a checkpoint folder, and survives a stop and
restart without losing or double-counting rows:

* ``ingest_stream``: export lines -> typed records and a quarantine, two
  file-sink queries (exactly-once through the sink's commit log);
* ``growth_alert_stream``: per-key state in ``applyInPandasWithState``; an
  alert is emitted once, when a key's second record arrives;
* ``snapshot_stream``: each batch is merged into a curated table stored by
  list day; since "latest arrival wins" is idempotent, a replayed batch
  changes nothing;
* ``overlap_stream``: Spark's streaming aggregation keeps per
  (video, category) counts in its state store; updated counts are
  appended with their batch id and the overlap is read from the latest
  count of every key;
* ``daily_counts_stream``: per country and list day counts, each day closed
  once the watermark (latest list day seen minus the lateness allowance)
  passes it; later rows for a closed day are dropped.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trendline.functions import clean_key, percent, strip_blanks, trending_day
from trendline.operators import ingest, quality
from trendline.operators.overlap import clean_overlap_rows
from trendline.sources.tables import TRENDING_LINES_SCHEMA, TRENDING_LOG_SCHEMA
from trendline.streaming.common import read_stream, write_batch_once


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)


# Export ingestion ----------------------------------------------------------

def ingest_stream(spark: SparkSession, lines_path: str, records_path: str,
                  quarantine_path: str, checkpoint: str, available_now: bool = True,
                  interval: str = "1 minute", max_files_per_trigger: int | None = None):
    """Validate landing export lines; append valid records and rejected lines.

    Returns the two started queries (records, quarantine).
    """
    lines = read_stream(spark, lines_path, TRENDING_LINES_SCHEMA, max_files_per_trigger)
    classified = ingest.classify_lines(lines)
    records = ingest.records_from_classified(classified)
    rejected = ingest.rejected_from_classified(classified)
    q1 = _trigger(records.writeStream.format("parquet")
                  .option("checkpointLocation", f"{checkpoint}/records"),
                  available_now, interval).start(records_path)
    q2 = _trigger(rejected.writeStream.format("parquet")
                  .option("checkpointLocation", f"{checkpoint}/quarantine"),
                  available_now, interval).start(quarantine_path)
    return q1, q2


# Growth alerts ---------------------------------------------------------------

ALERT_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("first_views", T.LongType()),
    T.StructField("second_views", T.LongType()),
    T.StructField("pct", T.DoubleType()),
])

# Per key: the two lowest-seq records seen so far and whether the key is
# settled (alerted, or known never to alert).
GROWTH_STATE_SCHEMA = T.StructType([
    T.StructField("seq1", T.LongType()),
    T.StructField("views1", T.LongType()),
    T.StructField("seq2", T.LongType()),
    T.StructField("views2", T.LongType()),
    T.StructField("settled", T.BooleanType()),
])


def growth_hundredths(first, second) -> int | None:
    """``100 * second / first`` in hundredths, rounded half up; None without a ratio."""
    if first is None or second is None or first == 0:
        return None
    return (20000 * int(second) + int(first)) // (2 * int(first))


def first_two_of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each key's two earliest records among a task's rows, so that a video with very many
    records sends no more than that to its state."""
    held = None
    for pdf in batches:
        held = pdf if held is None else pd.concat([held, pdf])
        held = held.sort_values("seq").groupby(["country", "video_id"], sort=False, dropna=False).head(2)
    if held is not None:
        yield held


def _growth_alerts(threshold: int):
    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            seq1, views1, seq2, views2, settled = state.get
        else:
            seq1 = views1 = seq2 = views2 = None
            settled = False
        if settled:
            for _ in batches:
                pass
            return
        for pdf in batches:
            # Only the two lowest seqs matter; take them from each chunk.
            chunk = pdf.nsmallest(2, "seq")
            for seq, views in zip(chunk["seq"].tolist(), chunk["views"].tolist()):
                views = None if pd.isna(views) else int(views)
                if seq1 is None or seq < seq1:
                    seq2, views2 = seq1, views1
                    seq1, views1 = seq, views
                elif seq2 is None or seq < seq2:
                    seq2, views2 = seq, views
        if seq2 is not None:
            settled = True
            h = growth_hundredths(views1, views2)
            state.update((seq1, views1, seq2, views2, settled))
            if h is not None and h > threshold * 100:
                yield pd.DataFrame({"country": [key[0]], "video_id": [key[1]],
                                    "first_views": [views1], "second_views": [views2],
                                    "pct": [h / 100]})
            return
        state.update((seq1, views1, seq2, views2, settled))
    return update


def growth_alert_stream(spark: SparkSession, log_path: str, alerts_path: str, checkpoint: str,
                        threshold: int = 1000, available_now: bool = True,
                        interval: str = "1 minute", max_files_per_trigger: int | None = None):
    """Append one alert per (country, video_id) whose second record shows more
    than ``threshold`` percent growth over the first.

    Records must arrive in ascending ``seq`` order across batches (any order
    inside a batch).  Each task sends on a key's two earliest records only, so a
    hot key never has to fit in memory at once.
    """
    rows = (read_stream(spark, log_path, TRENDING_LOG_SCHEMA, max_files_per_trigger)
            .select("country", "video_id", "seq", "views")
            .where(F.col("video_id").isNotNull() & (F.col("video_id") != "")))
    rows = rows.mapInPandas(first_two_of_task, rows.schema)
    alerts = rows.groupBy("country", "video_id").applyInPandasWithState(
        _growth_alerts(threshold), ALERT_SCHEMA, GROWTH_STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)
    return _trigger(alerts.writeStream.format("parquet").outputMode("append")
                    .option("checkpointLocation", checkpoint),
                    available_now, interval).start(alerts_path)


# Snapshot upsert -------------------------------------------------------------

def snapshot_stream(spark: SparkSession, log_path: str, table_path: str, checkpoint: str,
                    available_now: bool = True, interval: str = "1 minute",
                    max_files_per_trigger: int | None = None):
    """Merge each batch into the curated snapshot table at ``table_path``.

    A batch rewrites only the list days that it touches.  A batch that is replayed
    after a restart merges the same rows again, which changes nothing.
    """
    rows = read_stream(spark, log_path, TRENDING_LOG_SCHEMA, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        quality.upsert_snapshot_table(batch, table_path)

    return _trigger(rows.writeStream.foreachBatch(merge)
                    .option("checkpointLocation", checkpoint),
                    available_now, interval).start()


def read_snapshot(spark: SparkSession, table_path: str) -> DataFrame:
    """The current snapshot: one row per country, video and list day."""
    current = quality.read_snapshot_table(spark, table_path)
    if current is None:
        current = quality.snapshot_candidates(spark.createDataFrame([], TRENDING_LOG_SCHEMA))
    return current.select(*quality.SNAPSHOT_COLUMNS)


# Category overlap ------------------------------------------------------------

def overlap_stream(spark: SparkSession, log_path: str, state_path: str, checkpoint: str,
                   a: str = "US", b: str = "GB", available_now: bool = True,
                   interval: str = "1 minute", max_files_per_trigger: int | None = None,
                   publish_path: str | None = None, compacted_path: str | None = None,
                   compact_every: int = 20):
    """Keep per (video_id, category) row counts of A and B current.

    The counts live in Spark's state store; every batch's updated counts are
    written with the batch id.  ``read_overlap`` turns the latest count of
    each key into the overlap, so a B row that arrived before its video's
    first A row is counted as soon as that A row arrives.  With
    ``publish_path``, each batch also publishes the overlap as it stands
    after the batch, in its own folder ``batch_id=N`` (see
    ``read_published_overlap``).  With ``compacted_path``, the counts are
    compacted there after every ``compact_every`` batches, so that publishing
    reads no more batches than that.
    """
    rows = read_stream(spark, log_path, TRENDING_LOG_SCHEMA, max_files_per_trigger)
    counts = (clean_overlap_rows(rows).where(F.col("country").isin(a, b))
              .groupBy("video_id", "category")
              .agg(F.count_if(F.col("country") == a).alias("a_rows"),
                   F.count_if(F.col("country") == b).alias("b_rows")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch.withColumn("batch_id", F.lit(batch_id)),
                         f"{state_path}/batch_id={batch_id}")
        if compacted_path and (batch_id + 1) % compact_every == 0:
            compact_overlap_state(batch.sparkSession, state_path, compacted_path)
        if publish_path:
            write_batch_once(read_overlap(batch.sparkSession, state_path, compacted_path),
                             f"{publish_path}/batch_id={batch_id}")

    return _trigger(counts.writeStream.outputMode("update").foreachBatch(publish)
                    .option("checkpointLocation", checkpoint),
                    available_now, interval).start()


def _latest_counts(updates: DataFrame) -> DataFrame:
    """The latest (a_rows, b_rows) of every (video_id, category), with its batch id."""
    return (updates.groupBy("video_id", "category")
            .agg(F.max_by(F.struct("a_rows", "b_rows", "batch_id"), "batch_id").alias("c"))
            .select("video_id", "category", "c.a_rows", "c.b_rows", "c.batch_id"))


def _compactions(spark: SparkSession, compacted_path: str) -> list[tuple[int, str]]:
    """(last batch, folder name) of every complete compaction, in order."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(compacted_path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append((int(name[5:].split("-")[0]), name))
    return sorted(done)


def current_counts(spark: SparkSession, state_path: str,
                   compacted_path: str | None = None) -> DataFrame:
    """Latest counts per key: the newest compaction plus the batches after it.

    Batch folders are partitioned by ``batch_id``, so the filter on newer
    batches prunes the older folders instead of reading them.
    """
    updates = spark.read.parquet(state_path)
    done = _compactions(spark, compacted_path) if compacted_path else []
    if not done:
        return _latest_counts(updates)
    upto, folder = done[-1]
    base = spark.read.parquet(f"{compacted_path}/{folder}")
    newer = updates.where(F.col("batch_id") > upto).select(
        "video_id", "category", "a_rows", "b_rows", "batch_id")
    return _latest_counts(base.unionByName(newer))


def compact_overlap_state(spark: SparkSession, state_path: str, compacted_path: str) -> int:
    """Fold the batch folders up to the newest one into a new compaction
    ``upto=N-<run>`` (earlier compactions and batch folders are kept); returns N.
    Each run has a folder of its own, so one that died half-way blocks no later one."""
    counts = current_counts(spark, state_path, compacted_path)
    upto = counts.agg(F.max("batch_id")).first()[0]
    done = _compactions(spark, compacted_path)
    if upto is None or (done and done[-1][0] >= upto):
        return done[-1][0] if done else -1
    counts.write.mode("errorifexists").parquet(f"{compacted_path}/upto={upto}-{uuid.uuid4().hex}")
    return int(upto)


def read_overlap(spark: SparkSession, state_path: str,
                 compacted_path: str | None = None) -> DataFrame:
    """(category, total, shared, pct) from the latest counts of every key."""
    latest = current_counts(spark, state_path, compacted_path)
    latest = latest.withColumn("has_a", F.max("a_rows").over(Window.partitionBy("video_id")) > 0)
    return (latest.groupBy("category").agg(
                F.sum("a_rows").alias("total"),
                F.sum(F.when(F.col("has_a"), F.col("b_rows")).otherwise(0)).alias("shared"))
            .where(F.col("total") > 0)
            .select("category", F.col("total").cast("long"), F.col("shared").cast("long"),
                    percent("shared", "total").alias("pct")))


def read_published_overlap(spark: SparkSession, publish_path: str) -> DataFrame:
    """(category, total, shared, pct) as published after the newest batch."""
    published = spark.read.parquet(publish_path)
    newest = published.agg(F.max("batch_id")).first()[0]
    return published.where(F.col("batch_id") == newest).drop("batch_id").distinct()


# Daily counts with a watermark -------------------------------------------------

def daily_counts_stream(spark: SparkSession, log_path: str, out_path: str, checkpoint: str,
                        lateness: str = "2 days", available_now: bool = True,
                        interval: str = "1 minute", max_files_per_trigger: int | None = None):
    """Append (country, trending_day, records) once a day is closed.

    The event time is the list day (midnight UTC).  A day is closed when the
    latest list day seen, minus ``lateness``, passes its end; rows for a
    closed day are dropped.  State is kept only for open days.
    """
    rows = (read_stream(spark, log_path, TRENDING_LOG_SCHEMA, max_files_per_trigger)
            .select(strip_blanks("country").alias("country"),
                    clean_key("video_id").alias("video_id"),
                    trending_day("trending_date").alias("trending_day"))
            .where(F.col("video_id").isNotNull() & F.col("trending_day").isNotNull())
            .withColumn("day_start", F.timestamp_seconds(
                F.unix_date("trending_day").cast("long") * 86400)))
    counts = (rows.withWatermark("day_start", lateness)
              .groupBy("country", "day_start")
              .agg(F.count("*").alias("records"))
              .select("country",
                      F.date_from_unix_date(
                          (F.unix_seconds("day_start") / 86400).cast("int")).alias("trending_day"),
                      "records"))
    return _trigger(counts.writeStream.format("parquet").outputMode("append")
                    .option("checkpointLocation", checkpoint),
                    available_now, interval).start(out_path)
