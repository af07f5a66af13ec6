"""Shared pieces of the streaming jobs: sources, sinks and run helpers.

Sources are file streams over folders where Parquet files land.  Sinks are
Spark's file sink (exactly-once through its commit log) or ``foreachBatch``
writes whose result does not change when a batch is replayed after a
restart.  All progress lives in the checkpoint folder given to each job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def exact_glob(path: str) -> str:
    """A glob that matches ``path`` only.

    File streams need a folder or a glob; this lets a single file (or a
    folder) be streamed as it is.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """A Parquet file stream over ``path`` (a landing folder or one file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(exact_glob(path))


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its source, re-raising failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def hadoop_path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def write_batch_once(df: DataFrame, path: str) -> None:
    """Write one micro-batch's output to its own folder.

    A folder with a success marker came from an earlier, completed attempt
    of the same batch and is kept as it is (batch outputs are
    deterministic).  Otherwise the rows are appended; nothing is deleted.
    An attempt that died while committing can leave a second copy of the
    same rows, which the readers of these folders tolerate (they take the
    latest value per key, or distinct rows).
    """
    spark = df.sparkSession
    if hadoop_path_exists(spark, f"{path}/_SUCCESS"):
        return
    df.write.mode("append").parquet(path)
