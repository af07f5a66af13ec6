"""Global row positions without funnelling rows through one task.

``row_number()`` over a window with no partition key moves every row into a
single task.  ``with_position`` instead sorts with range partitioning, numbers
rows inside each partition, and adds each partition's offset, taken from a
running sum over the per-partition counts (one row per partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendline.session import checkpoint_dir


def with_position(df: DataFrame, order_cols, name: str = "position") -> DataFrame:
    """Append ``name``: the 1-based position of each row in ``order_cols`` order.

    The sorted, numbered rows are checkpointed to the shared checkpoint folder,
    so the count pass and the numbering pass read the same materialised rows
    and a lost executor does not re-run the sort.  ``order_cols`` must make
    the order total for the positions to be deterministic.
    """
    checkpoint_dir(df.sparkSession)
    tagged = (df.orderBy(*order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select("_pid", "_first",
                            (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    # One row per partition: the broadcast is bounded by the partition count.
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    return (numbered
            .withColumn(name, F.col("_offset") + F.col("_mid") - F.col("_first") + 1)
            .drop("_pid", "_mid", "_first", "_offset"))


def write_ordered_text(lines: DataFrame, path: str, order_cols, text_col: str = "line") -> None:
    """Write ``text_col`` as text part files whose concatenation in file-name
    order lists the lines in ``order_cols`` order (range-partitioned sort)."""
    lines.orderBy(*order_cols).select(text_col).write.mode("errorifexists").text(path)


def write_grouped_text(lines: DataFrame, path: str, key: str, files: int = 3,
                       text_col: str = "line") -> None:
    """Write ``text_col`` as ``files`` text part files, hashed on ``key`` and
    sorted by ``key`` inside each file."""
    (lines.repartition(files, key).sortWithinPartitions(key)
     .select(text_col).write.mode("errorifexists").text(path))
