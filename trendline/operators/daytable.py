"""A curated table that keeps one current row per key and is stored by day.

Each merge reads and rewrites only the days that its rows touch, so its work
grows with the batch and not with the table.  New files go to a folder of
their own, ``v=N``; the list ``days/v=N`` then says which folder holds each day.
Writing that list is the commit: a reader takes the newest complete list, and a
merge that died before leaves folders that no list names.  Merging rows again
changes no value, so a merge can be repeated after any failure.  One writer at
a time may merge.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Folder level that holds one day; rows without a day are stored under ``NO_DAY``.
STORED, NO_DAY = "stored_day", "none"


@dataclass(frozen=True)
class DayTable:
    """``key`` names a row, the highest ``order`` wins, and ``day`` (a date that
    depends on the key only) says where it is stored."""

    path: str
    key: tuple[str, ...]
    order: tuple[str, ...]
    day: str

    def winners(self, rows: DataFrame) -> DataFrame:
        """One row per key.  The maximum runs as a partial aggregate before the
        shuffle, so a key with many rows is reduced where they lie."""
        rest = [c for c in rows.columns if c not in self.key and c not in self.order]
        best = F.max(F.struct(*self.order, *rest)).alias("_best")
        return rows.groupBy(*self.key).agg(best).select(*self.key, "_best.*").select(*rows.columns)

    def versions(self, spark: SparkSession, folder: str = "days") -> list[int]:
        """Committed versions; with ``folder=""`` all that were ever begun."""
        jvm = spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{folder}".rstrip("/"))
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
        complete = lambda name: not folder or fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/{name}/_SUCCESS"))
        return sorted(int(n[2:]) for n in names if n.startswith("v=") and complete(n))

    def days(self, spark: SparkSession) -> dict[str, int]:
        """The version that holds each day."""
        found = self.versions(spark)
        if not found:
            return {}
        return dict(spark.read.schema("day string, version long").parquet(f"{self.path}/days/v={found[-1]:06d}").collect())

    def _read(self, spark: SparkSession, days: dict[str, int]) -> DataFrame | None:
        paths = [f"{self.path}/v={version:06d}/{STORED}={day}" for day, version in sorted(days.items())]
        return spark.read.parquet(*paths) if paths else None

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The current rows, or None before the first merge with rows."""
        return self._read(spark, self.days(spark))

    def merge(self, rows: DataFrame) -> int:
        """Insert new keys and replace rows that ``rows`` beat; returns the version written."""
        spark = rows.sparkSession
        stored = F.coalesce(F.col(self.day).cast("string"), F.lit(NO_DAY))
        touched = [r[0] for r in rows.select(stored).distinct().collect()]
        days = self.days(spark)
        begun = self.versions(spark, "") + self.versions(spark)
        version = max(begun, default=0) + 1
        current = self._read(spark, {d: days[d] for d in touched if d in days})
        if current is not None:
            rows = self.winners(rows).unionByName(current)
        if touched:
            (self.winners(rows).withColumn(STORED, stored).hint("rebalance", STORED)
             .write.mode("errorifexists").partitionBy(STORED).parquet(f"{self.path}/v={version:06d}"))
        days |= dict.fromkeys(touched, version)
        (spark.createDataFrame(list(days.items()), "day string, version long").coalesce(1)
         .write.mode("errorifexists").parquet(f"{self.path}/days/v={version:06d}"))
        return version
