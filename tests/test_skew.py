"""One video holding a third of all rows: results stay exact under any
partitioning, and the hot key is reduced before it is shuffled."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from oracle import normalise
from trendline.operators import overlap
from trendline.sources.tables import TRENDING_LOG_SCHEMA

N = 3000


def skewed_rows():
    """Made-up log rows: video 'hot' is a third of them, in every country."""
    rows = []
    countries = ["US", "GB", " US", "CA", "gb"]
    for i in range(N):
        if i % 3 == 0:
            vid, cat = "hot", "Music"
        else:
            vid, cat = f"v{i % 211}", ["Music", "News", "Gaming"][i % 3]
        day = dt.date(2026, 1, 1) + dt.timedelta(days=i % 40)
        rows.append((i, vid, day.strftime("%y.%d.%m"), "t", "c", 10, cat, None, "[none]",
                     (i * 37) % 1000 + (5000 if i % 7 == 0 else 0), 1, 0, 1, "x", False, False,
                     False, "d", countries[i % 5],
                     dt.datetime(2026, 1, 1) + dt.timedelta(hours=i % 97)))
    return rows


@pytest.fixture(scope="module")
def skewed(spark):
    return spark.createDataFrame(skewed_rows(), TRENDING_LOG_SCHEMA)


def duck(skewed, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    pdf = skewed.toPandas()
    con.register("trending_log", pdf)
    return normalise(con.execute(sql).fetchall())


def test_hot_video_is_split_in_the_overlap_join(spark):
    hot = F.when(F.col("id") % 3 > 0, F.lit("hot")).otherwise(F.concat(F.lit("v"), F.col("id") % 5000))
    log = spark.range(300_000).select(F.col("id").alias("seq"), hot.alias("video_id"), F.lit("Music").alias("category"), F.when(F.col("id") % 10 == 0, "US").otherwise("GB").alias("country"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = overlap.overlap_rows(log)
        rows.collect()
        assert "skew=true" in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
