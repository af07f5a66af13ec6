"""Global positions from a range sort and per-partition offsets."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from trendline.operators.ordering import with_position


def test_positions_equal_a_single_window(spark):
    rng = random.Random(11)
    rows = [(rng.choice(["CA", "DE", "US"]), rng.randint(0, 50), f"v{i}") for i in range(2000)]
    df = spark.createDataFrame(rows, "country string, score int, id string").repartition(7)
    keys = [F.col("country").asc(), F.col("score").desc(), F.col("id").asc()]
    got = {r["id"]: r["position"] for r in with_position(df, keys).collect()}
    want = {r["id"]: r["p"] for r in
            df.withColumn("p", F.row_number().over(Window.orderBy(*keys))).collect()}
    assert got == want
    assert sorted(got.values()) == list(range(1, 2001))


def test_positions_of_an_empty_frame(spark):
    df = spark.createDataFrame([], "id string")
    assert with_position(df, ["id"]).count() == 0
