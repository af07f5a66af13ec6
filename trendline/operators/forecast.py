"""Forecast of a video's views at its second trending record from its first.

The model is a linear regression of the logarithm of the growth with Huber's loss, so the few
videos that grow tenfold don't move it. It learns from videos whose first two records lie
before the test period and sees nothing later.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendline.functions import trending_day
from trendline.operators.curves import exact_medians
from trendline.operators.growth import KEY
from trendline.session import checkpoint_dir

TEST_DAYS = 30
#: Fewer training videos than this teach nothing: the forecast is then no change.
LEAST_VIDEOS = 50
INPUTS = ["log_views", "log_likes", "log_comments", "log_age"]


def record_pairs(log: DataFrame) -> DataFrame:
    """Keys with views above 0 in their first and second record: both records' views and list
    days, and the first record's inputs to the model."""
    age = F.greatest(F.datediff("day", F.col("publish_time").cast("date")), F.lit(0))
    log_of = lambda c: F.log1p(F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)).cast("double"))
    rows = (log.where(F.col("video_id").isNotNull() & (F.col("video_id") != ""))
            .withColumn("day", trending_day())
            .select(*KEY, "seq", "views", "day", log_of("views").alias("log_views"), log_of("likes").alias("log_likes"),
                    log_of("comment_count").alias("log_comments"), log_of(age).alias("log_age")))
    place = F.row_number().over(Window.partitionBy(*KEY).orderBy("seq"))
    of = lambda n, c: F.max(F.when(F.col("place") == n, F.col(c)))
    return (rows.withColumn("place", place).where("place <= 2").groupBy(*KEY)
            .agg(*(of(n, c).alias(f"{name}_{c}") for n, name in ((1, "first"), (2, "second")) for c in ("views", "day")),
                 *(of(1, c).alias(c) for c in INPUTS))
            .where("first_views > 0 and second_views > 0"))


def next_views_forecast(log: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """(country, video_id, first_views, second_views, predicted_views) for each key whose first
    record lies in the last ``test_days`` days of the log; forecasts are whole views, at least 1."""
    checkpoint_dir(log.sparkSession)
    pairs = VectorAssembler(inputCols=INPUTS, outputCol="inputs").transform(record_pairs(log)).checkpoint()
    last = log.agg(F.max(trending_day())).first()[0]
    start = F.date_sub(F.lit(last).cast("date"), test_days - 1)
    known = (pairs.where((F.col("first_day") < start) & (F.col("second_day") < start))
             .withColumn("growth", F.log(F.col("second_views") / F.col("first_views"))))
    test = pairs.where(F.col("first_day") >= start)
    if known.count() < LEAST_VIDEOS:
        test = test.withColumn("prediction", F.lit(0.0))
    else:
        test = LinearRegression(featuresCol="inputs", labelCol="growth", loss="huber").fit(known).transform(test)
    predicted = F.greatest(F.round(F.col("first_views") * F.exp("prediction")), F.lit(1.0))
    return test.select(*KEY, "first_views", "second_views", predicted.alias("predicted_views"))


def forecast_error(forecast: DataFrame) -> DataFrame:
    """(forecast, videos, median_error): the median of |ln(forecast / second views)| for the
    model and for a forecast of no change."""
    error = lambda c: F.abs(F.log(F.col(c) / F.col("second_views")))
    errors = forecast.select(F.explode(F.create_map(F.lit("model"), error("predicted_views"), F.lit("no change"), error("first_views")))
                             .alias("forecast", "error"))
    return exact_medians(errors, ["forecast"], "error").select("forecast", F.col("rows").alias("videos"), F.col("median").alias("median_error"))
