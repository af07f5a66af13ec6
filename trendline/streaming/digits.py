"""Classify digit images as they arrive, with a model that was fitted once.

The model is a folder: the principal components and the projected training
images with their labels, both Parquet.  Every start of the stream loads it;
nothing is fitted again.  Each batch of images is searched against the
training images and its predictions go to a folder of their own, so a batch
that is replayed after a stop adds nothing.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.operators import classify, digits, models, neighbors
from trendline.sources.tables import DIGIT_IMAGES_SCHEMA
from trendline.streaming.common import hadoop_path_exists, read_stream, write_batch_once

PREDICTION_SCHEMA = "row_no long, prediction int"


def save_model(data: DataFrame, path: str, dims: int = 50) -> bool:
    """Fit on the training split of ``data`` (split, row_no, label, features) and save below ``path``.

    A complete model is kept as it is.  Returns whether a new one was written.
    """
    if hadoop_path_exists(data.sparkSession, f"{path}/components/_SUCCESS"):
        return False
    train = classify.split_of(data, "train").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = models.fit_pca(train, dims)
        projected = models.project(fitted, train, out="features")
        classify.as_train(projected).write.mode("overwrite").parquet(f"{path}/train")
        rows = [(i, [float(x) for x in row]) for i, row in enumerate(fitted.components)]
        # Written last: its marker says that the model is complete.
        (train.sparkSession.createDataFrame(rows, "pixel int, weights array<double>")
         .coalesce(1).write.mode("overwrite").parquet(f"{path}/components"))
    finally:
        train.unpersist()
    return True


def load_model(spark: SparkSession, path: str) -> tuple[models.PrincipalComponents, DataFrame]:
    """The components, and the projected training images as (tid, features, label)."""
    rows = spark.read.parquet(f"{path}/components").orderBy("pixel").collect()
    return models.PrincipalComponents(np.array([r["weights"] for r in rows]), np.empty(0)), spark.read.parquet(f"{path}/train")


def classify_stream(spark: SparkSession, images_path: str, model_path: str, out_path: str, checkpoint: str,
                    k: int = 5, available_now: bool = True, interval: str = "1 minute",
                    max_files_per_trigger: int | None = None):
    """Append (row_no, prediction) for every test image that arrives below ``images_path``."""
    components, train = load_model(spark, model_path)
    images = (read_stream(spark, images_path, DIGIT_IMAGES_SCHEMA, max_files_per_trigger)
              .where(F.col("split") == "test").select("row_no", digits.pixel_array().alias("features")))

    def predict(batch: DataFrame, batch_id: int) -> None:
        queries = models.project(components, batch, out="features").withColumnRenamed("row_no", "qid")
        found = neighbors.knn_predict(queries, train, k)
        write_batch_once(found.select(F.col("qid").alias("row_no"), "prediction"), f"{out_path}/batch_id={batch_id}")

    writer = images.writeStream.foreachBatch(predict).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def read_predictions(spark: SparkSession, out_path: str) -> DataFrame:
    """(row_no, prediction), one row per classified image."""
    if not hadoop_path_exists(spark, out_path):
        return spark.createDataFrame([], PREDICTION_SCHEMA)
    return spark.read.schema(PREDICTION_SCHEMA).parquet(out_path).select("row_no", "prediction").distinct()
