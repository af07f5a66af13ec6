"""Accuracy of the three digit classifiers on the same images."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendline.operators import classify, metrics, models


def compare_classifiers(data: DataFrame, dims: int = 50, k: int = 5, tree_dims: int = 28,
                        hidden_size: int = 100) -> DataFrame:
    """(classifier, train_accuracy, test_rows, test_correct, test_accuracy) of nearest
    neighbours, a decision tree and a perceptron fitted on the same training split.

    Nearest neighbours are scored on test images only.
    """
    models.check_labels(data)
    runs = {"knn": classify.knn_classify(data, dims, k).predictions.withColumn("split", F.lit("test")),
            "tree": models.tree_classify(data, tree_dims).predictions,
            "mlp": models.mlp_classify(data, hidden_size).predictions}
    scored = [metrics.accuracy(p, "split").withColumn("classifier", F.lit(name)) for name, p in runs.items()]
    of = lambda split, c: F.max(F.when(F.col("split") == split, F.col(c)))
    return (reduce(DataFrame.unionByName, scored).groupBy("classifier")
            .agg(of("train", "accuracy").alias("train_accuracy"), F.coalesce(of("test", "rows"), F.lit(0)).alias("test_rows"),
                 F.coalesce(of("test", "correct"), F.lit(0)).alias("test_correct"), of("test", "accuracy").alias("test_accuracy")))
