"""Nearest-neighbour digit classification: exact (optionally after PCA) and
approximate or pruned (search over k-means cells).

Inputs are labelled feature tables (split, row_no, label, features); the
training split is searched and the test split (or both splits)
are classified.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendline.functions import percent
from trendline.operators import metrics, models, neighbors
from trendline.operators.cells import DEFAULT_SEED, approximate_neighbors, pruned_search


def as_queries(df: DataFrame, features: str = "features") -> DataFrame:
    return df.select(F.col("row_no").alias("qid"), F.col(features).alias("features"))


def as_train(df: DataFrame, features: str = "features") -> DataFrame:
    return df.select(F.col("row_no").alias("tid"), F.col(features).alias("features"), "label")


def split_of(data: DataFrame, split: str) -> DataFrame:
    return data.where(F.col("split") == split)


def attach_labels(pred: DataFrame, labelled: DataFrame) -> DataFrame:
    """(row_no, label, prediction) from (qid, prediction) and the query rows."""
    return (pred.join(labelled.select(F.col("row_no").alias("qid"), "label"), "qid")
            .select(F.col("qid").alias("row_no"), "label", "prediction"))


def knn_neighbors(data: DataFrame, k: int = 5, features: str = "features",
                  value_type: str = "double") -> DataFrame:
    """Test images' k nearest training images:
    (test_row_no, rank, train_row_no, distance, train_label).

    ``value_type`` is the exact element type the features may travel as
    (``smallint`` for raw pixels); see ``neighbors.nearest_neighbors``.
    """
    nn = neighbors.nearest_neighbors(as_queries(split_of(data, "test"), features),
                                     as_train(split_of(data, "train"), features), k,
                                     value_type=value_type)
    return nn.select(F.col("qid").alias("test_row_no"), F.col("rank").cast("int"),
                     F.col("tid").alias("train_row_no"), "distance", "train_label")


def knn_test_predictions(data: DataFrame, k: int = 5, features: str = "features",
                         value_type: str = "double") -> DataFrame:
    """(row_no, label, prediction) of the test split by k-NN voting."""
    test = split_of(data, "test")
    pred = neighbors.knn_predict(as_queries(test, features),
                                 as_train(split_of(data, "train"), features), k,
                                 value_type=value_type)
    return attach_labels(pred, test)


def knn_misclassified(data: DataFrame, k: int = 5, features: str = "features",
                      value_type: str = "double") -> DataFrame:
    """Test images that k-NN voting gets wrong, with their nearest training image:
    (row_no, label, prediction, nearest_row_no, nearest_label, nearest_distance).

    One neighbour search serves both the vote and the nearest image.
    """
    test = split_of(data, "test")
    nn = neighbors.nearest_neighbors(as_queries(test, features),
                                     as_train(split_of(data, "train"), features), k,
                                     value_type=value_type)
    nearest = nn.where(F.col("rank") == 1).select(
        "qid", F.col("tid").alias("nearest_row_no"), F.col("train_label").alias("nearest_label"),
        F.col("distance").alias("nearest_distance"))
    pred = attach_labels(neighbors.vote(nn), test)
    return (pred.where(F.col("label") != F.col("prediction"))
            .join(nearest.withColumnRenamed("qid", "row_no"), "row_no")
            .select("row_no", "label", "prediction", "nearest_row_no", "nearest_label",
                    "nearest_distance"))


def knn_k_sweep(data: DataFrame, ks=range(1, 11), features: str = "features",
                value_type: str = "double") -> DataFrame:
    """(k, rows, correct, accuracy) for every k, from one neighbour search of max(k)."""
    ks = list(ks)
    test = split_of(data, "test")
    nn = neighbors.nearest_neighbors(as_queries(test, features),
                                     as_train(split_of(data, "train"), features), max(ks),
                                     value_type=value_type)
    per_k = neighbors.vote_per_k(nn, ks)
    labelled = per_k.join(test.select(F.col("row_no").alias("qid"), "label"), "qid")
    return (metrics.accuracy(labelled, "k")
            .select(F.col("k").cast("int"), "rows", "correct", "accuracy"))


def accuracy_by_split(data: DataFrame, k: int = 5, value_type: str = "double") -> DataFrame:
    """(split, rows, correct, accuracy): every image of both splits classified
    against the whole training split (a training image is its own neighbour)."""
    queries = data.select(
        (F.col("row_no") * 2 + F.when(F.col("split") == "test", 1).otherwise(0)).alias("qid"),
        "split", "label", "features")
    pred = neighbors.knn_predict(queries.select("qid", "features"),
                                 as_train(split_of(data, "train")), k, value_type=value_type)
    scored = pred.join(queries.select("qid", "split", "label"), "qid")
    return metrics.accuracy(scored, "split")


def pca_features(data: DataFrame, dims: int) -> DataFrame:
    """The labelled table with ``features`` replaced by their projection on the
    top ``dims`` principal components of the training split."""
    model = models.fit_pca(split_of(data, "train"), dims)
    return models.project(model, data, out="features")


@dataclass
class KnnRun:
    dims: int | None
    k: int
    predictions: DataFrame
    accuracy: DataFrame
    report: DataFrame


def knn_classify(data: DataFrame, dims: int | None = 50, k: int = 5) -> KnnRun:
    """PCA to ``dims`` components (fitted on training only), then k-NN voting.

    Returns the test predictions with their accuracy and per-class report.
    ``dims=None`` classifies the raw features.
    """
    features = pca_features(data, dims) if dims else data
    pred = knn_test_predictions(features, k)
    return KnnRun(dims, k, pred, metrics.accuracy(pred), metrics.class_report(pred))


def pca_dims_sweep(data: DataFrame, dims=(28, 50, 80), k: int = 5) -> DataFrame:
    """(dims, rows, correct, accuracy) per number of components.

    The components of a smaller model are the leading components of the
    largest one, so PCA is fitted once and each projection is sliced.
    """
    dims = sorted(int(d) for d in dims)
    projected = pca_features(data, max(dims))
    parts = []
    for d in dims:
        sliced = projected.withColumn("features", F.slice("features", 1, d))
        pred = knn_test_predictions(sliced, k)
        parts.append(metrics.accuracy(pred).select(F.lit(d).alias("dims"), "rows", "correct",
                                                   "accuracy"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def knn_approximate(data: DataFrame, k: int = 5, cells: int | None = None,
                    probes: int | None = None, block_rows: int = neighbors.SEARCH_BLOCK_ROWS,
                    seed: int = DEFAULT_SEED, value_type: str = "double") -> DataFrame:
    """(row_no, label, prediction) by voting over approximately found neighbours: each test
    image searches only the k-means cells closest to it (see ``cells.approximate_neighbors``)."""
    test = split_of(data, "test")
    nn = approximate_neighbors(as_queries(test), as_train(split_of(data, "train")), k, cells,
                               probes, block_rows, value_type, seed)
    return attach_labels(neighbors.vote(nn), test)


def knn_pruned(data: DataFrame, k: int = 5, value_type: str = "double") -> tuple[DataFrame, DataFrame]:
    """The rows of ``knn_neighbors``, found without searching all cells, and one row
    (pairs, compared, skipped_pct): how many pairs of images that spared."""
    run = pruned_search(as_queries(split_of(data, "test")), as_train(split_of(data, "train")), k,
                        value_type=value_type)
    nn = run.neighbors.select(F.col("qid").alias("test_row_no"), F.col("rank").cast("int"),
                              F.col("tid").alias("train_row_no"), "distance", "train_label")
    saved = data.sparkSession.createDataFrame([(run.pairs, run.compared)], "pairs long, compared long")
    return nn, saved.withColumn("skipped_pct", percent(F.col("pairs") - F.col("compared"), F.col("pairs")))
