"""Principal components, decision trees and perceptrons.

Every model is fitted on the training split only and applied to both
splits.  Fitting is distributed by Spark: the covariance behind PCA is a
tree aggregate of per-partition Gram matrices (width x width, independent
of the row count), the tree (``pyspark.ml``) grows from per-partition split
statistics, and the perceptron's L-BFGS steps aggregate per-block
gradients.  Only the covariance's eigendecomposition runs on the driver,
over a matrix whose size depends on the feature width alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, MultilayerPerceptronClassifier
from pyspark.ml.feature import IndexToString, Normalizer, StringIndexer, VectorIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendline.operators.metrics import accuracy
from trendline.session import checkpoint_dir

DEFAULT_SEED = 1000


def with_vector(df: DataFrame, array_col: str = "features", vector_col: str = "vec") -> DataFrame:
    return df.withColumn(vector_col, array_to_vector(array_col))


@dataclass
class PrincipalComponents:
    """Top components of a training set: ``components`` is width x k, one unit
    eigenvector of the sample covariance per column, by falling eigenvalue;
    ``eigenvalues`` holds all of them (denominator n - 1)."""
    components: np.ndarray
    eigenvalues: np.ndarray

    @property
    def k(self) -> int:
        return self.components.shape[1]


def sample_covariance(train: DataFrame, features: str = "features") -> np.ndarray:
    """The width x width sample covariance of an array column.

    Both aggregates run in the JVM over vector columns: Pearson correlations
    (a tree aggregate of per-partition Gram matrices) and per-feature
    variances.  Only the width x width result reaches the driver.
    Constant features have no correlation and get zero covariance.
    """
    vec = with_vector(train.select(features), features)
    corr = Correlation.corr(vec, "vec", "pearson").head()[0].toArray()
    variance = vec.select(Summarizer.variance(F.col("vec")).alias("v")).head()["v"].toArray()
    sd = np.sqrt(np.maximum(variance, 0.0))
    cov = np.nan_to_num(corr, nan=0.0) * np.outer(sd, sd)
    np.fill_diagonal(cov, variance)
    return cov


def fit_pca(train: DataFrame, dims: int, features: str = "features") -> PrincipalComponents:
    """Top ``dims`` principal components of the training features.

    The eigendecomposition runs on the driver over the width x width
    covariance, whose size depends on the feature width only.  Each
    component's sign is fixed so that its largest-magnitude entry is
    positive.
    """
    return components_of(sample_covariance(train, features), dims)


def components_of(cov: np.ndarray, dims: int) -> PrincipalComponents:
    """Top ``dims`` principal components of rows with covariance ``cov``."""
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values, kind="stable")[::-1]
    values, vectors = values[order], vectors[:, order]
    top = vectors[:, :dims].copy()
    pivots = np.abs(top).argmax(axis=0)
    top *= np.where(top[pivots, np.arange(top.shape[1])] < 0, -1.0, 1.0)
    return PrincipalComponents(top, values)


def project(model: PrincipalComponents, df: DataFrame, features: str = "features",
            out: str = "pca") -> DataFrame:
    """Append ``out``: the features projected on the components (not centred),
    one matrix product per Arrow batch."""
    weights = model.components

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def projected(col: pd.Series) -> pd.Series:
        if col.empty:
            return pd.Series([], dtype=object)
        x = np.stack([np.asarray(v, dtype=np.float64) for v in col.to_numpy()])
        return pd.Series(list(x @ weights))

    return df.withColumn(out, projected(F.col(features)))


def explained_variance(train: DataFrame, k: int, features: str = "features") -> DataFrame:
    """(component, variance, explained) for the top ``k`` components: the
    eigenvalue and its share of the sum of all eigenvalues."""
    model = fit_pca(train, k, features)
    values = model.eigenvalues
    total = float(values.sum())
    spark = train.sparkSession
    return spark.createDataFrame(
        [(i + 1, float(values[i]), float(values[i]) / total) for i in range(min(k, len(values)))],
        "component int, variance double, explained double")


@dataclass
class TreeRun:
    model: object
    predictions: DataFrame
    train_accuracy: float
    test_accuracy: float


def tree_pipeline(normalize: bool = False, max_depth: int = 15, min_instances: int = 30,
                  max_categories: int = 20, seed: int = DEFAULT_SEED) -> Pipeline:
    """(optional L1 normalisation) -> label and feature indexing -> tree, over
    the projected features in vector column ``pca``."""
    stages = []
    tree_input = "pca"
    if normalize:
        stages.append(Normalizer(p=1.0, inputCol="pca", outputCol="pca_l1"))
        tree_input = "pca_l1"
    stages += [
        # Scoring the test split must not fail on a label or a categorical
        # value that training never saw; such values get an extra index.
        StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="frequencyDesc",
                      handleInvalid="keep"),
        VectorIndexer(maxCategories=max_categories, inputCol=tree_input,
                      outputCol="features_indexed", handleInvalid="keep"),
        DecisionTreeClassifier(labelCol="label_index", featuresCol="features_indexed",
                               maxDepth=max_depth, minInstancesPerNode=min_instances,
                               impurity="gini", seed=seed, cacheNodeIds=True),
    ]
    return Pipeline(stages=stages)


def tree_classify(data: DataFrame, dims: int = 28, normalize: bool = False,
                  seed: int = DEFAULT_SEED) -> TreeRun:
    """Fit the tree pipeline on the training split; predict both splits.

    ``data``: (split, row_no, label, features).  Predictions are mapped back
    to the original labels.
    """
    pcs = fit_pca(data.where(F.col("split") == "train"), dims)
    # The indexers, the tree and the scoring all read the projected rows, which are
    # written once: ``dims`` numbers take the place of all pixels.
    checkpoint_dir(data.sparkSession)
    projected = project(pcs, data).select("split", "row_no", "label", "pca").checkpoint()
    vec = with_vector(projected, "pca", "pca")
    train = vec.where(F.col("split") == "train")
    model = tree_pipeline(normalize, seed=seed).fit(train)
    indexer = model.stages[-3]
    back = IndexToString(inputCol="prediction", outputCol="predicted_label",
                         labels=indexer.labels)
    scored = back.transform(model.transform(vec))
    predictions = scored.select("split", "row_no", "label",
                                F.col("predicted_label").cast("int").alias("prediction"))
    acc = {r["split"]: r["accuracy"] for r in accuracy(predictions, "split").collect()}
    return TreeRun(model, predictions, acc.get("train"), acc.get("test"))


def tree_importances(run: TreeRun) -> DataFrame:
    """(component, importance): the fitted tree's importance of each input
    component (1-based), summing to 1 over the components it splits on."""
    tree = run.model.stages[-1]
    values = [float(v) for v in tree.featureImportances.toArray()]
    spark = run.predictions.sparkSession
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)],
                                 "component int, importance double")


@dataclass
class PerceptronRun:
    hidden_size: int
    model: object
    predictions: DataFrame
    train_accuracy: float
    test_accuracy: float


def mlp_classify(data: DataFrame, hidden_size: int = 100, classes: int = 10,
                 max_iter: int = 100, block_size: int = 128,
                 seed: int = DEFAULT_SEED) -> PerceptronRun:
    """One hidden layer of sigmoid units, softmax output, trained on raw features.

    Labels must be 0..classes-1.
    """
    vec = with_vector(data)
    train = vec.where(F.col("split") == "train")
    width = len(data.select("features").first()["features"])
    mlp = MultilayerPerceptronClassifier(
        layers=[width, hidden_size, classes], maxIter=max_iter, blockSize=block_size,
        seed=seed, featuresCol="vec", labelCol="label_d")
    model = mlp.fit(train.withColumn("label_d", F.col("label").cast("double")))
    predictions = model.transform(vec).select(
        "split", "row_no", "label", F.col("prediction").cast("int").alias("prediction"))
    acc = {r["split"]: r["accuracy"] for r in accuracy(predictions, "split").collect()}
    return PerceptronRun(hidden_size, model, predictions, acc.get("train"), acc.get("test"))


def check_labels(data: DataFrame, classes: int = 10) -> None:
    """Raise unless every label lies in 0..classes-1 (the perceptron's outputs)."""
    bad = data.where((F.col("label") < 0) | (F.col("label") >= classes)).limit(1).count()
    if bad:
        raise ValueError(f"labels must be between 0 and {classes - 1}")


def mlp_sweep(data: DataFrame, hidden_sizes=(50, 75, 100), classes: int = 10,
              seed: int = DEFAULT_SEED) -> DataFrame:
    """(hidden_size, train_accuracy, test_accuracy): one network per size.

    The prepared features are persisted once and shared by all fits, then
    released.
    """
    check_labels(data, classes)
    prepared = data.select("split", "row_no", "label", "features").persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        rows = []
        for h in hidden_sizes:
            run = mlp_classify(prepared, int(h), classes, seed=seed)
            rows.append((int(h), run.train_accuracy, run.test_accuracy))
    finally:
        prepared.unpersist()
    return data.sparkSession.createDataFrame(
        rows, "hidden_size int, train_accuracy double, test_accuracy double")
