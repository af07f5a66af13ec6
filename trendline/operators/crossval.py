"""Choice of components and neighbours for the digit classifier by cross-validation.

A fold's images are classified with the other folds as the whole training set, so its
principal components come from those folds alone. Each fold's mean and covariance are worked
out once; those of any other folds together follow from them without reading images again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendline.operators import metrics, models, neighbors
from trendline.operators.classify import split_of
from trendline.session import checkpoint_dir

FOLDS = 5


@dataclass
class Moments:
    """Row count, mean and sample covariance of some rows' features."""
    rows: int
    mean: np.ndarray
    covariance: np.ndarray


def moments(data: DataFrame, rows: int) -> Moments:
    """Of at least one row. Only width x width numbers reach Spark's driver."""
    mean = models.with_vector(data.select("features")).select(Summarizer.mean(F.col("vec"))).head()[0].toArray()
    return Moments(rows, mean, models.sample_covariance(data) if rows > 1 else np.zeros((len(mean),) * 2))


def joined(parts: list[Moments]) -> Moments:
    """The moments of all rows of several parts together."""
    rows = sum(p.rows for p in parts)
    mean = sum(p.rows * p.mean for p in parts) / rows
    spread = sum((p.rows - 1) * p.covariance + p.rows * np.outer(p.mean - mean, p.mean - mean) for p in parts)
    return Moments(rows, mean, spread / max(1, rows - 1))


def cross_validate(data: DataFrame, dims=(28, 50, 80), ks=range(1, 11), folds: int = FOLDS) -> DataFrame:
    """(dims, k, rows, correct, accuracy, chosen) of the training split, one row per dims and k.

    An image's fold is the remainder of its row_no by ``folds``. ``chosen`` marks the row with
    the most correct images, ties going to fewer components, then fewer neighbours. With fewer
    than k images in the other folds, all of them vote. At least two folds must hold images.
    """
    dims, ks = sorted(set(dims)), sorted(set(ks))
    train = split_of(data, "train").withColumn("fold", F.pmod("row_no", F.lit(folds)))
    sizes = dict(tuple(r) for r in train.groupBy("fold").count().collect())
    parts = {f: moments(train.where(F.col("fold") == f), n) for f, n in sorted(sizes.items())}
    if len(parts) < 2:
        raise ValueError("cross-validation needs training images in two folds")
    projected, others = [], {}
    for fold in parts:
        rest = joined([m for f, m in parts.items() if f != fold])
        others[fold] = rest.rows
        model = models.components_of(rest.covariance, max(dims))
        projected.append(models.project(model, train, out="features")
                         .select(F.lit(fold).alias("left_out"), "fold", "row_no", "label", "features"))
    # Each image's few components per fold take the place of its pixels in all searches.
    checkpoint_dir(data.sparkSession)
    points = reduce(DataFrame.unionByName, projected).checkpoint()
    votes = []
    for d in dims:
        for fold, n in others.items():
            here = points.where(F.col("left_out") == fold).withColumn("features", F.slice("features", 1, d))
            asked = here.where(F.col("fold") == fold).select(F.col("row_no").alias("qid"), "features")
            known = here.where(F.col("fold") != fold).select(F.col("row_no").alias("tid"), "features", "label")
            found = neighbors.nearest_neighbors(asked, known, min(max(ks), n))
            votes.append(neighbors.vote_per_k(found, ks).withColumn("dims", F.lit(d)))
    labels = train.select(F.col("row_no").alias("qid"), "label")
    scores = metrics.accuracy(reduce(DataFrame.unionByName, votes).join(labels, "qid"), ["dims", "k"])
    # One window over all rows: there is one for each dims and k.
    best = Window.partitionBy(F.lit(0)).orderBy(F.desc("correct"), "dims", "k")
    return scores.select("dims", "k", "rows", "correct", "accuracy", (F.row_number().over(best) == 1).alias("chosen"))
