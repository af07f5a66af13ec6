"""Exact k-nearest-neighbour search and voting, blocked for scale.

Query rows and training rows are hashed into blocks of about
``block_rows`` rows.  Every (query block, training block) pair meets in one
``cogroup(...).applyInPandas`` task, which computes the block's distance
matrix with one matrix product and keeps each query's local top k.  The
local lists are merged by a ``row_number() <= k`` window per query, which
Spark limits before its shuffle.  Memory per task is bounded by the block
size, not by the data; no row is compared outside its block pair and no
training set is collected to the driver.

Distances are Euclidean.  Squared distances come from
``|q|^2 + |t|^2 - 2 q.t``; for integer features (raw pixels) every term is
an integer below 2^53, so they are exact.  Otherwise each query's
shortlist (everything up to the kth smallest value and a bound on rounding
errors above it) is re-ranked with the direct formula.  Ties go to the lower
training id.  A vote picks the label held by most of the k neighbours, a
tie going to the tied label whose nearest neighbour ranks first.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NEIGHBOR_SCHEMA = T.StructType([
    T.StructField("qid", T.LongType()),
    T.StructField("tid", T.LongType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("train_label", T.IntegerType()),
])

DISTANCE_SCHEMA = T.StructType([
    T.StructField("qid", T.LongType()),
    T.StructField("tid", T.LongType()),
    T.StructField("distance", T.DoubleType()),
])


def _matrix(series: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in series.to_numpy()])


# Element types that hold pixel values exactly and cost fewer shuffle bytes.
PIXEL_VALUE_TYPE = "smallint"
# Rows of a block in a search: about 50 MB for each side at 784 values a row. A row
# is copied once for each block of the other side, so blocks are as large as a task's
# memory allows; distances are worked out for ``CHUNK_ROWS`` queries at a time.
SEARCH_BLOCK_ROWS, CHUNK_ROWS = 8192, 1024


def squared_distances(q: np.ndarray, t: np.ndarray) -> np.ndarray:
    d2 = (q * q).sum(1)[:, None] + (t * t).sum(1)[None, :] - 2.0 * (q @ t.T)
    return np.maximum(d2, 0.0)


def _is_integral(*arrays: np.ndarray) -> bool:
    return all(np.array_equal(a, np.round(a)) for a in arrays)


def rounding_margin(q: np.ndarray, t: np.ndarray) -> np.ndarray:
    """How far above a query's kth squared distance one of its k nearest rows may
    come out: twice the rounding errors of the product form and the direct
    formula, each at most 2 (width + 4) units in the last place of |q|^2 + |t|^2."""
    norms = (q * q).sum(1) + (t * t).sum(1).max(initial=0.0)
    return 4 * (q.shape[1] + 4) * np.finfo(np.float64).eps * norms[:, None]


def local_top_k(q: np.ndarray, t: np.ndarray, tids: np.ndarray, k: int):
    """Per query row: positions into ``t`` and distances of its k nearest rows,
    ordered by (distance, tid).  Returns (row index, column index, distance)."""
    n = t.shape[0]
    kk = min(k, n)
    d2 = squared_distances(q, t)
    exact = _is_integral(q, t) and float(d2.max(initial=0.0)) < 2.0 ** 52
    if kk < n:
        threshold = np.partition(d2, kk - 1, axis=1)[:, kk - 1:kk]
        if not exact:
            threshold = threshold + rounding_margin(q, t)
        rows, cols = np.nonzero(d2 <= threshold)
    else:
        rows, cols = np.nonzero(np.ones_like(d2, dtype=bool))
    if exact:
        dist = np.sqrt(d2[rows, cols])
    else:
        dist = np.empty(len(rows))
        step = 4096
        for s in range(0, len(rows), step):
            r, c = rows[s:s + step], cols[s:s + step]
            diff = q[r] - t[c]
            dist[s:s + step] = np.sqrt((diff * diff).sum(1))
    order = np.lexsort((tids[cols], dist, rows))
    rows, cols, dist = rows[order], cols[order], dist[order]
    starts = np.searchsorted(rows, rows, side="left")
    rank = np.arange(len(rows)) - starts
    sel = rank < kk
    return rows[sel], cols[sel], dist[sel]


def top_k_pairs(k: int):
    """A cogroup function keeping, per query row of a block pair, its k nearest
    training rows."""
    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({f.name: [] for f in NEIGHBOR_SCHEMA.fields})
        right = right.sort_values("tid", kind="stable")
        q, t = _matrix(left["features"]), _matrix(right["features"])
        tids = right["tid"].to_numpy(dtype=np.int64)
        found = [local_top_k(q[s:s + CHUNK_ROWS], t, tids, k) for s in range(0, len(q), CHUNK_ROWS)]
        rows = np.concatenate([r + i * CHUNK_ROWS for i, (r, _, _) in enumerate(found)])
        cols, dist = (np.concatenate([f[i] for f in found]) for i in (1, 2))
        return pd.DataFrame({
            "qid": left["qid"].to_numpy(dtype=np.int64)[rows],
            "tid": tids[cols],
            "distance": dist,
            "train_label": right["label"].to_numpy(dtype=np.int32)[cols],
        })
    return run


def _all_pairs(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    if left.empty or right.empty:
        return pd.DataFrame({f.name: [] for f in DISTANCE_SCHEMA.fields})
    q, t = _matrix(left["features"]), _matrix(right["features"])
    d2 = squared_distances(q, t)
    if not _is_integral(q, t):
        d2 = np.stack([((t - row) ** 2).sum(1) for row in q]) if len(q) else d2
    m, n = d2.shape
    return pd.DataFrame({
        "qid": np.repeat(left["qid"].to_numpy(dtype=np.int64), n),
        "tid": np.tile(right["tid"].to_numpy(dtype=np.int64), m),
        "distance": np.sqrt(d2).reshape(-1),
    })


def block_count(rows: int, block_rows: int) -> int:
    return max(1, math.ceil(rows / block_rows))


def _paired_blocks(queries: DataFrame, train: DataFrame, block_rows: int, k: int = 1,
                   value_type: str = "double"):
    """Tag queries and training rows with (qb, tb) so that every query block
    meets every training block exactly once.

    ``value_type`` is the element type the features travel as through the
    shuffle; a narrower exact type (``smallint`` for pixel values) shrinks
    the replicated blocks, and distances are still computed in float64.
    """
    sizes = dict(
        queries.select(F.lit("q").alias("side"))
        .unionByName(train.select(F.lit("t").alias("side")))
        .groupBy("side").count().collect())
    n_train = sizes.get("t", 0)
    if not 1 <= k <= n_train:
        raise ValueError(f"k must be between 1 and the {n_train} training rows")
    bq = block_count(sizes.get("q", 0), block_rows)
    bt = block_count(n_train, block_rows)
    # Fresh aliases keep the two sides' columns distinct when both come from
    # one table (cogroup would otherwise see one attribute on both sides).
    def fresh(c):
        col = F.col(c)
        if c == "features" and value_type != "double":
            col = col.cast(f"array<{value_type}>")
        return col.alias(c)
    queries = queries.select(*[fresh(c) for c in queries.columns])
    train = train.select(*[fresh(c) for c in train.columns])
    # Both sides' keys must be of one type: equal numbers of different types
    # hash to different partitions, and their blocks would not meet.
    q = (queries.withColumn("qb", F.pmod(F.xxhash64("qid"), F.lit(bq)).cast("int"))
         .withColumn("tb", F.explode(F.sequence(F.lit(0), F.lit(bt - 1)))))
    t = (train.withColumn("tb", F.pmod(F.xxhash64("tid"), F.lit(bt)).cast("int"))
         .withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(bq - 1)))))
    return q, t


def rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Merge per-block candidate lists into each query's global top k with ``rank``."""
    w = Window.partitionBy("qid").orderBy("distance", "tid")
    return (candidates.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k))


def nearest_neighbors(queries: DataFrame, train: DataFrame, k: int,
                      block_rows: int = SEARCH_BLOCK_ROWS, value_type: str = "double") -> DataFrame:
    """(qid, rank, tid, distance, train_label) for the k nearest training rows.

    ``queries``: (qid, features); ``train``: (tid, features, label); features
    are arrays of doubles of one common length.
    """
    q, t = _paired_blocks(queries.select("qid", "features"),
                          train.select("tid", "features", "label"), block_rows, k,
                          value_type)
    candidates = (q.groupBy("qb", "tb").cogroup(t.groupBy("qb", "tb"))
                  .applyInPandas(top_k_pairs(k), NEIGHBOR_SCHEMA))
    return rank_candidates(candidates, k).select("qid", "rank", "tid", "distance", "train_label")


def pairwise_distances(queries: DataFrame, train: DataFrame, block_rows: int = 2048,
                       value_type: str = "double") -> DataFrame:
    """(qid, tid, distance) for every query and training row: the full product,
    computed block pair by block pair."""
    q, t = _paired_blocks(queries.select("qid", "features"),
                          train.select("tid", "features"), block_rows, 1, value_type)
    return (q.groupBy("qb", "tb").cogroup(t.groupBy("qb", "tb"))
            .applyInPandas(_all_pairs, DISTANCE_SCHEMA))


def vote(neighbors: DataFrame) -> DataFrame:
    """(qid, prediction): most frequent neighbour label, ties to the nearest."""
    votes = neighbors.groupBy("qid", "train_label").agg(
        F.count("*").alias("votes"), F.min("rank").alias("best"))
    return votes.groupBy("qid").agg(
        F.max_by("train_label", F.struct(F.col("votes"), -F.col("best"))).alias("prediction"))


def vote_per_k(neighbors: DataFrame, ks) -> DataFrame:
    """(k, qid, prediction) for every k in ``ks`` from one neighbour list of max(ks)."""
    ks = sorted(set(int(k) for k in ks))
    per_k = neighbors.withColumn("k", F.explode(F.filter(
        F.array(*[F.lit(k) for k in ks]), lambda k: k >= F.col("rank"))))
    votes = per_k.groupBy("k", "qid", "train_label").agg(
        F.count("*").alias("votes"), F.min("rank").alias("best"))
    return votes.groupBy("k", "qid").agg(
        F.max_by("train_label", F.struct(F.col("votes"), -F.col("best"))).alias("prediction"))


def knn_predict(queries: DataFrame, train: DataFrame, k: int,
                block_rows: int = SEARCH_BLOCK_ROWS, value_type: str = "double") -> DataFrame:
    """(qid, prediction) by majority vote of the k nearest training rows."""
    return vote(nearest_neighbors(queries, train, k, block_rows, value_type))
