"""Exact top-k inner products by distributed histogram selection.

Every query is scored against every vector, but no task keeps or sends the
scores. Tasks count them in a histogram for each query; the summed histogram
shows in which bin the k-th best score lies, and the next pass divides that bin,
until the k-th score is known. A last pass returns the vectors that reach it.
Queries are sent to the vectors in blocks of fixed size.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries of a block, and bins of a histogram (8 bytes for each pair in a task).
BLOCK, BINS = 1_024, 1_024
#: Vectors scored at a time.
ROWS = 1_024
SCALE = 1_024


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, v): vectors of finite numbers, each scaled and rounded down."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.filter(F.col(id_col).isNotNull() & (F.size(v) > 0) & finite)
            .select(F.col(id_col).cast("long").alias("vec_id"), F.transform(v, lambda x: F.floor(x * SCALE)).alias("v")))


def _scores(batches, queries):
    """(vector ids, scores by vector and query, own) in pieces; own marks the query's own rows."""
    ids, q, largest = queries
    for batch in batches:
        flat = batch.column("v").flatten().to_numpy().reshape(batch.num_rows, -1)
        for at in range(0, batch.num_rows, ROWS):
            v, vec_ids = flat[at:at + ROWS], batch.column("vec_id").to_numpy()[at:at + ROWS]
            exact = float(np.abs(v).max(initial=0)) * largest * v.shape[1] < 2**53
            scores = (v.astype(float) @ q.T.astype(float)).astype(np.int64) if exact else v @ q.T
            place = np.minimum(np.searchsorted(ids, vec_ids), len(ids) - 1)
            own = np.zeros(scores.shape, bool)
            same = np.flatnonzero(ids[place] == vec_ids)
            own[same, place[same]] = True
            yield vec_ids, scores, own


def _histogram(queries, low, width):
    def count(batches):
        n = len(low)
        total = np.zeros(n * BINS, np.int64)
        for _, scores, own in _scores(batches, queries.value):
            bins = (scores - low) // width
            inside = (bins >= 0) & ~own
            bins = np.minimum(bins, BINS - 1) + np.arange(n) * BINS
            total += np.bincount(bins[inside], minlength=n * BINS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at // BINS), pa.array(at % BINS), pa.array(total[at])], ["q", "bin", "n"])
    return count


def _reach(queries, least, k):
    def find(batches):
        for vec_ids, scores, own in _scores(batches, queries.value):
            row, q = np.nonzero((scores >= least) & ~own)
            found = scores[row, q]
            order = np.lexsort((vec_ids[row], -found, q))
            row, q, found = row[order], q[order], found[order]
            kept = np.arange(len(q)) - np.searchsorted(q, q) < k
            yield pa.RecordBatch.from_arrays([pa.array(queries.value[0][q[kept]]), pa.array(vec_ids[row[kept]]), pa.array(found[kept])], ["query_id", "vec_id", "score"])
    return find


def _block_top(vectors: DataFrame, ids: np.ndarray, q: np.ndarray, k: int, bound: int) -> DataFrame:
    sent = vectors.sparkSession.sparkContext.broadcast((ids, q, float(np.abs(q).max(initial=0))))
    low, width = np.full(len(ids), -bound), 2 * bound // BINS + 1
    while True:
        counts = vectors.mapInArrow(_histogram(sent, low, width), "q long, bin long, n long").groupBy("q", "bin").agg(F.sum("n").alias("n"))
        above = Window.partitionBy("q").orderBy(F.desc("bin"))
        kth = counts.withColumn("above", F.sum("n").over(above)).filter(F.col("above") >= k).groupBy("q").agg(F.max("bin").alias("bin"))
        for at, place in kth.collect():  # one row for each query of the block
            low[at] += place * width
        if width == 1:
            break
        width = (width - 1) // BINS + 1
    return vectors.mapInArrow(_reach(sent, low, k), "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` largest integer inner products.

    Components are multiplied by 1024 and rounded down. Equal scores rank by id.
    Vectors that are null, empty, without an id, or hold a null or a non-finite
    component take no part; a query meets vectors of its own length only, and none
    with its own id. A repeated id counts once for each row among the vectors and
    once among the queries. Scores must fit in a long. Other columns are not read.
    """
    vectors, queries = (whole_vectors(x, id_col, vector_col) for x in (vectors, queries))
    queries = queries.groupBy("vec_id").agg(F.min("v").alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + F.pow(x, F.lit(2.0))))
    found = []
    for length, n in queries.groupBy(F.size("v")).count().collect():
        same = vectors.filter(F.size("v") == length)
        bound = same.agg(F.max(norm)).first()[0] or 0
        blocks = -(-n // BLOCK)
        for block in range(blocks):
            rows = sorted(queries.filter((F.size("v") == length) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).collect())
            if rows:
                q = np.array([r["v"] for r in rows], np.int64)
                most = min(2**62, int(bound * np.sqrt((q.astype(float) ** 2).sum(axis=1)).max() * (1 + 1e-9)) + 1)
                found.append(_block_top(same, np.array([r["vec_id"] for r in rows], np.int64), q, k, most))
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark, path: str) -> DataFrame:
    """The ten best matches of every vector whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{path}/embeddings.parquet")
    return top_k(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
