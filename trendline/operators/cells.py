"""Nearest-neighbour search over training rows in k-means cells.

Each cell knows how near and how far its rows lie from its centre. By the triangle
inequality no row of a cell can be closer to a query than the difference of those
distances, so an exact search looks into the query's own cells first and then only into
those that may hold something closer than what was found. An approximate search looks
into a fixed number of cells, chosen by the share of true neighbours found for a sample.

Queries and training rows travel only to the cells where they meet. Large cells, and large
groups of queries for one cell, are split into blocks, so no task holds more than two blocks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendline.operators import models, neighbors
from trendline.session import checkpoint_dir

DEFAULT_SEED = 1000
MOST_CELLS, KMEANS_ROWS = 4096, 200_000
#: Queries whose true neighbours are looked up to choose the number of probes, and the
#: share of those neighbours that the probed cells must hold.
SAMPLE_QUERIES, LEAST_RECALL = 256, 0.98


@dataclass
class Cells:
    """Training rows (tid, features, label, cell) and, per cell, its centre, its number of
    rows and their least and greatest distance from the centre."""
    rows: DataFrame
    centers: np.ndarray
    sizes: np.ndarray
    near: np.ndarray
    far: np.ndarray


def written(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _matrix(features: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in features])


def make_cells(train: DataFrame, cells: int | None = None, seed: int = DEFAULT_SEED,
               value_type: str = "double") -> Cells:
    """Assign every row of ``train`` (tid, features, label) to its nearest centre.

    Centres are learned from about ``KMEANS_ROWS`` rows; by default there are half as many
    as the square root of the rows, at most ``MOST_CELLS``.
    """
    n = train.count()
    cells = cells or min(MOST_CELLS, max(1, math.ceil(math.sqrt(n) / 2)))
    vec = models.with_vector(train.select("features"))
    learned = vec.sample(KMEANS_ROWS / n, seed) if n > KMEANS_ROWS else vec
    centers = np.array(KMeans(k=cells, seed=seed, featuresCol="vec").fit(learned).clusterCenters(), dtype=np.float64)

    @F.pandas_udf("cell int, gap double")
    def nearest(features: pd.Series) -> pd.DataFrame:
        if features.empty:
            return pd.DataFrame({"cell": [], "gap": []})
        x = _matrix(features)
        cell = neighbors.squared_distances(x, centers).argmin(1)
        return pd.DataFrame({"cell": cell, "gap": np.sqrt(((x - centers[cell]) ** 2).sum(1))})

    rows = written(train.withColumn("at", nearest("features"))
                   .select("tid", F.col("features").cast(f"array<{value_type}>").alias("features"), "label", "at.cell", "at.gap"))
    sizes, near, far = np.zeros(len(centers)), np.full(len(centers), np.inf), np.full(len(centers), -np.inf)
    for r in rows.groupBy("cell").agg(F.count("*").alias("n"), F.min("gap").alias("near"), F.max("gap").alias("far")).collect():
        sizes[r.cell], near[r.cell], far[r.cell] = r.n, r.near, r.far
    return Cells(rows.drop("gap"), centers, sizes, near, far)


def _visits(queries: DataFrame, choose) -> DataFrame:
    """(qid, cell) for the cells that ``choose`` marks, given a batch of queries and their features."""
    def run(batches):
        for batch in batches:
            if len(batch):
                row, cell = np.nonzero(choose(batch, _matrix(batch["features"])))
                yield pd.DataFrame({"qid": batch["qid"].to_numpy()[row], "cell": cell})
    return written(queries.mapInPandas(run, "qid long, cell int"))


def closest_cells(cells: Cells, queries: DataFrame, probes: int = 0, k: int = 0) -> DataFrame:
    """(qid, cell) for each query's ``probes`` closest cells, or more if those hold fewer than ``k`` rows."""
    centers, sizes = cells.centers, cells.sizes

    def choose(_, q):
        order = neighbors.squared_distances(q, centers).argsort(1, kind="stable")
        before = np.cumsum(sizes[order], axis=1) - sizes[order]
        chosen = np.zeros(order.shape, bool)
        np.put_along_axis(chosen, order, (before < k) | (np.arange(order.shape[1]) < probes), axis=1)
        return chosen
    return _visits(queries, choose)


def search(cells: Cells, queries: DataFrame, visits: DataFrame, k: int, block_rows: int,
           value_type: str) -> DataFrame:
    """Each query's k nearest rows of every visited cell, in the columns of ``neighbors.NEIGHBOR_SCHEMA``."""
    blocks = lambda n: F.greatest(F.lit(1), F.ceil(n / block_rows)).cast("int")
    sizes = cells.rows.sparkSession.createDataFrame([(i, int(n)) for i, n in enumerate(cells.sizes)], "cell int, n long")
    # One row for each cell.
    split = F.broadcast(written(visits.groupBy("cell").agg(blocks(F.count("*")).alias("q_blocks"))
                                .join(sizes, "cell").select("cell", "q_blocks", blocks(F.col("n")).alias("t_blocks"))))
    shipped = F.col("features").cast(f"array<{value_type}>").alias("features")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    one_of = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    q = (queries.select("qid", shipped).join(visits, "qid").join(split, "cell")
         .withColumn("qb", one_of("qid", "q_blocks")).withColumn("tb", every("t_blocks")))
    t = (cells.rows.join(split, "cell")
         .withColumn("tb", one_of("tid", "t_blocks")).withColumn("qb", every("q_blocks")))
    keys = ["cell", "qb", "tb"]
    return (q.select(*keys, "qid", "features").groupBy(*keys)
            .cogroup(t.select(*keys, "tid", "features", "label").groupBy(*keys))
            .applyInPandas(neighbors.top_k_pairs(k), neighbors.NEIGHBOR_SCHEMA))


@dataclass
class PrunedSearch:
    """Exact neighbours as ``neighbors.nearest_neighbors`` gives them, and how many of all
    pairs of a query and a training row were compared."""
    neighbors: DataFrame
    pairs: int
    compared: int


def pruned_search(queries: DataFrame, train: DataFrame, k: int, cells: int | None = None,
                  block_rows: int = neighbors.SEARCH_BLOCK_ROWS, value_type: str = "double",
                  seed: int = DEFAULT_SEED) -> PrunedSearch:
    """The k nearest training rows of every query, leaving out cells that can't hold one."""
    made = make_cells(train, cells, seed, value_type)
    if not 1 <= k <= made.sizes.sum():
        raise ValueError(f"k must be between 1 and the {int(made.sizes.sum())} training rows")
    own = closest_cells(made, queries, k=k)
    found = written(neighbors.rank_candidates(search(made, queries, own, k, block_rows, value_type), k).drop("rank"))

    centers, near, far = made.centers, made.near, made.far

    def may_hold_closer(batch, q):
        reach = batch["reach"].to_numpy()[:, None] * (1 + 1e-9)
        slack = np.sqrt(neighbors.rounding_margin(q, centers))
        gap = np.sqrt(neighbors.squared_distances(q, centers))
        return (gap - slack - far <= reach) & (near - gap - slack <= reach)

    reach = found.groupBy("qid").agg(F.max("distance").alias("reach"))
    others = written(_visits(queries.join(reach, "qid"), may_hold_closer).join(own, ["qid", "cell"], "left_anti"))
    more = search(made, queries, others, k, block_rows, value_type)
    visited = own.unionByName(others).groupBy("cell").count().collect()
    ranked = neighbors.rank_candidates(found.unionByName(more), k)
    return PrunedSearch(ranked.select("qid", "rank", "tid", "distance", "train_label"),
                        int(made.sizes.sum()) * queries.count(), int(sum(made.sizes[r.cell] * r["count"] for r in visited)))


def probes_needed(cells: Cells, queries: DataFrame, k: int, value_type: str = "double",
                  recall: float = LEAST_RECALL, seed: int = DEFAULT_SEED) -> int:
    """How many of its closest cells a query must search, so that they hold the share
    ``recall`` of the true neighbours of about ``SAMPLE_QUERIES`` queries."""
    n = queries.count()
    sample = written(queries.sample(min(1.0, SAMPLE_QUERIES / n), seed) if n > SAMPLE_QUERIES else queries)
    asked = {r.qid: r.features for r in sample.collect()}
    if not asked:
        return 1
    true = neighbors.nearest_neighbors(sample, cells.rows.drop("cell"), min(k, int(cells.sizes.sum())), value_type=value_type)
    order = neighbors.squared_distances(_matrix(asked.values()), cells.centers).argsort(1, kind="stable")
    place = dict(zip(asked, order.argsort(1)))
    places = sorted(place[r.qid][r.cell] for r in true.join(cells.rows.select("tid", "cell"), "tid").select("qid", "cell").collect())
    return int(places[math.ceil(recall * len(places)) - 1]) + 1


def approximate_neighbors(queries: DataFrame, train: DataFrame, k: int, cells: int | None = None,
                          probes: int | None = None, block_rows: int = neighbors.SEARCH_BLOCK_ROWS,
                          value_type: str = "double", seed: int = DEFAULT_SEED) -> DataFrame:
    """As ``neighbors.nearest_neighbors``, but each query searches its ``probes`` closest cells
    only; by default as many as ``probes_needed`` finds."""
    made = make_cells(train, cells, seed, value_type)
    probes = probes or probes_needed(made, queries, k, value_type, seed=seed)
    found = search(made, queries, closest_cells(made, queries, probes, k), k, block_rows, value_type)
    return neighbors.rank_candidates(found, k)
