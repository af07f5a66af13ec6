"""Hard negatives for contrastive training, by lists that clusters of anchors share.

Anchors that point the same way are clustered. For a whole cluster, the candidates are
sorted once by an upper bound: no member can score a candidate above the product of
both lengths and the cosine of the angle that is left after the cluster's own spread.
Each member walks down that list and stops where the bound falls below the lowest
score that could still change its result, which makes the result exact.

Candidates stay where they lie. Each task sorts and walks its own share, and keeps only
each anchor's best. Anchors are sent to the tasks in blocks of fixed size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendline.llm.components import cut

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: A negative's score lies between these percentages of the positive's.
LEAST_PERCENT, MOST_PERCENT = 30, 90
#: Anchors of a cluster that share a list, clusters at most, and anchors that the centres are fitted on.
MEMBERS, CLUSTERS, SAMPLE = 256, 256, 20_000
#: Vector components of the anchors that are sent to the tasks at a time.
SENT = 2**20
#: Candidates taken from a list at first and at most; each step doubles.
FIRST_STEP, LAST_STEP = 64, 2_048
NEVER = 2**62


@dataclass
class Group:
    """Anchors that share a list. Row i looks for scores from ``low[i, j]`` to ``high[i, j]``, for each j."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def __post_init__(self):
        self.lengths = np.sqrt((self.vectors.astype(float) ** 2).sum(axis=1))
        units = self.vectors / np.maximum(self.lengths, 1)[:, None]
        centre = units.sum(axis=0)
        self.centre = centre / max(np.sqrt(centre @ centre), 1e-12)
        self.spread = np.arccos(np.clip(units @ self.centre, -1, 1)).max()
        self.largest = float(np.abs(self.vectors).max(initial=0))


class Best:
    """The ``k`` highest scores of each search, equal ones by id."""

    def __init__(self, low: np.ndarray, k: int):
        self.k, self.least = k, low.copy()
        self.slot, self.id, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, slot: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        slot, ids, score = (np.concatenate(x) for x in ((self.slot, slot), (self.id, ids), (self.score, score)))
        order = np.lexsort((ids, -score, slot))
        slot = slot[order]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        self.slot, self.id, self.score = slot[place < self.k], ids[order][place < self.k], score[order][place < self.k]
        last = place[place < self.k] == self.k - 1
        self.least.ravel()[self.slot[last]] = self.score[last]


def walk(group: Group, best: Best, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, same: bool) -> int:
    """Take the candidates in the order of their bound until no member needs more; returns how many were taken."""
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    angle = np.arccos(np.clip(vectors @ group.centre / np.maximum(lengths, 1), -1, 1))
    bound = lengths * (np.cos(np.maximum(angle - group.spread, 0)) + 1e-6)  # room for rounding
    order = np.argsort(-bound)
    kind = float if group.largest * float(np.abs(vectors).max(initial=0)) * vectors.shape[1] < 2**53 else np.int64
    at, step, searches = 0, FIRST_STEP, group.low.shape[1]
    while at < len(order):
        going = np.flatnonzero(group.lengths * bound[order[at]] + 1 >= best.least.min(axis=1))
        if not len(going):
            break
        rows = order[at:at + step]
        scores = (group.vectors[going].astype(kind) @ vectors[rows].T.astype(kind)).astype(np.int64)
        fits = ((group.labels[going, None] == labels[rows]) == same) & (group.ids[going, None] != ids[rows])
        for j in range(searches):
            member, row = np.nonzero(fits & (scores >= best.least[going, j, None]) & (scores <= group.high[going, j, None]))
            if len(member):
                best.add(going[member] * searches + j, ids[rows[row]], scores[member, row])
        at, step = at + step, min(2 * step, LAST_STEP)
    return min(at, len(order))


def _search(sent, k: int, same: bool):
    def search(batches):
        groups = sent.value
        found = [Best(group.low, k) for group in groups]
        for batch in batches:
            if batch.num_rows:
                ids, labels = (batch.column(c).to_numpy() for c in ("vec_id", "label"))
                vectors = batch.column("v").flatten().to_numpy().reshape(batch.num_rows, -1)
                for group, best in zip(groups, found):
                    walk(group, best, ids, labels, vectors, same)
        for group, best in zip(groups, found):
            member, search = np.divmod(best.slot, group.low.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(group.ids[member]), pa.array(search), pa.array(best.id), pa.array(best.score)], ["anchor_id", "search", "vec_id", "score"])
    return search


def highest(vectors: DataFrame, groups: list[Group], k: int, same: bool) -> DataFrame:
    """(anchor_id, search, rank, vec_id, score): the ``k`` best candidates of every search."""
    sent = vectors.sparkSession.sparkContext.broadcast(groups)
    found = vectors.mapInArrow(_search(sent, k, same), "anchor_id long, search long, vec_id long, score long")
    best = Window.partitionBy("anchor_id", "search").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def labelled_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(vec_id, label, v): complete rows, components scaled and rounded down."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(v) > 0) & finite)
            .select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"), F.transform(v, lambda x: F.floor(x * SCALE)).alias("v")))


def clustered(anchors: DataFrame, n: int) -> tuple[DataFrame, int]:
    """``anchors`` with ``part``, a number below the one returned: anchors of one direction, about ``MEMBERS`` of them."""
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    units = anchors.withColumn("unit", array_to_vector(F.transform("v", lambda x: x / F.greatest(length, F.lit(1.0)))))
    sample = units.select("unit").orderBy(F.xxhash64("vec_id")).limit(SAMPLE)
    model = KMeans(k=max(2, min(CLUSTERS, n // MEMBERS)), maxIter=5, seed=1, featuresCol="unit", predictionCol="cluster").fit(sample)
    placed = cut(model.transform(units).select("vec_id", "label", "v", "cluster"))
    first, starts = 0, []
    for cluster, size in sorted(placed.groupBy("cluster").count().collect()):  # CLUSTERS rows at most
        starts.append((cluster, first, -(-size // MEMBERS)))
        first += starts[-1][2]
    starts = anchors.sparkSession.createDataFrame(starts, "cluster int, first int, parts int")
    part = F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    return placed.join(F.broadcast(starts), "cluster").select("vec_id", "label", "v", part.alias("part")), first


def _mined(vectors: DataFrame, rows: list, positives: int, k: int) -> DataFrame:
    """Negatives of the anchors in ``rows`` (vec_id, label, v, part)."""
    members: dict = {}
    for row in rows:
        members.setdefault(row["part"], []).append(row)

    def groups(searches: int, ranges) -> list[Group]:
        made = []
        for held in members.values():
            low, high = np.full((len(held), searches), NEVER), np.full((len(held), searches), -NEVER)
            for i, row in enumerate(held):
                for j, (least, most) in ranges(row["vec_id"]).items():
                    low[i, j], high[i, j] = least, most
            made.append(Group(np.array([r["vec_id"] for r in held]), np.array([r["label"] for r in held]), np.array([r["v"] for r in held], np.int64), low, high))
        return made

    near = cut(highest(vectors, groups(1, lambda anchor: {0: (-NEVER, NEVER)}), positives, True).select("anchor_id", (F.col("rank") - 1).alias("search"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    limits: dict = {}
    for anchor, search, _, score in near.collect():  # ``positives`` rows for each anchor of the block
        if score >= 0:  # below zero the range is empty
            limits.setdefault(anchor, {})[search] = (-(-LEAST_PERCENT * score // 100), MOST_PERCENT * score // 100)
    return highest(vectors, groups(positives, lambda anchor: limits.get(anchor, {})), k, False).join(near, ["anchor_id", "search"])


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are its highest-scoring other rows of the same label. For each
    positive, the negatives are the highest-scoring rows of another label among those
    that score between 30 and 90 % of the positive: alike enough to teach something, and
    not so alike that the label must be wrong. A score is the inner product of components
    multiplied by 256 and rounded down, and must fit in a long with two digits to spare.
    Equal scores rank by id.

    Rows without id or label, and vectors that are null, empty or hold a null or
    non-finite component, take no part; anchors meet vectors of their own length only. An
    id that repeats is one anchor, and counts once for each row as a candidate. Empty
    tables give no rows. Other columns are not read.
    """
    vectors, anchors = (cut(labelled_vectors(x, id_col, vector_col, label_col)) for x in (vectors, anchors))
    anchors = anchors.groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row")).select("vec_id", "row.*")
    found = []
    for length, n in anchors.groupBy(F.size("v")).count().collect():
        same = vectors.filter(F.size("v") == length)
        placed, parts = clustered(anchors.filter(F.size("v") == length), n)
        block = max(1, SENT // length // MEMBERS)
        for first in range(0, parts, block):
            if rows := placed.filter(F.col("part").between(first, first + block - 1)).collect():
                found.append(_mined(same, rows, positives, negatives))
    if not found:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.union, found).select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
