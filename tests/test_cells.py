"""Search over cells against exact search over all rows, on invented points."""

import numpy as np
import pytest

from oracle import assert_same, data_dir
from trendline.operators import cells, neighbors
from trendline.plans import digits


def tables(spark, train, queries):
    t = [(i, x.tolist(), i % 4) for i, x in enumerate(train)]
    q = [(i, x.tolist()) for i, x in enumerate(queries)]
    return (spark.createDataFrame(q, "qid long, features array<double>").repartition(3),
            spark.createDataFrame(t, "tid long, features array<double>, label int").repartition(3))


@pytest.mark.parametrize("whole", [False, True])
def test_pruned_search_equals_brute_force(spark, whole):
    rng = np.random.default_rng(8)
    middle = rng.normal(size=(12, 3)) * 40
    points = middle[rng.integers(0, 12, 900)] + rng.normal(size=(900, 3))
    points[:60] = points[0]  # equal rows: ties go to the lower id
    queries = np.concatenate([points[:40], rng.normal(size=(40, 3)) * 40])
    if whole:
        points, queries = np.round(points), np.round(queries)
    q, t = tables(spark, points, queries)
    run = cells.pruned_search(q, t, 5, cells=20, block_rows=50)
    distance = np.sqrt(((queries[:, None] - points[None]) ** 2).sum(2))
    want = {i: np.lexsort((np.arange(900), row))[:5].tolist() for i, row in enumerate(distance)}
    got = {}
    for r in run.neighbors.orderBy("qid", "rank").collect():
        got.setdefault(r.qid, []).append(r.tid)
        assert r.distance == pytest.approx(distance[r.qid, r.tid]) and r.train_label == r.tid % 4
    assert got == want
    assert run.pairs == 80 * 900 and run.compared < 0.4 * run.pairs
    with pytest.raises(ValueError, match="k must be"):
        cells.pruned_search(q, t, 901, cells=2)


def test_measured_probes_with_hundreds_of_cells(spark):
    rng = np.random.default_rng(9)
    q, t = tables(spark, rng.normal(size=(6000, 10)), rng.normal(size=(500, 10)))
    exact = {r.qid: r.prediction for r in neighbors.vote(neighbors.nearest_neighbors(q, t, 5)).collect()}
    found = cells.approximate_neighbors(q, t, 5, cells=300)
    votes = {r.qid: r.prediction for r in neighbors.vote(found).collect()}
    assert votes.keys() == exact.keys()
    assert np.mean([votes[i] == exact[i] for i in exact]) >= 0.95


def test_digit_images(spark):
    assert_same(digits.nearest_neighbors_pruned(spark, data_dir("sf0.01")), data_dir("sf0.01"), digits.NEAREST_NEIGHBORS_SQL)
