"""Cross-validation and classifier comparison against direct computation over invented points."""

import numpy as np
import pytest

from trendline.operators import comparison, crossval, models

COLS = "split string, row_no long, label int, features array<double>"


def invented(n=83, width=7, seed=5):
    rng = np.random.default_rng(seed)
    labels = rng.integers(0, 3, n)
    points = rng.normal(size=(n, width)) * np.arange(width, 0, -1) + labels[:, None] * 2.0
    return labels, np.round(points, 3)


def brute(labels, points, dims, ks, folds):
    correct = {(d, k): 0 for d in dims for k in ks}
    fold = np.arange(len(points)) % folds
    for f in range(folds):
        known, names = points[fold != f], labels[fold != f]
        values, vectors = np.linalg.eigh(np.cov(known.T))
        for d in dims:
            top = vectors[:, np.argsort(values)[::-1][:d]]
            for x, label in zip(points[fold == f], labels[fold == f]):
                near = names[np.argsort(np.linalg.norm((known - x) @ top, axis=1), kind="stable")].tolist()
                for k in ks:
                    votes = near[:k]
                    correct[d, k] += max(votes, key=lambda v: (votes.count(v), -votes.index(v))) == label
    return correct


def test_cross_validation_like_brute_force(spark):
    labels, points = invented()
    rows = [("train", i, int(x), p.tolist()) for i, (x, p) in enumerate(zip(labels, points))]
    rows += [("test", i, 9, [1000.0 * i] * 7) for i in range(10)]  # must not matter
    got = crossval.cross_validate(spark.createDataFrame(rows, COLS).repartition(3), (2, 4), (1, 3, 4), 3).collect()
    want = brute(labels, points, (2, 4), (1, 3, 4), 3)
    assert {(r.dims, r.k): r.correct for r in got} == want
    assert {r.rows for r in got} == {len(points)}
    assert [(r.dims, r.k) for r in got if r.chosen] == [min(want, key=lambda key: (-want[key], *key))]


def test_cross_validation_with_few_images(spark):
    rows = [("train", 0, 1, [0.0, 1.0]), ("train", 1, 1, [1.0, 0.0]), ("train", 6, 2, [5.0, 5.0])]
    got = crossval.cross_validate(spark.createDataFrame(rows, COLS), (1, 2), (1, 9)).collect()
    assert len(got) == 4 and {r.rows for r in got} == {3}
    with pytest.raises(ValueError, match="two folds"):
        crossval.cross_validate(spark.createDataFrame(rows[:1], COLS))


def test_joined_moments():
    _, points = invented()
    parts = [crossval.Moments(len(p), p.mean(0), np.cov(p.T)) for p in np.split(points, [10, 50])]
    whole = crossval.joined(parts)
    assert whole.rows == len(points) and np.allclose(whole.mean, points.mean(0))
    assert np.allclose(whole.covariance, np.cov(points.T))


def test_comparison_of_classifiers(spark):
    rng = np.random.default_rng(1)
    rows = [(split, i, i % 3, (rng.normal(size=5) * 0.1 + 5 * np.eye(5)[i % 3]).tolist())
            for split, n in (("train", 150), ("test", 30)) for i in range(n)]
    data = spark.createDataFrame(rows, COLS)
    got = {r.classifier: r for r in comparison.compare_classifiers(data, 3, 5, 3, 4).collect()}
    assert got.keys() == {"knn", "tree", "mlp"}
    assert got["knn"].train_accuracy is None
    assert got["tree"].train_accuracy == models.tree_classify(data, 3).train_accuracy
    assert got["mlp"].train_accuracy == models.mlp_classify(data, 4).train_accuracy
    for r in got.values():
        assert (r.test_rows, r.test_correct, r.test_accuracy) == (30, 30, 100)
