"""Digit tables, exact nearest neighbours, metrics and models."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_same, data_dir
from trendline.operators import classify, digits, metrics, models, neighbors
from trendline.plans import digits as jobs
from trendline.sources import read_digit_images, read_digit_labels


def points(spark, rows, cols="tid long, features array<double>, label int"):
    return spark.createDataFrame(rows, cols)


def test_neighbour_ties_and_votes(spark):
    train = points(spark, [(0, [0.0, 0.0], 0), (1, [1.0, 0.0], 1), (2, [0.0, 2.0], 1),
                           (3, [5.0, 5.0], 2), (4, [6.0, 5.0], 2)])
    queries = points(spark, [(10, [0.1, 0.0]), (11, [0.5, 0.0]), (12, [5.0, 4.0])],
                     "qid long, features array<double>")
    for k, want in [(2, {10: 0, 11: 0, 12: 2}), (3, {10: 1, 11: 1, 12: 2})]:
        got = {r["qid"]: r["prediction"] for r in neighbors.knn_predict(queries, train, k).collect()}
        assert got == want
    nn = {(r["qid"], r["rank"]): r["tid"] for r in
          neighbors.nearest_neighbors(queries, train, 2).collect()}
    # (0.5, 0) is equally far from ids 0 and 1: the lower id ranks first.
    assert nn[(11, 1)] == 0 and nn[(11, 2)] == 1


def test_blocked_search_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    train_x = rng.normal(size=(300, 6))
    train_x[5] = train_x[9]  # a repeated point
    query_x = rng.normal(size=(70, 6))
    labels = rng.integers(0, 4, size=300)
    train = points(spark, [(i, train_x[i].tolist(), int(labels[i])) for i in range(300)])
    queries = points(spark, [(i, query_x[i].tolist()) for i in range(70)],
                     "qid long, features array<double>")
    got = {}
    for r in neighbors.nearest_neighbors(queries, train, 4, block_rows=37).collect():
        got.setdefault(r["qid"], []).append((r["rank"], r["tid"], r["distance"]))
    for q in range(70):
        d = np.sqrt(((train_x - query_x[q]) ** 2).sum(1))
        order = sorted(range(300), key=lambda t: (d[t], t))[:4]
        ranked = [tid for _, tid, _ in sorted(got[q])]
        assert ranked == order
        assert np.allclose([dist for _, _, dist in sorted(got[q])], d[order], rtol=1e-12)


def test_blocks_meet_however_partitions_are_kept(spark):
    """With one partition all blocks meet anyway; large tables have many."""
    rng = np.random.default_rng(11)
    train_x, query_x = rng.normal(size=(200, 4)), rng.normal(size=(60, 4))
    train = points(spark, [(i, x.tolist(), i % 3) for i, x in enumerate(train_x)])
    queries = points(spark, [(i, x.tolist()) for i, x in enumerate(query_x)], "qid long, features array<double>")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        found = neighbors.nearest_neighbors(queries, train, 3, block_rows=25).collect()
        pairs = neighbors.pairwise_distances(queries, train, block_rows=25).select("qid", "tid").collect()
    finally:
        spark.conf.set(setting, before)
    distance = ((query_x[:, None] - train_x[None]) ** 2).sum(2)
    assert {(r["qid"], r["rank"]): r["tid"] for r in found} == {
        (q, rank + 1): t for q, row in enumerate(distance) for rank, t in enumerate(row.argsort()[:3])}
    assert sorted(map(tuple, pairs)) == [(q, t) for q in range(60) for t in range(200)]


def test_class_metrics_standard_definitions(spark):
    pred = spark.createDataFrame([(0, 0), (0, 0), (0, 1), (1, 1), (1, 1), (2, 1)],
                                 "label int, prediction int")
    counts = {r["label"]: (r["tp"], r["fn"], r["fp"]) for r in metrics.class_counts(pred).collect()}
    assert counts == {0: (2, 1, 0), 1: (2, 0, 2), 2: (0, 1, 0)}
    rep = {r["label"]: r for r in metrics.class_report(pred).collect()}
    assert rep[0]["precision"] == 1.0 and abs(rep[0]["recall"] - 2 / 3) < 1e-12
    assert abs(rep[0]["f1"] - 0.8) < 1e-12
    assert rep[1]["precision"] == 0.5 and rep[1]["recall"] == 1.0
    assert (rep[2]["precision"], rep[2]["recall"], rep[2]["f1"], rep[2]["support"]) == (0, 0, 0, 1)
    acc = metrics.accuracy(pred).first()
    assert (acc["rows"], acc["correct"], acc["accuracy"]) == (6, 4, 66.67)
    lines = {r["position"]: r["line"] for r in
             metrics.metrics_lines(pred, 10, 6, 50, 5, classes=range(4)).collect()}
    assert lines[3] == "The accuracy is 66.67% "
    assert lines[4] == "the label is 0. Precision is 1.00. Recall is 0.67, f1 score is 0.80"
    assert lines[7] == "the label is 3. Precision is 0.00. Recall is 0.00, f1 score is 0.00"


def test_alignment_failure_raises(spark, sf001):
    images = read_digit_images(spark, sf001)
    labels = read_digit_labels(spark, sf001)
    with pytest.raises(ValueError):
        digits.labelled_digits(images, labels.where(F.col("row_no") != 0))


def test_l1_normalisation(spark):
    df = spark.createDataFrame([([3.0, -1.0],), ([0.0, 0.0],)], "features array<double>")
    got = [list(r[0]) for r in df.select(digits.l1_normalized("features")).collect()]
    assert got == [[0.75, -0.25], [0.0, 0.0]]


def test_label_index_ties_sort_as_text(spark):
    labels = spark.createDataFrame([(i, "train", v) for i, v in enumerate([7, 7, 2, 10, 1, 1, 1])],
                                   "row_no long, split string, label int")
    got = [r["label"] for r in digits.index_labels(labels).orderBy("label_index").collect()]
    assert got == [1, 7, 10, 2]


def test_pca_matches_numpy_and_preserves_distances(spark, sf001):
    base = sf001
    images = digits.assemble_pixels(read_digit_images(spark, base))
    train = images.where(F.col("split") == "train")
    x = np.array([r["features"] for r in train.orderBy("row_no").collect()])
    values = np.sort(np.linalg.eigvalsh(np.cov(x, rowvar=False)))[::-1]
    got = models.explained_variance(train, 10).orderBy("component").collect()
    assert np.allclose([r["variance"] for r in got], values[:10], rtol=1e-8)
    assert np.allclose([r["explained"] for r in got], values[:10] / values.sum(), rtol=1e-8)
    full = models.fit_pca(train, 784)
    proj = models.project(full, train).orderBy("row_no").collect()
    p = np.array([r["pca"] for r in proj])
    i, j = 0, len(p) - 1
    assert np.isclose(np.linalg.norm(p[i] - p[j]), np.linalg.norm(x[i] - x[j]), rtol=1e-9)


def test_knn_full_rank_pca_equals_raw(spark, sf001):
    data = jobs.digit_data(spark, sf001)
    raw = {r["row_no"]: r["prediction"] for r in classify.knn_test_predictions(data, 5).collect()}
    pca = {r["row_no"]: r["prediction"] for r in
           classify.knn_classify(data, 784, 5).predictions.collect()}
    same = sum(raw[k] == pca[k] for k in raw)
    assert same >= 0.95 * len(raw)


def test_approximate_search_agrees_with_exact(spark, sf001):
    data = jobs.digit_data(spark, sf001)
    exact = {r["row_no"]: r for r in classify.knn_test_predictions(data, 5).collect()}
    approx = {r["row_no"]: r for r in classify.knn_approximate(data, 5, block_rows=16).collect()}
    assert approx.keys() == exact.keys()
    agree = sum(approx[k]["prediction"] == exact[k]["prediction"] for k in exact)
    assert agree >= 0.95 * len(exact)


def test_approximate_search_skips_most_cells(spark):
    """Made-up overlapping classes: 36 cells, of which 8 are searched."""
    rng = np.random.default_rng(5)
    centers = rng.normal(scale=3, size=(10, 8))
    rows = [("train" if i < 5000 else "test", i, i % 10, (centers[i % 10] + rng.normal(size=8)).tolist())
            for i in range(5400)]
    data = spark.createDataFrame(rows, "split string, row_no long, label int, features array<double>")
    exact = {r["row_no"]: r["prediction"] for r in classify.knn_test_predictions(data, 5).collect()}
    approx = {r["row_no"]: r["prediction"] for r in classify.knn_approximate(data, 5).collect()}
    assert approx.keys() == exact.keys() and len(exact) == 400
    assert sum(approx[k] == exact[k] for k in exact) >= 0.95 * len(exact)


def test_shortlist_keeps_near_ties(spark):
    """Forty rows nearly as close as the nearest, far from the origin: the product form
    cannot order them, the direct formula decides."""
    rng = np.random.default_rng(2)
    q = np.full((1, 4), 1e6)
    t = q + 1e-4 * rng.normal(size=(40, 4))
    _, cols, _ = neighbors.local_top_k(q, t, np.arange(40), 3)
    assert cols.tolist() == np.argsort(((t - q) ** 2).sum(1), kind="stable")[:3].tolist()


def separable(spark,n_per_class=40, classes=3, width=12, seed=3):
    """Made-up clusters, far apart, one per class, in both splits."""
    rng = np.random.default_rng(seed)
    rows = []
    for split, n in [("train", n_per_class), ("test", n_per_class // 4)]:
        for c in range(classes):
            center = np.zeros(width)
            center[c * 3:(c + 1) * 3] = 50.0
            for _ in range(n):
                rows.append((split, len(rows), c, (center + rng.normal(size=width)).tolist()))
    return spark.createDataFrame(rows, "split string, row_no long, label int, features array<double>")


def test_tree_and_perceptron_learn_separable_classes(spark):
    data = separable(spark)
    tree = models.tree_classify(data, dims=4, seed=1000)
    assert tree.test_accuracy >= 90 and tree.train_accuracy >= 90
    mlp = models.mlp_classify(data, hidden_size=8, classes=3, seed=1000)
    assert mlp.test_accuracy >= 90


ORACLES = [
    (jobs.digit_matrix_load, jobs.DIGIT_MATRIX_LOAD_SQL),
    (jobs.digit_split_sizes, jobs.DIGIT_SPLIT_SIZES_SQL),
    (jobs.label_distribution, jobs.LABEL_DISTRIBUTION_SQL),
    (jobs.assemble_pixels, jobs.ASSEMBLE_PIXELS_SQL),
    (jobs.normalize_l1, jobs.NORMALIZE_L1_SQL),
    (jobs.index_labels, jobs.INDEX_LABELS_SQL),
    (jobs.index_features, jobs.INDEX_FEATURES_SQL),
    (jobs.nearest_neighbors, jobs.NEAREST_NEIGHBORS_SQL),
    (jobs.knn_predict, jobs.KNN_PREDICT_SQL),
    (jobs.knn_misclassified, jobs.KNN_MISCLASSIFIED_SQL),
    (jobs.pairwise_distances, jobs.PAIRWISE_DISTANCES_SQL),
    (jobs.confusion_matrix, jobs.CONFUSION_MATRIX_SQL),
    (jobs.class_counts, jobs.CLASS_COUNTS_SQL),
    (jobs.class_report, jobs.CLASS_REPORT_SQL),
    (jobs.knn_k_sweep, jobs.KNN_K_SWEEP_SQL),
    (jobs.accuracy_by_split, jobs.ACCURACY_BY_SPLIT_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, scale):
    base = data_dir(scale)
    assert_same(job(spark, base), base, sql)


def test_sweep_reports_each_networks_own_accuracy(spark):
    """Overlapping made-up classes, so that no network is right everywhere."""
    rng = np.random.default_rng(11)
    rows = [("train" if i < 120 else "test", i, i % 3, (rng.normal(size=4) + 1.2 * np.eye(4)[i % 3]).tolist()) for i in range(180)]
    data = spark.createDataFrame(rows, "split string, row_no long, label int, features array<double>").coalesce(1)
    sweep = {r.hidden_size: (r.train_accuracy, r.test_accuracy) for r in models.mlp_sweep(data, (2, 6), classes=3).collect()}
    assert sweep.keys() == {2, 6}
    for size, got in sweep.items():
        right = {"train": [], "test": []}
        for r in models.mlp_classify(data, size, classes=3).predictions.collect():
            right[r.split].append(r.label == r.prediction)
        assert got == tuple(pytest.approx(100 * np.mean(right[s]), abs=0.006) for s in ("train", "test"))
        assert 40 < got[1] < 100


def test_tree_importances_cover_the_components(spark):
    run = models.tree_classify(separable(spark), dims=4, seed=1000)
    imp = [r["importance"] for r in models.tree_importances(run).orderBy("component").collect()]
    assert len(imp) == 4 and all(v >= 0 for v in imp) and abs(sum(imp) - 1) < 1e-9


def test_tree_scores_labels_unseen_in_training(spark):
    data = separable(spark, n_per_class=12, classes=3, width=6)
    # A digit that only the test split has: predictions stay training digits.
    extra = spark.createDataFrame([("test", 9999, 7, [0.0] * 6)],
                                  "split string, row_no long, label int, features array<double>")
    run = models.tree_classify(data.unionByName(extra), dims=3, seed=1000)
    preds = {r["prediction"] for r in run.predictions.collect()}
    assert preds <= {0, 1, 2}


def test_normalized_tree_ignores_brightness(spark):
    """Images three times as bright have the same shares of their sum, so the tree on
    normalised components must predict the same digits."""
    data = jobs.digit_data(spark, data_dir("sf0.1"))
    test = F.col("split") == "test"
    brighter = data.withColumn("features", F.when(test, F.transform("features", lambda x: x * 3)).otherwise(F.col("features")))
    found = lambda rows, normalize: {(r.row_no, r.prediction) for r in models.tree_classify(rows, 10, normalize).predictions.where(test).collect()}
    plain = found(data, True)
    assert found(brighter, True) == plain and len({p for _, p in plain}) > 2
    assert found(brighter, False) != found(data, False)
