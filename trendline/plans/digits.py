"""Digit-classification jobs bound to a table folder.

Each function takes a session and the folder holding ``digit_images`` and
``digit_labels`` and returns its result as a DataFrame.  Jobs that fit a
model or run several passes over the images are eager: the labelled
features are persisted for the passes, the result is checkpointed to the
shared checkpoint folder, and the persisted features are released before
the function returns.  Single-pass jobs stay lazy.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.operators import classify, comparison, crossval, digits, metrics, models, neighbors
from trendline.session import checkpoint_dir
from trendline.sources import files, read_digit_images, read_digit_labels
from trendline.sources.tables import PIXEL_COLUMNS


# Raw pixel features hold small integers, so they cross the k-NN block
# shuffle as 2-byte values.
PIXELS = neighbors.PIXEL_VALUE_TYPE


def digit_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """(split, row_no, label, features), checked for alignment."""
    return digits.labelled_digits(read_digit_images(spark, base_dir),
                                  read_digit_labels(spark, base_dir))


def run_on_cached(data: DataFrame, job) -> DataFrame:
    """Run ``job(data)`` with ``data`` persisted; return its checkpointed result."""
    checkpoint_dir(data.sparkSession)
    cached = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return job(cached).checkpoint(eager=True)
    finally:
        cached.unpersist()


def digit_matrix_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Images with their labels and 784 pixel features, after an alignment check."""
    return digit_data(spark, base_dir)


def digit_split_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Images, labels and matched images per split."""
    return digits.split_sizes(read_digit_images(spark, base_dir),
                              read_digit_labels(spark, base_dir))


def label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each digit occurs per split, with its share."""
    return digits.label_distribution(read_digit_labels(spark, base_dir))


def assemble_pixels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each image's pixels as one feature array."""
    return digits.assemble_pixels(read_digit_images(spark, base_dir))


def normalize_l1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each image's features scaled to unit L1 norm."""
    return digits.normalize_l1(read_digit_images(spark, base_dir))


def index_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training labels mapped to indices by falling frequency."""
    return digits.index_labels(read_digit_labels(spark, base_dir))


def index_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pixel position, its distinct training values and whether it is categorical."""
    return digits.index_features(read_digit_images(spark, base_dir))


def _train_features(spark: SparkSession, base_dir: str) -> DataFrame:
    images = read_digit_images(spark, base_dir).where(F.col("split") == "train")
    return digits.assemble_pixels(images)


def pca_explained_variance(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    """Variance captured by each of the top principal components of the training images."""
    return models.explained_variance(_train_features(spark, base_dir), k)


def pca_project(spark: SparkSession, base_dir: str, dims: int = 28) -> DataFrame:
    """Every image projected onto the top principal components of the training images."""
    images = digits.assemble_pixels(read_digit_images(spark, base_dir))
    model = models.fit_pca(images.where(F.col("split") == "train"), dims)
    return models.project(model, images).select("split", "row_no", "pca")


def pairwise_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Euclidean distance from every test image to every training image."""
    images = digits.assemble_pixels(read_digit_images(spark, base_dir))
    test = images.where(F.col("split") == "test").select(F.col("row_no").alias("qid"), "features")
    train = images.where(F.col("split") == "train").select(F.col("row_no").alias("tid"),
                                                           "features")
    return neighbors.pairwise_distances(test, train, value_type=PIXELS).select(
        F.col("qid").alias("test_row_no"), F.col("tid").alias("train_row_no"), "distance")


def nearest_neighbors(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k nearest training images of every test image."""
    return run_on_cached(digit_data(spark, base_dir),
                         lambda d: classify.knn_neighbors(d, k, value_type=PIXELS))


def nearest_neighbors_pruned(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The same neighbours, found without comparing images that lie too far apart."""
    return run_on_cached(digit_data(spark, base_dir),
                         lambda d: classify.knn_pruned(d, k, value_type=PIXELS)[0])


def knn_pruning_report(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """How many pairs of images that search compares, of all there are."""
    return run_on_cached(digit_data(spark, base_dir),
                         lambda d: classify.knn_pruned(d, k, value_type=PIXELS)[1])


def knn_predict(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Test images classified by a majority vote of their k nearest training images."""
    return run_on_cached(digit_data(spark, base_dir),
                         lambda d: classify.knn_test_predictions(d, k, value_type=PIXELS))


def knn_misclassified(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Test images the vote gets wrong, with their nearest training image."""
    return run_on_cached(digit_data(spark, base_dir),
                         lambda d: classify.knn_misclassified(d, k, value_type=PIXELS))


def knn_k_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test accuracy of the vote for k from 1 to 10."""
    return run_on_cached(digit_data(spark, base_dir),
                         lambda d: classify.knn_k_sweep(d, range(1, 11), value_type=PIXELS))


def knn_digit_classify(spark: SparkSession, base_dir: str, dims: int = 50, k: int = 5) -> DataFrame:
    """Test images classified by k-NN over the top principal components."""
    return run_on_cached(digit_data(spark, base_dir),
                         lambda d: classify.knn_classify(d, dims, k).predictions)


def knn_digit_classify_d80_k10(spark: SparkSession, base_dir: str) -> DataFrame:
    """The PCA k-NN classifier with 80 components and ten neighbours."""
    return knn_digit_classify(spark, base_dir, 80, 10)


def pca_dims_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """k-NN test accuracy after reducing to 28, 50 and 80 components."""
    return run_on_cached(digit_data(spark, base_dir),
                         lambda d: classify.pca_dims_sweep(d, (28, 50, 80), 5))


def knn_approximate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test images classified by voting over neighbours from an inverted-file search."""
    return run_on_cached(digit_data(spark, base_dir),
                         lambda d: classify.knn_approximate(d, 5, value_type=PIXELS))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test images counted by true and predicted digit."""
    return metrics.confusion_matrix(knn_predict(spark, base_dir))


def class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per digit: true positives, false negatives and false positives."""
    return metrics.class_counts(knn_predict(spark, base_dir))


def class_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per digit: precision, recall, F1 and support."""
    return metrics.class_report(knn_predict(spark, base_dir))


def accuracy_by_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of the vote on both splits against the training split."""
    return run_on_cached(digit_data(spark, base_dir),
                         lambda d: classify.accuracy_by_split(d, 5, value_type=PIXELS))


def _report(data: DataFrame, dims: int, k: int) -> DataFrame:
    sizes = {r["split"]: r["n"] for r in
             data.groupBy("split").agg(F.count("*").alias("n")).collect()}
    run = classify.knn_classify(data, dims, k)
    return metrics.metrics_lines(run.predictions, sizes.get("train", 0), sizes.get("test", 0), dims, k)


def metrics_report(spark: SparkSession, base_dir: str, dims: int = 50, k: int = 5) -> DataFrame:
    """The PCA k-NN run summary, accuracy and per-class metrics as report lines."""
    return run_on_cached(digit_data(spark, base_dir), lambda data: _report(data, dims, k))


def csv_digits(spark: SparkSession, train_images: str, train_labels: str, test_images: str,
               test_labels: str) -> DataFrame:
    """(split, row_no, label, features) from four headerless CSV files: the pixels of an image
    on each line, and its digit on the same line of the label file.

    Fails if a split has more images than labels, or fewer.
    """
    def split(images: str, labels: str, name: str) -> DataFrame:
        return files.zip_by_position(files.read_matrix_csv(spark, images, len(PIXEL_COLUMNS)),
                                     files.read_labels_csv(spark, labels), name)
    return split(train_images, train_labels, "train").unionByName(split(test_images, test_labels, "test"))


def knn_report_from_csv(spark: SparkSession, train_images: str, train_labels: str, test_images: str,
                        test_labels: str, dims: int = 50, k: int = 5) -> DataFrame:
    """The report of ``metrics_report`` straight from the files that ``csv_digits`` reads."""
    data = csv_digits(spark, train_images, train_labels, test_images, test_labels)
    return run_on_cached(data, lambda cached: _report(cached, dims, k))


def classifier_comparison_from_csv(spark: SparkSession, train_images: str, train_labels: str,
                                   test_images: str, test_labels: str) -> DataFrame:
    """Training and test accuracy of the three classifiers over the files that ``csv_digits`` reads."""
    data = csv_digits(spark, train_images, train_labels, test_images, test_labels)
    return run_on_cached(data, comparison.compare_classifiers)


def knn_cross_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy by components and neighbours over five folds of the training images."""
    return run_on_cached(digit_data(spark, base_dir), crossval.cross_validate)


def tree_digit_classify(spark: SparkSession, base_dir: str, dims: int = 28) -> DataFrame:
    """Predictions of a decision tree over the top principal components, for both splits."""
    return run_on_cached(digit_data(spark, base_dir),
                         lambda d: models.tree_classify(d, dims).predictions)


def tree_feature_importance(spark: SparkSession, base_dir: str, dims: int = 28) -> DataFrame:
    """How much each principal component contributes to the tree's splits."""
    return run_on_cached(digit_data(spark, base_dir),
                         lambda d: models.tree_importances(models.tree_classify(d, dims)))


def tree_digit_classify_normalized(spark: SparkSession, base_dir: str,
                                   dims: int = 28) -> DataFrame:
    """The decision tree fed L1-normalised principal components."""
    return run_on_cached(digit_data(spark, base_dir),
                         lambda d: models.tree_classify(d, dims, normalize=True).predictions)


def mlp_hidden_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training and test accuracy of one perceptron per hidden-layer size."""
    return models.mlp_sweep(digit_data(spark, base_dir), (50, 75, 100))


def mlp_digit_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions of a perceptron with 100 hidden units, for both splits."""
    def job(data: DataFrame) -> DataFrame:
        models.check_labels(data)
        return models.mlp_classify(data, 100).predictions
    return run_on_cached(digit_data(spark, base_dir), job)


# DuckDB statements stating the raw-pixel k-NN results by brute force: every
# test image against every training image, ranked by (distance, row_no).
def _knn_cte(k: int, query_split: str = "test") -> str:
    queries = ("img" if query_split == "both"
               else f"(SELECT * FROM img WHERE split = '{query_split}')")
    return f"""
img AS (SELECT i.split, i.row_no, l.label, {digits.FEATURES_SQL} AS f
        FROM digit_images i JOIN digit_labels l ON l.split = i.split AND l.row_no = i.row_no),
tr AS (SELECT * FROM img WHERE split = 'train'),
d AS (SELECT q.split AS qsplit, q.row_no AS q, q.label AS ql, t.row_no AS t, t.label AS tl,
             list_distance(q.f, t.f) AS dist
      FROM {queries} q, tr t),
r AS (SELECT *, row_number() OVER (PARTITION BY qsplit, q ORDER BY dist, t) AS rank FROM d),
nn AS (SELECT * FROM r WHERE rank <= {k}),
v AS (SELECT qsplit, q, ql, tl, count(*) AS votes, min(rank) AS best FROM nn
      GROUP BY qsplit, q, ql, tl),
p AS (SELECT qsplit, q, ql AS label, arg_max(tl, votes * 1000000 - best) AS prediction
      FROM v GROUP BY qsplit, q, ql)
"""


NEAREST_NEIGHBORS_SQL = f"""
WITH {_knn_cte(5)}
SELECT q AS test_row_no, rank::INTEGER AS rank, t AS train_row_no, dist AS distance,
       tl AS train_label
FROM nn
"""

KNN_PREDICT_SQL = f"WITH {_knn_cte(5)} SELECT q AS row_no, label, prediction FROM p"

KNN_MISCLASSIFIED_SQL = f"""
WITH {_knn_cte(5)}
SELECT p.q AS row_no, p.label, p.prediction, nn.t AS nearest_row_no, nn.tl AS nearest_label,
       nn.dist AS nearest_distance
FROM p JOIN nn ON nn.q = p.q AND nn.rank = 1
WHERE p.label <> p.prediction
"""

PAIRWISE_DISTANCES_SQL = f"""
WITH img AS (SELECT split, row_no, {digits.FEATURES_SQL} AS f FROM digit_images)
SELECT q.row_no AS test_row_no, t.row_no AS train_row_no, list_distance(q.f, t.f) AS distance
FROM img q, img t WHERE q.split = 'test' AND t.split = 'train'
"""

CONFUSION_MATRIX_SQL = f"""
WITH {_knn_cte(5)} SELECT label, prediction, count(*)::BIGINT AS n FROM p GROUP BY 1, 2
"""

_CLASS_COUNTS_CTE = f"""{_knn_cte(5)},
cls AS (SELECT label AS c FROM p UNION SELECT prediction FROM p),
cc AS (SELECT c AS label,
              (SELECT count(*) FROM p WHERE p.label = c AND p.prediction = c) AS tp,
              (SELECT count(*) FROM p WHERE p.label = c AND p.prediction <> c) AS fn,
              (SELECT count(*) FROM p WHERE p.prediction = c AND p.label <> c) AS fp
       FROM cls)
"""

CLASS_COUNTS_SQL = f"""
WITH {_CLASS_COUNTS_CTE}
SELECT label, tp::BIGINT AS tp, fn::BIGINT AS fn, fp::BIGINT AS fp FROM cc
"""

CLASS_REPORT_SQL = f"""
WITH {_CLASS_COUNTS_CTE},
pr AS (SELECT label, tp, fn,
              CASE WHEN tp + fp = 0 THEN 0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
              CASE WHEN tp + fn = 0 THEN 0 ELSE tp::DOUBLE / (tp + fn) END AS recall
       FROM cc)
SELECT label, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0
            ELSE 2 * precision * recall / (precision + recall) END AS f1,
       (tp + fn)::BIGINT AS support
FROM pr
"""

KNN_K_SWEEP_SQL = "WITH " + ", ".join(
    [f"s{k} AS (WITH {_knn_cte(k)} SELECT {k} AS k, count(*) AS rows, "
     f"count(*) FILTER (WHERE label = prediction) AS correct FROM p)" for k in range(1, 11)]) + """
SELECT k::INTEGER AS k, rows::BIGINT AS rows, correct::BIGINT AS correct,
       ((20000 * correct + rows) // (2 * rows))::DOUBLE / 100 AS accuracy
FROM (""" + " UNION ALL ".join(f"SELECT * FROM s{k}" for k in range(1, 11)) + ")"

ACCURACY_BY_SPLIT_SQL = f"""
WITH {_knn_cte(5, "both")},
a AS (SELECT qsplit AS split, count(*) AS rows,
             count(*) FILTER (WHERE label = prediction) AS correct
      FROM p GROUP BY qsplit)
SELECT split, rows::BIGINT AS rows, correct::BIGINT AS correct,
       ((20000 * correct + rows) // (2 * rows))::DOUBLE / 100 AS accuracy
FROM a
"""

DIGIT_MATRIX_LOAD_SQL = digits.DIGIT_MATRIX_LOAD_SQL
DIGIT_SPLIT_SIZES_SQL = digits.DIGIT_SPLIT_SIZES_SQL
LABEL_DISTRIBUTION_SQL = digits.LABEL_DISTRIBUTION_SQL
ASSEMBLE_PIXELS_SQL = digits.ASSEMBLE_PIXELS_SQL
NORMALIZE_L1_SQL = digits.NORMALIZE_L1_SQL
INDEX_LABELS_SQL = digits.INDEX_LABELS_SQL
INDEX_FEATURES_SQL = digits.INDEX_FEATURES_SQL
