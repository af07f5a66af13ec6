"""Digit images and labels as labelled feature tables.

Images and labels are separate tables tied by (split, row_no).  The join on
that key does not depend on how either file is split or partitioned (a
generated row id would).  ``labelled_digits`` refuses to run when a split's
image and label counts differ or an image has no label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendline.functions import percent
from trendline.sources import PIXEL_COLUMNS

KEY = ["split", "row_no"]


def pixel_array() -> "F.Column":
    """The 784 pixels px0..px783, in that order, as one array of doubles."""
    return F.array(*[F.col(c).cast("double") for c in PIXEL_COLUMNS])


def assemble_pixels(images: DataFrame) -> DataFrame:
    """(split, row_no, features): element i of features is px{i}."""
    return images.select(*KEY, pixel_array().alias("features"))


def l1_normalized(features) -> "F.Column":
    """Divide a vector by the sum of its absolute values; a zero vector stays zero."""
    c = F.col(features) if isinstance(features, str) else features
    norm = F.aggregate(c, F.lit(0.0), lambda acc, x: acc + F.abs(x))
    return F.when(norm == 0, c).otherwise(F.transform(c, lambda x: x / norm))


def normalize_l1(images: DataFrame) -> DataFrame:
    return assemble_pixels(images).select(*KEY, l1_normalized("features").alias("features"))


def split_sizes(images: DataFrame, labels: DataFrame) -> DataFrame:
    """(split, images, labels, matched) for every split present in either table."""
    image_counts = images.groupBy("split").agg(F.count("*").alias("images"))
    label_counts = labels.groupBy("split").agg(F.count("*").alias("labels"))
    matched = (images.select(*KEY)
               .join(labels.select(*KEY).distinct(), KEY, "left_semi")
               .groupBy("split").agg(F.count("*").alias("matched")))
    return (image_counts.join(label_counts, "split", "full").join(matched, "split", "left")
            .select("split",
                    F.coalesce("images", F.lit(0)).alias("images"),
                    F.coalesce("labels", F.lit(0)).alias("labels"),
                    F.coalesce("matched", F.lit(0)).alias("matched")))


def check_alignment(images: DataFrame, labels: DataFrame) -> None:
    """Raise unless every split has as many labels as images and every image a label.

    One full outer join of the two key sets (split, row_no), which are
    unique in each table, and one per-split aggregate; only the key columns
    are read, and the summary brought to the driver has one row per split.
    """
    keys = (images.select(*KEY, F.lit(True).alias("_i"))
            .join(labels.select(*KEY, F.lit(True).alias("_l")), KEY, "full"))
    bad = (keys.groupBy("split").agg(
                F.count("_i").alias("images"), F.count("_l").alias("labels"),
                F.count_if(F.col("_i") & F.col("_l")).alias("matched"))
           .where((F.col("images") != F.col("labels")) | (F.col("matched") != F.col("images")))
           .collect())
    if bad:
        detail = ", ".join(f"{r['split']}: {r['images']} images, {r['labels']} labels, "
                           f"{r['matched']} matched" for r in bad)
        raise ValueError(f"images and labels do not align ({detail})")


def labelled_digits(images: DataFrame, labels: DataFrame, check: bool = True) -> DataFrame:
    """(split, row_no, label, features) after checking the alignment."""
    if check:
        check_alignment(images, labels)
    return (assemble_pixels(images)
            .join(labels.select(*KEY, "label"), KEY)
            .select(*KEY, "label", "features"))


def label_distribution(labels: DataFrame) -> DataFrame:
    """(split, label, rows, share): share of the split's label rows, in percent."""
    counts = labels.groupBy("split", "label").agg(F.count("*").alias("rows"))
    split_rows = F.sum("rows").over(Window.partitionBy("split"))
    return counts.withColumn("share", percent(F.col("rows"), split_rows))


def index_labels(labels: DataFrame, split: str = "train") -> DataFrame:
    """(label, train_rows, label_index): indices 0..n-1 by falling frequency,
    ties by the label's decimal text (so 10 precedes 2).

    The ordering runs over one row per distinct label.
    """
    counts = (labels.where(F.col("split") == split)
              .groupBy("label").agg(F.count("*").alias("train_rows")))
    order = Window.orderBy(F.desc("train_rows"), F.col("label").cast("string"))
    return counts.withColumn("label_index", (F.row_number().over(order) - 1).cast("int"))


def index_features(images: DataFrame, max_categories: int = 20,
                   split: str = "train") -> DataFrame:
    """(position, distinct_values, categorical, values) per pixel position.

    Each image becomes (position, value) pairs; duplicates are removed by a
    partial aggregate before the shuffle, so the shuffle carries at most the
    distinct (position, value) pairs of each task.
    """
    pairs = (assemble_pixels(images.where(F.col("split") == split))
             .select(F.posexplode("features").alias("position", "value"))
             .distinct())
    per_position = pairs.groupBy("position").agg(
        F.count("*").alias("distinct_values"),
        F.array_sort(F.collect_list("value")).alias("_values"))
    categorical = F.col("distinct_values") <= max_categories
    return per_position.select(
        F.col("position").cast("int"), "distinct_values", categorical.alias("categorical"),
        F.when(categorical, F.col("_values")).alias("values"))


FEATURES_SQL = "[" + ", ".join(f"{c}::DOUBLE" for c in PIXEL_COLUMNS) + "]"

DIGIT_MATRIX_LOAD_SQL = f"""
SELECT i.split, i.row_no, l.label, {FEATURES_SQL} AS features
FROM digit_images i JOIN digit_labels l ON l.split = i.split AND l.row_no = i.row_no
"""

DIGIT_SPLIT_SIZES_SQL = """
WITH s AS (SELECT split FROM digit_images UNION SELECT split FROM digit_labels)
SELECT s.split,
       (SELECT count(*) FROM digit_images i WHERE i.split = s.split)::BIGINT AS images,
       (SELECT count(*) FROM digit_labels l WHERE l.split = s.split)::BIGINT AS labels,
       (SELECT count(*) FROM digit_images i WHERE i.split = s.split AND EXISTS (
          SELECT 1 FROM digit_labels l WHERE l.split = i.split AND l.row_no = i.row_no))::BIGINT
         AS matched
FROM s
"""

LABEL_DISTRIBUTION_SQL = """
WITH c AS (SELECT split, label, count(*) AS n FROM digit_labels GROUP BY 1, 2)
SELECT split, label, n::BIGINT AS rows,
       ((20000 * n + sum(n) OVER (PARTITION BY split)) // (2 * sum(n) OVER (PARTITION BY split)))::DOUBLE
         / 100 AS share
FROM c
"""

ASSEMBLE_PIXELS_SQL = f"SELECT split, row_no, {FEATURES_SQL} AS features FROM digit_images"

NORMALIZE_L1_SQL = f"""
WITH f AS (SELECT split, row_no, {FEATURES_SQL} AS features FROM digit_images),
n AS (SELECT *, list_sum(list_transform(features, lambda x: abs(x))) AS s FROM f)
SELECT split, row_no,
       CASE WHEN s = 0 THEN features ELSE list_transform(features, lambda x: x / s) END AS features
FROM n
"""

INDEX_LABELS_SQL = """
WITH c AS (SELECT label, count(*) AS n FROM digit_labels WHERE split = 'train' GROUP BY label)
SELECT label, n::BIGINT AS train_rows,
       (row_number() OVER (ORDER BY n DESC, label::VARCHAR) - 1)::INTEGER AS label_index
FROM c
"""

INDEX_FEATURES_SQL = f"""
WITH f AS (SELECT {FEATURES_SQL} AS features FROM digit_images WHERE split = 'train'),
p AS (SELECT DISTINCT (i - 1)::INTEGER AS position, features[i] AS value
      FROM f, range(1, 785) AS r(i)),
g AS (SELECT position, count(*) AS n, list_sort(list(value)) AS vals FROM p GROUP BY position)
SELECT position, n::BIGINT AS distinct_values, n <= 20 AS categorical,
       CASE WHEN n <= 20 THEN vals END AS "values"
FROM g
"""
