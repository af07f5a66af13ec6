"""Scores of a classifier's predictions: confusion matrix, per-class counts
and metrics, accuracy, and the text report of a run.

Every input is a DataFrame with ``label`` and ``prediction`` columns; all
aggregates are distributed and only per-class rows (one per class) are ever
small enough to render as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendline.functions import hundredths_text, int_div, percent, percent_hundredths


def confusion_matrix(pred: DataFrame) -> DataFrame:
    """(label, prediction, n) for every pair that occurs."""
    return pred.groupBy("label", "prediction").agg(F.count("*").alias("n"))


def class_counts(pred: DataFrame, classes=None) -> DataFrame:
    """(label, tp, fn, fp) for every class seen as a label or a prediction.

    Each confusion cell credits its true class (tp or fn) and its predicted
    class (fp), so one aggregate gives all three counts without a join.
    ``classes`` adds classes that never occur, with zero counts.
    """
    cm = confusion_matrix(pred)
    hit = F.col("label") == F.col("prediction")
    credits = cm.select(F.explode(F.array(
        F.struct(F.col("label").alias("cls"),
                 F.when(hit, F.col("n")).otherwise(0).alias("tp"),
                 F.when(hit, 0).otherwise(F.col("n")).alias("fn"),
                 F.lit(0).cast("long").alias("fp")),
        F.struct(F.col("prediction").alias("cls"), F.lit(0).cast("long").alias("tp"),
                 F.lit(0).cast("long").alias("fn"),
                 F.when(hit, 0).otherwise(F.col("n")).alias("fp")))).alias("c")).select("c.*")
    if classes is not None:
        spark = pred.sparkSession
        zeros = spark.createDataFrame([(int(c), 0, 0, 0) for c in classes],
                                      "cls int, tp long, fn long, fp long")
        credits = credits.unionByName(zeros)
    return (credits.groupBy(F.col("cls").alias("label"))
            .agg(F.sum("tp").cast("long").alias("tp"), F.sum("fn").cast("long").alias("fn"),
                 F.sum("fp").cast("long").alias("fp")))


def _ratio_or_zero(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def class_report(pred: DataFrame, classes=None) -> DataFrame:
    """(label, precision, recall, f1, support); a metric is 0 when its denominator is."""
    counts = class_counts(pred, classes)
    precision = _ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fn"))
    with_pr = counts.select("label", "tp", "fn", precision.alias("precision"),
                            recall.alias("recall"))
    f1 = _ratio_or_zero(2 * F.col("precision") * F.col("recall"),
                        F.col("precision") + F.col("recall"))
    return with_pr.select("label", "precision", "recall", f1.alias("f1"),
                          (F.col("tp") + F.col("fn")).alias("support"))


def accuracy(pred: DataFrame, by=None) -> DataFrame:
    """(by..., rows, correct, accuracy) with accuracy in percent, two decimals."""
    by = [by] if isinstance(by, str) else list(by or [])
    agg = pred.groupBy(*by).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("label") == F.col("prediction")).alias("correct"))
    return agg.withColumn("accuracy", percent("correct", "rows"))


def _two_decimals(num, den) -> "F.Column":
    """Render num/den (a share between 0 and 1) with two decimals, half up, exactly."""
    d = F.nullif(den.cast("long"), F.lit(0))
    h = F.coalesce(int_div(num.cast("long") * 200 + d, d * 2), F.lit(0))
    return hundredths_text(h)


def metrics_lines(pred: DataFrame, n_train: int, n_test: int, dims: int, k: int,
                  classes=range(10)) -> DataFrame:
    """(position, line) run summary: sizes, parameters, accuracy and one line
    per class with precision, recall and F1 to two decimals."""
    spark = pred.sparkSession
    acc = accuracy(pred).select(
        F.lit(3).alias("position"),
        F.concat(F.lit("The accuracy is "),
                 hundredths_text(percent_hundredths("correct", "rows")), F.lit("% ")).alias("line"))
    header = spark.createDataFrame(
        [(1, f"The number of training data is {n_train} and the number of testing data is "
             f"{n_test}"),
         (2, f"The dimension is {dims} and the k value is {k}")],
        "position int, line string")
    ordered = sorted(int(c) for c in classes)
    counts = class_counts(pred, ordered).where(F.col("label").isin(ordered))
    tp, fn, fp = F.col("tp"), F.col("fn"), F.col("fp")
    slot = F.array_position(F.array(*[F.lit(c) for c in ordered]), F.col("label"))
    per_class = counts.select(
        (slot + 3).cast("int").alias("position"),
        F.format_string("the label is %d. Precision is %s. Recall is %s, f1 score is %s",
                        F.col("label"), _two_decimals(tp, tp + fp), _two_decimals(tp, tp + fn),
                        _two_decimals(2 * tp, 2 * tp + fp + fn)).alias("line"))
    return header.unionByName(acc).unionByName(per_class)
