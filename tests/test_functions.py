"""Scalar expressions: exact half-up percentages, list dates, cleaning."""

from pyspark.sql import functions as F

from trendline.functions import clean_key, hundredths_text, percent, trending_day


def test_percent_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(1, 32), (1, 0), (105, 10), (1000004, 100000), (None, 3)],
                               "n long, d long")
    got = [r[0] for r in df.select(percent("n", "d")).collect()]
    # 100/32 = 3.125 rounds up (binary rounding of the double would give 3.12).
    assert got == [3.13, None, 1050.0, 1000.0, None]


def test_hundredths_text_keeps_two_decimals(spark):
    df = spark.createDataFrame([(105000,), (7,), (1960099,)], "h long")
    assert [r[0] for r in df.select(hundredths_text("h")).collect()] == [
        "1050.00", "0.07", "19600.99"]


def test_trending_day_reads_year_day_month(spark):
    df = spark.createDataFrame([("26.14.11",), ("27.31.02",), (None,)], "t string")
    got = [r[0] for r in df.select(trending_day("t")).collect()]
    assert [d.isoformat() if d else None for d in got] == ["2026-11-14", None, None]


def test_clean_key_strips_spaces_and_tabs_only(spark):
    df = spark.createDataFrame([(" \tUS\t ",), ("us",), ("  ",), (None,), ("a b",)], "c string")
    got = [r[0] for r in df.select(clean_key(F.col("c"))).collect()]
    assert got == ["US", "us", None, None, "a b"]
