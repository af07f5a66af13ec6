"""Growth curves and missing list days against DuckDB, and exact medians against sorting."""

import datetime
import random
import statistics

import pytest

from oracle import assert_same, data_dir
from trendline.operators import curves
from trendline.plans import trending


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_like_the_statements(spark, scale):
    base = data_dir(scale)
    assert_same(trending.view_growth_curve(spark, base), base, curves.VIEW_GROWTH_CURVE_SQL)
    assert_same(trending.missing_list_days(spark, base), base, curves.MISSING_LIST_DAYS_SQL)


def test_medians_like_sorting(spark):
    rng = random.Random(1)
    groups = {"one": [3.5], "two": [1.0, 8.0], "ties": [1.0] * 500 + [2.0] * 500, None: [0.0, 0.0, 5.0, 7.0],
              "huge": [rng.lognormvariate(0, 3) for _ in range(20_000)], "close": [1 + rng.random() / 1000 for _ in range(999)]}
    rows = [(g, v) for g, values in groups.items() for v in values]
    rng.shuffle(rows)
    got = {r.g: (r["rows"], r["median"]) for r in curves.exact_medians(spark.createDataFrame(rows, "g string, v double"), ["g"], "v").collect()}
    assert got == {g: (len(v), pytest.approx(statistics.median(v), rel=1e-15)) for g, v in groups.items()}


def test_a_crawl_that_stopped_is_a_gap(spark):
    log = spark.createDataFrame([("us", "18.01.02"), (" US", "18.05.02"), ("GB\t", "18.03.02"), ("", "18.20.02"), ("gb", "18.04.02")], "country string, trending_date string")
    day = lambda d: datetime.date(2018, 2, d)
    assert {tuple(r) for r in curves.missing_list_days(log).collect()} == {("US", day(2), day(4), 3), ("GB", day(5), day(5), 1)}
