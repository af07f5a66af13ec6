"""The view forecast over invented videos: what it may see, and how far off it is."""

import datetime
import math
import random

import pytest

from oracle import data_dir
from trendline.operators import forecast
from trendline.sources import read_trending_log

COLS = "seq long, country string, video_id string, trending_date string, publish_time timestamp, views long, likes long, comment_count long"
START = datetime.date(2024, 1, 1)


def invented(videos=400, days=120, seed=2):
    """Each video grows by about half from one day to the next; some jump tenfold."""
    rng, rows = random.Random(seed), []
    for v in range(videos):
        day, views = rng.randrange(days), int(math.exp(rng.uniform(5, 14)))
        grown = int(views * (rng.uniform(1.4, 1.6) if rng.random() < 0.9 else 20))
        for i, n in enumerate((views, grown, 7)):
            date = START + datetime.timedelta(days=day + i)
            rows.append((3 * day * videos + 3 * v + i, "US", f"v{v}", date.strftime("%y.%d.%m"), None, n, None, 3))
    return rows


def predictions(spark, rows):
    found = forecast.next_views_forecast(spark.createDataFrame(rows, COLS).repartition(3)).collect()
    return {r.video_id: r.predicted_views for r in found}


def test_second_records_of_the_test_period_change_nothing(spark):
    rows = invented()
    date = lambda r: datetime.datetime.strptime(r[3], "%y.%d.%m").date()
    last = max(map(date, rows))
    late = lambda r: r[0] % 3 == 1 and date(r) > last - datetime.timedelta(days=30)
    changed = [(*r[:5], 123 if late(r) else r[5], *r[6:]) for r in rows]
    got = predictions(spark, rows)
    assert got == predictions(spark, changed)
    first = {r[2]: r for r in rows if r[0] % 3 == 0}
    assert got.keys() == {v for v, r in first.items() if date(r) > last - datetime.timedelta(days=30)}
    for video, views in got.items():
        assert views == pytest.approx(1.5 * first[video][5], rel=0.15)


def test_odd_rows_and_small_logs(spark):
    rows = [(0, "US", "a", "24.01.03", None, 10, None, None), (1, "US", "a", "24.02.03", None, 30, None, None),
            (2, "US", "b", "24.01.03", None, 0, None, None), (3, "US", "b", "24.02.03", None, 5, None, None),
            (4, "US", None, "24.01.03", None, 5, None, None), (5, "US", "c", "24.02.03", None, 5, None, None)]
    assert predictions(spark, rows) == {"a": 10}
    assert predictions(spark, []) == {}


def test_better_than_no_change(spark):
    log = read_trending_log(spark, data_dir("sf0.1"))
    errors = {r.forecast: r for r in forecast.forecast_error(forecast.next_views_forecast(log)).collect()}
    assert errors["model"].median_error <= 0.8 * errors["no change"].median_error
    assert errors["model"].videos == errors["no change"].videos > 100
