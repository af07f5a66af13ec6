"""Top-k search against scoring and sorting everything, over invented vectors."""

import math
import random

import pytest

from trendline.llm import top_k


@pytest.mark.parametrize("block", [2, 1024])
def test_like_sorting_all(spark, monkeypatch, block):
    monkeypatch.setattr(top_k, "BLOCK", block)
    rng = random.Random(block)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(5)]) for i in range(150)]
    rows += [(i, rows[7][1]) for i in range(200, 230)]
    rows += [(300, None), (301, [1.0, None, 0.0, 0.0, 0.0]), (302, [math.nan] * 5), (303, [math.inf] * 5), (304, []), (None, [0.0] * 5), (7, rows[7][1]),
             (305, [3.0e6] * 5), (310, [1.0, 2.0]), (311, [-1.0, 2.0])]
    good = [(i, [math.floor(x * 1024) for x in v]) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    want = []
    for q, v in good:
        if q % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in good if i != q and len(w) == len(v))
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:10], 1)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int").repartition(3)
    got = [tuple(r) for r in top_k.top_k(vectors, vectors.filter("vec_id % 10 = 0")).collect()]
    assert sorted(got) == sorted(want)


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert top_k.top_k(none, none).collect() == []
