"""Hard negatives against scoring all pairs over invented vectors."""

import math
import random

import pytest

from trendline.llm import hard_negatives as hn


def expected(rows, anchors, positives=5, negatives=10):
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
             if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for a, label, v in whole:
        if a in anchors:
            scored = sorted(((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in whole if i != a and len(w) == len(v)), key=lambda s: s[:2])
            for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
                fits = [(i, -n) for n, i, other in scored if other != label and 30 * -p <= 100 * -n <= 90 * -p][:negatives]
                found |= {(a, positive, rank, i, -p, n) for rank, (i, n) in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("members", [2, 256])
def test_like_all_pairs(spark, monkeypatch, members):
    monkeypatch.setattr(hn, "MEMBERS", members)
    monkeypatch.setattr(hn, "SENT", 16 * members)
    rng = random.Random(members)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    rows = [(i, [x + rng.gauss(0, 0.6) for x in rng.choice(centres)], rng.randrange(3)) for i in range(500)]
    rows += [(500 + i, rows[0][1], i % 3) for i in range(40)]  # ties
    rows += [(600, None, 1), (601, [], 1), (602, [None] * 6, 1), (603, [float("nan")] * 6, 1), (604, [float("inf")] * 6, 0), (605, [1.0] * 6, None),
             (606, [0.0] * 6, 1), (607, [1.0, 2.0], 1), (608, [1.0, 2.5], 1), (609, [1.0, 1.0], 0), (None, [1.0] * 6, 1)]
    anchors = {i for i, _, _ in rows if i is not None and (i % 20 == 0 or i > 600)}
    table = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<double>, label int, score int").repartition(5)
    got = {tuple(r) for r in hn.hard_negatives(table, table.filter(table.vec_id.isin(*anchors))).collect()}
    assert got == expected(rows, anchors)
    assert len(got) > 500


def test_without_rows(spark):
    table = spark.createDataFrame([(1, [1.0], 1), (2, [1.0], 2)], "vec_id long, embedding array<double>, label int")
    assert hn.hard_negatives(table.limit(0), table.limit(0)).collect() == []
    assert hn.hard_negatives(table, table).collect() == []  # no positives
