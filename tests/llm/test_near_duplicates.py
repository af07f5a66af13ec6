"""Near duplicates and components against direct implementations over invented rows."""

import random

import pytest

from trendline.llm.components import components
from trendline.llm.near_duplicates import near_duplicates


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 260)]
    links += [(rng.randint(300, 400), rng.randint(300, 400)) for _ in range(60)] + [(5, 5)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert got == smallest_reachable(nodes, [x for x in links if x[0] != x[1]])


def shingles(text, k):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else ({tuple(w)} if w else set())


@pytest.mark.parametrize("k", [2, 5])
def test_like_brute_force(spark, k):
    rng = random.Random(k)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for base in range(12):
        words = rng.choices(vocabulary, k=rng.choice([3, 40, 150]))
        for _ in range(rng.choice([1, 2, 9, 25])):
            changed = [rng.choice(vocabulary) if rng.random() < 0.02 else w for w in words]
            rows.append((len(rows) * 3 % 701, " ".join(changed)))
            words = changed if base % 3 == 0 else words
    rows += [(900, rows[4][1].upper()), (901, ""), (902, None), (903, None), (904, "One"), (905, "one"), (906, "É"), (907, "é"), (None, rows[4][1])]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, band string, n int").repartition(4)
    sets = {i: shingles(t, k) for i, t in rows if i is not None}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    part = smallest_reachable(sets, links)
    want = [(i, len(sets[i]), part[i], part[i] == i) for i in sets] + [(None, len(shingles(rows[4][1], k)), None, True)]
    got = [tuple(r) for r in near_duplicates(docs, shingle=k).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
