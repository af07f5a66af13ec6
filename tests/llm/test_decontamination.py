"""Benchmark hits against a direct search over small invented texts."""

import random
import re

import pytest

from trendline.llm import decontamination


def words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute(docs, items, k):
    out = []
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for item, item_text in items:
            x = words(item_text)
            for a in range(max(1, len(x) - k + 1) if x and item is not None else 0):
                part = x[a:a + k]
                for s in range(len(w) - len(part) + 1):
                    if w[s:s + len(part)] == part:
                        hit |= set(range(s, s + len(part)))
                        found.add(item)
        out.append((i, len(w), sorted(hit), sorted(found)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("block", [5, 200_000])
def test_like_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK", block)
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["a", "B", "c-d", "Éa", "x9", "the", "of\u00a0it"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([14, 10, 9, 3, 2, 12, 30])] + [(7, None), (8, "..."), (None, text(12)), (1, text(11)), (9, "zz")]
    docs = [(i, text(rng.randint(0, 9)) + "! " + (items[i % 7][1] if i % 2 else "") + "\n" + text(rng.randint(0, 20))) for i in range(40)]
    docs += [(90, None), (91, ""), (92, items[6][1] * 3), (None, items[0][1]), (5, items[0][1]), (93, "Zz"), (94, "Zz")]
    got = decontamination.benchmark_hits(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, items string").repartition(3),
                                         spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted([(r.doc_id, r.n_words, sorted(r.hit_words), sorted(r["items"])) for r in got], key=repr) == brute(docs, items, 10)


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{c} long, text string") for c in ("doc_id", "item_id"))
    assert decontamination.benchmark_hits(docs, items).collect() == []
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [tuple(r) for r in decontamination.benchmark_hits(some, items).collect()] == [(1, 2, [], [])]
