"""Spelling variants against a comparison of all words over invented texts."""

import random
import re
from collections import Counter

from trendline.llm.spelling import letter_runs, roots, spelling_variants


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    others = {w: [o for o in counts if near(w, o)] for w in counts}
    form = {}
    for w in counts:
        best = min(others[w], key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(others[w]), form[w] and counts[form[w]]) for w, n in counts.items()}


def test_like_comparing_all_words(spark):
    rng = random.Random(11)
    letters = "abcdeÉéÿ×"
    words = ["".join(rng.choices(letters, k=rng.choice([3, 5, 6, 7, 9, 14]))) for _ in range(60)] + ["aaaaa", "aaaaaa", "aaaaaaa", "Straße", "x" * 3000]
    for w in list(words):  # chains of edits, each rarer than the one before
        for _ in range(rng.randint(0, 5)):
            at = rng.randrange(len(w) + 1)
            w = rng.choice([w[:at] + rng.choice(letters) + w[at:], w[:at] + w[at + 1:], w[:at] + rng.choice(letters) + w[at + 1:]])
            words.append(w)
    texts = [None, "", "!!", "naïve’s 12abcde_fghij abc-def abcdé", "abcde " * 50_000]
    for i, w in enumerate(words):
        texts += [f"{w}, {w.upper()} {w}."] * rng.choice([1, 1, 2, 4, 9, 20])
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int").repartition(4)
    got = {tuple(r) for r in spelling_variants(docs).collect()}
    want = expected(texts)
    assert got == want
    assert sum(1 for r in want if r[1] and r[2] != r[1]) > 3
    assert spelling_variants(docs.limit(0)).collect() == []


def test_long_chains_of_forms(spark):
    chain = spark.createDataFrame([(f"{i:03}", f"{i + 1:03}") for i in range(100)], "word string, form string")
    assert {r.root for r in roots(chain).collect()} == {"100"}


def test_letter_runs_are_code_points():
    assert letter_runs("Àb€ÉC×ø \u0080ÿ".encode()) == ["Àb".encode("latin-1"), "Éc×ø".encode("latin-1"), "ÿ".encode("latin-1")]
