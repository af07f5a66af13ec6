"""Fingerprints and their groups against direct implementations over invented rows."""

import random

import pytest
import xxhash
from test_near_duplicates import smallest_reachable

from trendline.llm.simhash import close_pairs, simhash_duplicates


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i:i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_close_pairs_like_brute_force(spark):
    rng = random.Random(3)
    values = {0, 2**64 - 1, 2**63}
    for _ in range(40):
        value = rng.getrandbits(64)
        values.add(value)
        for _ in range(12):  # chains that wander off bit by bit
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                value ^= 1 << bit
            values.add(value)
    signed = {v - 2**64 if v >= 2**63 else v: v for v in values}
    found = {frozenset((r.a, r.b)) for r in close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()}
    assert found == {frozenset((a, b)) for a in signed for b in signed if a < b and (signed[a] ^ signed[b]).bit_count() <= 3}
    assert len(found) > 100


@pytest.mark.parametrize("changed", [0.002, 0.02])
def test_groups_like_brute_force(spark, changed):
    rng = random.Random(7)
    vocabulary = [f"w{i}é" for i in range(300)]
    rows = []
    for base in range(10):
        words = rng.choices(vocabulary, k=rng.choice([2, 60, 900]))
        for _ in range(rng.choice([1, 5, 15])):
            rows.append((len(rows) * 7 % 997, " ".join(rng.choice(vocabulary) if rng.random() < changed else w for w in words)))
    rows += [(998, ""), (999, None), (1000, " \n"), (1001, "One"), (1002, "one two"), (1003, rows[4][1].upper()), (1004, "a " * 700_000)]
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in rows], "doc_id long, text string, fingerprint string, component long").repartition(3)
    prints = {i: fingerprint(t) for i, t in rows}
    part = smallest_reachable(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", part[i]) for i in prints}


def test_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (None, "e f g h"), (5, "a b c d"), (5, "a b c d"), (5, "i j k l")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in simhash_duplicates(docs).collect()), key=repr)
    assert got == [(5, 5), (5, 5), (5, 5), (None, 5), (None, None)]
    assert simhash_duplicates(docs.limit(0)).collect() == []
