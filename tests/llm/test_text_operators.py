"""Mixing, quality, pseudonyms, chat examples and licences over small invented rows.
All personal data, secrets and chat turns here are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from trendline.llm import chat, licenses, mixing, pseudonyms, quality


def water_fill(sizes, weights=(1, 2, 3), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        free = [s for s in names if s not in full]
        rest = total - sum(most * sizes[s] for s in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / sum(weight[x] for x in free) for s in names}
        over = {s for s in free if target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("group", [16, 4096])
def test_mix(spark, monkeypatch, group):
    monkeypatch.setattr(mixing, "GROUP", group)
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "a", "a", "a", "b", "b", "c", "é", None])) for i in range(900)]
    rows += [(1000, None, "a"), (1001, "", "nothing"), (1002, "one two", "tiny"), (None, "x y z", "a"), (5, rows[5][1], rows[5][2])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, size int")
    got = mixing.mix_sources(docs.repartition(3)).collect()
    assert len(got) == len(rows)
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    targets = water_fill(sizes)
    want = sorted((sizes[s], targets[s]) for s in sizes)  # no two of these sources have the same size
    assert [x for pair in sorted({(r.source_size, r.target) for r in got}) for x in pair] == pytest.approx([x for pair in want for x in pair])
    taken = {}
    for r in got:
        assert 0 <= r.copies <= 3
        source = (r.source_size, r.target)
        taken[source] = taken.get(source, 0) + r["size"] * r.copies
    assert all(abs(words - target) <= 60 for (_, target), words in taken.items())
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix_sources(docs.repartition(7)).collect()))
    assert mixing.mix_sources(docs.limit(0)).collect() == []


def kneser_ney(texts, order):
    """Probability of a run's last character, by the textbook formula over dictionaries."""
    counts = {order: Counter((quality.START * (order - 1) + t)[i:i + order] for t in texts for i in range(len(t)))}
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(run[1:] for run in counts[k + 1])
    less = {}
    for k, c in counts.items():
        n1, n2, n3, n4 = (max(1, sum(n == i for n in c.values())) for i in range(1, 5))
        y = n1 / (n1 + 2 * n2)
        less[k] = [0, *(min(max(i - (i + 1) * y * b / a, 0.05), i - 0.05) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))]

    def p(run):
        if not run:
            return quality.ANY
        k = len(run)
        after = {r: n for r, n in counts[k].items() if r[:-1] == run[:-1]}
        if not after:
            return p(run[1:])
        d, n = less[k], after.get(run, 0)
        return (n - d[min(n, 3)] + sum(d[min(x, 3)] for x in after.values()) * p(run[1:])) / sum(after.values())
    return p


def test_perplexity_against_the_formula(spark, monkeypatch):
    rng = random.Random(4)
    texts = ["".join(rng.choice("aab éß😀") for _ in range(rng.randint(1, 60))) for _ in range(40)]
    monkeypatch.setattr(quality, "PIECE", 25)
    rows = spark.createDataFrame([(i, i, t.encode(), "x", False) for i, t in enumerate(texts)], "id long, text_key long, text binary, of string, bad boolean")
    model = quality.fit(rows.filter("id < 20").select("text", "bad"))
    p = kneser_ney(texts[:20], quality.ORDER)
    for row in quality.entropies(rows.drop("bad"), *model).collect():
        padded = quality.START * (quality.ORDER - 1) + texts[row.id]
        wanted = [-math.log(p(padded[i:i + quality.ORDER])) for i in range(len(texts[row.id]))]
        assert row.good == pytest.approx(sum(wanted) / len(wanted))


def test_quality_on_held_out_rows(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("aeiou") + rng.choice("lmnrst") for _ in range(rng.randint(1, 4))) for _ in range(300)]
    good = [(i, " ".join(rng.choices(words, k=80)), "en" if i % 3 else None) for i in range(400)]
    bad = [(1000 + i, "".join(rng.choice("QXZ#$%&7 ") for _ in range(300)), "en") for i in range(40)]
    rude = [(3000 + i, " ".join(rng.choices([*words, *["gruk", "vobbik"] * 15], k=80)), "en") for i in range(60)]
    odd = [(2000, None, "en"), (2001, "", "xx"), (2002, good[0][1], "xx"), (None, good[3][1], None), (7, good[7][1], "en"), (2003, "\0\0", "en")]
    docs = spark.createDataFrame(good + bad + rude + odd, "doc_id long, text string, lang string").withColumn("good", F.lit("x")).withColumn("block", F.lit("x"))
    rows = quality.judge_quality(docs, spark.range(0, 200), spark.range(3000, 3030)).collect()
    judged = {r.id: r.good for r in rows}
    assert len(rows) == docs.count()
    assert sum(judged[i] for i in range(200, 400)) >= 194 and not any(judged[1000 + i] for i in range(40))
    assert sum(judged[i] for i in range(3030, 3060)) <= 2
    assert judged[2000] and judged[2001] and judged[2002]
    assert all(r.good for r in quality.judge_quality(docs, spark.range(0)).collect())
    assert quality.judge_quality(docs.limit(0), spark.range(3), spark.range(3)).collect() == []


def test_quality_of_few_unwanted_words(spark):
    """Invented insults of ordinary letters, four among 200 words."""
    rng = random.Random(5)
    words = ["".join(rng.choice("aeiou") + rng.choice("lmnrst") for _ in range(rng.randint(1, 4))) for _ in range(300)]
    rude = [f"stral{w}" for w in words[:40]]
    text = lambda insults: " ".join(rng.sample(rng.choices(words, k=200 - insults) + rng.choices(rude, k=insults), 200))
    rows = [(i, text(0), "en") for i in range(400)] + [(1000 + i, text(4), "en") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = {r.id: r.good for r in quality.judge_quality(docs, spark.range(0, 300), spark.range(1000, 1040)).collect()}
    assert sum(judged[i] for i in range(1040, 1080)) <= 2 and sum(judged[i] for i in range(300, 400)) >= 92


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def test_pseudonyms(spark):
    kinds = {"4111 1111 1111 1111": r"\d{4} \d{4} \d{4} \d{4}", "4111111111111111": r"\d{16}", "ann.99@mail.example.com": r"[a-z]{3}\.\d\d@mail\.example\.com", "+1 (942) 555-3625": r"\+1 \(\d{3}\) \d{3}-\d{4}",
             "137.187.58.226": r"\d+\.\d+\.\d+\.\d+", "1987-02-28": r"\d{4}-\d\d-\d\d", "0b96a8c8d79c4a5085c919698889f59b": r"[0-9a-f]{32}"}
    kept = ["4111111111111112", "300.1.1.1", "1987-02-30", "12 of 2024", "", "3.14", None, "no data", "|", "a|b 77"]
    rows = [(i, f"See {v}.\n{v}, é") for i, v in enumerate(kinds)] + [(100 + i, v) for i, v in enumerate(kept)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, found string")
    got = {r.doc_id: r.text for r in pseudonyms.pseudonymise(docs, "k").collect()}
    for i, (value, form) in enumerate(kinds.items()):
        match = re.fullmatch(rf"See ({form})\.\n({form}), é", got[i])
        assert match and match[1] == match[2] != value, (value, got[i])
        assert not value.startswith("4111") or luhn(match[1])
    assert [got[100 + i] for i in range(len(kept))] == kept
    assert pseudonyms.pseudonymise(docs, "other").filter("doc_id = 1").first().text != got[1]
    assert pseudonyms.pseudonymise(docs.limit(0), "k").collect() == []


def feistel(values, ranges, key):
    """The permutation of small numbers in plain Python."""
    for turn in range(pseudonyms.ROUNDS):
        others = [-1 if i % 2 == turn % 2 else x for i, x in enumerate(values)]
        secret = hashlib.sha256(",".join(map(str, [key, turn, *others])).encode()).hexdigest()
        values = [(x + spark_hash(secret, i) % ranges[i]) % ranges[i] if i % 2 == turn % 2 else x for i, x in enumerate(values)]
    return values


def spark_hash(text, i):
    """Spark's ``xxhash64(text, i)`` for an int ``i``: the hash of the text seeds that of the number."""
    number = xxhash.xxh64_intdigest(i.to_bytes(4, "little"), xxhash.xxh64_intdigest(text.encode(), 42))
    return number - 2**64 if number >= 2**63 else number


def test_spellings_of_a_number_stay_linked(spark):
    spellings = {"4111111111111111": ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111", "4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1"],
                 "14155552671": ["+1 415 555 2671", "+14155552671", "+1 (415) 555-2671", "+1.415.555.2671"],
                 "353123456789": ["+353 1 234 56789", "+353123456789"], "4930123456": ["+49 30 123456", "+4930123456"]}
    docs = spark.createDataFrame([(digits, f"call {v}, please") for digits, forms in spellings.items() for v in forms], "digits string, text string")
    got = {}
    for row in pseudonyms.pseudonymise(docs, "k").collect():
        got.setdefault(row.digits, set()).add(re.sub(r"\D", "", row.text))
    for digits, country in zip(spellings, ("", "1", "353", "49")):
        rest = [int(d) for d in digits[len(country):len(digits) if country else -1]]
        moved = country + "".join(map(str, feistel(rest, [10] * len(rest), "k")))
        assert got[digits] == {moved if country else next(moved + d for d in "0123456789" if luhn(moved + d))}


def test_upper_case_secrets(spark):
    docs = spark.createDataFrame([("0B96A8C8D79C4A5085C919698889F59B",), ("0b96a8c8d79c4a5085c919698889f59b",)], "text string")
    upper, lower = (r.text for r in pseudonyms.pseudonymise(docs, "k").collect())
    assert upper.lower() == lower != "0b96a8c8d79c4a5085c919698889f59b" and upper.isupper()


def test_key_comes_from_the_settings(spark):
    assert pseudonyms.configured_key(spark) != pseudonyms.configured_key(spark)
    spark.conf.set(pseudonyms.KEY, "made up for the test")
    try:
        assert pseudonyms.configured_key(spark) == "made up for the test"
    finally:
        spark.conf.unset(pseudonyms.KEY)


def test_pseudonyms_without_adjacent_digits(spark):
    values = ["8.8.8.8", "4-1-1-1-1-1-1-1-1-1-1-1-1-1-1-1", "abcdefab" * 4]
    docs = spark.createDataFrame([(f"ask {v} now",) for v in values] + [(f"ask {v} now, or in 2024",) for v in values], "text string")
    got = [r.text for r in pseudonyms.pseudonymise(docs, "k").collect()]
    for value, alone, beside in zip(values, got, got[len(values):]):
        assert value not in alone and beside == f"{alone}, or in 2024"


def test_phone_numbers_of_many_countries(spark):
    numbers = ["+33 1 23 45 67 89", "+61 2 9374 4000", "+353 1 234 5678", "+1.415.555.2671", "+44 (0)20 7946 0958", "+14155552671", "+683 4002", "+3 3 1 2 3 4 5 6 7 8 9"]
    docs = spark.createDataFrame([(f"{v}{end}",) for end in ("", " 2 times") for v in numbers[:None if not end else -1]], "text string")
    got = [r.text for r in pseudonyms.pseudonymise(docs, "k").collect()]
    for value, alone in zip(numbers, got):
        assert alone != value and re.sub(r"\d", "0", alone) == re.sub(r"\d", "0", value)
    assert got[len(numbers):] == [f"{alone} 2 times" for alone in got[:len(numbers) - 1]]
    pair = spark.createDataFrame([("+49 30 123456",), ("190.137.223.204",), ("+49 30 123456 190.137.223.204",)], "text string")
    phone, address, both = (r.text for r in pseudonyms.pseudonymise(pair, "k").collect())
    assert both == f"{phone} {address}"
    kept = spark.createDataFrame([("+12 345",), ("+0.12345678",), ("+1234567890123456",)], "text string")
    assert pseudonyms.pseudonymise(kept, "k").collect() == kept.collect()


def test_pseudonyms_are_one_to_one(spark):
    dates = spark.range(146_097).select(F.date_format(F.date_add(F.lit("1800-01-01").cast("date"), F.col("id").cast("int")), "yyyy-MM-dd").alias("text"))
    assert pseudonyms.pseudonymise(dates, "k").distinct().count() == 146_097


def test_chat_round_trip(spark):
    odd = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_start|>", "<\\\\|", "a\\n\nb", "", None, "é\U0001f600", "$1 \\", "<|"]
    rng = random.Random(4)
    rows = [(c, t, rng.choice(["user", "assistant", "system", "a\nb\\n", None]), rng.choice(odd)) for c in range(40) for t in range(rng.randint(1, 7))]
    rows += [(50, 0, "user", "hi"), (50, None, "system", "first"), (50, 1, "assistant", "x"), (None, 0, "assistant", "y")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, example int")
    want = {}
    for c in {r[0] for r in rows}:
        turns = [(r or "", x or "") for _, _, r, x in sorted((r for r in rows if r[0] == c), key=lambda r: -1 if r[1] is None else r[1])]
        loss = "".join(x for r, x in turns if r == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        want[c] = (len(turns), digest("".join(f"{r}\n{x}\n" for r, x in turns)), len(loss), digest(loss))
    assert {r.conv_id: tuple(r)[1:5] for r in chat.format_digest(frame).collect()} == want
    assert chat.format_digest(frame.limit(0)).collect() == []


def test_licenses(spark):
    mit, gpl = licenses.TEMPLATES["MIT"], licenses.TEMPLATES["GPL-3.0"]
    files = [(1, "a/LICENSE", mit), (2, "a/b/c/x.py", "plain words\nmore"), (3, "a/b/LICENSE.txt", f"Notice\n{gpl} Thanks."), (4, "a/b/y.py", "the public version"), (5, "z/q.py", None),
             (6, "a/own.py", f"# {gpl.upper()}"), (7, None, mit), (8, "top.py", ""), (9, "a/b2/z.py", "x")]
    frame = spark.createDataFrame([(*f, "x") for f in files], "doc_id long, path string, text string, license string")
    got = {r.doc_id: (r.license, r.inherited_from) for r in licenses.scan_licenses(frame).collect()}
    assert got == {1: ("MIT", None), 2: ("GPL-3.0", "a/b"), 3: ("GPL-3.0", None), 4: ("GPL-3.0", "a/b"), 5: (None, None), 6: ("GPL-3.0", None), 7: ("MIT", None), 8: (None, None), 9: ("MIT", "a")}
    assert licenses.scan_licenses(frame.limit(0)).collect() == []
