"""Group spelling variants of the words of a corpus.

Two words that differ by one letter inserted, deleted or replaced have nearly the same
letters: as vectors with a one for each letter and each of its repeats, they differ in
two places at most. The places are dealt into ``PARTS`` parts. Whatever two places
differ, all but two of the parts are equal, so each word lists one signature for every
choice of two parts left out (the partition-and-enumerate scheme). Words with a common
signature are joined, and their edit distance decides.

The work is on distinct words. Texts are counted where they lie, and no word has more
neighbours than there are single edits of it.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendline.llm.common import mix
from trendline.llm.components import cut

PARTS = 4
LEFT_OUT = np.array(list(combinations(range(PARTS), 2)))
#: Distinct words that a task counts before it sends them on.
MOST_WORDS = 1_000_000
LEAST_LENGTH, LEAST_COUNT = 5, 3
#: A word is a variant of one that is so many times as frequent.
TIMES = 2
#: Each Latin-1 character as itself if it is a letter (A-Z in lower case), else as a blank.
LETTERS = bytes(c if 97 <= c <= 122 or c >= 0xC0 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def letter_runs(text: bytes) -> list[bytes]:
    """Runs of A-Z, a-z and U+00C0 to U+00FF in a UTF-8 text, as Latin-1 bytes with A-Z in lower case."""
    return text.decode("utf-8", "replace").encode("latin-1", "replace").translate(LETTERS).split()


def _count(least_length: int):
    def counted(counts):
        words = [(w.decode("latin-1"), n) for w, n in counts.items() if len(w) >= least_length]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in words], pa.string()), pa.array([n for _, n in words], pa.int64())], ["word", "n"])

    def count(batches):
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(letter_runs(text.as_py() or b""))
                if len(counts) >= MOST_WORDS:
                    yield counted(counts)
                    counts.clear()
        yield counted(counts)
    return count


def count_words(docs: DataFrame, text_col: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): distinct letter runs of all texts that are long and frequent enough."""
    texts = docs.select(F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(_count(least_length), "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def signatures(words: list[str]) -> np.ndarray:
    """One row of signatures for each word, a column for each choice of parts left out."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    of = np.repeat(np.arange(len(words), dtype=np.uint64), [len(w) for w in words])
    places = np.sort(of << np.uint64(21) | letters)
    first = np.concatenate([[True], places[1:] != places[:-1]])[:len(places)]
    repeat = np.arange(len(places)) - np.maximum.accumulate(np.where(first, np.arange(len(places)), 0))
    place = mix((places & np.uint64(2**21 - 1)) + (repeat.astype(np.uint64) << np.uint64(21)))
    parts = np.zeros((len(words), PARTS), np.uint64)
    np.add.at(parts, ((places >> np.uint64(21)).astype(np.int64), (place % np.uint64(PARTS)).astype(np.int64)), mix(place))
    kept = parts.sum(axis=1, dtype=np.uint64)[:, None] - parts[:, LEFT_OUT].sum(axis=2, dtype=np.uint64)
    return mix(kept + np.arange(1, len(LEFT_OUT) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _sign(batches):
    """Rows (key, longer, word, n). A letter more or less, or another one, leaves the word's front or
    back half as it is, so the half belongs to the key. The longer of two words pairs up by the
    shorter one's length."""
    for batch in batches:
        words = batch.column("word").to_pylist()
        kept = signatures(words)
        for longer in (0, 1):
            sizes = [len(w) - longer for w in words]
            front = [xxhash.xxh3_64_intdigest(f"{m} {w[:m // 2]}", 1) for w, m in zip(words, sizes)]
            back = [xxhash.xxh3_64_intdigest(f"{m} {w[m // 2 + longer:]}", 2) for w, m in zip(words, sizes)]
            halves = np.array([front, back], np.uint64).reshape(2, -1, 1)
            keys = mix(kept * np.uint64(0x9E3779B97F4A7C15) + halves).view(np.int64)
            rows = pa.array(np.tile(np.repeat(np.arange(len(words)), keys.shape[2]), 2))
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(np.full(keys.size, bool(longer))), batch.column("word").take(rows), batch.column("n").take(rows)], ["key", "longer", "word", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n), both ways round: words that differ by exactly one inserted, deleted or replaced letter."""
    signed = cut(words.select("word", "n").mapInArrow(_sign, "key long, longer boolean, word string, n long"))
    others = signed.select("key", "longer", F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = cut(signed.filter("not longer").drop("longer").join(others, "key")
                .filter((F.col("longer") | (F.col("word") < F.col("other"))) & (F.levenshtein("word", "other", 1) == 1))
                .select("word", "n", "other", "other_n").distinct())
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last form reached from each word of ``forms`` (word, form).

    Every turn doubles the steps taken, so their number grows with the logarithm of the longest chain.
    """
    found = cut(forms.select("word", F.col("form").alias("root")))
    while True:
        later = found.select(F.col("word").alias("root"), F.col("root").alias("later"))
        moved = cut(found.join(later, "root", "left").select("word", F.coalesce("later", "root").alias("root"), "later"))
        if moved.filter("later is not null").isEmpty():
            return moved.select("word", "root")
        found = moved.drop("later")


def spelling_variants(docs: DataFrame, text_col: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, times: int = TIMES) -> DataFrame:
    """(word, form, root, n, n_near, form_n), one row for each distinct word.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF, with only A-Z lower-cased; those
    shorter than ``least_length`` or rarer than ``least_count`` take no part. ``n_near``
    counts the words one letter away. ``form`` is the most frequent of them (of equal
    ones the first in code-point order), if it is at least ``times`` as frequent as the
    word, else null. ``root`` is the last word reached from form to form, or the word
    itself. Null and empty texts have no words; repeated rows count again; an empty
    table gives no rows. Other columns are not read.
    """
    words = cut(count_words(docs, text_col, least_length, least_count))
    best = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("best"))
    frequent = -F.col("best.less") >= times * F.col("n")
    near = cut(best.select("word", "n_near", F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")))
    last = roots(near.filter("form is not null"))
    return (words.join(near, "word", "left").join(last, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
