"""Find benchmark passages in documents with a prefix-filtered join.

An item is cut into windows of ten words. A document contains a window only if
it contains all of the window's three-word shingles, so it is enough to join on
the one that is rarest in the corpus (the window's prefix when its shingles are
ordered by rarity). The shingle's place in the window then fixes where the
window would start; it must lie inside the document, and its words must be equal.

Documents are never shuffled for the search: the windows go to them, in blocks
of fixed size, with one pass for each block.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendline.llm.common import cut, hash_words, keyed, left_in_row, real_id, rolling, word_chunks

WINDOW, SHINGLE = 10, 3
#: Windows searched for in one pass (about 300 bytes each in every task).
BLOCK = 200_000
#: ASCII other than letters and digits separates words; A-Z is lower-cased.
_TABLE = bytes(c if c > 127 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_TABLE).split()


def _item_windows(window: int):
    def cut_items(batches):
        for batch in batches:
            items, windows = [], []
            for item, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                words = split_words(text or b"")
                for at in range(max(1, len(words) - window + 1) if words else 0):
                    items.append(item)
                    windows.append(b" ".join(words[at:at + window]))
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), pa.array(windows, pa.binary())], ["item", "window"])
    return cut_items


class Windows:
    """A block of (item, window) pairs, with the shingles of each window."""

    def __init__(self, items: list[int], windows: list[bytes]):
        self.items, self.windows = np.array(items, np.int64), windows
        split = [w.split() for w in windows]
        self.lengths = np.array([len(w) for w in split], np.int64)
        self.hashes = np.array([rolling(hash_words(w), len(w))[0] for w in split], np.uint64)
        shingles = [rolling(hash_words(w), min(SHINGLE, len(w))) for w in split]
        self.shingles = np.unique(np.concatenate(shingles))
        self.places = [np.searchsorted(self.shingles, s) for s in shingles]
        self.sizes = sorted({min(SHINGLE, n) for n in self.lengths.tolist()})

    def order(self, counts: np.ndarray) -> None:
        """Choose each window's rarest shingle; a window with one that never occurs is dropped."""
        rarest = np.array([int(np.argmin(counts[p])) for p in self.places])
        token = np.array([p[r] for p, r in zip(self.places, rarest)])
        keep = np.array([counts[p].min() > 0 for p in self.places], bool)
        by = np.flatnonzero(keep)[np.argsort(self.shingles[token[keep]], kind="stable")]
        self.prefix, self.offset = self.shingles[token[by]], rarest[by]
        self.items, self.lengths, self.hashes = self.items[by], self.lengths[by], self.hashes[by]
        self.windows = [self.windows[i] for i in by.tolist()]
        self.places = self.shingles = None


def _count_shingles(block):
    def count(batches):
        shingles, total = block.value.shingles, np.zeros(len(block.value.shingles), np.int64)
        for batch in batches:
            for _, words, ends in word_chunks(batch, split_words):
                h, left = hash_words(words), left_in_row(ends)
                for size in block.value.sizes:
                    found = rolling(h, size)[left[:max(0, len(h) - size + 1)] >= size]
                    place = np.minimum(np.searchsorted(shingles, found), len(shingles) - 1)
                    total += np.bincount(place[shingles[place] == found], minlength=len(shingles))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(total[at])], ["shingle", "n"])
    return count


def _search(block):
    def search(batches):
        b = block.value
        for batch in batches:
            ids, text_keys = (batch.column(c).to_numpy() for c in ("id", "text_key"))
            for rows, words, ends in word_chunks(batch, split_words):
                h, left = hash_words(words), left_in_row(ends)
                begins = np.concatenate([[0], ends[:-1]])
                found: dict[int, tuple[set, set]] = {}
                for size in b.sizes:
                    shingle = rolling(h, size)
                    low, high = np.searchsorted(b.prefix, shingle), np.searchsorted(b.prefix, shingle, side="right")
                    at = np.flatnonzero(high > low)
                    n = (high - low)[at]
                    which = np.repeat(low[at] - np.cumsum(n) + n, n) + np.arange(n.sum())
                    end = np.repeat(at, n)
                    row = np.searchsorted(ends, end, side="right")
                    start = end - b.offset[which]
                    fits = (start >= begins[row]) & (np.minimum(SHINGLE, b.lengths[which]) == size)
                    fits[fits] = left[start[fits]] >= b.lengths[which[fits]]
                    for r, s, w in zip(row[fits].tolist(), start[fits].tolist(), which[fits].tolist()):
                        length = int(b.lengths[w])
                        if b" ".join(words[s:s + length]) == b.windows[w]:
                            hit, items = found.setdefault(r, (set(), set()))
                            hit.update(range(s - int(begins[r]), s - int(begins[r]) + length))
                            items.add(int(b.items[w]))
                at = list(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[rows[at]] if at else [], pa.int64()), pa.array(text_keys[rows[at]] if at else [], pa.int64()),
                     pa.array([sorted(found[r][0]) for r in at], pa.list_(pa.int32())), pa.array([sorted(found[r][1]) for r in at], pa.list_(pa.int64()))],
                    ["id", "text_key", "hit_words", "items"])
    return search


def _count_words(batches):
    for batch in batches:
        n = [len(split_words(t.as_py() or b"")) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_key"), pa.array(n, pa.int64())], ["id", "text_key", "n_words"])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, hit_words, items), one row per document.

    ``hit_words`` lists the positions of words inside benchmark windows and
    ``items`` the items these windows belong to; both are empty arrays without a
    hit. An item with fewer words than a window is one window; one without words
    or without an id is skipped. Texts that are null or have no words have no hits.
    Other columns of either table are not read.
    """
    spark = docs.sparkSession
    rows = keyed(docs, id_col, text_col)
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).cast("binary").alias("text")).filter("id is not null")
    windows = cut(items.mapInArrow(_item_windows(window), "item long, window binary").distinct())
    blocks = windows.count() // BLOCK + 1
    found = []
    for part in range(blocks):
        listed = windows.filter(F.pmod(F.xxhash64("window"), F.lit(blocks)) == part).orderBy("window", "item").collect()
        if not listed:
            continue
        block = Windows([r["item"] for r in listed], [bytes(r["window"]) for r in listed])
        counts = np.zeros(len(block.shingles), np.int64)
        for at, n in rows.select("text").mapInArrow(_count_shingles(spark.sparkContext.broadcast(block)), "shingle long, n long").groupBy("shingle").agg(F.sum("n")).collect():
            counts[at] = n
        block.order(counts)
        if len(block.prefix):
            found.append(rows.mapInArrow(_search(spark.sparkContext.broadcast(block)), "id long, text_key long, hit_words array<int>, items array<long>"))
    counted = rows.mapInArrow(_count_words, "id long, text_key long, n_words long")
    none = [F.array().cast("array<int>").alias("hit_words"), F.array().cast("array<long>").alias("items")]
    if not found:
        return counted.select(real_id().alias("doc_id"), "n_words", *none)
    merged = reduce(DataFrame.unionByName, found).groupBy("id", "text_key").agg(*(F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("hit_words", "items")))
    return (counted.join(merged, ["id", "text_key"], "left")
            .select(real_id().alias("doc_id"), "n_words", F.coalesce("hit_words", none[0]).alias("hit_words"), F.coalesce("items", none[1]).alias("items")))


def contaminated_documents(spark, path: str) -> DataFrame:
    """How much of every document lies inside benchmark passages, and of which items."""
    hits = benchmark_hits(spark.read.parquet(f"{path}/documents.parquet"), spark.read.parquet(f"{path}/benchmark.parquet"))
    named = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return hits.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(named, 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"))
