"""Remove passages that an earlier document already holds.

A window is ``window`` consecutive words. A word goes if a window over it also
starts in a document with a smaller id. Windows are compared as text, in buckets:

1. The minimiser of a window is the smallest hash among its short word runs.
   Consecutive windows mostly share it, so they travel to the minimiser's
   bucket as one packed string instead of one row each.
2. A bucket sorts the windows of each minimiser. Of equal windows, all but
   those of the smallest document id are repeats.
3. Minimisers of very common passages would fill one bucket. The commonest are
   listed first (a list of fixed length); their windows are counted by hash,
   each task sending one row per distinct window, and looked up where they lie.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendline.llm.common import (cut, hash_words, keyed, left_in_row, mix, real_id, rolling,
                                  word_chunks)

WINDOW = 50
#: Words of a minimiser.
CORE = 6
#: A minimiser with more runs than this is common; so many of them are listed at most.
COMMON_RUNS, COMMON_LISTED = 1_000, 100_000
#: Runs in a bucket (about 450 bytes each), and windows of one run at most.
BUCKET_RUNS, RUN_WINDOWS = 60_000, 256
#: Common repeated windows that a task looks up at a time (24 bytes each).
LOOKUP_WINDOWS = 2_000_000


def minimisers(words: list[bytes], ends: np.ndarray, window: int):
    """(hashes of words, minimiser of each window start, whether a whole window starts there)."""
    h = hash_words(words)
    core = min(CORE, window)
    low, span = rolling(h, core), window - core + 1
    width = 1
    while width * 2 <= span:
        low = np.minimum(low[:-width], low[width:]) if len(low) > width else low[:0]
        width *= 2
    if (rest := span - width):
        low = np.minimum(low[:-rest], low[rest:]) if len(low) > rest else low[:0]
    return h, low, left_in_row(ends)[:len(low)] >= window


def runs_of(low: np.ndarray, whole: np.ndarray):
    """First and last window of each run of whole windows with one minimiser."""
    at = np.arange(len(low))
    new = np.ones(len(low), bool)
    new[1:] = (low[1:] != low[:-1]) | ~whole[:-1]
    new |= at % RUN_WINDOWS == 0
    first = at[new & whole]
    last = np.ones(len(low), bool)
    last[:-1] = new[1:] | ~whole[1:]
    return first, at[last & whole]


def _count_runs(window: int):
    def count(batches):
        for batch in batches:
            for _, words, ends in word_chunks(batch):
                _, low, whole = minimisers(words, ends, window)
                first, _ = runs_of(low, whole)
                keys, n = np.unique(low[first], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)],
                                                 ["minimiser", "runs"])
    return count


def _pack_runs(window: int, buckets: int, common: np.ndarray):
    def pack(batches):
        press = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            ids, text_keys = (batch.column(c).to_numpy() for c in ("id", "text_key"))
            for rows, words, ends in word_chunks(batch):
                _, low, whole = minimisers(words, ends, window)
                first, last = runs_of(low, whole)
                kept = ~np.isin(low[first].view(np.int64), common)
                first, last = first[kept], last[kept]
                key = low[first]
                bucket = (key % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                row = np.searchsorted(ends, first, side="right")
                start = first - np.where(row > 0, ends[row - 1], 0)
                out = {c: [] for c in ("bucket", "minimisers", "ids", "text_keys", "starts", "packed")}
                for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                    if len(part):
                        strings = [b" ".join(words[a:b + window]) for a, b in zip(first[part].tolist(), last[part].tolist())]
                        out["bucket"].append(int(bucket[part[0]]))
                        out["minimisers"].append(key[part].view(np.int64))
                        out["ids"].append(ids[rows[row[part]]])
                        out["text_keys"].append(text_keys[rows[row[part]]])
                        out["starts"].append(start[part])
                        out["packed"].append(press.compress(b"\n".join(strings)))
                longs = pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, t) for v, t in zip(out.values(), (pa.int64(), longs, longs, longs, longs, pa.binary()))], list(out))
    return pack


def windows_of(run: bytes, window: int) -> list[bytes]:
    spaces = np.flatnonzero(np.frombuffer(run, np.uint8) == 32)
    begin = [0, *(spaces + 1).tolist()]
    return [run[a:b] for a, b in zip(begin, [*spaces[window - 1:].tolist(), len(run)])]


SPANS = "id long, text_key long, start long, stop long"


def _spans(ids, text_keys, starts, window: int) -> pa.Table:
    """Join marked windows that touch into one span; input in text order."""
    ids, text_keys, starts = (np.asarray(x, np.int64) for x in (ids, text_keys, starts))
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (text_keys[1:] != text_keys[:-1]) | (starts[1:] != starts[:-1] + 1)
    last = np.roll(new, -1)
    if len(last):
        last[-1] = True
    return pa.table({"id": ids[new], "text_key": text_keys[new], "start": starts[new], "stop": starts[last] + window})


def _sort_bucket(window: int):
    def find(table: pa.Table) -> pa.Table:
        key, ids, text_keys, starts = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("minimisers", "ids", "text_keys", "starts"))
        runs = [s for x in table.column("packed") for s in zstandard.decompress(x.as_py()).split(b"\n")]
        order = np.lexsort((starts, text_keys, ids, key))
        found = ([], [], [])
        for part in np.split(order, np.flatnonzero(np.diff(key[order])) + 1):
            if not len(part) or ids[part[0]] == ids[part[-1]]:
                continue
            windows, of = [], []
            for r in part.tolist():
                own = windows_of(runs[r], window)
                of += [(r, i) for i in range(len(own))]
                windows += own
            repeated, first, before = [], None, None
            for at in sorted(range(len(windows)), key=windows.__getitem__):  # stable: smallest id first
                if windows[at] != before:
                    before, first = windows[at], ids[of[at][0]]
                elif ids[of[at][0]] > first:
                    repeated.append(at)
            for at in sorted(repeated):
                r, i = of[at]
                for to, value in zip(found, (ids[r], text_keys[r], starts[r] + i)):
                    to.append(value)
        return _spans(*found, window)
    return find


def window_keys(h: np.ndarray, window: int, at: np.ndarray) -> np.ndarray:
    """128 bits for each window start ``at``, as two columns: enough to tell any number of windows apart."""
    return np.stack([rolling(x, window)[at].view(np.int64) for x in (h, mix(h))], axis=1)


def _common_windows(window: int, common: np.ndarray):
    """For each task's distinct windows under a common minimiser: smallest and largest id."""
    def count(batches):
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for rows, words, ends in word_chunks(batch):
                h, low, whole = minimisers(words, ends, window)
                at = np.flatnonzero(whole & np.isin(low.view(np.int64), common))
                key, of = window_keys(h, window, at), ids[rows[np.searchsorted(ends, at, side="right")]]
                order = np.lexsort((of, key[:, 1], key[:, 0]))
                key, of = key[order], of[order]
                new = np.ones(len(key), bool)
                new[1:] = (key[1:] != key[:-1]).any(1)
                last = np.roll(new, -1)
                yield pa.RecordBatch.from_arrays([pa.array(key[new, 0]), pa.array(key[new, 1]), pa.array(of[new]), pa.array(of[last])], ["w", "w2", "lo", "hi"])
    return count


def _look_up(window: int, common: np.ndarray, listed):
    def find(batches):
        keys, first = listed.value
        for batch in batches:
            ids, text_keys = (batch.column(c).to_numpy() for c in ("id", "text_key"))
            for rows, words, ends in word_chunks(batch):
                h, low, whole = minimisers(words, ends, window)
                at = np.flatnonzero(whole & np.isin(low.view(np.int64), common))
                key = window_keys(h, window, at)
                place = np.minimum(np.searchsorted(keys[:, 0], key[:, 0]), len(keys) - 1)
                # Windows that share the first 64 bits stand side by side.
                while len(beyond := np.flatnonzero((keys[place] != key).any(1) & (place + 1 < len(keys))
                                                   & (keys[np.minimum(place + 1, len(keys) - 1), 0] == key[:, 0]))):
                    place[beyond] += 1
                row = np.searchsorted(ends, at, side="right")
                of = ids[rows[row]]
                hit = (keys[place] == key).all(1) & (of > first[place])
                start = at - np.where(row > 0, ends[row - 1], 0)
                yield from _spans(of[hit], text_keys[rows[row]][hit], start[hit], window).to_batches()
    return find


def repeated_spans(rows: DataFrame, window: int = WINDOW) -> DataFrame:
    """(id, text_key, start, stop): word spans of ``keyed`` rows that a smaller id holds too."""
    spark = rows.sparkSession
    counts = cut(rows.select("text").mapInArrow(_count_runs(window), "minimiser long, runs long")
                 .groupBy("minimiser").agg(F.sum("runs").alias("runs")))
    total = counts.agg(F.sum("runs")).first()[0] or 0
    top = counts.filter(F.col("runs") > COMMON_RUNS).orderBy(F.desc("runs"), "minimiser").limit(COMMON_LISTED)
    common = np.sort(np.array([r[0] for r in top.select("minimiser").collect()], np.int64))
    buckets = total // BUCKET_RUNS + 1
    spans = (rows.mapInArrow(_pack_runs(window, buckets, common), "bucket long, minimisers array<long>, ids array<long>, text_keys array<long>, starts array<long>, packed binary")
             .groupBy("bucket").applyInArrow(_sort_bucket(window), SPANS))
    if len(common):
        repeated = cut(rows.mapInArrow(_common_windows(window, common), "w long, w2 long, lo long, hi long")
                       .groupBy("w", "w2").agg(F.min("lo").alias("first"), F.max("hi").alias("last"))
                       .filter("first < last").select("w", "w2", "first"))
        blocks = repeated.count() // LOOKUP_WINDOWS + 1
        for block in range(blocks):
            part = repeated.filter(F.pmod(F.xxhash64("w"), F.lit(blocks)) == block).toPandas().sort_values("w")
            if len(part):
                listed = spark.sparkContext.broadcast((part[["w", "w2"]].to_numpy(), part["first"].to_numpy()))
                spans = spans.unionByName(rows.mapInArrow(_look_up(window, common, listed), SPANS))
    return spans


def _keep(batches):
    for batch in batches:
        n_words, n_removed, kept = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            words = (text.as_py() or b"").split()
            gone = np.zeros(len(words), bool)
            for span in spans.as_py() or ():
                gone[span["start"]:span["stop"]] = True
            n_words.append(len(words))
            n_removed.append(int(gone.sum()))
            kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g]) if n_removed[-1] else b" ".join(words))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                                         ["id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text), one row per input row.

    ``kept_text`` joins the kept words by one space. A missing or empty text has
    no words. Rows that share an id never remove each other's words; a missing
    id counts as larger than all others. Columns other than the two named are
    not read.
    """
    rows = keyed(docs, id_col, text_col)
    spans = repeated_spans(rows, window).groupBy("id", "text_key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return (rows.join(spans, ["id", "text_key"], "left").select("id", "text", "spans")
            .mapInArrow(_keep, "id long, n_words long, n_removed long, kept_text string")
            .select(real_id().alias("doc_id"), "n_words", "n_removed", "kept_text"))


def repeated_passages(spark, path: str) -> DataFrame:
    """What passage removal leaves of every document, with a digest of the kept text."""
    kept = remove_repeated_passages(spark.read.parquet(f"{path}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
