"""Near-duplicate documents by 64-bit fingerprints of their word shingles (SimHash).

Fingerprints that differ in few bits are found through bit counts. A fingerprint is
cut into segments of two bits and becomes the list of their bit counts. The Manhattan
distance of two such lists is never above the number of differing bits, so it can rule
pairs out. If three bits differ at most, one half of the fingerprint differs in one
bit at most, and that half's bit counts are equal or differ by one in one segment.
So each half lists its own cell of bit counts and those one step above, and only
fingerprints that meet in a cell are compared bit by bit.

Equal fingerprints are one before they meet others. No fingerprint has more than
43,744 others within three bits, however many copies a document has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendline.llm.common import NO_ID, keyed, left_in_row, real_id, word_chunks
from trendline.llm.components import components, cut

SHINGLE, SEED = 3, 42
#: Most differing bits of linked fingerprints. The cells below hold for three at most.
DIFFERING = 3
#: Every second bit of a half: the low bit of each segment.
LOW_BITS = 0x55555555


def _lower_split(text: bytes) -> list[bytes]:
    return text.lower().split()


def _hashes(shingles) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)


def _bits(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)


def fingerprints(words: list[bytes], ends: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Each row's fingerprint: a bit is set if more than half of the row's shingle hashes have it.

    Shingles count as often as they occur. A row of fewer words is one shingle, and
    one without words has the fingerprint zero.
    """
    begins = np.concatenate([[0], ends[:-1]])
    counts = np.maximum(ends - begins - size + 1, 0)
    windows = _hashes(map(b" ".join, zip(*(words[i:] for i in range(size)))))
    hashes = windows[left_in_row(ends)[:len(windows)] >= size]
    out = np.zeros((len(ends), 64), bool)
    full = np.flatnonzero(counts)
    if len(full):
        ones = np.add.reduceat(_bits(hashes), (np.cumsum(counts) - counts)[full], axis=0, dtype=np.int32)
        out[full] = 2 * ones > counts[full, None]
    for row in np.flatnonzero((ends > begins) & (counts == 0)):
        out[row] = _bits(_hashes([b" ".join(words[begins[row]:ends[row]])]))
    return np.packbits(out, axis=1).view(">u8").ravel().astype(np.uint64)


def _fingerprint(size: int):
    def fingerprint(batches):
        for batch in batches:
            ids = batch.column("id")
            for rows, words, ends in word_chunks(batch, _lower_split):
                found = fingerprints(words, ends, size).view(np.int64)
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), pa.array(found)], ["id", "fingerprint"])
    return fingerprint


def close_pairs(distinct: DataFrame) -> DataFrame:
    """(a, b): pairs of the distinct values in ``fingerprint`` that differ in ``DIFFERING`` bits at most."""
    bits = distinct.select("fingerprint", F.expr("posexplode(array(fingerprint & 4294967295L, shiftrightunsigned(fingerprint, 32))) as (half, bits)"))
    halves = bits.select("fingerprint", "half", F.expr(f"(bits & {LOW_BITS}L) + (shiftright(bits, 1) & {LOW_BITS}L)").alias("cell"))
    # A segment counts two at most, which is its high bit; only smaller counts have a step above.
    above = "transform(filter(sequence(0, 30, 2), i -> (shiftright(cell, i) & 2L) = 0), i -> cell + shiftleft(1L, i))"
    reached = halves.select(F.col("fingerprint").alias("b"), "half", F.explode(F.expr(f"concat(array(cell), {above})")).alias("cell"))
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return (halves.withColumnRenamed("fingerprint", "a").join(reached, ["half", "cell"])
            .filter(differing.between(1, DIFFERING)).select("a", "b"))


def simhash_duplicates(docs: DataFrame, shingle: int = SHINGLE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id), one row per input row.

    Words are cut at ASCII white space after lower-casing A-Z. ``fingerprint`` has 16
    hexadecimal digits. Documents whose fingerprints differ in three bits at most are
    linked, and ``component_id`` is the smallest id reachable through links. Texts that
    are null or have no words share the fingerprint zero and are linked like others.
    Rows that repeat an id are documents of their own; a row without an id is linked
    too, but names no component, so ``component_id`` is null where no id is reachable.
    Other columns are not read.
    """
    rows = keyed(docs, id_col, text_col).select("id", "text")
    signed = cut(rows.mapInArrow(_fingerprint(shingle), "id long, fingerprint long"))
    distinct = cut(signed.groupBy("fingerprint").agg(F.min("id").alias("first")))
    parts = components(close_pairs(distinct.select("fingerprint")))
    placed = distinct.join(parts.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").withColumn("part", F.coalesce("component", "fingerprint"))
    placed = cut(placed.select("fingerprint", "part", "first"))
    smallest = placed.groupBy("part").agg(F.min("first").alias("component"))
    found = cut(placed.join(smallest, "part").select("fingerprint", "component"))
    return signed.join(found, "fingerprint").select(
        real_id().alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.when(F.col("component") != NO_ID, F.col("component")).alias("component_id"))


def fingerprint_groups(spark, path: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_duplicates(spark.read.parquet(f"{path}/documents.parquet"))
