"""Near-duplicate documents by min-max hashing of their word shingles.

Each permutation of the shingles gives two signature values, its minimum and
its maximum, so a signature costs half the hash evaluations of plain MinHash.
Documents that agree in all values of a band are candidates; their full shingle
sets decide. With 40 bands of 6 values, two sets of similarity 0.8 miss each
other with a probability of 5 in a million, and more similar ones less often.

A band's bucket can hold a very large group of copies, so its members aren't
paired with each other. Equal sets are first reduced to one document. Then each
member is compared with the smallest of its bucket. Where that leaves a bucket
in several components, the members outside its largest one may still be linked
with others. Each set lists its rarest shingles, so many that two sets without a
common one can't be similar enough, and only those that have one are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendline.llm.common import NO_ID, cut, hash_words, keyed, mix, real_id, rolling, word_chunks
from trendline.llm.components import components

BANDS, PERMUTATIONS_PER_BAND = 40, 3
SHINGLE, PERCENT = 5, 80
#: Shingles are ordered by how often their share of so many counters was hit.
COUNTERS = 2**17


def shingle_sets(words: list[bytes], ends: np.ndarray, size: int):
    """Each row's sorted distinct shingle hashes; a row of fewer words is one shingle."""
    h = hash_words(words)
    whole = rolling(h, size)
    begin = 0
    for end in ends.tolist():
        if end - begin >= size:
            yield np.unique(whole[begin:end - size + 1])
        else:
            yield rolling(h[begin:end], end - begin) if end > begin else h[:0]
        begin = end


def _lower_split(text: bytes) -> list[bytes]:
    return text.lower().split()


def band_keys(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    low = np.full(len(factors), 2**64 - 1, np.uint64)
    high = np.zeros(len(factors), np.uint64)
    for at in range(0, len(shingles), 4096):
        permuted = np.multiply.outer(factors, shingles[at:at + 4096]) + shifts[:, None]
        low, high = np.minimum(low, permuted.min(axis=1)), np.maximum(high, permuted.max(axis=1))
    values = np.stack([low, high], axis=1).reshape(BANDS, -1)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in values.T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key.view(np.int64)


def _sign(size: int):
    def sign(batches):
        draw = np.random.default_rng(1)
        factors, shifts = (draw.integers(0, 2**64, BANDS * PERMUTATIONS_PER_BAND, np.uint64) | np.uint64(1) for _ in range(2))
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for rows, words, ends in word_chunks(batch, _lower_split):
                n, sums, bands = [], [], []
                for shingles in shingle_sets(words, ends, size):
                    n.append(len(shingles))
                    sums.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                    bands.append(band_keys(shingles, factors, shifts) if len(shingles) else None)
                halves = np.frombuffer(b"".join(sums), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(n, pa.int64()), pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(bands, pa.list_(pa.int64()))],
                                                 ["id", "n_shingles", "set_a", "set_b", "bands"])
    return sign


def _compare(size: int, percent: int):
    def compare(batches):
        for batch in batches:
            a, b, linked = batch.column("a"), batch.column("b"), []
            known: dict = {}
            for left, right in zip(batch.column("text_a"), batch.column("text_b")):
                sets = []
                for text in (left.as_py(), right.as_py()):
                    if text not in known:
                        if len(known) > 50:
                            known.clear()
                        words = _lower_split(text)
                        known[text] = next(shingle_sets(words, np.array([len(words)]), size))
                    sets.append(known[text])
                both = len(np.intersect1d(*sets, assume_unique=True))
                linked.append(100 * both >= percent * (len(sets[0]) + len(sets[1]) - both))
            kept = pa.array(linked, pa.bool_())
            yield pa.RecordBatch.from_arrays([a.filter(kept), b.filter(kept)], ["a", "b"])
    return compare


def confirmed(texts: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of ids whose full shingle sets are similar enough."""
    return cut(pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
               .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
               .select("a", "b", "text_a", "text_b").mapInArrow(_compare(size, percent), "a long, b long"))


def _sets_of(batches, size: int):
    for batch in batches:
        ids = batch.column("id").to_numpy()
        for rows, words, ends in word_chunks(batch, _lower_split):
            yield ids[rows], list(shingle_sets(words, ends, size))


def _count_shingles(size: int):
    def count(batches):
        total = np.zeros(COUNTERS, np.int64)
        for _, sets in _sets_of(batches, size):
            total += np.bincount((np.concatenate(sets) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["counter", "n"])
    return count


def _rarest(size: int, percent: int, counts):
    def rarest(batches):
        for ids, sets in _sets_of(batches, size):
            chosen = []
            for shingles in sets:
                count = counts.value[(shingles % np.uint64(COUNTERS)).astype(np.int64)]
                needed = len(shingles) * (100 - percent) // 100 + 1
                chosen.append(shingles[np.lexsort((shingles, count))[:needed]].view(np.int64))
            places = np.concatenate([np.arange(len(c)) for c in chosen])
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, [len(c) for c in chosen])), pa.array(np.concatenate(chosen)), pa.array(places)], ["id", "shingle", "place"])
    return rarest


def rare_shingles(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(id, shingle, place): each set's rarest shingles, the rarest at place 0. Sets that
    share none of these are less similar than ``percent``."""
    counts = np.zeros(COUNTERS, np.int32)
    summed = texts.mapInArrow(_count_shingles(size), "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    counts[summed["counter"]] = np.minimum(summed["n"], 2**31 - 1)
    return texts.mapInArrow(_rarest(size, percent, texts.sparkSession.sparkContext.broadcast(counts)), "id long, shingle long, place long")


def similar_size(percent: int):
    """Sets whose sizes differ more than this can't be similar enough."""
    return 100 * F.least("n", "other_n") >= percent * F.greatest("n", "other_n")


def near_duplicate_links(rows: DataFrame, signed: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b): links that connect every group of near duplicates."""
    filled = signed.filter((F.col("n_shingles") > 0) & (F.col("id") != NO_ID))
    first = cut(filled.groupBy("set_a", "set_b").agg(F.min("id").alias("first")))
    sets = filled.join(first, ["set_a", "set_b"])
    copies = sets.filter("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    members = sets.filter("id = first").select("id", F.col("n_shingles").alias("n"), F.explode("bands").alias("band"))
    leaders = cut(members.groupBy("band").agg(F.min("id").alias("leader"), F.min_by("n", "id").alias("other_n"), F.max("id").alias("last"))
                  .filter("leader < last").drop("last"))
    met = cut(members.join(leaders, "band").filter("id <> leader"))
    ids = met.select("id").union(met.select("leader")).distinct()
    texts = cut(rows.filter(F.col("text").isNotNull()).select("id", "text").join(ids, "id", "left_semi"))
    links = confirmed(texts, met.filter(similar_size(percent)).select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct(), size, percent)

    # All members know their leader now. A bucket's largest part needs no links within;
    # the others' members may be linked with anyone outside their own part.
    parts = cut(components(links))
    met = cut(met.join(parts, "id", "left").select("band", "id", "n", F.coalesce("component", "id").alias("part")))
    split = cut(met.groupBy("band", "part").agg(F.count("*").alias("size")).groupBy("band")
                .agg(F.max_by("part", F.struct("size", "part")).alias("main"), F.count("*").alias("parts")).filter("parts > 1"))
    unsure = cut(met.join(split, "band").groupBy("id", "n", "part").agg(F.max(F.col("part") != F.col("main")).alias("apart")))
    if not unsure.isEmpty():
        rare = cut(rare_shingles(texts, size, percent).join(unsure, "id"))
        # Of two similar sets, the smaller has the first common shingle near its start, and
        # enough shingles follow in both.
        smaller = rare.filter(F.col("place") * (100 + percent) <= F.col("n") * (100 - percent))
        larger = rare.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("id", "n", "part", "apart", "place")))
        follow = F.least(F.col("n") - F.col("place"), F.col("other_n") - F.col("other_place"))
        late = cut(smaller.join(larger, "shingle")
                   .filter((F.col("part") != F.col("other_part")) & (F.col("apart") | F.col("other_apart")) & (F.struct("n", "id") < F.struct("other_n", "other_id"))
                           & similar_size(percent) & (follow * (100 + percent) >= percent * (F.col("n") + F.col("other_n"))))
                   .select(F.col("id").alias("a"), F.col("other_id").alias("b")).distinct())
        links = links.union(confirmed(texts, late, size, percent))
    return links.union(copies)


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept), one row per input row.

    Words are cut at ASCII white space after lower-casing A-Z. Texts without
    words have no shingles and no links. ``component_id`` is the smallest id
    reachable through links and ``kept`` marks that document. Rows that share an
    id share a component. A row without an id links with nothing: its
    ``component_id`` is null and it is kept. Other columns are not read.
    """
    rows = keyed(docs, id_col, text_col)
    signed = cut(rows.mapInArrow(_sign(shingle), "id long, n_shingles long, set_a long, set_b long, bands array<long>"))
    parts = cut(components(near_duplicate_links(rows, signed, shingle, percent)))
    component = F.when(F.col("id") != NO_ID, F.coalesce("component", "id"))
    return (signed.select("id", "n_shingles").join(parts, "id", "left")
            .select(real_id().alias("doc_id"), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))


def two_word_duplicates(spark, path: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{path}/documents.parquet"), shingle=2)
