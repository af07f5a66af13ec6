"""Helpers shared by the corpus operators: row keys, word hashes, lineage cuts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendline.session import checkpoint_dir

#: Stands for a missing document id where ids are compared: it sorts last.
NO_ID = 2**63 - 1
#: Words that a task holds as Python objects at a time.
CHUNK_WORDS = 500_000


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and continue from the files."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def keyed(docs: DataFrame, id_col: str, text_col: str, *more: str) -> DataFrame:
    """(id, text_key, text) and the columns ``more``: rows that repeat an id stay apart through a hash of
    their text; a missing id becomes ``NO_ID``."""
    text = F.col(text_col)
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.xxhash64(text).alias("text_key"), text.cast("binary").alias("text"), *more)


#: Ids that are sent to every task at most (8 bytes a column each); more are joined by a shuffle.
SENT_IDS = 2_000_000


def with_sent(ids: DataFrame) -> DataFrame:
    """``ids`` (numbers in one or two columns), marked to be sent to every task if they are few enough."""
    ids = cut(ids.distinct())
    return F.broadcast(ids) if ids.count() <= SENT_IDS else ids


#: Text of a table that is sent to every task at most.
SENT_BYTES = 2**24


def if_small(table: DataFrame) -> DataFrame:
    """A written ``table``, marked to be sent to every task if all its values as text are short enough."""
    size = table.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(table) if size <= SENT_BYTES else table


def real_id(col: str = "id") -> Column:
    return F.when(F.col(col) != NO_ID, F.col(col))


def word_chunks(batch: pa.RecordBatch, split=lambda text: text.split(),
                most: int = CHUNK_WORDS) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray]]:
    """(rows, words, ends) for runs of a batch's rows with about ``most`` words.

    ``bytes.split()`` cuts at space and the five ASCII control spaces only, so
    other Unicode spaces stay inside words. ``ends[i]`` is where row i's words end.
    """
    words: list[bytes] = []
    rows, ends = [], []
    for row, text in enumerate(batch.column("text")):
        value = text.as_py()
        if value:
            words += split(value)
        rows.append(row)
        ends.append(len(words))
        if len(words) >= most:
            yield np.array(rows), words, np.array(ends)
            words, rows, ends = [], [], []
    if rows:
        yield np.array(rows), words, np.array(ends)


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def rolling(h: np.ndarray, k: int) -> np.ndarray:
    """One hash for each sequence of ``k`` consecutive values of ``h``."""
    n = max(0, len(h) - k + 1)
    out = np.full(n, k, np.uint64)
    for j in range(k):
        out = out * np.uint64(0x9E3779B97F4A7C15) + h[j:j + n]
    return mix(out)


def left_in_row(ends: np.ndarray) -> np.ndarray:
    """For each word, how many words its row has from there on."""
    total = int(ends[-1]) if len(ends) else 0
    sizes = np.diff(ends, prepend=0)
    return np.repeat(ends, sizes) - np.arange(total)
