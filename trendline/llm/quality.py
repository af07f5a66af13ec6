"""Judge text quality by perplexity under modified Kneser-Ney models of characters.

The model of good text counts runs of ``ORDER`` characters in trusted documents; a
second one counts them in unwanted documents, if any are named.

A run is a number: 12 bits for each character. The counts are dealt into shards by the
two characters before the last. All longer contexts of a run, and all longer endings
that it backs off to, then lie in its own shard. What is shorter, pairs and single
characters, is a table of limited size that every shard gets.

To score, neighbouring documents form blocks. A block sends each shard the distinct runs
that it holds, which are far fewer than its characters, and gets their probabilities
back. Some trusted documents stay out of the counts: the perplexities that they reach set
each language's limit.

A few insults hardly move the mean over a long text. So each word is also judged on
its own, and only what speaks clearly for unwanted text adds up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendline.llm.common import keyed, real_id, with_sent
from trendline.llm.components import cut

ORDER = 5
#: Bits of a character. Those below ``EXACT`` keep their code point; the rest share the remaining values.
BITS, EXACT = 12, 2**11
#: Text bytes in a block, and characters handled at a time.
BLOCK_BYTES, PIECE = 2**25, 2**19
#: Stands before each text (ASCII "start of text").
START = "\x02"
#: Probability of a character before anything is known: about so many exist.
ANY = 1 / 150_000
#: One of so many listed documents sets limits instead of being counted.
FOLDS = 4
#: Quantile of trusted documents that is the limit, and the room left above a perplexity.
QUANTILE, SLACK = 0.995, 1.05
#: With fewer held-out documents, a language takes the limit on the ratio from all languages.
FEW = 200
MODELS = ("good", "bad")
#: A word counts by how far its log ratio exceeds ``CLEAR``. So many neutral words are added, as short texts vary more.
CLEAR, NEUTRAL = 2.0, 20
#: Quantile for that score, and the held-out documents that a language needs for its own limit. The
#: limit lies half-way to what all but ``MISSED`` of the held-out unwanted documents reach, if that is more.
WORD_QUANTILE, WORD_FEW, MISSED = 0.98, 50, 0.05
#: Whether a character is white space; none is above U+3000.
BLANK = np.array([chr(c).isspace() for c in range(0x3002)])


def pieces(texts: pa.Array) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Lists of (row, characters) with about ``PIECE`` characters; each entry has ``ORDER - 1``
    characters more in front, ``START`` where a text begins. Texts without characters have none."""
    held, size = [], 0
    for row, text in enumerate(texts):
        if value := text.as_py():
            text = value.decode("utf-8", "replace")
            points = np.frombuffer((START * (ORDER - 1) + text).encode("utf-32-le"), np.uint32)
            for at in range(0, len(text), PIECE):
                held.append((row, points[at:at + PIECE + ORDER - 1]))
                size += len(held[-1][1])
                if size >= PIECE:
                    yield held
                    held, size = [], 0
    if held:
        yield held


def runs_of(held: list[tuple[int, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(the run that ends at each character, whether a word begins there, first character of each piece)."""
    points = np.concatenate([p for _, p in held])
    symbols = np.where(points < EXACT, points, EXACT + points % EXACT).astype(np.int64)
    run = np.zeros(len(points) - ORDER + 1, np.int64)
    for i in range(ORDER):
        run = run << BITS | symbols[i:len(run) + i]
    blank = BLANK[np.minimum(points, len(BLANK) - 1)]
    sizes = np.array([len(p) for _, p in held]) - (ORDER - 1)
    inside = np.repeat(np.tile([True, False], len(held)), np.stack([sizes, np.full(len(held), ORDER - 1)], axis=1).ravel())[:len(run)]
    first = np.cumsum(sizes) - sizes
    begins = (blank[ORDER - 2:-1] & ~blank[ORDER - 1:])[inside]
    begins[first] = True
    return run[inside], begins, first


def shard_of(run, shards: int):
    """A run's shard, for a column or an array of runs."""
    if isinstance(run, Column):
        return F.shiftright(run, BITS).bitwiseAND(2 ** (2 * BITS) - 1) * 40_503 % 65_521 % shards
    return (run >> BITS & 2 ** (2 * BITS) - 1) * 40_503 % 65_521 % shards


def _count_runs(batches):
    for batch in batches:
        for bad in (False, True):
            for held in pieces(batch.filter(pc.equal(batch.column("bad"), bad)).column("text")):
                runs, n = np.unique(runs_of(held)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array([bad] * len(runs)), pa.array(n)], ["run", "bad", "n"])


class Order:
    """Runs of one length: each one's own probability, and for each context the share left to shorter runs."""

    def __init__(self, runs: np.ndarray, n: np.ndarray, discounts: list[float]):
        less = np.array([0.0, *discounts])[np.minimum(n, 3)]
        self.runs, self.contexts = runs, np.unique(runs >> BITS)
        of = np.searchsorted(self.contexts, runs >> BITS)
        total = np.bincount(of, n, len(self.contexts))
        self.own = (n - less) / total[of]
        self.rest = np.bincount(of, less, len(self.contexts)) / total

    def mixed(self, runs: np.ndarray, below: np.ndarray) -> np.ndarray:
        """Probabilities of ``runs``, given those of the runs without their first character."""
        return _found(self.runs, self.own, runs, 0.0) + _found(self.contexts, self.rest, runs >> BITS, 1.0) * below


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, otherwise: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), otherwise)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, values[place], otherwise)


def _shorter(runs: np.ndarray, length: int) -> np.ndarray:
    return runs & 2 ** (BITS * length) - 1


class Model:
    """What all shards share: discounts for each length, and how many characters precede each pair."""

    def __init__(self, discounts: dict[int, list[float]], pairs: np.ndarray, n: np.ndarray):
        self.discounts = discounts
        singles, m = np.unique(_shorter(pairs, 1), return_counts=True)
        self.low = [Order(singles, m, discounts[1]), Order(pairs, n, discounts[2])]

    def log_probabilities(self, counted: np.ndarray, n: np.ndarray, runs: np.ndarray) -> np.ndarray:
        """Of each run's last character after the others; ``counted`` (sorted) and ``n`` are its shard's counts."""
        orders = []
        for length in range(ORDER, 2, -1):
            orders.append(Order(counted, n, self.discounts[length]))
            counted, n = np.unique(_shorter(counted, length - 1), return_counts=True)
        p = np.full(len(runs), ANY)
        for length, order in enumerate(self.low + orders[::-1], 1):
            p = order.mixed(_shorter(runs, length), p)
        return np.log(p)


def fit(learned: DataFrame) -> tuple[DataFrame, list[Model]]:
    """(run, good, bad) counts of texts (text: binary, bad: boolean), and a model for each of the two.

    The driver gets the pairs of characters, of which there are 2^24 at most.
    """
    count = lambda bad: F.coalesce(F.sum(F.when(F.col("bad") == bad, F.col("n"))), F.lit(0))
    counts = cut(learned.mapInArrow(_count_runs, "run long, bad boolean, n long").groupBy("run").agg(count(False).alias("good"), count(True).alias("bad")))
    discounts: dict = {m: {} for m in MODELS}
    level = counts
    for length in range(ORDER, 0, -1):
        seen = level.agg(*(F.count_if(F.col(m) == i).alias(f"{m}{i}") for m in MODELS for i in range(1, 5))).first()
        for m in MODELS:
            n1, n2, n3, n4 = (max(1, seen[f"{m}{i}"]) for i in range(1, 5))
            y = n1 / (n1 + 2 * n2)
            discounts[m][length] = [min(max(d, 0.05), k - 0.05) for k, d in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3))]
        if length == 2:
            pairs = level.orderBy("run").toPandas()
        # Shorter runs count in how many different contexts they occur.
        level = level.groupBy(F.col("run").bitwiseAND(2 ** (BITS * (length - 1)) - 1).alias("run")).agg(*(F.count_if(F.col(m) > 0).alias(m) for m in MODELS))
    seen = lambda m: pairs[pairs[m] > 0]
    return counts, [Model(discounts[m], seen(m)["run"].to_numpy(np.int64), seen(m)[m].to_numpy(np.int64)) for m in MODELS]


def _blocks(batches) -> Iterator[tuple[int, list[pa.RecordBatch]]]:
    """Runs of batches with about ``BLOCK_BYTES`` of text, each named by a hash of its documents' keys."""
    def named(held):
        keys = b"".join(b.column(c).to_numpy().tobytes() for b in held for c in ("id", "text_key"))
        return xxhash.xxh3_64_intdigest(keys) - 2**63, held
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= BLOCK_BYTES:
            yield named(held)
            held, size = [], 0
    if held:
        yield named(held)


def _packed(batches):
    """One compressed Arrow stream for each block."""
    for block, held in _blocks(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            for batch in held:
                out.write_batch(batch)
        yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block", "rows"])


def _zipped(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def _unzipped(data: pa.Scalar, n: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(data.as_buffer(), n.as_py() * np.dtype(kind).itemsize, "zstd"), kind)


def _list_runs(shards: int):
    def list_runs(batches):
        for block, held in _blocks(batches):
            runs = np.zeros(0, np.int64)
            for batch in held:
                runs = np.unique(np.concatenate([runs, *(pd.unique(runs_of(piece)[0]) for piece in pieces(batch.column("text")))]))
            shard = shard_of(runs, shards)
            runs = runs[np.argsort(shard, kind="stable")]
            found, n = np.unique(shard, return_counts=True)
            parts = [_zipped(np.diff(part, prepend=0)) for part in np.split(runs, np.cumsum(n)[:-1])] if len(found) else []
            yield pa.RecordBatch.from_arrays([pa.array([block] * len(found), pa.int64()), pa.array(found, pa.int64()), pa.array(n, pa.int64()), pa.array(parts, pa.binary())], ["block", "shard", "n", "runs"])
    return list_runs


def _answer(models):
    """A shard's counts meet the runs that blocks ask for; each gets two log probabilities."""
    def answer(asked: pa.Table, counted: pa.Table) -> pa.Table:
        order = np.argsort(counted.column("run").to_numpy())
        runs, counts = counted.column("run").to_numpy()[order], [counted.column(m).to_numpy()[order] for m in MODELS]
        wanted = [np.cumsum(_unzipped(data, n, np.int64)) for data, n in zip(asked.column("runs"), asked.column("n"))]
        known = np.unique(np.concatenate(wanted)) if wanted else np.zeros(0, np.int64)
        values = np.stack([model.log_probabilities(runs[n > 0], n[n > 0], known) for model, n in zip(models.value, counts)], axis=1).astype(np.float32)
        return asked.append_column("values", pa.array([_zipped(values[np.searchsorted(known, w)]) for w in wanted], pa.binary()))
    return answer


def _score(packed: pa.Table, answers: pa.Table) -> pa.Table:
    if not len(packed):
        raise RuntimeError("the documents came in another order when they were read again; write them first")
    parts = list(zip(*(answers.column(c) for c in ("n", "runs", "values"))))
    known = np.concatenate([np.zeros(0, np.int64), *(np.cumsum(_unzipped(runs, n, np.int64)) for n, runs, _ in parts)])
    log_p = np.concatenate([np.zeros((0, 2), np.float32), *(_unzipped(values, pa.scalar(2 * n.as_py()), np.float32).reshape(-1, 2) for n, _, values in parts)])
    order = np.argsort(known)
    known, log_p = known[order], log_p[order].astype(float).T
    texts = pa.concat_tables([pa.ipc.open_stream(rows.as_buffer()).read_all() for rows in packed.column("rows")])
    total, n = np.zeros((len(MODELS), len(texts))), np.zeros(len(texts))
    clear, words = np.zeros(len(texts)), np.zeros(len(texts))
    for held in pieces(texts.column("text")):
        runs, begins, first = runs_of(held)
        rows = np.array([row for row, _ in held])
        np.add.at(n, rows, np.diff(first, append=len(runs)))
        number, distinct = pd.factorize(runs)
        place = np.searchsorted(known, distinct)
        if not len(known) or place.max() == len(known) or (known[place] != distinct).any():
            raise RuntimeError("the documents came in another order when they were read again; write them first")
        found = log_p[:, place[number]]
        for sums, values in zip(total, found):
            np.add.at(sums, rows, np.add.reduceat(values, first))
        begins = np.flatnonzero(begins)
        of = rows[np.searchsorted(first, begins, "right") - 1]
        np.add.at(clear, of, np.maximum(np.add.reduceat(found[1] - found[0], begins) - CLEAR, 0))
        np.add.at(words, of, 1)
    scores = dict(zip(MODELS, -total / n)) | {"unwanted": clear / (words + NEUTRAL)}
    return pa.table({name: texts.column(name) for name in ("id", "text_key", "of")} | scores)


def entropies(texts: DataFrame, counts: DataFrame, models: list[Model]) -> DataFrame:
    """(id, text_key, of, good, bad, unwanted): mean surprise of a text's characters under both
    models, and how clearly its words are unwanted. ``texts`` are read twice."""
    shards = max(1, min(65_521, texts.rdd.getNumPartitions()))
    sent = texts.sparkSession.sparkContext.broadcast(models)
    asked = texts.mapInArrow(_list_runs(shards), "block long, shard long, n long, runs binary")
    answers = asked.groupBy("shard").cogroup(counts.withColumn("shard", shard_of(F.col("run"), shards)).groupBy("shard")).applyInArrow(_answer(sent), "block long, shard long, n long, runs binary, values binary")
    blocks = texts.mapInArrow(_packed, "block long, rows binary")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_score, "id long, text_key long, of string, good double, bad double, unwanted double")


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, unwanted_ids: DataFrame | None = None, quantile: float = QUANTILE, slack: float = SLACK,
                  id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(id, text_key, lang, perplexity, perplexity_limit, ratio, ratio_limit, unwanted, unwanted_limit, good), one row per document.

    ``trusted_ids`` and ``unwanted_ids`` (one column each) name documents to learn
    from. ``ratio`` divides the perplexity by that under the model of unwanted text.
    ``unwanted`` tells how clearly single words are unwanted, spread over all words.
    A document is good if no value is above its limit. ``id`` and ``text_key``
    are those of ``common.keyed``. A null language is one of its own; one with few or no
    held-out trusted documents (``FEW``, ``WORD_FEW``) takes the limits of all languages
    together. ``docs`` are read more than once and must come in the same order, as from files. Texts that are
    null or empty have no perplexity and pass, and without any trusted document all
    pass. Other columns are not read.
    """
    rows = keyed(docs.select(id_col, text_col, F.col(lang_col).cast("string").alias("of")), id_col, text_col, "of")
    texts = rows.filter(F.length("text") > 0)
    ids = lambda named: named.select(F.col(named.columns[0]).cast("long").alias("id")).filter("id is not null")
    trusted, held_out = with_sent(ids(trusted_ids)), F.pmod(F.xxhash64("id"), F.lit(FOLDS)) == 0
    marks = trusted.filter(~held_out).withColumn("bad", F.lit(False))
    if unwanted_ids is not None:
        marks = marks.union(ids(unwanted_ids).filter(~held_out).withColumn("bad", F.lit(True)))
    learned = texts.join(with_sent(marks), "id").select("text", "bad")
    counts, models = fit(learned)
    scores = cut(entropies(texts, counts, models).withColumn("ratio", F.col("good") - F.col("bad")))
    compared = unwanted_ids is not None and not counts.filter("bad > 0").isEmpty()

    # Values are rounded, so that counting equal ones leaves a short list for the exact quantile.
    sample = cut(scores.join(trusted, "id", "left_semi").filter(held_out).select("of", F.round("good", 3).alias("good"), F.round("ratio", 4).alias("ratio"), F.round("unwanted", 4).alias("unwanted")))
    def limit(value: str, *by: str) -> DataFrame:
        share = WORD_QUANTILE if value == "unwanted" else quantile
        counted = sample.groupBy(*by, value).agg(F.count("*").alias("n"))
        return counted.groupBy(*by).agg(F.percentile(value, F.lit(share), F.col("n")).alias(f"{value}_limit"), F.sum("n").alias(f"{value}_n"))
    overall = {v: limit(v).first()[0] for v in ("good", "ratio", "unwanted")}
    reached = None
    if compared:
        reached = scores.join(with_sent(ids(unwanted_ids)), "id", "left_semi").filter(held_out).groupBy(F.round("unwanted", 4).alias("unwanted")).agg(F.count("*").alias("n")).agg(F.percentile("unwanted", F.lit(MISSED), F.col("n"))).first()[0]
    raised = lambda found: F.greatest(found, (found + F.lit(reached).cast("double")) / 2)
    limits = limit("good", "of").withColumnRenamed("of", "lang")
    for v in ("ratio", "unwanted"):
        limits = limits.join(limit(v, "of"), F.col("lang").eqNullSafe(F.col("of"))).drop("of")
    limits = with_sent(limits)
    judged = (scores.join(limits, F.col("of").eqNullSafe(F.col("lang")), "left").select(
        "id", "text_key", F.col("of").alias("lang"), F.exp("good").alias("perplexity"),
        (F.exp(F.coalesce("good_limit", F.lit(overall["good"]).cast("double"))) * slack).alias("perplexity_limit"),
        *(F.when(F.lit(compared), F.exp(value)).alias(name) for name, value in (
            ("ratio", F.col("ratio")), ("ratio_limit", F.when(F.col("ratio_n") >= FEW, F.col("ratio_limit")).otherwise(F.lit(overall["ratio"]).cast("double"))))),
        *(F.when(F.lit(compared), value).alias(name) for name, value in (
            ("unwanted", F.col("unwanted")), ("unwanted_limit", raised(F.when(F.col("unwanted_n") >= WORD_FEW, F.col("unwanted_limit")).otherwise(F.lit(overall["unwanted"]).cast("double"))))))))
    fits = [F.coalesce(F.col(v) <= F.col(f"{v}_limit"), F.lit(True)) for v in ("perplexity", "ratio", "unwanted")]
    empty = rows.filter(F.coalesce(F.length("text"), F.lit(0)) == 0).select("id", "text_key", F.col("of").alias("lang"))
    return judged.withColumn("good", fits[0] & fits[1] & fits[2]).unionByName(empty.withColumn("good", F.lit(True)), allowMissingColumns=True)


def labelled_documents(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """Ids of documents labelled as good and not toxic, and of toxic ones."""
    labels = spark.read.parquet(f"{path}/labels.parquet")
    return labels.filter("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id"), labels.filter("toxic = 1").select("doc_id")


def document_quality(spark, path: str) -> DataFrame:
    """Perplexities and verdict for every document."""
    judged = judge_quality(spark.read.parquet(f"{path}/documents.parquet"), *labelled_documents(spark, path))
    return judged.select(real_id().alias("doc_id"), "lang", "perplexity", "perplexity_limit", "ratio", "ratio_limit", "unwanted", "unwanted_limit", "good")
