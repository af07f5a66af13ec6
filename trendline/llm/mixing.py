"""Mix sources to target weights by pivotal rounding of fractional copy counts.

Every document of a source should be taken ``target / source size`` times. The
whole part is certain. The fractions are rounded in pairs: words move at random
from one document to the other until one of the two is wholly in or out, so a
pair's expected words never change. Groups of documents are rounded in parallel,
each leaves one undecided document at most, and these form the next level's
groups until one is left for each source.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendline.llm.common import cut, if_small, keyed, real_id
from trendline.operators.ordering import with_position

WEIGHTS, MOST_COPIES = (1, 2, 3), 3
#: Documents rounded in one group.
GROUP = 4_096


def _sizes(batches):
    for batch in batches:
        n = [len((t.as_py() or b"").split()) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "text_key", "source")), pa.array(n, pa.int64())], ["id", "text_key", "source", "size"])


def source_targets(sizes: DataFrame, weights=WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target): weights repeat along the sorted sources, null last."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = with_position(totals, [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("position") - 1) % len(weights) + 1).cast("int"))
    sources = cut(sources.select("source", "source_size", weight.cast("double").alias("weight")))
    share, limit = 0.0, F.col("source_size") * most
    while True:  # a source at its limit stays there, as the others' share only grows
        full = F.col("weight") * share >= limit
        free, rest = sources.agg(F.sum(F.when(~full, F.col("weight"))), F.sum("source_size") - F.coalesce(F.sum(F.when(full, limit)), F.lit(0))).first()
        if not free or rest / free <= share:
            break
        share = rest / free
    return sources.select("source", "source_size", F.least(F.col("weight") * share, limit.cast("double")).alias("target"))


def _chance(*parts) -> float:
    return xxhash.xxh3_64_intdigest(repr(parts)) / 2**64


def _round_group(last: bool):
    def rounded(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "id", "text_key"], ascending=[False, True, True], ignore_index=True)
        part, size = rows["part"].to_numpy(float, copy=True), rows["size"].to_numpy()
        open_at = None
        for i in range(len(rows)):
            if size[i] == 0:
                part[i] = 0
            if not 0 < part[i] < 1:
                continue
            if open_at is None:
                open_at = i
                continue
            a, b = open_at, i
            up = min((1 - part[a]) * size[a], part[b] * size[b])
            down = min(part[a] * size[a], (1 - part[b]) * size[b])
            words = up if _chance(rows["id"][a], rows["text_key"][a], rows["id"][b], rows["text_key"][b]) * (up + down) < down else -down
            part[a] += words / size[a]
            part[b] -= words / size[b]
            part[[a, b]] = np.where(np.abs(part[[a, b]] - np.round(part[[a, b]])) < 1e-9, np.round(part[[a, b]]), part[[a, b]])
            open_at = next((x for x in (a, b) if 0 < part[x] < 1), None)
        if last and open_at is not None:
            part[open_at] = float(_chance(rows["id"][open_at], rows["text_key"][open_at]) < part[open_at])
        rows["part"] = part
        return rows
    return rounded


def mix_sources(docs: DataFrame, weights=WEIGHTS, most: int = MOST_COPIES, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(id, text_key, size, source_size, target, copies), one row per document.

    ``size`` counts words; texts without words have size 0 and add nothing to a mix. A
    null source is a source of its own. ``id`` and ``text_key`` are those of
    ``common.keyed``; chance comes from them alone, so reruns agree. Rows that
    repeat both are rounded one after the other. Other columns are not read.
    """
    sizes = cut(keyed(docs.select(id_col, text_col, F.col(source_col).cast("string").alias("source")), id_col, text_col, "source")
                .mapInArrow(_sizes, "id long, text_key long, source string, size long"))
    targets = if_small(cut(source_targets(sizes, weights, most)))
    wanted = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    rows = (sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("wanted", wanted).withColumn("whole", F.floor("wanted")).withColumn("part", F.col("wanted") - F.col("whole")).drop("wanted"))
    settled, open_rows = [], rows
    while True:
        counts = cut(open_rows.groupBy("source").agg((F.floor(F.count("*") / GROUP) + 1).alias("groups")).withColumnRenamed("source", "of"))
        last = (counts.agg(F.max("groups")).first()[0] or 1) == 1
        group = F.pmod(F.xxhash64("id", "text_key"), F.col("groups"))
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
        done = cut(open_rows.join(if_small(counts), F.col("source").eqNullSafe(F.col("of"))).withColumn("group", group).drop("of", "groups")
                   .groupBy("source", "group").applyInPandas(_round_group(last), f"{schema}, group long").drop("group"))
        settled.append(done.filter("part = 0 or part = 1"))
        if last:
            break
        open_rows = done.filter("part > 0 and part < 1")
    return reduce(DataFrame.union, settled).select("id", "text_key", "size", "source_size", "target", (F.col("whole") + F.col("part")).cast("int").alias("copies"))


def mixed_documents(spark, path: str) -> DataFrame:
    """How many words of each document the mix takes."""
    mixed = mix_sources(spark.read.parquet(f"{path}/documents.parquet"))
    return mixed.select(real_id().alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
