"""Prepare the documents of a training corpus, one written stage after the other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.llm.common import NO_ID, cut, with_sent
from trendline.llm.decontamination import benchmark_hits
from trendline.llm.mixing import mix_sources
from trendline.llm.near_duplicates import near_duplicates
from trendline.llm.pseudonyms import configured_key, pseudonymise
from trendline.llm.quality import judge_quality, labelled_documents
from trendline.session import work_path

#: Column that names a row by its id and text while a stage runs.
ROW = "_row_key"


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a key that different rows share only if both id and text are equal."""
    return docs.withColumn(ROW, F.xxhash64("doc_id", "text"))


def without(keyed: DataFrame, rows: DataFrame) -> DataFrame:
    """``keyed`` documents except the rows listed in ``rows`` (doc_id, which holds row keys)."""
    return keyed.join(with_sent(rows.select(F.col("doc_id").alias(ROW))), ROW, "left_anti")


def same_row(docs: DataFrame, id_col: Column, text_key: Column) -> Column:
    """Whether an operator's row key is that of a document."""
    return (F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)) == id_col) & (F.xxhash64(docs["text"]) == text_key)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity is within the limits of their language; those without text stay."""
    bad = with_sent(judge_quality(docs, *labelled_documents(spark, sf_dir)).filter("not good").select(F.col("id").alias("of_id"), F.col("text_key").alias("of_text")))
    return docs.join(bad, same_row(docs, bad["of_id"], bad["of_text"]), "left_anti")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one of rows with equal id and text.

    Different texts that share an id, or lack one, are documents of their own. The one that
    stays has the smallest id, and an id of its own if any has. Texts without words are alike
    to nothing and stay.
    """
    shared = with_sent(docs.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select(F.col("doc_id").alias("_shared")))
    own_id = F.col("doc_id").isNotNull() & F.col("_shared").isNull()
    # Keys of rows without an id of their own lie above all usual ids.
    key = F.when(own_id, F.col("doc_id")).otherwise(F.shiftrightunsigned(ROW, 1).bitwiseOR(F.lit(2**62)))
    keyed = with_row_key(docs).join(shared, F.col("doc_id") == F.col("_shared"), "left").withColumn(ROW, key).drop("_shared")
    judged = cut(near_duplicates(keyed, id_col=ROW).select("doc_id", "kept"))
    left = without(keyed, judged.filter("not kept"))
    repeated = with_sent(judged.filter("kept").groupBy("doc_id").count().filter("count > 1").select(F.col("doc_id").alias(ROW)))
    return left.join(repeated, ROW, "left_anti").union(left.join(repeated, ROW, "left_semi").select(left.columns).dropDuplicates([ROW])).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage, whether or not they have an id."""
    keyed = with_row_key(docs)
    hits = benchmark_hits(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col=ROW)
    return without(keyed, hits.filter(F.size("hit_words") > 0)).select(docs.columns)


def private_data_replaced(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data; texts that are null or empty stay as they are."""
    return pseudonymise(docs, configured_key(spark))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, numbered by ``copy``. Texts without words count nothing and come along."""
    copies = cut(mix_sources(docs).groupBy(F.col("id").alias("of_id"), F.col("text_key").alias("of_text")).agg(F.max("copies").alias("copies")).filter("copies > 0"))
    return docs.join(copies, same_row(docs, copies["of_id"], copies["of_text"])).select(*(docs[c] for c in docs.columns), F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("personal_data", private_data_replaced),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each is written below the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
