"""Each stage of the corpus pipeline over invented rows with repeated and missing ids."""

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("q1", "which of these seven small rivers runs north past the old mill")], "item_id string, text string").selectExpr("1L as item_id", "text").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(100)] + [(i, 0, 1) for i in range(300, 320)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def sentences(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice("aeiou").join(rng.choices("lmnrst", k=rng.randint(2, 4))) for _ in range(n))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)


def texts(df):
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_near_duplicates_go_by_row(spark, tables):
    a, b, c, d = (sentences(i) for i in range(4))
    docs = frame(spark, [(1, a), (2, a), (2, b), (None, c), (None, d), (None, d + " end"), (3, b.upper()), (7, ""), (8, None), (9, "x"), (9, "x")])
    left = texts(corpus_pipeline.one_of_each(spark, docs, tables))
    found = Counter((t or "").lower().removesuffix(" end") for _, t in left.elements())
    assert found == {a: 1, b: 1, c: 1, d: 1, "": 2, "x": 1}


def test_benchmark_hits_go_by_row(spark, tables):
    clean, leak = sentences(9), f"{sentences(10)} which of these seven small rivers runs north past the old mill"
    rows = [(1, clean), (1, leak), (None, leak), (None, clean), (2, None), (3, "")]
    assert texts(corpus_pipeline.without_benchmarks(spark, frame(spark, rows), tables)) == Counter(r for r in rows if r[1] != leak)


def test_quality_stage_drops_rows_by_text(spark, tables):
    noise = "".join(random.Random(1).choices("QXZ#$%&7 ", k=300))
    rows = [(i, sentences(i)) for i in range(200)] + [(150, noise), (None, noise), (400, None), (401, "")]
    left = texts(corpus_pipeline.good_quality(spark, frame(spark, rows), tables))
    assert not any(t == noise for _, t in left) and (400, None) in left and (401, "") in left
    assert len(left) >= 195


def test_mixing_and_personal_data(spark, tables):
    rows = [(i, f"{sentences(i, 9)} 2001-02-03") for i in range(50)] + [(1, "other words"), (None, "no id"), (60, None), (61, "")]
    moved = corpus_pipeline.private_data_replaced(spark, frame(spark, rows), tables)
    assert moved.columns == frame(spark, rows).columns and moved.count() == len(rows)
    assert not moved.filter("text like '%2001-02-03%'").count()
    mixed = corpus_pipeline.mixed(spark, frame(spark, rows), tables)
    assert texts(mixed) == texts(moved.sparkSession.createDataFrame(rows, "doc_id long, text string"))  # one source meets its target with every document once
    assert mixed.filter("copy > 1").count() == 0


def test_empty_tables(spark, tables):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, frame(spark, []), tables).collect() == []
