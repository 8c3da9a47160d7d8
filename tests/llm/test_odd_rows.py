"""Null and repeated ids, empty tables, and the corpus pipeline, on texts made up for these tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starload.llm import languages, passages, suffixes

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
draw = random.Random(8)


def words(n):
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(6)) for _ in range(n))


SHARED = words(50)
# Ids 1 and null repeat with different texts; every text holds the shared passage.
ROWS = [(1, f"{words(30)} {SHARED} {words(9)}"), (1, f"{SHARED} {words(400)}"), (None, f"{words(5)} {SHARED}"), (None, SHARED), (2, f"{SHARED} tail")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "made up", len(t)) for i, t in ROWS], DOCUMENTS).repartition(3)


def test_rows_with_equal_ids_are_texts_of_their_own(docs):
    cut = suffixes.without_repeated_strings(docs)
    sizes = [(r["n_bytes"], r["n_removed"]) for r in cut.collect()]
    assert sorted(n for n, _ in sizes) == sorted(len(t) for _, t in ROWS)
    # A blank beside the passage goes too where another text has it.
    assert all(len(SHARED) <= gone <= len(SHARED) + 2 for _, gone in sizes)
    left = passages.without_repeats(docs).collect()
    # One row keeps the passage: it is the first by id, and null comes first.
    assert sorted(r["n_removed"] for r in left) == [0, 50, 50, 50, 50]
    assert next(r for r in left if r["n_removed"] == 0)["doc_id"] is None


def test_nothing_to_learn_languages_from(spark, docs):
    none = docs.limit(0)
    model = languages.fit_languages(none)
    assert model.predict(none).count() == 0
    assert {(r["lang_pred"], r["score"]) for r in model.predict(docs).collect()} == {("und", 0.0)}


def test_texts_without_letters_have_no_language(spark, docs):
    odd = spark.createDataFrame([(1, "½ ²"), (2, "123 _"), (3, None), (4, "")], "doc_id long, text string")
    assert {r["lang_pred"] for r in languages.fit_languages(docs).predict(odd).collect()} == {"und"}


def test_each_pipeline_stage_keeps_clean_documents(spark, tmp_path):
    texts = [(i, words(60)) for i in range(12)]
    base = words(200)
    item = words(30)
    texts += [(20, base), (21, base), (22, f"{base} more"), (None, words(70)), (5, words(80)), (30, f"{words(40)} {item} {words(40)}"), (31, "12 34")]
    rows = [(i, t, "en", "made up", len(t)) for i, t in texts]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)

    def kept(name, given):
        out = stages[name](spark, given, str(tmp_path))
        assert out.columns == docs.columns
        return out.cache()

    known = kept("language identification", docs)
    assert known.where("text = '12 34'").count() == 0 and known.count() >= len(rows) - 2
    single = kept("near-duplicate removal", docs)
    assert single.count() == len(rows) - 2 and single.where("doc_id is null or doc_id = 5").count() == 3
    assert kept("repeated passage removal", docs).where(F.col("doc_id").isin(21, 22) & (F.length("text") > 10)).count() == 0
    clean = kept("benchmark decontamination", docs)
    assert clean.count() == len(rows) - 1 and clean.where("doc_id = 30").count() == 0
    assert corpus_pipeline.run(spark, str(tmp_path)).agg(F.countDistinct("sequence_id")).first()[0] >= 1
