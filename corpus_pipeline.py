"""Prepare a document corpus for training, stage by stage.

Each stage takes (spark, docs, sf_dir) and works on all documents that the stage
before kept.  The first four return the columns they were given; the last returns
packed token sequences.  ``run`` writes every stage's result and reads it again, so
a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.benchmark import find_leaks
from starload.llm.columns import told_apart
from starload.llm.languages import fit_languages
from starload.llm.near_duplicates import near_duplicate_groups
from starload.llm.packing import pack_documents
from starload.llm.passages import without_repeats
from starload.session import new_run_root


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter or far from every language; fill in missing languages.

    If no document has a language to learn from, all stay.
    """
    if not docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).limit(1).count():
        return docs
    found = fit_languages(docs).predict(docs).where(~F.col("lang_rejected"))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each group of near duplicates.

    Documents with a null or repeated id are compared like all others.
    """
    told = told_apart(docs, "doc_id", "text", "_row")
    groups = near_duplicate_groups(told.select("_row", "text"), "_row")
    return told.join(groups.where("_row = component_id").select("_row"), "_row", "left_semi").select(docs.columns)


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents of which nothing is left."""
    cut = without_repeats(docs).withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text")))
    left = cut.where((F.col("n_removed") == 0) | (F.col("text") != ""))
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return leaks.where(F.size("leaks") == 0).select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences of 4096 tokens."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("repeated passage removal", new_passages),
    ("benchmark decontamination", no_benchmark_items),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed sequences."""
    root = new_run_root(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for position, (_, stage) in enumerate(STAGES):
        path = f"{root}/{position}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
