"""Merkle fingerprints of documents, which compare texts and locate edits.

A text is cut into sections (ended by blank lines), these into paragraphs
(lines), and these into pieces: a sentence, or 80 characters of one without a
full stop.  The hash of a section covers those of its paragraphs, and the root
covers the sections.  The pieces join up to the whole text, so two texts are
equal exactly if their roots are.

A fingerprint is text: the root, ``:``, and the short hashes of the pieces, with
``|`` between sections, ``;`` between paragraphs and ``,`` between pieces.
Equal branches have equal text, so differing branches show where an edit lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.operators.keys import add_range_column, default_ranges

SECTION = r"(?s).+?(?:\n[ \t]*\n\s*|\z)"
PARAGRAPH = r"[^\n]++\n*+|\n++"
PIECE = r"[^\n.!?]{1,80}+[.!?\n]*+|[.!?\n]++"


def _all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def fingerprint(text: Column) -> Column:
    """The Merkle fingerprint of ``text``; a null text counts as empty."""

    def branch(section: Column) -> Column:
        paragraphs = _all(section, PARAGRAPH)
        pieces = F.transform(paragraphs, lambda p: F.array_join(F.transform(_all(p, PIECE), lambda x: F.right(F.hex(F.xxhash64(x)), F.lit(8))), ","))
        node = F.sha2(F.array_join(F.transform(paragraphs, lambda p: F.sha2(p, 256)), ""), 256)
        return F.struct(node.alias("node"), F.array_join(pieces, ";").alias("pieces"))

    tree = F.transform(_all(F.coalesce(text, F.lit("")), SECTION), branch)
    # The branches are used twice; an outer transform computes them once.
    built = F.transform(F.array(tree), lambda t: F.concat(F.sha2(F.array_join(t["node"], ""), 256), F.lit(":"), F.array_join(t["pieces"], "|")))
    return built[0]


def likeness(left: Column, right: Column) -> Column:
    """How much two fingerprints share: 1 for equal roots, else the Dice share of their distinct pieces."""
    a, b = (F.array_distinct(F.split(F.substring_index(x, ":", -1), "[|;,]")) for x in (left, right))
    shared = 2 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))
    return F.when(F.left(left, F.lit(64)) == F.left(right, F.lit(64)), F.lit(1.0)).otherwise(shared)


def changed_paragraphs(old: Column, new: Column) -> Column:
    """Positions (from 0, over all sections) of the paragraphs of ``new`` that ``old`` does not have."""
    a, b = (F.split(F.substring_index(x, ":", -1), "[|;]") for x in (old, new))
    marked = F.transform(b, lambda p, i: F.when(F.array_contains(a, p), F.lit(None)).otherwise(i))
    return F.filter(marked, lambda i: i.isNotNull())


def with_next(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the ``value`` of the row with the next lower ``key``; the lowest gets the highest's.

    Rows are cut into ranges of ``key``.  Each range also gets the top row of
    the range below, so no task needs more than its own range.  Rows of equal
    keys follow each other in the order of their values' hashes.
    """
    ranged = add_range_column(df, key, default_ranges(df), "_range")
    tops = sorted((r["_range"], r["_top"]) for r in ranged.groupBy("_range").agg(F.max(key).alias("_top")).collect())
    if not tops:
        return df.withColumn(out, F.col(value))
    # One row per range: the range and the key of the row that follows its last row.
    follow = [(at, tops[i - 1][1]) for i, (at, _) in enumerate(tops)]
    below = df.sparkSession.createDataFrame(follow, f"_range double, _top {df.schema[key].dataType.simpleString()}")
    copies = df.join(F.broadcast(below), F.col(key) == F.col("_top")).drop("_top").withColumn("_copy", F.lit(True))
    order = Window.partitionBy("_range").orderBy("_copy", F.col(key).desc(), F.xxhash64(value))
    rows = ranged.withColumn("_copy", F.lit(False)).unionByName(copies)
    return rows.withColumn(out, F.lead(value).over(order)).where(~F.col("_copy")).drop("_copy", "_range")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of a half-replaced version of each.

    The last half of each text (rounded down) gives way to the first characters
    of the next document, in falling order of id; the first follows the last.
    Equal texts have equal fingerprints, whatever their ids.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(documents, "doc_id", "text", "next").withColumn("n_chars", F.char_length("text").cast("long"))
    cut = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.left("text", F.col("n_chars").cast("int") - cut), F.left("next", cut))
    prints = paired.select(
        "doc_id",
        "n_chars",
        F.sha2(edited, 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("fingerprint"),
        fingerprint(edited).alias("edited_fingerprint"),
        fingerprint(F.col("next")).alias("_next"),
    )
    return prints.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("_next")).alias("near_next"),
    )
