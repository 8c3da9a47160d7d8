"""Ranked lexical search over bit-sliced signatures.

Every block of documents is indexed twice.  A signature has one line of bits for
each position of a Bloom filter and one column for each document; the lines of a
term's positions, taken together, show all documents that may hold the term, and
some that don't.  The weights of an item's terms, summed over those lines, therefore
bound each document's score from above.  Documents whose bound reaches the lowest
score to be returned are scored exactly, from the terms stored beside the signature.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starload.llm.columns import blocks
from starload.llm.hashing import Words, text_bytes
from starload.llm.ranking import NONE, Best, ranked
from starload.session import new_run_root

PROBES = 3
BITS_PER_TERM = 8
# Terms looked at together: bounds the memory of a block's bits and weights.
TERMS_AT_ONCE = 8192
# Items searched together; a longer single item goes alone.
CHUNK_ITEMS = 1024
CHUNK_BYTES = 1 << 20

_TERM_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], dtype=np.uint8)

INDEX = T.StructType(
    [T.StructField(c, T.ArrayType(T.LongType())) for c in ("doc_ids", "words", "ends")]
    + [T.StructField(c, T.BinaryType()) for c in ("terms", "counts", "signature")]
    + [T.StructField("bits", T.LongType())]
)
FOUND = "item_id long, rank int, doc_id long, score long"


def text_terms(texts: pa.Array) -> Words:
    """The terms of each text: runs of ASCII letters and digits and all other characters from U+0080 on, A-Z lower-cased."""
    raw, edges = text_bytes(texts)
    return Words(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(_TERM_BYTES[raw])))


def counted_terms(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and number of occurrences of each text's different terms, in that order."""
    text = np.repeat(np.arange(len(words.edges) - 1), np.diff(words.edges))
    order = np.lexsort((words.hashes, text))
    text, terms = text[order], words.hashes[order]
    first = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (terms[1:] != terms[:-1])])[: len(terms)])
    return text[first], terms[first], np.diff(np.append(first, len(terms)))


def probes(terms: np.ndarray, bits: int) -> list[np.ndarray]:
    """The lines of a signature that stand for each term."""
    return [((terms >> np.uint64(20 * i)) & np.uint64(bits - 1)).astype(np.int64) for i in range(PROBES)]


def index_documents(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row for each block of documents: their ids and lengths, their terms with counts, and their signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                words = text_terms(block["text"])
                text, terms, counts = counted_terms(words)
                bits = 1 << min(20, max(6, math.ceil(math.log2(BITS_PER_TERM * len(terms) / len(block) + 1))))
                lines = np.zeros((bits, len(block)), dtype=bool)
                for line in probes(terms, bits):
                    lines[line, text] = True
                row = {
                    "doc_ids": block["id"].to_pylist(),
                    "words": np.diff(words.edges),
                    "ends": np.searchsorted(text, np.arange(len(block)), side="right"),
                    "terms": terms.tobytes(),
                    "counts": counts.astype(np.int32).tobytes(),
                    "signature": np.packbits(lines, axis=1).tobytes(),
                    "bits": bits,
                }
                yield pa.RecordBatch.from_pylist([row], schema=to_arrow_schema(INDEX))

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(run, INDEX)


class Items:
    """Some items to search for: their terms, as hashes, and which item holds which."""

    def __init__(self, texts: list[str | None]):
        self.count = len(texts)
        self.item, held, _ = counted_terms(text_terms(pa.array(texts, pa.string())))
        self.terms, self.term = np.unique(held, return_inverse=True)

    def weigh(self, holding: dict[int, int], documents: int) -> None:
        """Set the terms' weights from the number of documents holding each; forget terms that none holds."""
        kept = np.array([i in holding for i in range(len(self.terms))], dtype=bool)
        known = kept[self.term]
        self.item, self.term = self.item[known], (np.cumsum(kept) - 1)[self.term[known]]
        self.terms = self.terms[kept]
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[i] + 1))) for i in np.flatnonzero(kept)], dtype=np.int64)

    def slabs(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Ranges of the terms, each with a table of weights: items by terms."""
        for start in range(0, len(self.terms), TERMS_AT_ONCE):
            part = slice(start, min(start + TERMS_AT_ONCE, len(self.terms)))
            inside = (self.term >= part.start) & (self.term < part.stop)
            table = np.zeros((self.count, part.stop - part.start))
            table[self.item[inside], self.term[inside] - start] = self.weights[self.term[inside]]
            yield part, table


def term_holders(index: DataFrame, items: Items) -> dict[int, int]:
    """How many documents hold each of the items' terms, by the term's place; terms without documents are left out."""
    wanted = items.terms

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(wanted) + 1, dtype=np.int64)
        for batch in batches:
            for cell in batch["terms"]:
                terms = np.frombuffer(cell.as_buffer(), dtype=np.uint64)
                place = np.searchsorted(wanted, terms)
                place[np.append(wanted, 0)[place] != terms] = len(wanted)
                totals += np.bincount(place, minlength=len(totals))
        found = np.flatnonzero(totals[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], names=["term", "documents"])

    if not len(wanted):
        return {}
    counts = index.select("terms").mapInArrow(run, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))
    return {r["term"]: r["documents"] for r in counts.collect()}


def share(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """A term's part of a score for each unit of weight: more with each occurrence, less in a long document."""
    return (1_000_000_000 * counts) // (1000 * counts + 8 * norms)


def score_block(row: dict, items: Items, norms: np.ndarray, best: Best) -> None:
    """Offer the documents of one index row to all items."""
    ids = np.array([-1 if i is None else i for i in row["doc_ids"]], dtype=np.int64)
    named = np.array([i is not None for i in row["doc_ids"]])
    terms = np.frombuffer(row["terms"], dtype=np.uint64)
    counts = np.frombuffer(row["counts"], dtype=np.int32).astype(np.int64)
    owner = np.repeat(np.arange(len(ids)), np.diff(row["ends"], prepend=0))
    peaks = np.zeros(len(ids), dtype=np.int64)
    np.maximum.at(peaks, owner, counts)
    signature = np.frombuffer(row["signature"], dtype=np.uint8).reshape(row["bits"], -1)

    weights = np.zeros((items.count, len(ids)))
    for part, table in items.slabs():
        lines = np.bitwise_and.reduce([signature[line] for line in probes(items.terms[part], row["bits"])])
        weights += table @ np.unpackbits(lines, axis=1, count=len(ids)).astype(table.dtype)
    bounds = weights.astype(np.int64) * share(peaks, norms)
    possible = (bounds > 0) & (bounds >= best.floor[:, None]) & named
    docs = np.flatnonzero(possible.any(axis=0))
    if not len(docs):
        return

    docs = docs[np.argsort(ids[docs], kind="stable")]
    column = np.full(len(ids), -1)
    column[docs] = np.arange(len(docs))
    mine = np.flatnonzero(column[owner] >= 0)
    place = np.searchsorted(items.terms, terms[mine])
    hit = np.append(items.terms, np.uint64(0))[place] == terms[mine]
    hit &= place < len(items.terms)
    mine, place = mine[hit], place[hit]
    parts = share(counts[mine], norms[owner[mine]])
    scores = np.zeros((items.count, len(docs)))
    for part, table in items.slabs():
        inside = (place >= part.start) & (place < part.stop)
        values = np.zeros((part.stop - part.start, len(docs)))
        values[place[inside] - part.start, column[owner[mine[inside]]]] = parts[inside]
        scores += table @ values
    scores = scores.astype(np.int64)
    best.offer(np.arange(items.count), np.where(possible[:, docs] & (scores > 0), scores, NONE), ids[docs])


def item_chunks(items: DataFrame) -> Iterator[list[Row]]:
    """The items in lists of a bounded size."""
    chunk, size = [], 0
    for row in items.toLocalIterator():
        length = len(row["text"] or "")
        if chunk and (len(chunk) == CHUNK_ITEMS or size + length > CHUNK_BYTES):
            yield chunk
            chunk, size = [], 0
        chunk.append(row)
        size += length
    if chunk:
        yield chunk


def search_documents(docs: DataFrame, items: DataFrame, k: int, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each item: item_id, rank (from 1), doc_id and score.

    A document scores for each different term it shares with the item: more for a
    rare term, for more occurrences and in a short document (BM25 in whole
    numbers).  Only scores above 0 count; equal ones go to the smaller id.  Null
    and empty texts hold no term.  Documents without an id count in the
    statistics but are never returned.  A document or item whose id repeats is
    ranked once for each of its rows.  Other columns are ignored.
    """
    spark = docs.sparkSession
    root = new_run_root(spark, "lexical_search")
    index_documents(docs, key, text).write.parquet(f"{root}/index")
    index = spark.read.parquet(f"{root}/index")
    spark.createDataFrame([], FOUND).write.parquet(f"{root}/found")
    totals = index.agg(
        F.sum(F.size(F.filter("words", lambda n: n > 0))).alias("documents"),
        F.sum(F.aggregate("words", F.lit(0).cast("long"), lambda a, n: a + n)).alias("words"),
    ).first()
    if not totals["words"]:
        return spark.read.parquet(f"{root}/found")
    for chunk in item_chunks(items.select(F.col(item_key).cast("long").alias("id"), F.col(item_text).alias("text"))):
        wanted = Items([r["text"] for r in chunk])
        wanted.weigh(term_holders(index, wanted), totals["documents"])
        best_documents(index, wanted, [r["id"] for r in chunk], totals, k).write.mode("append").parquet(f"{root}/found")
    return spark.read.parquet(f"{root}/found")


def best_documents(index: DataFrame, items: Items, item_ids: list[int | None], totals: Row, k: int) -> DataFrame:
    """The ``k`` best documents for each of a chunk of items."""
    documents, length = totals["documents"], totals["words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(items.count, k)
        for batch in batches:
            for row in batch.to_pylist():
                score_block(row, items, 10 + (90 * np.array(row["words"], dtype=np.int64) * documents) // length, best)
        item, docs, scores = best.found()
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (item, docs, scores)], names=["item", "doc_id", "score"])

    found = ranked(index.mapInArrow(run, "item long, doc_id long, score long"), ["item"], "score", "doc_id", k)
    names = F.array(*[F.lit(i).cast("long") for i in item_ids])
    return found.select(names[F.col("item").cast("int")].alias("item_id"), "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents closest in wording to each benchmark item."""
    return search_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), 10)
