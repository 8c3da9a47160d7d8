"""Remove passages that an earlier document, or an earlier part, already has.

A window of 20 words is repeated if its words also start earlier in the corpus.
Windows are compared in runs.  Every window has an anchor, the ten of its words
with the least hash, and neighbouring windows with one anchor form a run.

1. A count-min sketch over all anchors tells which windows may be repeated.  It
   never counts too low, so the rest, most of the text, is left alone.
2. Runs that may be repeated are grouped by all their windows.  Every run but the
   first of its kind is repeated as a whole.
3. Where different runs share an anchor, their windows are grouped one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm.columns import append_columns, blocks, told_apart
from starload.llm.hashing import Words, anchored_runs, spans
from starload.llm.repeated_counts import MaybeAmong, MaybeRepeated, maybe_repeated
from starload.session import shared_root

WINDOW = 20
ANCHOR = 10

RUN = T.StructType([T.StructField(c, T.LongType()) for c in ("anchor", "run", "start", "count")])
WINDOWS = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "hash")])


def _runs(texts: pa.Array, window: int, anchor: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    words = Words(texts)
    first, hashes = words.windows(window)
    starts = np.arange(max(0, len(words.hashes) - anchor + 1))
    edges, anchors = anchored_runs(first, spans(words.hashes, starts, starts + anchor), window - anchor + 1)
    return words, first, hashes, edges, anchors


def _per_text(words: Words, at: np.ndarray, texts: int, **columns: np.ndarray) -> list[pa.Array]:
    """``columns``, rows that start at the words ``at``, as one array of structs for each text."""
    owner = np.searchsorted(words.edges, at, side="right") - 1
    columns["start"] = at - words.edges[owner]
    names = [c for c in ("anchor", "run", "start", "count", "hash") if c in columns]
    rows = pa.StructArray.from_arrays([pa.array(columns[c].view(np.int64)) for c in names], names=names)
    return [pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(texts + 1)), pa.int32()), rows)]


def _maybe_repeated_runs(texts: pa.Array, window: int, anchor: int, maybe: MaybeRepeated) -> list[pa.Array]:
    words, first, hashes, edges, anchors = _runs(texts, window, anchor)
    kept = np.flatnonzero(maybe(anchors))
    low, high = edges[:-1][kept], edges[1:][kept]
    return _per_text(words, first[low], len(texts), anchor=anchors[kept], run=spans(hashes, low, high), count=high - low)


def _windows_of(texts: pa.Array, window: int, anchor: int, wanted: MaybeAmong) -> list[pa.Array]:
    words, first, hashes, edges, anchors = _runs(texts, window, anchor)
    kept = np.repeat(wanted(anchors), np.diff(edges))
    return _per_text(words, first[kept], len(texts), hash=hashes[kept])


def repeated_passages(docs: DataFrame, key: str, text: str, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``id`` and ``found``: an array of (``start``, ``count``) for all windows that are repeated.

    A window counts as repeated if it also starts in a row with a smaller key, or
    earlier in its own text.  ``key`` must be unique.
    """
    shared_root(docs.sparkSession)
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    maybe = maybe_repeated(texts, "text", lambda t: _runs(t, window, anchor)[4], 33)

    # The texts are read again where that spares keeping what was found in them.
    runs = append_columns(texts, "text", [T.StructField("runs", T.ArrayType(RUN))], lambda t: _maybe_repeated_runs(t, window, anchor, maybe), ["id"]).select("id", F.inline("runs"))
    at = F.struct("id", "start")
    kinds = runs.groupBy("anchor", "run").agg(F.min(at).alias("first"), F.count(F.lit(1)).alias("copies")).checkpoint()
    whole = runs.join(kinds.where("copies > 1").select("anchor", "run", "first"), ["anchor", "run"]).where(at != F.col("first"))

    several = MaybeAmong(kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1"), "anchor", maybe.width)
    each = append_columns(texts, "text", [T.StructField("windows", T.ArrayType(WINDOWS))], lambda t: _windows_of(t, window, anchor, several), ["id"]).select("id", F.inline("windows"))
    earliest = each.groupBy("hash").agg(F.min(at).alias("first"), F.count(F.lit(1)).alias("places")).where("places > 1").drop("places")
    single = each.join(earliest, "hash").where(at != F.col("first")).select("id", "start", F.lit(1).cast("long").alias("count"))
    # A document has at most as many repeated windows as words.
    return whole.select("id", "start", "count").unionByName(single).groupBy("id").agg(F.collect_list(F.struct("start", "count")).alias("found"))


def _kept(texts: pa.Array, found: pa.Array, window: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Each text's remaining words joined by one blank, its words, and how many were removed."""
    words = Words(texts)
    covered = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    for i, spans_ in enumerate(found.to_pylist()):
        for s in spans_ or ():
            covered[words.edges[i] + s["start"]] += 1
            covered[words.edges[i] + s["start"] + s["count"] + window - 1] -= 1
    gone = np.cumsum(covered)[:-1] > 0
    counts = np.diff(words.edges)
    total = np.concatenate([[0], np.cumsum(gone)])
    removed = total[words.edges[1:]] - total[words.edges[:-1]]
    out = []
    raw = words.raw.tobytes()
    for low, high in zip(words.edges[:-1], words.edges[1:], strict=True):
        left = np.flatnonzero(~gone[low:high]) + low
        out.append(b" ".join([raw[s:e] for s, e in zip(words.starts[left].tolist(), words.ends[left].tolist(), strict=True)]).decode())
    return out, counts, removed


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, keep: list[str] | None = None) -> DataFrame:
    """Add ``kept_text``, ``n_words`` and ``n_removed``; only words in repeated windows go.

    Words are runs of anything but ASCII white space.  The remaining words are
    joined by one blank; a null, empty or wholly removed text leaves an empty one.
    Texts shorter than a window keep all words.  Rows with a null or repeated
    ``key`` are texts of their own; null comes first.
    """
    new = ("kept_text", "n_words", "n_removed")
    columns = [c for c in (keep if keep is not None else docs.columns) if c.lower() not in new]
    docs = told_apart(docs, key, text, "_id")
    found = repeated_passages(docs, "_id", text, window).select(F.col("id").alias("_id"), F.col("found").alias("_found"))
    joined = docs.select(*columns, "_id", F.col(text).alias("_whole")).join(found, "_id", "left")
    return _append_kept(joined.select(*columns, "_whole", "_found"), columns, window)


def _append_kept(df: DataFrame, columns: list[str], window: int) -> DataFrame:
    schema = T.StructType([df.schema[i] for i in range(len(columns))] + [T.StructField("kept_text", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    names = schema.fieldNames()

    def run(batches):
        for batch in batches:
            for block in blocks(batch, "_whole"):
                *rest, texts, found = block.columns
                kept, counts, removed = _kept(texts, found, window)
                yield pa.RecordBatch.from_arrays([*rest, pa.array(kept, pa.string()), pa.array(counts), pa.array(removed)], names=names)

    return df.mapInArrow(run, schema)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once passages of 20 words that occur earlier are removed."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return without_repeats(documents, keep=["doc_id"]).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
