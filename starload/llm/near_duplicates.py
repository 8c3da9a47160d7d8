"""Groups of near-duplicate documents by word shingles.

Two documents are linked if the Jaccard similarity of their sets of shingles is
at least 0.8.  Documents with equal sets count as one from the start, so
thousands of copies cost no more than one.  Links between the rest are found
with fast similarity sketches: rounds of hashing place every shingle in one of
128 bins, each bin keeps its least value, and later rounds fill the bins that
are still empty, so no coordinate stays unset however small the set.  Documents
that agree in one of 32 bands of 4 bins are compared on their full sets.  At
similarity 0.8 a pair shares no band with a chance below 1 in 10 million.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm.columns import append_columns
from starload.llm.components import connected_components
from starload.llm.hashing import Words, mixed, spans
from starload.session import shared_root

BINS = 128
BAND = 4
CROWD_BLOCK = 400


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted within each, and where each text starts.

    A text with fewer than ``size`` words has its whole sequence as one shingle;
    a text without words has none.
    """
    words = Words(texts, fold_case=True)
    counts = np.diff(words.edges)
    first, hashes = words.windows(size)
    owner = np.searchsorted(words.edges, first, side="right") - 1
    short = np.flatnonzero((counts > 0) & (counts < size))
    hashes = np.concatenate([hashes, spans(words.hashes, words.edges[short], words.edges[short + 1])])
    owner = np.concatenate([owner, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], np.searchsorted(owner[fresh], np.arange(len(texts) + 1))


def sketches(hashes: np.ndarray, edges: np.ndarray, bins: int = BINS) -> np.ndarray:
    """Fast similarity sketches, a row for each set; sets must not be empty.

    In round i < ``bins`` every element falls in a bin by its hash; in the later
    rounds all elements fall in bin i - ``bins``.  A bin keeps the least pair of
    round and hash.  A set is done when a round leaves none of its bins empty.
    """
    sizes = np.diff(edges)
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    out = np.full((len(sizes), bins), empty, dtype=np.uint64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    for i in range(2 * bins):
        drawn = mixed(hashes, i + 2)
        place = (drawn % np.uint64(bins)).astype(np.int64) if i < bins else np.full(len(drawn), i - bins)
        np.minimum.at(out.reshape(-1), owner * bins + place, (np.uint64(i) << np.uint64(56)) | (drawn >> np.uint64(8)))
        wanting = (out == empty).any(axis=1)
        if not wanting.any():
            break
        left = wanting[owner]
        hashes, owner = hashes[left], owner[left]
    return out


def band_keys(rows: np.ndarray, band: int = BAND) -> np.ndarray:
    """One 64-bit key for each band of each sketch; equal keys mean equal bands."""
    count = rows.shape[1] // band
    flat = np.concatenate([rows.reshape(-1), np.zeros(1, dtype=np.uint64)])
    starts = np.arange(len(rows) * count) * band
    keys = spans(mixed(flat), starts, starts + band).reshape(len(rows), count)
    return mixed(keys ^ mixed(np.arange(count, dtype=np.uint64), 1))


def _sketched(texts: pa.Array, size: int) -> list[pa.Array]:
    hashes, edges = shingle_sets(texts, size)
    sizes = np.diff(edges)
    full = np.flatnonzero(sizes)
    keys = band_keys(sketches(hashes, np.concatenate([edges[full], edges[-1:]]))).view(np.int64)
    bands = [None] * len(sizes)
    for at, row in zip(full, keys, strict=True):
        bands[at] = row
    sums = [np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mixed(hashes, salt), dtype=np.uint64)]) for salt in (3, 4)]
    sets = np.stack([s[edges[1:]] - s[edges[:-1]] for s in sums], axis=1).astype("<u8")
    return [pa.array(sizes, pa.int64()), pa.array([row.tobytes() for row in sets], pa.binary()), pa.array(bands, pa.list_(pa.int64()))]


def _sets(texts: pa.Array, size: int) -> list[pa.Array]:
    hashes, edges = shingle_sets(texts, size)
    return [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(hashes.view(np.int64)))]


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("_left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("_right"))
    both = F.size(F.array_intersect("_left", "_right"))
    return pairs.join(left, "a").join(right, "b").where(100 * both >= percent * (F.size("_left") + F.size("_right") - both)).select("a", "b")


def _links_between_groups(table: pa.Table, percent: int) -> pa.Table:
    """One link for each two groups that have one, between two blocks of sets."""
    table = table.combine_chunks()
    ids, group, block = (table[c].to_numpy() for c in ("id", "group", "block"))
    sets = table["shingles"].combine_chunks()
    values, sizes = sets.flatten().to_numpy(), pc.list_value_length(sets).to_numpy()
    owner = np.repeat(np.arange(len(ids)), sizes)
    _, code, uses = np.unique(values, return_inverse=True, return_counts=True)
    rank = np.cumsum(uses > 1) - 1
    wanted = uses[code] > 1
    code, owner = rank[code[wanted]], owner[wanted]
    order = np.argsort(code, kind="stable")
    code, owner = code[order], owner[order]
    both = np.zeros((len(ids), len(ids)), dtype=np.float32)
    for low in range(0, int(code[-1]) + 1 if len(code) else 0, 4096):
        part = slice(*np.searchsorted(code, [low, low + 4096]))
        has = np.zeros((len(ids), 4096), dtype=np.float32)
        has[owner[part], code[part] - low] = 1
        both += has @ has.T
    alike = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    a, b = np.nonzero(alike & (group[:, None] > group[None, :]) & ((block[:, None] != block[None, :]) | (block.min() == block.max())))
    found = np.unique(np.stack([group[a], group[b]], axis=1), axis=0)
    return pa.table({"a": found[:, 0].astype(np.int64), "b": found[:, 1].astype(np.int64)})


def _blocks_of_crowds(crowds: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between the groups of each crowd (``crowd``, ``id``, ``group``).

    A crowd is compared in pairs of blocks of about CROWD_BLOCK documents, each a
    task of its own; only links leave it, not the pairs compared.
    """
    sized = crowds.join(crowds.groupBy("crowd").agg(F.ceil(F.count(F.lit(1)) / CROWD_BLOCK).cast("int").alias("blocks")), "crowd")
    block = sized.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    met = block.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = met.select("crowd", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "id", "group", "block")
    return pairs.join(sets, "id").groupBy("crowd", "low", "high").applyInArrow(lambda t: _links_between_groups(t, percent), "a long, b long")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group of every document: ``key``, ``n_shingles`` and ``component_id``, the lowest key in reach.

    Links join documents whose sets of distinct ``words``-word shingles share at
    least ``percent`` percent of their union, with ASCII case folded.  Null, empty
    and blank texts have no shingles and stay alone.  ``key`` must be an integer;
    rows with a repeated key count as documents with that key, and keep a row each.
    """
    shared_root(docs.sparkSession)
    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType()))]
    sketched = append_columns(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), "text", fields, lambda t: _sketched(t, words), ["id"]).checkpoint()

    # Documents with equal sets are one class, named by its lowest key.
    classes = sketched.where("n_shingles > 0").groupBy("set_id", "n_shingles").agg(F.min("id").alias("class"))
    members = sketched.drop("bands").join(classes, ["set_id", "n_shingles"], "left").select("id", "n_shingles", F.coalesce("class", "id").alias("class")).checkpoint()
    firsts = members.where("n_shingles > 0 and id = class").select("id").distinct()
    banded = sketched.join(firsts, "id", "left_semi").dropDuplicates(["id"]).select("id", F.explode("bands").alias("band"))
    sizes = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = banded.join(sizes, "band").checkpoint()

    # The text that copies were made from shares more bands than they share with
    # each other, so each document is first compared with the one of each of its
    # bands that shares the most.
    drawn = shared.groupBy("id").agg(F.sum("size").alias("drawn"))
    centres = shared.select("band", "id").join(drawn, "id").groupBy("band").agg(F.max_by("id", F.struct("drawn", -F.col("id"))).alias("centre"))
    pairs = shared.join(centres, "band").where("id <> centre").select(F.greatest("id", "centre").alias("a"), F.least("id", "centre").alias("b")).distinct().checkpoint()
    near = shared.select("id").distinct()
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(near, "id", "left_semi").dropDuplicates(["id"])
    sets = append_columns(texts, "text", [T.StructField("shingles", T.ArrayType(T.LongType()))], lambda t: _sets(t, words), ["id"]).checkpoint()
    links = _confirmed(pairs, sets, percent).checkpoint()
    groups = connected_components(links)

    # Most groups are complete now.  Where the documents around a centre still
    # form several, those groups are compared in full.
    placed = shared.join(centres, "band").join(groups.withColumnRenamed("node", "id"), "id", "left")
    around = placed.select(F.col("centre").alias("crowd"), "id", F.coalesce("component", "id").alias("group")).distinct().checkpoint()
    several = around.groupBy("crowd").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x < y").select("crowd")
    joined = connected_components(_blocks_of_crowds(around.join(several, "crowd", "left_semi"), sets, percent))
    merged = joined.select(F.col("node").alias("component"), F.col("component").alias("merged"))
    named = members.join(groups.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    return named.join(merged, "component", "left").select(F.col("id").alias(key), "n_shingles", F.coalesce("merged", "component").alias("component_id"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles; the lowest id of each is kept."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicate_groups(documents, words=4).withColumn("kept", F.col("doc_id") == F.col("component_id"))
