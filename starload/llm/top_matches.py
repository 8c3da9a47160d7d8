"""Exact search for the vectors with the highest inner products, block by block.

A shard's rows are put in an order that keeps like vectors together and cut into
ranges.  Each range stores the highest and lowest value of every component, so the
sum over a query's components bounds all scores in the range.  A query visits the
ranges from the highest bound down, scores all rows of a range at once, and stops
when the next bound is below the worst score it would return.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.ranking import Best, ranked
from starload.llm.vectors import components, meet, products

BLOCKS = 128
LEAST_ROWS = 128
PIVOTS = 64


class Blocks:
    """A shard cut into ranges of rows, each with the extremes of its components."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        near = products(vectors, vectors[:: max(1, len(vectors) // PIVOTS)])
        order = np.lexsort((-near.max(axis=1, initial=0), near.argmax(axis=1))) if len(ids) else np.arange(0)
        size = max(LEAST_ROWS, -(-len(ids) // BLOCKS))
        self.parts = []
        for start in range(0, len(order), size):
            rows = order[start : start + size]
            rows = rows[np.argsort(ids[rows], kind="stable")]
            self.parts.append((vectors[rows], ids[rows]))
        self.highs = np.array([v.max(axis=0) for v, _ in self.parts])
        self.lows = np.array([v.min(axis=0) for v, _ in self.parts])

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> Best:
        """The ``k`` best rows of each query, without those that have the query's own id."""
        best = Best(len(queries), k)
        if not self.parts:
            return best
        bounds = products(np.maximum(queries, 0), self.highs) + products(np.minimum(queries, 0), self.lows)
        order = np.argsort(-bounds, axis=1, kind="stable")
        live = np.arange(len(queries))
        for step in range(len(self.parts)):
            block = order[live, step]
            open_ = bounds[live, block] >= best.floor[live]
            live, block = live[open_], block[open_]
            for b in np.unique(block):
                who = live[block == b]
                vectors, ids = self.parts[b]
                scores = products(queries[who], vectors)
                scores[own[who][:, None] == ids] = np.iinfo(np.int64).min + 1
                best.offer(who, scores, ids)
        return best


def top_matches(rows: DataFrame, queries: DataFrame, key: str, vector: str, k: int) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row of ``queries``.

    Returns query_id, rank (from 1), vec_id and score; equal scores go to the
    smaller id.  Components count as floor(256 * x), at most 2 ** 24 in size.
    Rows without an id, and vectors that are null or hold a null or non-finite
    component, take no part, neither as queries nor as rows.  Rows with the
    query's own id are never its matches; if an id repeats among the queries,
    each of them gets its own ranking.  Other columns are ignored.
    """
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where("id is not null")
    asking = queries.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where("id is not null and vector is not null")
    asking = asking.withColumn("query", F.monotonically_increasing_id())

    def index(table: pa.Table):
        vectors, whole = components(table["vector"])
        blocks = Blocks(vectors[whole], table["id"].to_numpy()[whole])

        def answer(batch: pa.RecordBatch) -> pa.RecordBatch:
            wanted, usable = components(batch["vector"])
            own, query = batch["id"].to_numpy()[usable], batch["query"].to_numpy()[usable]
            at, ids, scores = blocks.search(wanted[usable], own, k).found()
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (query[at], own[at], ids, scores)], names=["query", "query_id", "vec_id", "score"])

        return answer

    found = meet(rows, asking, "vector", index, "query long, query_id long, vec_id long, score long")
    return ranked(found, ["query"], "score", "vec_id", k).select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth id."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return top_matches(rows, rows.where("vec_id % 50 = 0"), "vec_id", "embedding", 5)
