"""Hard negatives: rows of another label that score almost as high as a positive.

Every shard is indexed by a tree.  A node has some split points; each row belongs
to the nearest one, and for each pair of a split point and a subtree the node keeps
the range of distances between them.  A wanted range of scores is a ring around the
anchor, so a subtree is skipped as soon as some split point's range misses the ring.
Leaves are scored exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.ranking import LAST, NONE, Best, ranked
from starload.llm.vectors import components, meet, products

SPLITS = 16
LEAF_ROWS = 512
# Distances are square roots of whole numbers; this covers their rounding.
SLACK = 1e-6
MOST_LEVELS = 20


def squares(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(squares(a)[:, None] + squares(b) - 2.0 * products(a, b), 0))


@dataclass
class Rows:
    """Vectors with their ids (ascending) and labels."""

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray

    def take(self, rows: np.ndarray) -> Rows:
        return Rows(self.vectors[rows], self.ids[rows], self.labels[rows])


@dataclass
class Wanted:
    """Anchors, and for each the windows of scores it looks for (one column a window)."""

    anchors: Rows
    lows: np.ndarray
    highs: np.ndarray
    same_label: bool
    best: Best


def spread_points(vectors: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` different rows far from each other, picked greedily from an even sample."""
    sample = vectors[:: max(1, len(vectors) // (4 * most))]
    apart = distances(sample, sample)
    chosen = [0]
    gap = apart[0]
    while len(chosen) < most and gap.max() > SLACK:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, apart[chosen[-1]])
    return sample[chosen]


def ring(wanted: Wanted, who: np.ndarray, sizes: np.ndarray, node: Node) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest distance from each anchor to a row of ``node`` that could still enter a result.

    A score fixes the distance, given both vectors' lengths.  The least is above
    the greatest if the anchor wants nothing more.
    """
    low = np.maximum(wanted.lows, wanted.best.floor.reshape(wanted.lows.shape))[who]
    high = wanted.highs[who]
    open_ = low <= high
    lowest = np.where(open_, low, np.inf).min(axis=1)
    highest = np.where(open_, high, -np.inf).max(axis=1)
    near = np.sqrt(np.maximum(sizes + node.least - 2 * highest, 0))
    return near, np.where(open_.any(axis=1), np.sqrt(np.maximum(sizes + node.most - 2 * lowest, 0)), -1)


def score_rows(rows: Rows, wanted: Wanted, who: np.ndarray) -> None:
    """Offer ``rows`` to every window of the anchors ``who``."""
    scores = products(wanted.anchors.vectors[who], rows.vectors)
    same = wanted.anchors.labels[who][:, None] == rows.labels
    allowed = (same == wanted.same_label) & (wanted.anchors.ids[who][:, None] != rows.ids)
    windows = wanted.lows.shape[1]
    for w in range(windows):
        inside = allowed & (scores >= wanted.lows[who, w][:, None]) & (scores <= wanted.highs[who, w][:, None])
        wanted.best.offer(who * windows + w, np.where(inside, scores, NONE), rows.ids)


class Node:
    """A subtree: rows to score, or split points with a subtree each."""

    def __init__(self, rows: Rows, depth: int = 0):
        sizes = squares(rows.vectors)
        self.least, self.most = sizes.min(initial=np.inf), sizes.max(initial=0)
        self.rows, self.children = rows, []
        if len(rows.ids) <= LEAF_ROWS or depth == MOST_LEVELS:
            return
        points = spread_points(rows.vectors, SPLITS)
        if len(points) == 1:  # a crowd of equal vectors
            return
        apart = distances(rows.vectors, points)
        nearest = apart.argmin(axis=1)
        # Every split point is a row itself, so no subtree is empty.
        parts = [np.flatnonzero(nearest == j) for j in range(len(points))]
        self.points = points
        self.lows = np.array([apart[p].min(axis=0) for p in parts])
        self.highs = np.array([apart[p].max(axis=0) for p in parts])
        self.rows, self.children = None, [Node(rows.take(p), depth + 1) for p in parts]

    def search(self, wanted: Wanted, who: np.ndarray) -> None:
        """Show the anchors ``who`` every row of this subtree that may lie in one of their windows."""
        if self.rows is not None:
            for start in range(0, len(self.rows.ids), LEAF_ROWS):
                score_rows(self.rows.take(slice(start, start + LEAF_ROWS)), wanted, who)
            return
        anchors = wanted.anchors.vectors[who]
        apart, sizes = distances(anchors, self.points), squares(anchors)
        home = apart.argmin(axis=1)
        # Each anchor's own subtree comes first: its scores narrow the windows for the others.
        for at_home in (True, False):
            for j, child in enumerate(self.children):
                mine = np.flatnonzero((home == j) == at_home)
                near, far = (x[:, None] for x in ring(wanted, who[mine], sizes[mine], child))
                least = np.maximum(near - apart[mine], apart[mine] - far)
                reached = (least - SLACK <= self.highs[j]) & (apart[mine] + far + SLACK >= self.lows[j])
                mine = mine[reached.all(axis=1) & (near <= far + SLACK)[:, 0]]
                if len(mine):
                    child.search(wanted, who[mine])


def find(rows: DataFrame, anchors: DataFrame, k: int, shares: tuple[int, int] | None) -> DataFrame:
    """The ``k`` best rows of each anchor's label, or, given ``shares``, of other labels for each of its positives.

    ``shares`` are the percentages of a positive's score between which a negative's must lie.
    """

    def index(table: pa.Table):
        vectors, whole = components(table["vector"])
        order = np.flatnonzero(whole)[np.argsort(table["id"].to_numpy()[whole], kind="stable")]
        tree = Node(Rows(vectors[order], table["id"].to_numpy()[order], table["label"].to_numpy()[order]))

        def answer(batch: pa.RecordBatch) -> pa.RecordBatch:
            vectors, usable = components(batch["vector"])
            query, ids, labels = (batch[c].to_numpy()[usable] for c in ("query", "id", "label"))
            if shares is None:
                lows, highs = np.full((len(ids), 1), NONE), np.full((len(ids), 1), LAST)
            else:
                scores = batch["positives"].filter(pa.array(usable)).to_pylist()
                width = max(map(len, scores), default=0)
                # Free places get a window that no score can lie in.
                lows = np.array([[-(-shares[0] * s // 100) for s in r] + [1] * (width - len(r)) for r in scores], dtype=np.int64).reshape(-1, width)
                highs = np.array([[shares[1] * s // 100 for s in r] + [0] * (width - len(r)) for r in scores], dtype=np.int64).reshape(-1, width)
            wanted = Wanted(Rows(vectors[usable], ids, labels), lows, highs, shares is None, Best(lows.size, k))
            if lows.size:
                tree.search(wanted, np.arange(len(ids)))
            at, found, scores = wanted.best.found()
            row, window = np.divmod(at, max(lows.shape[1], 1))
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (query[row], window, found, scores)], names=["query", "place", "found_id", "score"])

        return answer

    found = meet(rows, anchors, "vector", index, "query long, place long, found_id long, score long")
    return ranked(found, ["query", "place"], "score", "found_id", k)


def hard_negatives(
    df: DataFrame, key: str, vector: str, label: str, is_anchor: Column, positives: int = 5, negatives: int = 3, shares: tuple[int, int] = (50, 95)
) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels within ``shares``.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.  Scores are inner products of floor(256 * x); equal scores go to
    the smaller id.  ``shares`` are percentages of the positive's score; both ends
    count.  Rows with a null id or label, and vectors that are null or hold a null
    or non-finite component, take no part.  Rows with the anchor's own id are
    neither its positives nor its negatives.  A repeated anchor is mined once for
    each of its rows.  Other columns are ignored.
    """
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), is_anchor.alias("_anchor"))
    rows = rows.where("id is not null and label is not null and vector is not null")
    # Both searches must see the same numbers of the anchors, so these are written once.
    anchors = rows.where("_anchor").drop("_anchor").withColumn("query", F.monotonically_increasing_id()).checkpoint()
    rows = rows.drop("_anchor")
    close = find(rows, anchors, positives, None).groupBy("query").agg(F.sort_array(F.collect_list(F.struct("rank", F.col("found_id").alias("id"), "score"))).alias("close"))
    close = close.checkpoint()
    asking = anchors.join(close.select("query", F.col("close.score").alias("positives")), "query")
    far = find(rows, asking, negatives, shares)
    named = far.join(anchors.select("query", F.col("id").alias("anchor_id")), "query").join(close, "query")
    positive = F.col("close")[F.col("place").cast("int")]
    return named.select(
        "anchor_id",
        positive["id"].alias("positive_id"),
        "rank",
        F.col("found_id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )


def embedding_hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives among all embeddings for every fiftieth id.

    The labels of ids divisible by 7 are moved on by one, as if a seventh of the
    rows were labelled wrongly.
    """
    df = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(df.withColumn("label", label), "vec_id", "embedding", "label", F.col("vec_id") % 50 == 0)
