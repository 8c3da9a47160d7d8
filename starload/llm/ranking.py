"""The best few of many scored rows, kept while the rows pass by."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NONE = np.iinfo(np.int64).min + 1
LAST = np.iinfo(np.int64).max


class Best:
    """The ``k`` highest scores of each of ``n`` queries so far; of equal scores, those with the smaller ids.

    Free places hold the score ``NONE``, so ``floor`` says what a row must reach to matter.
    """

    def __init__(self, n: int, k: int):
        self.scores = np.full((n, k), NONE, dtype=np.int64)
        self.ids = np.full((n, k), LAST, dtype=np.int64)

    @property
    def floor(self) -> np.ndarray:
        return self.scores[:, -1]

    def offer(self, who: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Show the queries ``who`` some more rows: a line of ``scores`` each, and the rows' ascending ``ids``."""
        if not scores.size:
            return
        useful = scores.max(axis=1) >= np.maximum(self.floor[who], NONE + 1)
        who, scores = who[useful], scores[useful]
        if not len(who):
            return
        k = self.scores.shape[1]
        top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        scores = np.concatenate([self.scores[who], np.take_along_axis(scores, top, axis=1)], axis=1)
        ids = np.concatenate([self.ids[who], ids[top]], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, :k]
        self.scores[who] = np.take_along_axis(scores, order, axis=1)
        self.ids[who] = np.take_along_axis(ids, order, axis=1)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query position, id and score of every place taken."""
        query, place = np.nonzero(self.scores > NONE)
        return query, self.ids[query, place], self.scores[query, place]


def ranked(df: DataFrame, groups: list[str], score: str, tie: str, most: int) -> DataFrame:
    """The ``most`` rows of each group with the highest ``score``, numbered by ``rank`` from 1; ties by ascending ``tie``."""
    order: list[Column] = [F.col(score).desc(), F.col(tie)]
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("rank") <= most)
