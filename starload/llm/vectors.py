"""Integer vectors, and queries that meet every shard of them.

Rows are dealt over shards of a bounded size in turn, so that neither a frequent
id nor a crowd of equal vectors fills one of them.  Each query goes to every shard;
a task holds one shard in memory and lets the queries stream past it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
# Components are cut off here (65,536 before scaling), so that scores fit 64 bits.
MOST = 1 << 24
# A shard holds about this many components, 128 MB of them.
SHARD_COMPONENTS = 1 << 25


def components(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """floor(256 * x) of every component, and which rows are whole vectors.

    A row is not whole if it is null or holds a null, NaN or infinite component.
    Shorter vectors are filled up with zeros, which no inner product notices.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    inside = np.arange(max(lengths, default=0)) < lengths[:, None]
    matrix = np.zeros(inside.shape)
    matrix[inside] = column.flatten().to_numpy(zero_copy_only=False)
    whole = np.isfinite(matrix).all(axis=1) & column.is_valid().to_numpy(zero_copy_only=False)
    matrix[~whole] = 0
    return np.clip(np.floor(matrix * SCALE), -MOST, MOST).astype(np.float32), whole


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the lines of ``a`` and ``b``, as 64-bit integers."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    bound = width * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0))
    # Floats hold whole numbers exactly up to their mantissa.
    kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
    return (a.astype(kind, copy=False) @ b.astype(kind, copy=False).T).astype(np.int64)


def meet(rows: DataFrame, queries: DataFrame, vector: str, index: Callable[[pa.Table], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str) -> DataFrame:
    """What every query finds in every shard of ``rows``.

    ``index`` gets a shard's rows and returns a function that answers a batch of
    queries.  Both inputs arrive with all their columns, null where one has none
    of the name.  There are as many shards as memory asks for; if that is fewer
    than the cluster has cores, there are more, as long as the queries sent out
    don't outgrow the rows.
    """
    size = rows.agg(F.sum(F.size(vector)), F.count(F.lit(1))).first()
    spare = min(rows.sparkSession.sparkContext.defaultParallelism, size[1] // max(queries.count(), 1))
    shards = max(math.ceil((size[0] or 0) / SHARD_COMPONENTS), spare, 1)
    held = rows.withColumns({"_shard": (F.monotonically_increasing_id() % shards).cast("int"), "_asks": F.lit(False)})
    sent = queries.withColumns({"_shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1))), "_asks": F.lit(True)})
    both = held.unionByName(sent, allowMissingColumns=True).repartitionById(shards, F.col("_shard")).sortWithinPartitions("_asks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, answer = [], None
        for batch in batches:
            asked = pc.sum(batch["_asks"]).as_py() or 0
            if asked < len(batch):
                kept.append(batch.slice(0, len(batch) - asked))
            if asked and answer is None:
                answer = index(pa.Table.from_batches(kept, batch.schema))
                kept = []
            if asked:
                yield answer(batch.slice(len(batch) - asked))

    return both.mapInArrow(run, schema)
