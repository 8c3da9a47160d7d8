"""A count-min sketch of a corpus, which tells what may occur twice.

Each partition counts the cells that its items fall in, Spark adds the counts of
all partitions up, and one bit of each sum is kept: whether the cell was hit more
than once.  An item may be repeated if all its cells were.  The estimate
is never too low, so nothing that is repeated gets lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.columns import blocks
from starload.llm.hashing import mixed

ROWS = 2
#: At most this many bits are kept: 512 MB.  Larger corpora get higher estimates, never lower ones.
MOST_BITS = 1 << 32


def _collected(cells: DataFrame, bits: int) -> Broadcast:
    """A bitmap of ``bits`` bits with the ``cell`` values set, on all executors."""
    bit = F.col("cell") + 1  # Spark's bitmaps count from 1
    found = cells.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    held = bytearray(max(bits // 8, 4096))
    for batch in found.toArrow().to_batches():
        for bucket, part in zip(batch["bucket"].to_pylist(), batch["bits"], strict=True):
            held[(bucket - 1) * 4096 : bucket * 4096] = part.as_buffer()
    return cells.sparkSession.sparkContext.broadcast(bytes(held))


def _set(bits: Broadcast, cells: np.ndarray) -> np.ndarray:
    return (np.frombuffer(bits.value, dtype=np.uint8)[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1


class MaybeAmong:
    """Answers whether hashes may be among those of ``df``; it never denies one that is."""

    def __init__(self, df: DataFrame, column: str, width: int):
        self.width = width
        self.bits = _collected(df.select(F.pmod(F.col(column), F.lit(width)).alias("cell")), width)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        return _set(self.bits, hashes.view(np.int64) % self.width)


class MaybeRepeated:
    """Answers whether items, given by 64-bit hashes, may occur more than once."""

    def __init__(self, bits: Broadcast, width: int):
        self.bits, self.width = bits, width

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        out = np.ones(len(hashes), dtype=bool)
        for cells in _cells(hashes, self.width):
            out &= _set(self.bits, cells)
        return out


def _cells(hashes: np.ndarray, width: int) -> list[np.ndarray]:
    return [(mixed(hashes, 11 + row) % np.uint64(width)).astype(np.int64) + row * width for row in range(ROWS)]


def maybe_repeated(df: DataFrame, text: str, items: Callable[[pa.Array], np.ndarray], bytes_per_item: int) -> MaybeRepeated:
    """Count the ``items`` (hashes) of all texts; about one comes from ``bytes_per_item`` bytes."""
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    width = 1 << 18
    while width < 5 * size // bytes_per_item and ROWS * width < MOST_BITS:
        width *= 2

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(_cells(items(block.column(0)), width)))], names=["cell"])

    hit = df.select(F.col(text).alias("text")).mapInArrow(cells, "cell long").groupBy("cell").agg(F.count(F.lit(1)).alias("hits")).where("hits > 1")
    return MaybeRepeated(_collected(hit, ROWS * width), width)
