"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.operators.keys import assign_dense_keys
from starload.session import shared_root

BLOCK_BYTES = 1 << 19
BLOCK_ROWS = 512


def fold(key: str | Column, folds: int) -> Column:
    """A row's fold: CRC-32 of its key as text, modulo ``folds``."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(key.cast("string").cast("binary")) % folds


def told_apart(docs: DataFrame, key: str, text: str, out: str) -> DataFrame:
    """``docs`` with a long ``out`` that is different for every row and rises with ``key``.

    It is the key itself, unless that is null or repeated somewhere; then all rows
    are numbered, those of equal keys in the order of their texts' hashes.
    """
    ids = docs.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(key).alias("keys")).first()
    if ids["rows"] == ids["keys"]:
        return docs.withColumn(out, F.col(key).cast("long"))
    shared_root(docs.sparkSession)
    return assign_dense_keys(docs.withColumn("_text_hash", F.xxhash64(text)), out, [key, "_text_hash"]).drop("_text_hash")


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` at most, chosen by the hash of ``key``.

    The choice depends on the keys alone, so every run takes the same rows.
    All rows stay if there are no more than ``rows``.
    """
    total = df.count()
    if total <= rows:
        return df
    scale = 1 << 31
    return df.where(F.pmod(F.xxhash64(F.col(key)), F.lit(scale)) < int(scale * rows / total))


def blocks(batch: pa.RecordBatch, text: str, max_bytes: int = BLOCK_BYTES, max_rows: int = BLOCK_ROWS) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with at most ``max_rows`` rows and about ``max_bytes`` of text.

    A longer single text forms a slice of its own, so no text is ever cut.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(text))), 0).to_pylist()
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if i > start and (held + size > max_bytes or i - start >= max_rows):
            yield batch.slice(start, i - start)
            pa.default_memory_pool().release_unused()
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def append_columns(
    df: DataFrame,
    text: str,
    fields: list[T.StructField],
    compute: Callable[[pa.Array], list[pa.Array]],
    keep: list[str] | None = None,
) -> DataFrame:
    """``df`` with columns computed from its ``text`` column in Arrow blocks.

    ``compute`` gets a block's texts (nulls included) and returns one array per
    field.  ``keep`` names the input columns to return (all by default).  Input
    columns that share a name with a new column are replaced.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (keep if keep is not None else df.columns) if c.lower() not in new]
    inner = df.select(*[F.col(c) for c in kept], F.col(text).alias("_block_text"))
    schema = T.StructType([inner.schema[i] for i in range(len(kept))] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.name for f in schema.fields]
        for batch in batches:
            for block in blocks(batch, "_block_text"):
                *columns, texts = block.columns
                yield pa.RecordBatch.from_arrays([*columns, *compute(texts)], names=names)

    return inner.mapInArrow(run, schema)
