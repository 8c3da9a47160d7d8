"""Dense surrogate keys without a single-partition window.

``IDENTITY(1,1)`` numbers inserted rows 1, 2, 3, ...  In Spark an unpartitioned
``row_number()`` moves every row into one task, and
``monotonically_increasing_id`` leaves gaps that depend on the partition
layout.  Instead:

1. partition the rows by range of all ordering columns, sort each partition,
   and write every row with its place: the partition and the position in it;
2. count the written rows of each partition (one column is read, no rows move);
3. prefix-sum those counts on the driver - one value per partition - and
   broadcast the offsets: a row's key is its position plus its partition's offset.

Partitions are contiguous in the ordering, so the result equals a global
``row_number()`` whatever the boundaries are.  Spark takes those from a sample of
bounded size, and since all ordering columns count, a frequent first column
fills no partition.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions.temporal import epoch_micros

INT_MAX = 2**31 - 1
LONG_MAX = 2**63 - 1


def _as_sortable_double(dtype: T.DataType, c: Column) -> Column | None:
    """A double that never decreases when the value increases, or None."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)):
        return c.cast("double")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return epoch_micros(c).cast("double")
    if isinstance(dtype, T.DateType):
        return F.datediff(c, F.lit("1970-01-01").cast("date")).cast("double")
    return None


# Share of the rows that range cuts are taken from.  Any cuts give the same
# keys, so the sample only decides how evenly the work is spread.
CUT_SAMPLE = 0.1


def _range_tops(df: DataFrame, column: str, ranges: int) -> list[tuple[float, int]]:
    """The largest value of each of about even ``ranges`` of the double ``column``, and how many sampled rows it holds.

    A sample is partitioned by range, and each partition gives two numbers.  No
    task sees more than its own partition.
    """
    kept = df.where(F.col(column).isNotNull() & ~F.isnan(column)).sample(CUT_SAMPLE, seed=7)
    tops = kept.repartitionByRange(ranges, column).groupBy(F.spark_partition_id()).agg(F.max(column).alias("top"), F.count(F.lit(1)).alias("rows"))
    return [(r["top"], r["rows"]) for r in tops.collect()]


def range_cuts(df: DataFrame, column: str, ranges: int) -> list[float]:
    """At most ``ranges`` - 1 values of the double ``column`` that split it about evenly."""
    if ranges < 2:
        return []
    return sorted({top for top, _ in _range_tops(df, column, ranges) if not math.isinf(top)})[: ranges - 1]


def _cut(df: DataFrame, lead: Column, cuts: list[float], out: str) -> DataFrame:
    """Add ``out``: the index of the range between ``cuts`` that holds ``lead``; nulls fall in the first."""
    if not cuts:
        return df.withColumn(out, F.lit(0.0))
    staged = df.withColumn("_lead", F.coalesce(lead, F.lit(-math.inf)))
    return Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="_lead", outputCol=out).transform(staged).drop("_lead")


def add_range_column(df: DataFrame, column: str, ranges: int, out: str) -> DataFrame:
    """Add ``out``: the index of the range holding ``column``.

    The index never decreases as the value increases (nulls fall in the first
    range), so every range is a contiguous slice of the ordering.  The column
    must be a number, date or time.
    """
    lead = _as_sortable_double(df.schema[column].dataType, F.col(column))
    if lead is None:
        raise TypeError(f"cannot cut {column} into ranges: it is neither a number, a date nor a time")
    return _cut(df, lead, range_cuts(df.select(lead.alias("_lead")), "_lead", ranges), out)


def _size_in_bytes(df: DataFrame) -> int:
    """Estimated size of ``df``: Spark's own, but no more than all its inputs together.

    Spark multiplies the sizes of joined tables, far above what key joins return.
    Inputs of unknown size, which Spark states as an exabyte or more, count as nothing.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    return min(int(str(plan.stats().sizeInBytes())), sum(s for s in sizes if s < 1 << 60))


def default_ranges(df: DataFrame) -> int:
    """Ranges for numbering ``df``: about one per advisory partition size of input.

    At least twice the shuffle partitions, so small inputs still spread over
    every core.  The driver holds two numbers per range.  The size comes from the plan's statistics
    (file sizes for scans and written tables).
    """
    spark = df.sparkSession
    floor = max(1, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    advisory = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    target = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(advisory)
    return max(floor, math.ceil(_size_in_bytes(df) / target))


#: A range with so many times its share of the rows is crowded by a single value.
CROWDED = 4


def _by_known_values(df: DataFrame, column: str, known: DataFrame, partitions: int) -> DataFrame | None:
    """``df`` partitioned by ranges of ``column`` that are cut from ``known``; None if one value would crowd a range."""
    lead = _as_sortable_double(known.schema[column].dataType, F.col(column))
    if lead is None or partitions < 2:
        return None
    tops = _range_tops(known.select(lead.alias("_lead")), "_lead", partitions)
    if not tops or max(rows for _, rows in tops) > max(1000, CROWDED * sum(rows for _, rows in tops) / partitions):
        return None
    cuts = sorted({top for top, _ in tops if not math.isinf(top)})[: partitions - 1]
    return _cut(df, lead, cuts, "_range").repartitionById(partitions, F.col("_range").cast("int")).drop("_range")


def in_order(df: DataFrame, order_by: list[str], partitions: int | None = None, known: DataFrame | None = None) -> DataFrame:
    """``df`` sorted over all its partitions, with each row's ``_place``.  Write it before it is numbered.

    To find the partitions' boundaries, Spark computes ``df`` once more.  Where that
    costs much, ``known`` can give about the same values of the first ordering column.
    """
    if not order_by:
        raise ValueError("order_by must name at least one column")
    order = [F.col(c).asc_nulls_first() for c in order_by]
    partitions = partitions or default_ranges(df)
    ranged = None if known is None else _by_known_values(df, order_by[0], known, partitions)
    if ranged is None:
        ranged = df.repartitionByRange(partitions, *order)
    return ranged.sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())


def number_places(placed: DataFrame, key: str, start: int = 1, key_type: str = "long") -> DataFrame:
    """Turn the written ``_place`` of each row into ``key``: start, start + 1, ...

    Raises ``OverflowError`` if the keys would not fit ``key_type`` ("int" or "long").
    """
    # monotonically_increasing_id keeps the position in the low 33 bits.
    part, position = F.shiftright("_place", 33), F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, following = [], start
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((row["_part"], following))
        following += row["_n"]
    if offsets and following - 1 > (INT_MAX if key_type == "int" else LONG_MAX):
        raise OverflowError(f"{following - start} keys from {start} do not fit {key_type}")
    offset_df = placed.sparkSession.createDataFrame(offsets, "_part long, _offset long")
    numbered = placed.withColumn("_part", part).join(F.broadcast(offset_df), "_part")
    return numbered.withColumn(key, (F.col("_offset") + position).cast(key_type)).drop("_part", "_offset", "_place")


def assign_dense_keys(
    df: DataFrame, key: str, order_by: list[str], start: int = 1, key_type: str = "long", partitions: int | None = None
) -> DataFrame:
    """Add ``key`` numbering the rows start, start+1, ... in ``order_by`` order.

    Nulls sort first, as in Spark's ascending order.  Raises ``OverflowError``
    if the keys would not fit ``key_type`` ("int" or "long").  The sorted rows go
    to the checkpoint folder once.
    """
    return number_places(in_order(df, order_by, partitions).checkpoint(), key, start, key_type)
