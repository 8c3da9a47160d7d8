"""Assign records to weighted shards by rendezvous hashing.

Every record draws one score per shard from a hash of its key and the shard's
number, and goes to the shard with the best score.  The scores of the other
shards don't change when a shard is added, so a new shard only takes records
into itself, about its share of the total weight, and moves none between the
others.  A removed shard likewise hands out only its own records.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.session import shared_root

SHARDS = 24
SLOT_GROUPS = 1024


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of ``key`` among ``weights`` (shard number to positive weight).

    A record's chance of a shard is the shard's share of the total weight.
    Equal keys share a shard; a null key counts as a key of its own.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("weights must name at least one shard, each with a positive weight")
    scores = []
    for shard, weight in sorted(weights.items()):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) / F.lit(float(1 << 53))
        scores.append(F.struct((-F.ln(uniform) / F.lit(float(weight))).alias("cost"), F.lit(shard).cast("int").alias("shard")))
    return (F.least(*scores) if len(scores) > 1 else scores[0])["shard"]


def number_slots(df: DataFrame, shard: str, spread: str, slot: str) -> DataFrame:
    """Number the rows of each shard 0, 1, 2, ... without one task holding a shard.

    ``spread`` is a column with values 0 to SLOT_GROUPS - 1.  Rows are numbered
    within (shard, spread), after the rows of the shard's lower groups.  ``df``
    is read twice and must give the same rows both times.
    """
    before = Window.partitionBy(shard).orderBy(spread).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        df.groupBy(shard, spread)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(shard, spread, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy(shard, spread).orderBy("_order")
    # At most one offset per shard and group, whatever the number of rows.
    return (
        df.withColumn("_order", F.monotonically_increasing_id())
        .join(F.broadcast(offsets), [shard, spread])
        .withColumn(slot, F.col("_before") + F.row_number().over(within) - 1)
        .drop("_before", "_order")
    )


def shard_records(df: DataFrame, key: str, text: str, weights: Mapping[int, float]) -> DataFrame:
    """Shard, slot and size of every row of ``df``.

    Returns ``key``, ``size`` (UTF-8 bytes of the text plus 8; 8 for a null
    text), ``text_crc32`` (0 for a null or empty text), ``shard``, ``slot``
    (gapless from 0 within the shard) and ``grown_shard``: the shard if one
    more, numbered after the last and of average weight, were added.  Repeated
    keys share a shard and get slots of their own.
    """
    shared_root(df.sparkSession)
    more = {**weights, max(weights) + 1: sum(weights.values()) / len(weights)}
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = df.select(
        F.col(key),
        (F.octet_length(body) + 8).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        rendezvous_shard(F.col(key), weights).alias("shard"),
        rendezvous_shard(F.col(key), more).alias("grown_shard"),
        # The input partition spreads the copies of a repeated key.
        F.pmod(F.xxhash64(F.col(key), F.spark_partition_id()), F.lit(SLOT_GROUPS)).alias("_spread"),
    ).checkpoint()
    return number_slots(rows, "shard", "_spread", "slot").drop("_spread")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents over 24 equal shards, with the shard each would have among 25."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return shard_records(documents, "doc_id", "text", {i: 1.0 for i in range(SHARDS)}).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
