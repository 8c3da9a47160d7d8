"""Running violation counts over the stream of order-line extracts.

The state keeps the line ids seen so far, in buckets.  A micro-batch compares its ids
with a whole bucket at once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starload.sources.specs import STAGING
from starload.sources.store import TableStore
from starload.streaming.state import bucket_of

# Ship this module's per-group functions with the tasks, so executors need
# no copy of the package on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHECKS = ["rows", "null_key", "bad_quantity", "repeated_id"]
DELTA_SCHEMA = "rows long, null_key long, bad_quantity long, repeated_id long"
# The ids seen on one row so far and those seen on several, as 64-bit integers.
SEEN = "once binary, often binary"


def _count_bucket(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What a micro-batch adds to the counts with the ids of one bucket."""
    counts, found = np.zeros(3, np.int64), []
    for pdf in batches:
        counts += [len(pdf), pdf["null_key"].sum(), pdf["bad_quantity"].sum()]
        found.append(pdf["order_item_id"].value_counts(sort=False))
    rows = pd.concat(found).groupby(level=0).sum()
    ids, rows = rows.index.to_numpy(np.int64), rows.to_numpy()
    once, often = (np.frombuffer(b, np.int64) for b in (state.get if state.exists else (b"", b"")))
    second, known = np.isin(ids, once), np.isin(ids, often)
    repeated = second | known | (rows > 1)
    state.update(
        (
            np.concatenate([once[~np.isin(once, ids[second])], ids[~repeated]]).tobytes(),
            np.concatenate([often, ids[repeated & ~known]]).tobytes(),
        )
    )
    # The first row of an id counts as repeated once there is a second.
    yield pd.DataFrame([[*counts, rows[repeated].sum() + second.sum()]], columns=CHECKS)


def count_deltas(items: DataFrame) -> DataFrame:
    rows = items.select(
        bucket_of("order_item_id").alias("bucket"),
        F.coalesce("order_item_id", F.lit(0)).alias("order_item_id"),
        (F.col("order_id").isNull() | F.col("product_id").isNull()).alias("null_key"),
        F.coalesce(F.col("quantity") <= 0, F.lit(False)).alias("bad_quantity"),
    )
    return rows.groupBy("bucket").applyInPandasWithState(_count_bucket, DELTA_SCHEMA, SEEN, "append", GroupStateTimeout.NoTimeout)


def _publisher(store: TableStore, table: str):
    """foreachBatch writer: previous totals plus this batch's changes, one version per batch."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        sums = batch.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in CHECKS]).first()
        previous = {c: 0 for c in CHECKS}
        done = store.committed_versions(table)
        # Versions are named by batch, so a replayed batch starts from the batch before it.
        prior = [v for v in done if int(v[1:].partition(".")[0]) < batch_id]
        if prior:
            for r in spark.read.parquet(f"{store.table_path(table)}/{prior[-1]}").collect():
                previous[r["check_name"]] = r["violations"]
        rows = [(c, int(previous[c] + sums[c])) for c in CHECKS]
        store.write_named(table, spark.createDataFrame(rows, "check_name string, violations long"), f"b{batch_id:012d}")

    return publish


def start_quality_counts(
    spark: SparkSession, landing_dir: str, store: TableStore, checkpoint_dir: str, files_per_trigger: int | None = None
) -> StreamingQuery:
    reader = spark.readStream.schema(STAGING["order_items"].schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    deltas = count_deltas(reader.parquet(landing_dir))
    return (
        deltas.writeStream.foreachBatch(_publisher(store, "dq.order_item_counts"))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
