"""Customer extracts upserted into the customer dimension as their rows arrive.

Customers that the dimension knows are updated with the micro-batch that brings
them.  A batch may arrive over several micro-batches, and its new customers must be
numbered in ascending id within the whole batch, so these wait in a pending table
until the batch is complete: when rows of a later batch arrive (batches are
extracted in order) or when the stream is drained.  Every micro-batch writes versions named after its id, so a
replay after a restart neither merges twice nor renumbers keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starload.operators.merge import known_keys
from starload.plans.dimensions import staged_batch
from starload.plans.sales import merge_customers
from starload.sources.store import TableStore

DIM = "dw.dim_customer"
PENDING = "stg.customer_updates_pending"
UPDATE_SCHEMA = (
    "customer_id bigint, full_name string, email string, city string, country_code string, "
    "created_at timestamp_ntz, batch_no int, extracted_at timestamp_ntz"
)


def _merge(store: TableStore, rows: DataFrame, batch: int, tag: str, known_only: bool) -> None:
    """Merge a batch's rows into the dimension; ``known_only`` leaves new customers out."""
    dim = store.read(DIM)
    source = staged_batch(rows, batch, "customers")
    if known_only:
        source = source.join(known_keys(dim, "customer_id"), "customer_id", "left_semi")
    store.write_named(DIM, merge_customers(dim, source), f"{tag}-{batch:06d}")


def upsert_increment(store: TableStore, increment: DataFrame, tag: str, final: bool = False) -> None:
    """Add an increment to the pending rows, merge every batch now complete and update known customers of the open one.

    ``tag`` names the versions written; later calls need a tag that sorts higher.
    """
    spark = increment.sparkSession
    pending = store.read(PENDING) if store.exists(PENDING) else spark.createDataFrame([], UPDATE_SCHEMA)
    rows = pending.unionByName(increment.select(*pending.columns))
    store.write_named(PENDING + "_all", rows, tag)
    rows = spark.read.parquet(store.current_path(PENDING + "_all"))
    batches = [r[0] for r in rows.select("batch_no").distinct().orderBy("batch_no").collect() if r[0] is not None]
    complete = batches if final else batches[:-1]
    for b in batches:
        _merge(store, rows, b, tag, known_only=b not in complete)
    still_open = rows.where(~F.col("batch_no").isin(complete)) if complete else rows
    waiting = still_open.join(known_keys(store.read(DIM), "customer_id"), "customer_id", "left_anti")
    store.write_named(PENDING, waiting.select(*rows.columns), tag)


def start_customer_upserts(
    spark: SparkSession, landing_dir: str, store: TableStore, checkpoint_dir: str, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Upsert each increment; ``store`` must already hold the starting dimension."""
    reader = spark.readStream.schema(UPDATE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return (
        reader.parquet(landing_dir)
        .writeStream.foreachBatch(lambda df, bid: upsert_increment(store, df, f"w{bid:012d}"))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def drain(store: TableStore) -> DataFrame:
    """Merge what is still pending while the stream has no more input.

    The stream may go on afterwards: the versions written here sort after those
    of the last micro-batch and before those of the next.
    """
    if store.exists(PENDING):
        last = store.current_path(PENDING).rsplit("/", 1)[-1].partition(".")[0]
        upsert_increment(store, store.read(PENDING).limit(0), f"{last}z", final=True)
    return store.read(DIM)
