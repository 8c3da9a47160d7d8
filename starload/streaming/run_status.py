"""The run log maintained from the stream of start and end calls.

Calls arrive in arrival order, and some arrive after later calls.  Each
micro-batch appends its calls to an append-only calls table (one segment per
micro-batch, sorted by hash of the run, so that readers skip what they do not need),
then settles again every start call of the runs it touched, from the whole
history of those runs, with the same segmented scan as the batch replay.  The settled rows are appended as
revisions tagged with the micro-batch id; the current log takes the latest
revision of each start call.  log_id depends on the global order of all start
calls, which a late start shifts, so it is numbered when the log is read.

The state is the calls table itself, in the shared folder: a restart replays
the unfinished micro-batch, which finds its segments already committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starload.operators.keys import assign_dense_keys
from starload.operators.runlog import settle_starts, settled_log_columns
from starload.sources.store import TableStore

CALL_SCHEMA = (
    "call_id bigint, called_at timestamp_ntz, call_kind string, run_id string, "
    "pipeline_name string, status string, rows_copied bigint"
)
CALLS = "etl.log_calls"
REVISIONS = "etl.run_revisions"
# Hash buckets of run_id in the calls table; they narrow the history that a micro-batch joins with its runs.
RUN_BUCKETS = 64


def _bucket() -> F.Column:
    return F.pmod(F.hash("run_id"), F.lit(RUN_BUCKETS))


def apply_calls(store: TableStore, increment: DataFrame, batch_id: int) -> None:
    """Append one micro-batch of calls and publish the revised rows of the runs it touched."""
    spark = increment.sparkSession
    tag = f"b{batch_id:012d}"
    calls = increment.where(F.col("call_kind").isin("start", "end")).withColumn("_bucket", _bucket())
    written = store.write_named(CALLS, calls.sortWithinPartitions("_bucket"), tag)
    all_calls = store.read_all(CALLS)
    segment = spark.read.parquet(written)
    buckets = [r[0] for r in segment.select("_bucket").distinct().collect()]
    runs = segment.select(F.col("run_id").alias("_touched")).distinct()
    history = all_calls.where(F.col("_bucket").isin(buckets)).join(runs, F.col("run_id").eqNullSafe(F.col("_touched")), "left_semi").drop("_bucket")
    revised = settle_starts(history).select(
        F.col("call_id").alias("start_call_id"),
        F.col("called_at").alias("start_called_at"),
        *settled_log_columns(),
        F.lit(batch_id).cast("bigint").alias("revision"),
    )
    store.write_named(REVISIONS, revised, tag)


def start_run_status(
    spark: SparkSession, calls_dir: str, store: TableStore, checkpoint_dir: str, files_per_trigger: int | None = None
) -> StreamingQuery:
    reader = spark.readStream.schema(CALL_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return (
        reader.parquet(calls_dir)
        .writeStream.foreachBatch(lambda df, bid: apply_calls(store, df, bid))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def current_run_log(revisions: DataFrame) -> DataFrame:
    """The latest revision of each start call, numbered in call-time order."""
    latest = revisions.groupBy("start_call_id").agg(F.max_by(F.struct(*revisions.columns), "revision").alias("r")).select("r.*")
    keyed = assign_dense_keys(latest, "log_id", ["start_called_at", "start_call_id"], start=1)
    return keyed.select("log_id", "run_id", "pipeline_name", "started_at", "finished_at", "status", "rows_copied")


def read_run_log(store: TableStore) -> DataFrame:
    return current_run_log(store.read_all(REVISIONS))
