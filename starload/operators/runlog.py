"""The run log: STARTED rows appended by start calls, closed by end calls.

An end call changes every row of its run whose status is exactly 'STARTED'
at that moment; closed rows never change.  Applying calls one at a time is a
sequential loop, but its outcome has a closed form that Spark can compute in
parallel:

* each start call appends a row, numbered in (called_at, call_id) order;
* a row is settled by the first end of its run that comes after the row's
  start and sets a status other than exactly 'STARTED'; if every later end of
  the run sets 'STARTED', the last of them leaves its time and count.

Ends are grouped per run (map-side partial aggregation) when all starts come
first, and scanned with a per-run window when starts and ends interleave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.temporal import round_to_seconds
from starload.operators.keys import add_range_column, assign_dense_keys, default_ranges

LOG_COLUMNS = ["log_id", "run_id", "pipeline_name", "started_at", "finished_at", "status", "rows_copied"]
LOG_SCHEMA = (
    "log_id bigint, run_id string, pipeline_name string, started_at timestamp_ntz, "
    "finished_at timestamp_ntz, status string, rows_copied bigint"
)
CALL_ORDER = ["called_at", "call_id"]


def _closes(status_col) -> F.Column:
    return ~status_col.eqNullSafe(F.lit("STARTED"))


def _end_values():
    return F.struct(
        round_to_seconds(F.col("called_at")).alias("finished_at"),
        F.col("status").alias("status"),
        F.col("rows_copied").cast("bigint").alias("rows_copied"),
    )


def start_rows(starts: DataFrame, first_log_id: int) -> DataFrame:
    """Log rows for start calls, log_id from ``first_log_id`` in call order."""
    keyed = assign_dense_keys(
        starts.select("run_id", "pipeline_name", *CALL_ORDER), "log_id", CALL_ORDER, start=first_log_id
    )
    return keyed.select(
        "log_id",
        "run_id",
        "pipeline_name",
        round_to_seconds(F.col("called_at")).alias("started_at"),
        F.lit(None).cast("timestamp_ntz").alias("finished_at"),
        F.lit("STARTED").alias("status"),
        F.lit(None).cast("bigint").alias("rows_copied"),
    )


def next_log_id(log: DataFrame) -> int:
    top = log.agg(F.max("log_id")).first()[0]
    return (top or 0) + 1


def append_starts(log: DataFrame, starts: DataFrame) -> DataFrame:
    """``log`` plus one STARTED row per start call; existing rows unchanged."""
    return log.select(*LOG_COLUMNS).unionByName(start_rows(starts, next_log_id(log)))


def close_runs(log: DataFrame, ends: DataFrame) -> DataFrame:
    """Apply end calls, in (called_at, call_id) order, after every row of ``log`` exists."""
    order = F.struct(*[F.col(c) for c in CALL_ORDER])
    settled = ends.groupBy("run_id").agg(
        F.min_by(_end_values(), F.when(_closes(F.col("status")), order)).alias("_close"),
        F.max_by(_end_values(), order).alias("_last"),
    )
    effect = settled.select("run_id", F.coalesce("_close", "_last").alias("_end"))
    joined = log.select(*LOG_COLUMNS).join(effect, "run_id", "left")
    hit = (F.col("status") == "STARTED") & F.col("_end").isNotNull()
    return joined.select(
        "log_id",
        "run_id",
        "pipeline_name",
        "started_at",
        F.when(hit, F.col("_end.finished_at")).otherwise(F.col("finished_at")).alias("finished_at"),
        F.when(hit, F.col("_end.status")).otherwise(F.col("status")).alias("status"),
        F.when(hit, F.col("_end.rows_copied")).otherwise(F.col("rows_copied")).alias("rows_copied"),
    )


def settle_starts(calls: DataFrame, chunks: int | None = None) -> DataFrame:
    """Every start call with the end that settles its row (``_end``, null if none).

    Columns: run_id, pipeline_name, called_at, call_id, _end.  Each start
    looks only at the calls of its run that follow it, so an end that comes
    before a start does not touch it.

    A single run may hold a large share of all calls, so the scan is
    segmented: call times are cut into global quantile chunks; each
    (run, chunk) is scanned on its own; each chunk's first closing end and
    last end are carried back to earlier chunks of the same run through a
    table with one row per (run, chunk).  No task holds a whole run.
    """
    is_end = F.col("call_kind") == "end"
    closing = is_end & _closes(F.col("status"))
    order = F.struct(*[F.col(c) for c in CALL_ORDER])
    # An end without a run id names no run, so it closes nothing.
    live = calls.where((F.col("call_kind") == "start") | (is_end & F.col("run_id").isNotNull())).select(
        "call_kind", "run_id", "pipeline_name", "status", "rows_copied", *CALL_ORDER
    )
    ranges = chunks or default_ranges(live)
    chunked = add_range_column(live, "called_at", ranges, "_chunk").withColumn("_end_v", _end_values())

    within = (
        Window.partitionBy("run_id", "_chunk")
        .orderBy(*[F.col(c).asc_nulls_first() for c in CALL_ORDER])
        .rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    starts = chunked.select(
        "call_kind",
        "run_id",
        "_chunk",
        "pipeline_name",
        *CALL_ORDER,
        F.first(F.when(closing, F.col("_end_v")), ignorenulls=True).over(within).alias("_close_in"),
        F.last(F.when(is_end, F.col("_end_v")), ignorenulls=True).over(within).alias("_last_in"),
    ).where(F.col("call_kind") == "start")

    # One row per (run, chunk) that holds any call; null orderings are skipped by min_by/max_by.
    per_chunk = chunked.groupBy("run_id", "_chunk").agg(
        F.min_by(F.col("_end_v"), F.when(closing, order)).alias("_chunk_close"),
        F.max_by(F.col("_end_v"), F.when(is_end, order)).alias("_chunk_last"),
    )
    later = Window.partitionBy("run_id").orderBy("_chunk").rowsBetween(1, Window.unboundedFollowing)
    carried = per_chunk.select(
        "run_id",
        "_chunk",
        F.first("_chunk_close", ignorenulls=True).over(later).alias("_close_after"),
        F.last("_chunk_last", ignorenulls=True).over(later).alias("_last_after"),
    )
    settled = starts.join(carried, ["run_id", "_chunk"], "left")
    end = F.coalesce("_close_in", "_close_after", "_last_after", "_last_in")
    return settled.select("run_id", "pipeline_name", *CALL_ORDER, end.alias("_end"))


def settled_log_columns(started_at_source: str = "called_at") -> list:
    return [
        "run_id",
        "pipeline_name",
        round_to_seconds(F.col(started_at_source)).alias("started_at"),
        F.col("_end.finished_at").alias("finished_at"),
        F.when(F.col("_end").isNull(), F.lit("STARTED")).otherwise(F.col("_end.status")).alias("status"),
        F.col("_end.rows_copied").alias("rows_copied"),
    ]


def replay_calls(calls: DataFrame, chunks: int | None = None) -> DataFrame:
    """A run log rebuilt from an empty log by applying every call in time order.

    One row per start call, log_id numbered in (called_at, call_id) order.
    """
    keyed = assign_dense_keys(settle_starts(calls, chunks), "log_id", CALL_ORDER, start=1)
    return keyed.select("log_id", *settled_log_columns())
