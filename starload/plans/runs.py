"""Run-log jobs: apply start and end calls, replay, history and summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.temporal import utc_now
from starload.operators.keys import assign_dense_keys
from starload.operators.runlog import LOG_COLUMNS, LOG_SCHEMA, append_starts, close_runs, next_log_id, replay_calls
from starload.session import new_run_root
from starload.sources.files import read_source
from starload.sources.store import TableStore

LOG_TABLE = "dw.etl_log"


def begin_run(store: TableStore, landed: DataFrame, run_id: str, pipeline_name: str, clock: dt.datetime | None = None) -> int:
    """Append a STARTED row for ``run_id`` to the log under ``store``; returns its log_id.

    The log continues from ``landed`` if the store has none yet.  Every change is a
    new version of the log, so earlier ones stay readable.
    """
    log = (store.read(LOG_TABLE) if store.exists(LOG_TABLE) else landed).select(*LOG_COLUMNS)
    log_id = next_log_id(log)
    row = store.spark.createDataFrame([(log_id, run_id, pipeline_name, None, None, "STARTED", None)], LOG_SCHEMA)
    store.write(LOG_TABLE, log.unionByName(row.withColumn("started_at", utc_now(clock))))
    return log_id


def end_run(store: TableStore, run_id: str, status: str, rows: int | None, clock: dt.datetime | None = None) -> None:
    """Close the open rows of ``run_id`` with ``status`` and the number of rows copied."""
    hit = (F.col("run_id") == run_id) & (F.col("status") == "STARTED")
    end = {"finished_at": utc_now(clock), "status": F.lit(status), "rows_copied": F.lit(rows).cast("bigint")}
    store.write(LOG_TABLE, store.read(LOG_TABLE).withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in end.items()}))


def _calls(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    return read_source(spark, source_dir, "log_calls").where(F.col("call_kind") == kind)


def _publish(spark: SparkSession, log: DataFrame, root: str | None, job: str) -> DataFrame:
    store = TableStore(spark, root or new_run_root(spark, job))
    store.write(LOG_TABLE, log.select(*LOG_COLUMNS))
    return store.read(LOG_TABLE)


def log_run_start(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The run log with one STARTED row appended per start call, written as a new version."""
    log = append_starts(read_source(spark, source_dir, "run_log"), _calls(spark, source_dir, "start"))
    return _publish(spark, log, root, "log_run_start")


def log_run_end(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Starts applied, then end calls close the rows still STARTED."""
    store_root = root or new_run_root(spark, "log_run_end")
    started = log_run_start(spark, source_dir, store_root)
    return _publish(spark, close_runs(started, _calls(spark, source_dir, "end")), store_root, "log_run_end")


def replay_run_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log rebuilt from an empty log by every call, in call-time order."""
    return replay_calls(read_source(spark, source_dir, "log_calls"))


def run_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The run log, newest first: position 1 is the largest log_id."""
    log = read_source(spark, source_dir, "run_log").withColumn("_desc", -F.col("log_id"))
    return assign_dense_keys(log, "position", ["_desc"], start=1, key_type="long").select("position", *LOG_COLUMNS)


def open_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    log = read_source(spark, source_dir, "run_log")
    return log.where(F.col("status") == "STARTED").select("log_id", "run_id", "pipeline_name", "started_at")


def run_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    log = read_source(spark, source_dir, "run_log")
    return log.groupBy("pipeline_name", "status").agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.countDistinct("run_id").alias("runs"),
        F.sum("rows_copied").cast("bigint").alias("rows_copied"),
    )


def run_log_from_calls(starts: DataFrame, ends: DataFrame, log: DataFrame) -> DataFrame:
    """``log`` after all ``starts``, then all ``ends`` (each with called_at and call_id)."""
    return close_runs(append_starts(log, starts), ends)
