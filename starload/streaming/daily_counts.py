"""Orders per calendar day from the stream of order headers, closed after a lateness allowance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starload.functions.temporal import as_utc_instant, utc_wall_time
from starload.operators.conform import conform
from starload.sources.specs import STAGING


def daily_order_counts(headers: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Count orders per day of the rounded order date.

    The watermark trails the latest order date seen by ``lateness``; a day is
    emitted once, when the watermark passes its end.  A row older than the
    watermark of the previous micro-batch is dropped, so no row reaches a day
    that was already emitted.  Rows without an order date cannot be placed and are
    left out.
    """
    staged = conform(headers, STAGING["order_headers"]).where(F.col("order_date").isNotNull())
    ts = staged.withColumn("event_time", as_utc_instant(F.col("order_date")))
    return (
        ts.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .select(utc_wall_time(F.col("window.start")).cast("date").alias("order_day"), "orders")
    )


def start_daily_order_counts(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    lateness: str = "2 days",
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    reader = spark.readStream.schema(STAGING["order_headers"].schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return (
        daily_order_counts(reader.parquet(landing_dir), lateness)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink_dir)
    )
