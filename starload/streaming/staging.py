"""Stage order-line extract files as they land."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from starload.operators.conform import conform
from starload.sources.specs import STAGING


def start_order_items_staging(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each landed order line to the staging sink exactly once.

    Files are read with the declared staging schema (no inference).  The file
    sink's commit log and the checkpoint make restarts resume where they
    stopped without writing a row twice.
    """
    spec = STAGING["order_items"]
    reader = spark.readStream.schema(spec.schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = conform(reader.parquet(landing_dir), spec)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(sink_dir)
