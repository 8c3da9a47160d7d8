"""Fact rows appended as order lines and order headers arrive, in either order.

The state keeps the keys of each order's header once known, and the lines that came
before their header.  A line leaves the state with the header's arrival and never
enters it afterwards, so the state holds one header an order and the lines still
waiting, not all rows ever seen.  Orders are kept in buckets, and a micro-batch joins a
whole bucket at once.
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

from starload.functions.money import line_total
from starload.functions.temporal import date_key
from starload.operators.conform import conform
from starload.sources.specs import STAGING
from starload.streaming.state import bucket_of

# Ship this module's per-group functions with the tasks, so executors need no copy of the package on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STREAM_FACT_COLUMNS = ["date_sk", "customer_sk", "product_sk", "order_id", "quantity", "unit_price", "line_total"]
# A double holds every quantity and every price of 12 digits, and nulls as NaN.
HEAD = np.dtype([("order_id", "i8"), ("date_sk", "i4"), ("customer_sk", "i4")])
LINE = np.dtype([("order_id", "i8"), ("product_sk", "i4"), ("quantity", "f8"), ("unit_price", "f8")])
SALE_SCHEMA = "order_id long, product_sk int, quantity double, unit_price double, date_sk int, customer_sk int"
STATE_SCHEMA = "heads binary, waiting binary"


def _meet(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Joins the lines of one bucket of orders to their headers, whichever come first.

    An order has one header.  If others arrive, the last one counts for the lines that come with it or later.
    """

    def rows(kept: bytes, new: list[pd.DataFrame], kind: np.dtype) -> pd.DataFrame:
        return pd.concat([pd.DataFrame(np.frombuffer(kept, kind)), *[p[list(kind.names)].astype(dict(kind.descr)) for p in new]], ignore_index=True)

    def packed(df: pd.DataFrame, kind: np.dtype) -> bytes:
        return df[list(kind.names)].to_records(index=False, column_dtypes=dict(kind.descr)).tobytes()

    parts = list(batches)
    heads, waiting = state.get if state.exists else (b"", b"")
    heads = rows(heads, [p[p["product_sk"].isna()] for p in parts], HEAD).drop_duplicates("order_id", keep="last")
    lines = rows(waiting, [p[p["product_sk"].notna()] for p in parts], LINE)
    known = lines["order_id"].isin(heads["order_id"])
    state.update((packed(heads, HEAD), packed(lines[~known], LINE)))
    if known.any():
        yield lines[known].merge(heads, on="order_id")


def fact_stream(
    items: DataFrame, headers: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """A streaming fact: each side is resolved against the fixed dimensions first.

    Headers and lines are reduced to their keys and measures before they meet, so
    the state holds only rows that can still produce a fact row.  A line waits for
    its order however late the order arrives.
    """
    heads = (
        conform(headers, STAGING["order_headers"])
        .where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("order_id", "customer_id", date_key(F.col("order_date")).alias("date_sk"))
        .join(F.broadcast(dim_date.select("date_sk")), "date_sk")
        .join(dim_customer.select("customer_id", "customer_sk"), "customer_id")
        .select("order_id", "date_sk", "customer_sk")
    )
    lines = (
        conform(items, STAGING["order_items"])
        .where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .join(dim_product.select("product_id", "product_sk"), "product_id")
        .select("order_id", "product_sk", F.col("quantity").cast("double"), F.col("unit_price").cast("double"))
    )
    both = lines.unionByName(heads, allowMissingColumns=True).withColumn("bucket", bucket_of("order_id"))
    sales = both.groupBy("bucket").applyInPandasWithState(_meet, SALE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    exact = sales.withColumns({"quantity": F.col("quantity").cast("int"), "unit_price": F.col("unit_price").cast("decimal(12,2)")})
    return exact.withColumn("line_total", line_total(F.col("quantity"), F.col("unit_price"))).select(*STREAM_FACT_COLUMNS)


def start_fact_stream(
    spark: SparkSession,
    items_dir: str,
    headers_dir: str,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_date: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append fact rows to ``sink_dir`` for all input there is, then stop; a later start goes on from the checkpoint."""

    def read(path, table):
        r = spark.readStream.schema(STAGING[table].schema)
        if files_per_trigger:
            r = r.option("maxFilesPerTrigger", files_per_trigger)
        return r.parquet(path)

    stream = fact_stream(read(items_dir, "order_items"), read(headers_dir, "order_headers"), dim_customer, dim_product, dim_date)
    return (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink_dir)
    )
