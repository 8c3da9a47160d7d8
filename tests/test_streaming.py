"""Streaming jobs on small made-up extracts landed file by file."""

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from starload.plans.sales import merge_customers, write_dim_customer
from starload.sources.store import TableStore
from starload.streaming.daily_counts import start_daily_order_counts
from starload.streaming.dimensions import UPDATE_SCHEMA, drain, start_customer_upserts
from starload.streaming.fact import start_fact_stream
from starload.streaming.quality import CHECKS, start_quality_counts
from starload.streaming.staging import start_order_items_staging
from starload.streaming.state import BUCKETS, bucket_of

HEADERS = "order_id long, customer_id long, order_date timestamp_ntz, status string, extracted_at timestamp_ntz"
ITEMS = "order_item_id long, order_id long, product_id long, quantity int, unit_price decimal(12,2), extracted_at timestamp_ntz"


def ts(s):
    return dt.datetime.fromisoformat(s)


def land(spark, folder, schema, rows):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_daily_counts_close_days_and_drop_late_rows(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Lima")
    try:
        d = tempfile.mkdtemp(prefix="starload-stream-")
        land(spark, f"{d}/in", HEADERS, [(1, 1, ts("2026-06-01 10:00:00"), "X", None), (2, 1, ts("2026-06-05 23:00:00"), "X", None)])
        land(spark, f"{d}/in", HEADERS, [(4, 1, ts("2026-06-05 01:00:00"), "X", None)])
        # 2026-06-01 closed in the batch before: this order arrives too late and is dropped.
        land(spark, f"{d}/in", HEADERS, [(3, 1, ts("2026-06-01 15:00:00"), "X", None), (5, 1, ts("2026-06-10 12:00:00"), "X", None), (6, 1, None, "X", None)])
        start_daily_order_counts(spark, f"{d}/in", f"{d}/out", f"{d}/ck", "1 day", files_per_trigger=1).awaitTermination()
        got = sorted(tuple(r) for r in spark.read.parquet(f"{d}/out").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [(dt.date(2026, 6, 1), 1), (dt.date(2026, 6, 5), 2)]


def test_staging_stream_resumes_without_duplicates(spark):
    d = tempfile.mkdtemp(prefix="starload-stream-")
    row = lambda i: (i, 10, 7, 1, None, ts("2026-03-01 00:00:00"))
    land(spark, f"{d}/in", ITEMS, [row(1), row(1), row(2)])
    start_order_items_staging(spark, f"{d}/in", f"{d}/stg", f"{d}/ck", 1).awaitTermination()
    land(spark, f"{d}/in", ITEMS, [row(3)])
    start_order_items_staging(spark, f"{d}/in", f"{d}/stg", f"{d}/ck", 1).awaitTermination()
    start_order_items_staging(spark, f"{d}/in", f"{d}/stg", f"{d}/ck", 1).awaitTermination()
    ids = sorted(r["order_item_id"] for r in spark.read.parquet(f"{d}/stg").select("order_item_id").collect())
    assert ids == [1, 1, 2, 3]
    assert dict(spark.read.parquet(f"{d}/stg").dtypes)["unit_price"] == "decimal(12,2)"
    assert spark.read.parquet(f"{d}/stg").where(F.col("unit_price").isNull()).count() == 4


def test_customers_that_arrive_after_a_drain_are_merged(spark):
    d = tempfile.mkdtemp(prefix="starload-stream-")
    store = TableStore(spark, f"{d}/wh")
    schema = "customer_id long, full_name string, email string, city string, country_code string, created_at timestamp_ntz"
    row = lambda i, *more: (i, f"Made up {i}", None, None, "PE", ts("2026-01-01 00:00:00"), *more)
    write_dim_customer(store, merge_customers(None, spark.createDataFrame([row(1)], schema)))
    for batch, ids in ((1, (2, 3)), (2, (4, 5)), (3, (2, 6))):
        land(spark, f"{d}/in", UPDATE_SCHEMA, [row(i, batch, None) for i in ids])
        start_customer_upserts(spark, f"{d}/in", store, f"{d}/ck").awaitTermination()
        dim = drain(store)
    assert sorted((r["customer_sk"], r["customer_id"]) for r in dim.collect()) == [(i, i) for i in range(1, 7)]


def test_lines_and_headers_meet_in_either_order(spark):
    d = tempfile.mkdtemp(prefix="starload-stream-")
    dims = [
        spark.createDataFrame([(1, 10)], "customer_sk int, customer_id long"),
        spark.createDataFrame([(5, 50)], "product_sk int, product_id long"),
        spark.createDataFrame([(20260301,)], "date_sk int"),
    ]
    line = lambda i, order: (i, order, 50, 2, Decimal("1.25"), None)
    head = lambda order: (order, 10, ts("2026-03-01 08:00:00"), "X", None)

    def run(lines, heads):
        land(spark, f"{d}/lines", ITEMS, lines)
        land(spark, f"{d}/heads", HEADERS, heads)
        start_fact_stream(spark, f"{d}/lines", f"{d}/heads", *dims, f"{d}/fact", f"{d}/ck").awaitTermination()
        return sorted(r["order_id"] for r in spark.read.parquet(f"{d}/fact").collect())

    # Order 1 waits for its header, order 2 for its lines; order 3 has both; order 4 never gets a header.
    assert run([line(1, 1), line(1, 1), line(3, 3), line(4, 4)], [head(2), head(3)]) == [3]
    assert run([line(5, 2), line(6, 3)], [head(1)]) == [1, 1, 2, 3, 3]
    assert run([line(7, 1)], [head(9)]) == [1, 1, 1, 2, 3, 3]
    fact = spark.read.parquet(f"{d}/fact")
    assert {tuple(r) for r in fact.drop("order_id").collect()} == {(20260301, 1, 5, 2, Decimal("1.25"), Decimal("2.50"))}


def test_known_customers_are_updated_before_their_batch_ends(spark):
    d = tempfile.mkdtemp(prefix="starload-stream-")
    store = TableStore(spark, f"{d}/wh")
    schema = "customer_id long, full_name string, email string, city string, country_code string, created_at timestamp_ntz"
    row = lambda i, city, *more: (i, f"Made up {i}", None, city, "PE", ts("2026-01-01 00:00:00"), *more)
    write_dim_customer(store, merge_customers(None, spark.createDataFrame([row(1, "Lima")], schema)))
    land(spark, f"{d}/in", UPDATE_SCHEMA, [row(1, "Cusco", 1, None), row(9, "Ica", 1, None)])
    start_customer_upserts(spark, f"{d}/in", store, f"{d}/ck").awaitTermination()
    assert [(r["customer_id"], r["city"]) for r in store.read("dw.dim_customer").collect()] == [(1, "Cusco")]
    land(spark, f"{d}/in", UPDATE_SCHEMA, [row(5, "Puno", 1, None)])
    start_customer_upserts(spark, f"{d}/in", store, f"{d}/ck").awaitTermination()
    assert sorted((r["customer_sk"], r["customer_id"]) for r in drain(store).collect()) == [(1, 1), (2, 5), (3, 9)]


def test_streams_deal_keys_over_few_state_entries(spark):
    keys = spark.range(5000).select(F.when(F.col("id") > 0, F.col("id")).alias("key")).select(bucket_of("key").alias("bucket"))
    assert keys.distinct().count() <= BUCKETS + 1
    assert keys.where(f"bucket = {BUCKETS}").count() == 1


def test_quality_counts_follow_ids_over_increments(spark):
    d = tempfile.mkdtemp(prefix="starload-stream-")
    store = TableStore(spark, f"{d}/wh")
    row = lambda i, product=7, quantity=1: (i, 10, product, quantity, None, None)
    increments = [
        ([row(1), row(2), row(2), row(None)], (4, 0, 0, 2)),
        ([row(1, None), row(3, 7, 0), row(None, 7, None)], (7, 1, 1, 6)),
        ([row(1), row(2), row(4, 7, -1)], (10, 1, 2, 8)),
    ]
    for rows, want in increments:
        land(spark, f"{d}/in", ITEMS, rows)
        start_quality_counts(spark, f"{d}/in", store, f"{d}/ck").awaitTermination()
        got = {r["check_name"]: r["violations"] for r in store.read("dq.order_item_counts").collect()}
        assert tuple(got[c] for c in CHECKS) == want
