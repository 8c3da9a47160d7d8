"""Job behaviour on small tables built by the tests, and laws on the shared tables."""

import datetime as dt
import math
import pathlib
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starload.plans import dimensions, reports, sales, staging
from starload.plans.staging import ConfigError
from starload.sources.store import TableStore, WarehouseVersions

CONFIG = "config_id long, source_schema string, source_table string, sink_schema string, sink_table string, load_order int, is_active boolean"
SOURCE_TABLES = ["categories", "products", "customers", "order_headers", "order_items", "run_log"]


def ts(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture()
def landed(spark, sf001):
    """A fresh source folder holding copies of the sf0.01 tables, to be altered by a test."""
    folder = tempfile.mkdtemp(prefix="starload-src-")
    for t in SOURCE_TABLES + ["copy_config"]:
        spark.read.parquet(f"{sf001}/{t}.parquet").write.parquet(f"{folder}/{t}.parquet")
    return folder


def _replace(spark, folder, table, df):
    df.write.mode("overwrite").parquet(f"{folder}/{table}.parquet")


def test_shared_sink_is_refused_before_any_copy(spark, landed):
    rows = [(1, "sales", "categories", "stg", "categories", 1, True), (2, "sales", "products", "STG", "Categories", 2, True)]
    _replace(spark, landed, "copy_config", spark.createDataFrame(rows, CONFIG))
    root = tempfile.mkdtemp(prefix="starload-wh-")
    with pytest.raises(ConfigError):
        staging.stage_tables(spark, landed, root)
    assert not TableStore(spark, root).exists("stg.categories")


def test_unfit_names_are_reported(spark, landed):
    rows = [(1, "sales", "categories", "stg", "../x", 1, True), (2, "sales", None, "stg", "p", 1, True), (3, "sales", "1x", "stg", "q", 1, False)]
    _replace(spark, landed, "copy_config", spark.createDataFrame(rows, CONFIG))
    got = sorted(tuple(r) for r in staging.validate_copy_config(spark, landed).collect())
    assert got == [(1, "bad_name"), (2, "bad_name")]


def test_failed_copy_closes_the_run_as_failed(spark, landed):
    rows = [(1, "sales", "categories", "stg", "categories", 1, True), (2, "sales", "missing_table", "stg", "products", 2, True)]
    _replace(spark, landed, "copy_config", spark.createDataFrame(rows, CONFIG))
    root = tempfile.mkdtemp(prefix="starload-wh-")
    with pytest.raises(Exception):
        staging.audited_staging_run(spark, landed, run_id="run-x", clock=dt.datetime(2026, 3, 1, 8, 0, 0), root=root)
    log = TableStore(spark, root).read("dw.etl_log").where(F.col("run_id") == "run-x").collect()
    assert len(log) == 1 and log[0]["status"] == "FAILED" and log[0]["rows_copied"] is None


def test_successful_run_logs_real_row_total(spark, landed):
    root = tempfile.mkdtemp(prefix="starload-wh-")
    out = staging.audited_staging_run(spark, landed, run_id="run-ok", clock=dt.datetime(2026, 3, 1, 8, 0, 0), root=root).collect()
    expected = sum(spark.read.parquet(f"{landed}/{t}.parquet").count() for t in SOURCE_TABLES[:5])
    assert len(out) == 1 and out[0]["status"] == "SUCCESS" and out[0]["rows_copied"] == expected
    assert out[0]["started_at"] <= out[0]["finished_at"]


def test_overflowing_line_keeps_previous_warehouse(spark, landed):
    root = tempfile.mkdtemp(prefix="starload-wh-")
    first = sales.load_warehouse(spark, landed, root).count()
    items = spark.read.parquet(f"{landed}/order_items.parquet")
    # A made-up bulk line whose total cannot fit decimal(14,2).
    bad = items.limit(1).withColumn("quantity", F.lit(1000)).withColumn("unit_price", F.lit(Decimal("9999999999.99")).cast("decimal(12,2)"))
    combined = items.unionByName(bad)
    combined.write.parquet(f"{landed}/order_items_next.parquet")
    _replace(spark, landed, "order_items", spark.read.parquet(f"{landed}/order_items_next.parquet"))
    with pytest.raises(Exception):
        sales.load_warehouse(spark, landed, root)
    assert WarehouseVersions(spark, root).current().read("dw.fact_sales").count() == first


def test_fact_load_writes_only_what_the_fact_needs(spark, monkeypatch):
    # Made-up tables with a single sale.
    store = TableStore(spark, tempfile.mkdtemp(prefix="starload-wh-"))
    items = spark.createDataFrame([(1, 2, 3, 4, Decimal("1.25"))], "order_item_id long, order_id long, product_id long, quantity int, unit_price decimal(12,2)")
    orders = spark.createDataFrame([(2, 5, ts("2026-03-01 08:00:00"))], "order_id long, customer_id long, order_date timestamp_ntz")
    dims = [spark.createDataFrame([(1, i)], f"{n}_sk int, {n}_id long") for n, i in (("customer", 5), ("product", 3))]
    written = []
    drop = store.drop_scratch
    monkeypatch.setattr(store, "drop_scratch", lambda path: (written.extend(spark.read.parquet(path).columns), drop(path)))
    fact = sales.build_fact(store, items, orders, *dims, spark.createDataFrame([(20260301,)], "date_sk int"), 1)
    assert [tuple(r) for r in fact.collect()] == [(1, 20260301, 1, 1, 2, 4, Decimal("1.25"), Decimal("5.00"))]
    assert set(written) == set(sales.FACT_COLUMNS) - {"sale_sk", "line_total"} | {"_place"}


def test_written_ids_are_stored_as_differences(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    path = store.write("stg.lines", spark.range(1_500_000, 4_500_000, numPartitions=1))
    assert sum(f.stat().st_size for f in pathlib.Path(path).glob("*.parquet")) < 300_000
    assert store.read("stg.lines").agg(F.count("id"), F.min("id"), F.max("id")).first() == (3_000_000, 1_500_000, 4_499_999)


def test_rerun_keeps_keys_stable(spark, sf001):
    root = tempfile.mkdtemp(prefix="starload-wh-")
    a = sales.load_warehouse(spark, sf001, root)
    a_rows = sorted(map(tuple, a.collect()))
    b = sales.load_warehouse(spark, sf001, root)
    assert sorted(map(tuple, b.collect())) == a_rows
    assert len(WarehouseVersions(spark, root).complete_versions()) == 2


def test_reconciliation_law(spark, sf001):
    r = reports.fact_reconciliation(spark, sf001).first()
    assert r["staged_lines"] == r["fact_rows"] + r["no_order"] + r["no_customer"] + r["no_product"] + r["no_date"]
    fact = sales.load_fact_sales(spark, sf001)
    assert fact.count() == r["fact_rows"]
    assert fact.agg(F.sum("line_total")).first()[0] == r["fact_total"]


def _exact_quantile(values, q):
    values = sorted(values)
    return values[max(1, math.ceil(q * len(values))) - 1]


def test_quantile_estimates_within_five_percent(spark, sf001):
    fact = reports.report_lines(spark, sf001, calendar_cols=["year", "month"]).select("year", "month", "line_total").collect()
    by_month = {}
    for r in fact:
        by_month.setdefault((r["year"], r["month"]), []).append(float(r["line_total"]))
    for r in reports.approx_line_total_quantiles(spark, sf001).collect():
        vals = by_month[(r["year"], r["month"])]
        assert r["lines"] == len(vals)
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            exact = _exact_quantile(vals, q)
            assert abs(r[col] - exact) <= 0.05 * abs(exact), (col, r[col], exact)


def test_distinct_estimates_within_five_percent(spark, sf001):
    exact = {
        (r["year"], r["month"]): r["n"]
        for r in reports.report_lines(spark, sf001, calendar_cols=["year", "month"])
        .groupBy("year", "month")
        .agg(F.countDistinct("customer_id").alias("n"))
        .collect()
    }
    for r in reports.approx_distinct_customers_by_month(spark, sf001).collect():
        assert abs(r["customers"] - exact[(r["year"], r["month"])]) <= 0.05 * exact[(r["year"], r["month"])]


def test_run_duration_quantiles_within_five_percent(spark, sf001):
    log = spark.read.parquet(f"{sf001}/run_log.parquet").where(F.col("finished_at").isNotNull()).collect()
    per = {}
    for r in log:
        per.setdefault(r["pipeline_name"], []).append((r["finished_at"] - r["started_at"]).total_seconds())
    for r in reports.approx_run_duration_quantiles(spark, sf001).collect():
        vals = per[r["pipeline_name"]]
        assert r["runs"] == len(vals)
        for col, q in (("p50", 0.5), ("p95", 0.95)):
            exact = _exact_quantile(vals, q)
            assert abs(r[col] - exact) <= 0.05 * abs(exact)


def test_onboarded_table_is_staged_again_alike(spark, sf001):
    root = tempfile.mkdtemp(prefix="starload-onboard-")
    first = staging.onboard_source_table(spark, sf001, root)
    copies = staging.stage_tables(spark, sf001, root)
    again = TableStore(spark, root).read("stg.customer_updates")
    assert copies.count() == 6
    assert again.schema == first.schema
    assert again.exceptAll(first).count() == first.exceptAll(again).count() == 0


def test_appended_customers_stay_in_the_table(spark, sf001):
    root, clock = tempfile.mkdtemp(prefix="starload-append-"), ts("2026-07-01 12:00:00")
    before = spark.read.parquet(f"{sf001}/customers.parquet")
    extract = spark.read.parquet(f"{sf001}/customer_updates.parquet").where("batch_no = 1")
    new = extract.join(before, "customer_id", "left_anti").select("customer_id", "full_name", "email", "city")
    expected = before.unionByName(new.withColumn("country_code", F.lit("PE")).withColumn("created_at", F.lit(clock).cast("timestamp_ntz")))
    once = dimensions.append_new_customers(spark, sf001, clock, root=root)
    assert new.count() > 0
    assert once.exceptAll(expected).count() == expected.exceptAll(once).count() == 0
    assert dimensions.append_new_customers(spark, sf001, clock, root=root).count() == once.count()
