"""Successive warehouse loads: what carries over, what is reported, and what a failed night leaves."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starload.operators.versions import history, latest_rows, replace_by_key
from starload.plans import history as past
from starload.plans.refresh import SALE, fact_change_feed, load_warehouse_second_batch, night_sources, nightly_runs, order_months, restated_months, two_loads
from starload.plans.dimensions import merge_dim_customer_batches
from starload.session import new_run_root
from starload.sources.files import read_source
from starload.sources.store import TableStore, WarehouseVersions
from tests.compare import canonical


@pytest.fixture(scope="module")
def small(sf001):
    return sf001.replace("sf0.01", "sf0.001")


@pytest.fixture(scope="module")
def loads(spark, small):
    return two_loads(spark, small, None)


def test_nights_continue_from_each_other_and_survive_a_failure(spark, small):
    root = new_run_root(spark, "test_nights")
    nights = [night_sources(spark, small, b) for b in (0, 1)]
    # Made up for the test: every customer sent twice.
    broken = nights[1] | {"customers": nights[1]["customers"].unionByName(nights[1]["customers"])}
    landed = read_source(spark, small, "run_log")
    runs = {r["run_no"]: r for r in nightly_runs(spark, [nights[0], broken, nights[1]], landed, root).collect()}
    top = landed.agg(F.max("log_id")).first()[0]
    assert [(runs[i]["log_id"], runs[i]["status"]) for i in range(3)] == [(top + 1, "SUCCESS"), (top + 2, "FAILED"), (top + 3, "SUCCESS")]
    totals = ["customers", "products", "fact_rows", "revenue"]
    assert all(runs[0][c] == runs[1][c] for c in totals) and runs[1]["rows_copied"] is None
    assert runs[2]["rows_copied"] == sum(df.count() for df in nights[1].values())
    second = load_warehouse_second_batch(spark, small).groupBy("dimension").agg(F.count("*").alias("n"), F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
    for row in second.collect():
        assert (row["n"], row["lines"], row["revenue"]) == (runs[2][f"{row['dimension']}s"], runs[2]["fact_rows"], runs[2]["revenue"])
    log = TableStore(spark, root).read("dw.etl_log")
    assert log.where("status = 'STARTED'").count() == landed.where("status = 'STARTED'").count()
    assert log.count() == landed.count() + 3


def test_keys_of_the_first_load_stay(loads):
    for dim, sk, bk in (("dim_customer", "customer_sk", "customer_id"), ("dim_product", "product_sk", "product_id")):
        first, second = ({r[bk]: r[sk] for r in s.read(f"dw.{dim}").collect()} for s in loads)
        assert first.items() <= second.items() and len(second) > len(first)
        new = sorted(set(second) - set(first))
        assert [second[k] for k in new] == list(range(len(first) + 1, len(second) + 1))


def test_a_fact_compared_with_itself_shows_no_change(loads):
    fact = loads[1].read("dw.fact_sales")
    rows = restated_months(fact, fact).collect()
    assert rows and all(r["revenue_before"] == r["revenue_after"] and (r["orders_added"], r["orders_removed"], r["orders_changed"]) == (0, 0, 0) for r in rows)


def test_repeats_and_moves_count_as_changes(spark):
    def fact(rows):
        full = [(i, day, 1, product, order, 2, Decimal("1.50"), Decimal("3.00")) for i, (day, product, order) in enumerate(rows)]
        return spark.createDataFrame(full, "sale_sk long, date_sk int, customer_sk int, product_sk int, order_id long, quantity int, unit_price decimal(12,2), line_total decimal(14,2)")

    before = fact([(20260105, 1, 1), (20260105, 1, 2), (20260131, 1, 3), (20260107, 4, 4)])
    after = fact([(20260105, 1, 1), (20260105, 1, 1), (20260105, 1, 2), (20260201, 1, 3), (20260108, 4, 4)])
    got = {(r["year"], r["month"]): tuple(r)[2:] for r in restated_months(before, after).collect()}
    assert got == {(2026, 1): (Decimal("12.00"), Decimal("12.00"), 0, 1, 2), (2026, 2): (Decimal("0.00"), Decimal("3.00"), 1, 0, 0)}


def test_versions_are_compared_by_order_and_not_by_sale(spark):
    def fact(products):
        rows = [(i, 20260105, 1, product, 1, 1, Decimal("2.00"), Decimal("2.00")) for i, product in enumerate(products)]
        return spark.createDataFrame(rows, "sale_sk long, date_sk int, customer_sk int, product_sk int, order_id long, quantity int, unit_price decimal(12,2), line_total decimal(14,2)")

    # Each has the same number of sales and revenue; only the last two hold the same sales.
    versions = [order_months(fact(p)).collect() for p in ([1, 1, 2, 2], [1, 2, 2, 2], [3, 1, 2, 4], [4, 3, 2, 1])]
    assert [len(v) for v in versions] == [1, 1, 1, 1] and len({v[0] for v in versions}) == 3


def test_change_feed_adds_up_to_the_last_fact(spark, small):
    root = new_run_root(spark, "test_feed")
    feed = fact_change_feed(spark, small, nights=3, root=root)
    assert {r[0] for r in feed.select("run_no").distinct().collect()} == {0, 1, 2} and feed.where("change = 0").count() == 0
    summed = feed.groupBy(*SALE).agg(F.sum("change").alias("n")).where("n <> 0")
    last = WarehouseVersions(spark, f"{root}/warehouse").current().read("dw.fact_sales").groupBy(*SALE).agg(F.count("*").alias("n"))
    assert summed.exceptAll(last).count() == 0 and last.exceptAll(summed).count() == 0


def test_current_customer_versions_equal_the_merged_dimension(spark, small):
    current = past.customer_history(spark, small).where("to_batch is null").drop("from_batch", "to_batch")
    merged = merge_dim_customer_batches(spark, small).drop("customer_sk")
    assert canonical(current.collect()) == canonical(merged.collect())


def test_history_joins_equal_states_and_reopens_returning_ones(spark):
    rows = [(1, 0, "a", None), (1, 1, "a", None), (1, 3, "b", None), (1, 4, "a", None), (2, 2, None, 1), (2, 3, None, None)]
    got = history(spark.createDataFrame(rows, "k int, batch int, x string, y int"), "k", "batch", ["x", "y"])
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == [(1, 0, 3, "a", None), (1, 3, 4, "b", None), (1, 4, None, "a", None), (2, 2, 3, None, 1), (2, 3, None, None, None)]


def test_latest_rows_are_whole_and_stable(spark, odd):
    lines = read_source(spark, odd, "order_items")
    once = past.current_order_lines(spark, odd)
    order = ["extracted_at", "order_id", "product_id", "quantity", "unit_price"]
    assert once.exceptAll(latest_rows(once, "order_item_id", order)).count() == 0
    assert once.exceptAll(lines.distinct()).count() == 0
    rows = [(1, 5, None, 7), (1, 5, 2, None), (1, 4, 9, 9), (None, 1, 1, 1)]
    got = latest_rows(spark.createDataFrame(rows, "k int, t int, a int, b int"), "k", ["t"])
    assert {tuple(r) for r in got.collect()} == {(1, 5, 2, None), (None, 1, 1, 1)}


def test_later_rows_replace_by_key_and_null_keys_stay(spark):
    base, newer = (spark.createDataFrame(r, "k int, v string") for r in ([(1, "a"), (2, "b"), (None, "c")], [(2, "B"), (3, "C"), (None, "D")]))
    assert {tuple(r) for r in replace_by_key(base, newer, "k").collect()} == {(1, "a"), (None, "c"), (2, "B"), (3, "C"), (None, "D")}


def test_sales_as_sold_are_the_same_lines_as_the_fact(spark, loads, small):
    sold = past.fact_sales_as_sold(spark, small, last_batch=1)
    fact = loads[1].read("dw.fact_sales")
    measures = ["date_sk", "order_id", "quantity", "unit_price", "line_total"]
    assert sold.select(measures).exceptAll(fact.select(measures)).count() == 0 and sold.count() == fact.count()
