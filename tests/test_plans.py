"""Physical plans: no row-at-a-time Python, no pair explosions, no one-task windows over tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starload.operators.keys import assign_dense_keys, default_ranges, in_order
from starload.operators.merge import known_keys
from starload.plans import baskets, quality, reports, runs
from starload.sources.files import read_source

BANNED = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        reports.sales_by_month_category,
        reports.sales_by_country,
        reports.fact_dropped_lines,
        reports.calendar_coverage_gaps,
        quality.data_quality_summary,
        quality.check_foreign_keys,
        runs.replay_run_log,
        runs.run_history,
    ],
)
def test_no_banned_operators(spark, sf001, job):
    plan = physical(job(spark, sf001))
    for op in BANNED:
        assert op not in plan, f"{job.__name__} uses {op}"


def test_dense_keys_need_no_window_and_no_single_task(spark, sf001):
    items = read_source(spark, sf001, "order_items")
    plan = physical(in_order(items, ["order_item_id", "quantity"]))
    assert "rangepartitioning(order_item_id" in plan and "Window" not in plan and "SinglePartition" not in plan
    numbered = physical(assign_dense_keys(items, "sk", ["order_item_id"]))
    assert "Window" not in numbered and "SinglePartition" not in numbered


def test_known_values_save_computing_the_rows_for_boundaries(spark):
    ids = spark.range(0, 20_000, numPartitions=4).select((F.col("id") * 7919 % 20_000).alias("k"))
    order = ["k", "v"]

    def placed(known):
        read = spark.sparkContext.accumulator(0)

        def counted(batches):
            for batch in batches:
                read.add(batch.num_rows)
                yield batch

        rows = in_order(ids.withColumn("v", F.lit(1)).mapInArrow(counted, "k long, v int"), order, 6, known).collect()
        return read.value, [r["k"] for r in sorted(rows, key=lambda r: r["_place"])], len({r["_place"] >> 33 for r in rows})

    assert placed(ids) == (20_000, list(range(20_000)), 6)


def test_a_frequent_value_does_not_crowd_a_range(spark):
    rows = spark.range(40_000).select(F.when(F.col("id") % 10 < 9, 5).otherwise(F.col("id")).alias("k"), F.col("id").alias("v"))
    placed = in_order(rows, ["k", "v"], 8, rows).select("k", "v", "_place").collect()
    assert [(r["k"], r["v"]) for r in sorted(placed, key=lambda r: r["_place"])] == sorted((r["k"], r["v"]) for r in placed)
    assert max(Counter(r["_place"] >> 33 for r in placed).values()) < 15_000


def formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def scan_sections(text: str) -> list[str]:
    return [part for part in text.split("\n\n") if part.strip() and "Scan parquet" in part.strip().splitlines()[0]]


def test_fact_scan_is_pruned_and_filtered(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        lines = reports.report_lines(spark, sf001)
        assert "BroadcastExchange" in physical(lines)
        sections = scan_sections(formatted(lines))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    heads = [s for s in sections if "order_headers" in s]
    assert heads and "GreaterThanOrEqual(order_date" in heads[0] and "LessThan(order_date" in heads[0]
    items = [s for s in sections if "order_items" in s]
    read_schema = [line for line in items[0].splitlines() if line.startswith("ReadSchema")][0]
    assert "extracted_at" not in read_schema and "order_id" in read_schema


def test_fact_totals_stay_decimal(spark, sf001):
    lines = reports.report_lines(spark, sf001)
    assert dict(lines.dtypes)["line_total"] == "decimal(14,2)"
    assert dict(reports.sales_by_country(spark, sf001).dtypes)["revenue"] == "decimal(24,2)"


def test_joins_do_not_inflate_the_number_of_ranges(spark, sf001):
    lines = reports.report_lines(spark, sf001)
    assert default_ranges(lines) == 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_known_keys_stay_off_the_driver(spark):
    dim = spark.range(100).withColumnRenamed("id", "customer_id")
    rows = spark.range(90, 110).withColumnRenamed("id", "customer_id")
    new = rows.join(known_keys(dim, "customer_id"), "customer_id", "left_anti")
    assert "Broadcast" not in physical(new)
    assert sorted(r[0] for r in new.collect()) == list(range(100, 110))


def test_more_basket_lines_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(baskets, "LINES_PER_TASK", 10)
    sold = [(o, p) for o in range(60) for p in range(8) if (o * p) % 3 != 1] * 2
    orders = {p: {o for o, q in sold if q == p} for p in range(8)}
    want = set()
    for p in orders:
        both = {q: len(orders[p] & orders[q]) for q in orders if q != p and orders[p] & orders[q]}
        scores = sorted((-n / len(orders[p] | orders[q]), q, n) for q, n in both.items())[:3]
        want |= {(p, rank, q, n, -score) for rank, (score, q, n) in enumerate(scores, 1)}
    found = baskets.bought_together(spark.createDataFrame(sold, "order_id long, product_id long"), 3)
    assert {tuple(r) for r in found.collect()} == want
    assert found.rdd.getNumPartitions() == -(-len(sold) // 10)
