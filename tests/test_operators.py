"""Operator properties on small hand-made rows, including odd ones."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starload.functions.money import line_total
from starload.functions.names import is_plain_identifier
from starload.functions.temporal import round_to_seconds
from starload.operators.calendar import build_dim_date
from starload.operators.conform import apply_defaults, conform
from starload.operators.keys import assign_dense_keys
from starload.operators.merge import KeyViolation, classify_changes, scd1_merge
from starload.operators.runlog import close_runs, replay_calls, LOG_SCHEMA
from starload.plans.sales import validate_fact
from starload.sources.specs import CUSTOMERS, STAGING

CALL_SCHEMA = "call_id bigint, called_at timestamp_ntz, call_kind string, run_id string, pipeline_name string, status string, rows_copied bigint"


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_dense_keys_equal_global_row_number_for_any_layout(spark):
    rows = [(i % 97, f"n{i}") for i in range(2000)] + [(None, "null-key"), (5, "dup-a"), (5, "dup-a")]
    df = spark.createDataFrame(rows, "k long, name string")
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))
    for parts, partitions in [(1, 1), (7, 3), (13, 40)]:
        got = assign_dense_keys(df.repartition(parts), "sk", ["k", "name"], start=10, partitions=partitions)
        out = sorted(got.collect(), key=lambda r: r["sk"])
        assert [r["sk"] for r in out] == list(range(10, 10 + len(rows)))
        assert [(r["k"], r["name"]) for r in out] == expected


def test_dense_keys_refuse_int_overflow(spark):
    df = spark.range(3)
    with pytest.raises(OverflowError):
        assign_dense_keys(df, "sk", ["id"], start=2**31 - 2, key_type="int")


def test_dense_keys_of_empty_input(spark):
    df = spark.createDataFrame([], "k long")
    assert assign_dense_keys(df, "sk", ["k"]).count() == 0


def test_round_half_up_crosses_into_next_year(spark):
    df = spark.createDataFrame(
        [
            (ts("2026-12-31 23:59:59.500000"),),
            (ts("2026-12-31 23:59:59.499999"),),
            (None,),
            (ts("1969-12-31 23:59:59.400000"),),
            (ts("1969-12-31 23:59:59.600000"),),
        ],
        "t timestamp_ntz",
    )
    rounded = df.select(round_to_seconds(F.col("t")).alias("r"))
    assert rounded.schema["r"].dataType.typeName() == "timestamp_ntz"
    got = [r[0] for r in rounded.collect()]
    assert got == [
        ts("2027-01-01 00:00:00"),
        ts("2026-12-31 23:59:59"),
        None,
        ts("1969-12-31 23:59:59"),
        ts("1970-01-01 00:00:00"),
    ]


def test_conform_cuts_pads_and_keeps_nulls(spark):
    city = "x" * 101
    df = spark.createDataFrame(
        [(1, " Ñandú ", None, city, "PER", ts("2026-01-01 00:00:00.6")), (2, "b", "e", None, "p", None)],
        "customer_id long, full_name string, email string, city string, country_code string, created_at timestamp_ntz",
    )
    out = {r["customer_id"]: r for r in conform(df, STAGING["customers"]).collect()}
    assert out[1]["full_name"] == " Ñandú " and out[1]["email"] is None
    assert out[1]["city"] == "x" * 100 and out[1]["country_code"] == "PE"
    assert out[1]["created_at"] == ts("2026-01-01 00:00:01")
    assert out[2]["country_code"] == "p " and out[2]["created_at"] is None


def test_conform_rejects_unknown_source_column(spark):
    df = spark.createDataFrame([(1, 2)], "category_id long, surprise int")
    with pytest.raises(ValueError):
        conform(df, STAGING["categories"])


def test_defaults_fill_only_omitted_columns(spark):
    df = spark.createDataFrame([(1, "a", None, None)], "customer_id long, full_name string, email string, city string")
    row = apply_defaults(df, CUSTOMERS, dt.datetime(2026, 5, 1, 10, 0, 0)).first()
    assert row["country_code"] == "PE" and row["created_at"] == ts("2026-05-01 10:00:00")
    assert row["email"] is None


def test_line_total_is_exact_and_overflow_raises(spark):
    df = spark.createDataFrame([(3, Decimal("19.99")), (-1, Decimal("5.00"))], "q int, p decimal(12,2)")
    assert [r[0] for r in df.select(line_total(F.col("q"), F.col("p"))).collect()] == [Decimal("59.97"), Decimal("-5.00")]
    big = spark.createDataFrame([(1000, Decimal("9999999999.99"))], "q int, p decimal(12,2)")
    with pytest.raises(Exception, match="line total"):
        big.select(line_total(F.col("q"), F.col("p"))).collect()


def test_calendar_spot_checks_and_refused_range(spark):
    cal = {r["date_sk"]: r for r in build_dim_date(spark, dt.date(2026, 1, 1), dt.date(2026, 12, 31)).collect()}
    assert len(cal) == 365
    for key, q, name, dow in [(20260101, 1, "January", 4), (20260601, 2, "June", 1), (20260607, 2, "June", 7), (20261231, 4, "December", 4)]:
        assert (cal[key]["quarter"], cal[key]["month_name"], cal[key]["day_of_week"]) == (q, name, dow)
    assert build_dim_date(spark, dt.date(2024, 2, 28), dt.date(2024, 3, 1)).count() == 3
    with pytest.raises(ValueError):
        build_dim_date(spark, dt.date(2026, 2, 1), dt.date(2026, 1, 1))


DIM = "customer_sk int, customer_id long, full_name string, city string, country_code string"
SRC = "customer_id long, full_name string, city string, country_code string"
ATTRS = ["full_name", "city", "country_code"]


def test_scd1_merge_updates_inserts_and_keeps(spark):
    target = spark.createDataFrame([(1, 10, "A", "Lima", "PE"), (2, 20, "B", "Ica", "PE"), (3, 30, "C", None, None)], DIM)
    source = spark.createDataFrame([(20, "B2", None, "PE"), (40, "D", "Cusco", "PE"), (35, "E", None, "pe")], SRC)
    merged = scd1_merge(target, source, "customer_id", ATTRS, "customer_sk")
    out = {r["customer_id"]: tuple(r) for r in merged.collect()}
    assert out[10] == (1, 10, "A", "Lima", "PE")
    assert out[20] == (2, 20, "B2", None, "PE")
    assert out[30] == (3, 30, "C", None, None)
    assert out[35][0] == 4 and out[40][0] == 5
    again = scd1_merge(merged, source, "customer_id", ATTRS, "customer_sk")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    changes = {r[0]: r[1] for r in classify_changes(target.drop("customer_sk"), source, "customer_id", ATTRS).collect()}
    assert changes == {10: "retained", 20: "updated", 30: "retained", 35: "inserted", 40: "inserted"}


@pytest.mark.parametrize("rows", [[(1, "a", None, None), (1, "b", None, None)], [(None, "a", None, None)]])
def test_scd1_merge_refuses_repeated_or_null_keys(spark, rows):
    target = spark.createDataFrame([], DIM)
    with pytest.raises(KeyViolation):
        scd1_merge(target, spark.createDataFrame(rows, SRC), "customer_id", ATTRS, "customer_sk")


def _calls(spark, rows):
    return spark.createDataFrame([(i + 1, ts(t), k, r, p, s, n) for i, (t, k, r, p, s, n) in enumerate(rows)], CALL_SCHEMA)


def test_replay_applies_calls_in_time_order(spark):
    calls = _calls(
        spark,
        [
            ("2026-01-01 10:00:00", "end", "r1", None, "SUCCESS", 5),  # before its start: no effect
            ("2026-01-01 10:00:01", "start", "r1", "p", None, None),
            ("2026-01-01 10:00:02", "start", "r1", "p", None, None),
            ("2026-01-01 10:00:03.5", "end", "r1", None, "FAILED", None),
            ("2026-01-01 10:00:04", "end", "r1", None, "SUCCESS", 9),  # run already closed
            ("2026-01-01 10:00:05", "start", "r2", "p", None, None),
            ("2026-01-01 10:00:06", "end", "r3", None, "SUCCESS", 1),  # unknown run
        ],
    )
    out = {r["log_id"]: r for r in replay_calls(calls).collect()}
    assert len(out) == 3
    assert out[1]["status"] == out[2]["status"] == "FAILED"
    assert out[1]["finished_at"] == ts("2026-01-01 10:00:04")
    assert out[3]["status"] == "STARTED" and out[3]["finished_at"] is None


def test_close_runs_leaves_closed_rows_alone(spark):
    log = spark.createDataFrame(
        [(1, "a", "p", ts("2026-01-01 00:00:00"), ts("2026-01-01 00:01:00"), "SUCCESS", 3), (2, "b", "p", ts("2026-01-01 00:00:00"), None, "STARTED", None)],
        LOG_SCHEMA,
    )
    ends = _calls(spark, [("2026-01-02 00:00:00", "end", "a", None, "FAILED", None), ("2026-01-02 00:00:00", "end", "b", None, "success", 7)])
    out = {r["log_id"]: r for r in close_runs(log, ends).collect()}
    assert out[1]["status"] == "SUCCESS" and out[1]["rows_copied"] == 3
    assert out[2]["status"] == "success" and out[2]["rows_copied"] == 7


def test_plain_identifiers():
    assert is_plain_identifier("order_items") and is_plain_identifier("_x1")
    for bad in ["../x", "1abc", "a-b", "", None, "a.b", "ñ"]:
        assert not is_plain_identifier(bad)


def _sequential_replay(rows):
    """Apply calls one at a time, as the run-log procedures do (brute force)."""
    log = []
    for call_id, called_at, kind, run, pipe, status, n in sorted(rows, key=lambda r: (r[1], r[0])):
        if kind == "start":
            log.append({"run_id": run, "pipeline_name": pipe, "started_at": called_at, "finished_at": None, "status": "STARTED", "rows_copied": None})
        elif kind == "end":
            for row in log:
                if row["run_id"] == run and row["status"] == "STARTED":
                    row.update(finished_at=called_at, status=status, rows_copied=n)
    return log


def test_segmented_replay_equals_sequential_replay(spark):
    import random

    rnd = random.Random(7)
    base = dt.datetime(2026, 1, 1)
    rows = []
    # Made-up calls: one very busy run, a few small ones, ends with odd statuses,
    # ends before starts, repeated times and an unknown run.
    for i in range(400):
        run = "busy" if rnd.random() < 0.5 else f"r{rnd.randint(0, 12)}"
        kind = rnd.choice(["start", "end", "end"])
        status = rnd.choice(["SUCCESS", "FAILED", "STARTED", "success", None]) if kind == "end" else None
        t = base + dt.timedelta(seconds=rnd.randint(0, 300))
        rows.append((i + 1, t, kind, run, "p" if kind == "start" else None, status, rnd.choice([None, 5]) if kind == "end" else None))
    rows.append((999, base, "end", "ghost", None, "SUCCESS", 1))
    df = spark.createDataFrame(rows, CALL_SCHEMA)
    expected = sorted(
        (r["run_id"], r["started_at"], r["finished_at"], r["status"], r["rows_copied"]) for r in _sequential_replay(rows)
    )
    for chunks in (1, 3, 11):
        got = replay_calls(df, chunks=chunks).collect()
        assert sorted(r["log_id"] for r in got) == list(range(1, len(expected) + 1))
        assert sorted((r["run_id"], r["started_at"], r["finished_at"], r["status"], r["rows_copied"]) for r in got) == expected


def test_close_runs_equals_sequential_ends(spark):
    import random

    rnd = random.Random(11)
    base = dt.datetime(2026, 2, 1)
    log_rows = []
    for i in range(60):
        closed = rnd.random() < 0.3
        log_rows.append(
            (i + 1, f"r{rnd.randint(0, 20)}", "p", base, base if closed else None, "SUCCESS" if closed else "STARTED", 1 if closed else None)
        )
    ends = []
    for i in range(150):
        t = base + dt.timedelta(seconds=rnd.randint(1, 100))
        ends.append((i + 1, t, "end", f"r{rnd.randint(0, 25)}", None, rnd.choice(["SUCCESS", "STARTED", "FAILED", None]), rnd.choice([None, 3])))
    expected = {r[0]: dict(zip(["log_id", "run_id", "pipeline_name", "started_at", "finished_at", "status", "rows_copied"], r)) for r in log_rows}
    for call_id, called_at, _, run, _, status, n in sorted(ends, key=lambda e: (e[1], e[0])):
        for row in expected.values():
            if row["run_id"] == run and row["status"] == "STARTED":
                row.update(finished_at=called_at, status=status, rows_copied=n)
    got = close_runs(spark.createDataFrame(log_rows, LOG_SCHEMA), spark.createDataFrame(ends, CALL_SCHEMA)).collect()
    assert sorted(tuple(r) for r in got) == sorted(tuple(v.values()) for v in expected.values())


def test_fact_keys_must_be_exactly_one_to_n(spark):
    def fact(keys):
        return spark.createDataFrame([(k, 20260101, 1, 1, 7) for k in keys], "sale_sk long, date_sk int, customer_sk int, product_sk int, order_id long")

    validate_fact(fact([]))
    validate_fact(fact(range(1, 70_001)))
    # 1, 1, 4, 4 has the count, sum, least and greatest key of 1, 2, 3, 4.
    for keys in ([1, 1, 4, 4], [2, 3], [1, None], [0, 1], [1, 2, 2, 4, 5, 5]):
        with pytest.raises(KeyViolation):
            validate_fact(fact(keys))
