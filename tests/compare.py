"""Multiset comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

import starload

SQL_DIR = Path(starload.__file__).resolve().parent / "plans" / "sql"
TABLES = [
    "categories", "products", "customers", "order_headers", "order_items", "customer_updates",
    "product_updates", "later_order_headers", "later_order_items", "copy_config", "run_log", "log_calls", "events", "customer", "orders",
    "lineitem", "part", "nation",
]


def oracle_rows(name: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{source_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute((SQL_DIR / f"{name}.sql").read_text())
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral_value() else format(v, "f").rstrip("0")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (dt.date, str, bool)):
        return v.isoformat() if isinstance(v, dt.date) else v
    if isinstance(v, int):
        return v
    return v


def canonical(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, name: str, source_dir: str) -> None:
    cols, expected = oracle_rows(name, source_dir)
    assert spark_df.columns == cols, f"{name}: columns {spark_df.columns} != {cols}"
    got = canonical(spark_df.collect())
    want = canonical(expected)
    assert len(got) == len(want), f"{name}: {len(got)} rows != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"{name}: first difference {a} != {b}"
