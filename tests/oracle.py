"""Helpers to compare a Spark job's result with its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import importlib
import math
import os
from collections import Counter

import duckdb

TABLES = ["file_sources", "run_events", "gl_entries", "chart_of_accounts", "vendor_master", "ap_invoices",
          "ar_invoices", "cash_receipts", "bank_lines", "fx_rates", "ledger_users", "journal_approvals",
          "intercompany_lines", "load_schedule", "entities", "ap_settlements"]
PLAN_MODULES = ["control", "audit", "ledger", "payables", "receivables", "bank", "vendors", "vendor_risk",
                "quality", "history", "bank_ingest", "close_controls", "group_currency"]


def data_dir(name: str) -> str:
    """A folder of the test data, taken from TEST_DATA_DIR (which holds sf0.001, sf0.01, ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def find_job(name: str):
    for mod in PLAN_MODULES:
        m = importlib.import_module(f"finlake.plans.{mod}")
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01")) if v == v else "nan"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def diff_summary(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"


def _key(row):
    return tuple("~float" if isinstance(v, float) else (str(type(v)), str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def same_rows(spark_rows, sql_rows) -> bool:
    """Multiset equality, with floats compared within a relative tolerance."""
    a = [tuple(norm(v) for v in r) for r in spark_rows]
    b = [tuple(norm(v) for v in r) for r in sql_rows]
    if Counter(a) == Counter(b):
        return True
    if len(a) != len(b):
        return False
    a.sort(key=_key)
    b.sort(key=_key)
    return all(len(x) == len(y) and all(_close(u, v) for u, v in zip(x, y)) for x, y in zip(a, b))
