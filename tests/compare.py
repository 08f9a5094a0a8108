"""Compare a Spark DataFrame with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "customer_contact", "customer_profile", "profile_staging", "order_header", "order_line", "web_event",
    "email_event", "email_campaign", "churn_label",
)


def duck_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, decimal.Decimal)):
        return float(value)
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in row)


def _same(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    return a == b


def diff(spark_rows, duck_rows, ordered: bool = False, tol: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two row lists (empty when equal)."""
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    if not ordered:
        left.sort(key=_key)
        right.sort(key=_key)
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_same(x, y, tol) for x, y in zip(a, b)):
            problems.append(f"spark {a}\n  ref   {b}")
            if len(problems) >= limit:
                break
    return problems


def compare(df, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False, tol: float = 1e-9) -> list[str]:
    """Run both sides; also check the column names agree."""
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    duck_rows = result.fetchall()
    problems = []
    if list(df.columns) != names:
        problems.append(f"columns {df.columns} != {names}")
    return problems + diff(df.collect(), duck_rows, ordered=ordered, tol=tol)
