"""Comparing a Spark result with a DuckDB reference result, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "sales_raw", "incident_reports", "consultations", "medecins", "patients",
    "text_messages", "weather_messages", "transaction_messages", "alert_points",
)


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "is_finite"):  # Decimal
        return _norm(float(v))
    return v


def _coarse(x):
    return f"{x:.6g}" if isinstance(x, float) and math.isfinite(x) else str(x)


def _key(row):
    return tuple((x is None, str(type(x)), _coarse(x)) for x in row)


def normalized_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return normalized_rows(tuple(r) for r in df.collect())


def duckdb_rows(con, sql: str) -> list[tuple]:
    return normalized_rows(con.execute(sql).fetchall())


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(spark_side: list[tuple], sql_side: list[tuple]) -> bool:
    """Equal as multisets, floats compared with a relative tolerance of 1e-9."""
    if len(spark_side) != len(sql_side):
        return False
    return all(len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)) for a, b in zip(spark_side, sql_side))


def diff(spark_side: list[tuple], sql_side: list[tuple], limit: int = 5) -> str:
    a, b = set(spark_side), set(sql_side)
    only_a = sorted(a - b, key=_key)[:limit]
    only_b = sorted(b - a, key=_key)[:limit]
    return f"spark={len(spark_side)} sql={len(sql_side)} only_spark={only_a} only_sql={only_b}"
