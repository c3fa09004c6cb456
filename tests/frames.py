"""Helpers for comparing a Spark result with rows from another engine, order-insensitively."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pandas as pd

FREIGHT_TABLES = (
    "landing_carriers", "landing_lanes", "landing_fuel", "landing_shipments", "city_points",
    "ingestion_control", "region_grants", "ping_messages", "delivery_confirmations",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB with the landed tables of a folder as views under their own names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'Europe/Amsterdam'")
    for t in FREIGHT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _sort_key(row: tuple) -> tuple:
    # Floats sort by a coarse rounding so that last-bit differences do not reorder rows.
    return tuple((v is None, str(round(v, 3)) if isinstance(v, float) else str(v)) for v in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, other_cols: list[str], other_rows: list[tuple], rel: float = 1e-9) -> None:
    """Same columns and the same multiset of rows; floats equal within a relative tolerance."""
    cols, rows = spark_rows(spark_df)
    assert cols == other_cols, f"columns differ: {cols} vs {other_cols}"
    a, b = normalise(rows), normalise(other_rows)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y))]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
