"""Row-set comparison of Spark results with DuckDB statements."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = ("snapshot_files", "dim_aircraft", "dim_location", "fact_aircraft_activity")


def data_dir(scale: str) -> str:
    """Folder of one scale factor (e.g. ``sf0.01``) below ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", value)
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("b", bytes(value))
    if hasattr(value, "isoformat"):
        return ("d", value.isoformat())
    if isinstance(value, bool) or value is None or isinstance(value, str):
        return ("v", value)
    if isinstance(value, int):
        return ("f", float(value))
    try:
        return ("f", float(value))
    except (TypeError, ValueError):
        return ("v", str(value))


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def _sort_key(row):
    return tuple((v[0], repr(round(v[1], 6)) if v[0] == "f" else repr(v[1:])) for v in row)


def assert_same_rows(spark_df, sql: str, folder: str, columns: list[str] | None = None,
                     ordered: bool = False) -> int:
    """Assert the Spark DataFrame holds the DuckDB statement's rows; returns the count."""
    columns = columns or spark_df.columns
    got = [tuple(_norm(r[c]) for c in columns) for r in spark_df.select(*columns).collect()]
    cols, rows = duckdb_rows(sql, folder)
    index = [cols.index(c) for c in columns]
    want = [tuple(_norm(row[i]) for i in index) for row in rows]
    assert len(got) == len(want), f"row count {len(got)} != expected {len(want)}"
    if not ordered:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    for g, w in zip(got, want):
        if not all(_close(a, b) for a, b in zip(g, w)):
            raise AssertionError(f"row differs:\n got  {g}\n want {w}")
    return len(got)
