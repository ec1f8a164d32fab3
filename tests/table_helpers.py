"""Helpers shared by the tests: table folders, DuckDB views and comparable rows."""

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = [
    "landing_files",
    "landing_lines",
    "bronze_transactions",
    "silver_transactions",
    "quarantine_transactions",
    "catalogue",
    "check_specs",
]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    """Comparable form of one value from Spark or DuckDB."""
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def rows_of(records) -> list[tuple]:
    out = [tuple(norm(v) for v in r) for r in records]
    return sorted(out, key=repr)
