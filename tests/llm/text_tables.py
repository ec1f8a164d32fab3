"""DuckDB views of the text tables, for tests that compare with reference SQL."""

import os

import duckdb


def duck_texts(folder: str):
    con = duckdb.connect()
    for name in ("documents", "labels"):
        path = os.path.join(folder, f"{name}.parquet")
        files = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return con
