"""Broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may have and still be broadcast (file lists, catalogues and similar tables).
BROADCAST_ROWS = 1_000_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when a count proves it has at most ``max_rows`` rows;
    otherwise unchanged, leaving Spark a shuffle join (with adaptive skew handling).

    Used for the small side of joins whose other side may hold a hot key, such as the
    landing lines of one very large file, which a shuffle join would put in one task.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
