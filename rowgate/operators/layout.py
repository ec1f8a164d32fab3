"""Z-order clustering keys built from Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cut_points(df: DataFrame, columns: Sequence[str], buckets: int, sample_rows: int = 100_000, seed: int = 7) -> list[list]:
    """For each column ``buckets - 1`` order-preserving cut points, from one random sample.

    The sample holds about ``sample_rows`` rows whatever the table size, so only that many
    values of a column reach the driver.
    """
    fraction = min(1.0, sample_rows / max(df.count(), 1))
    sample = df.select(*columns).sample(fraction=fraction, seed=seed).collect()
    cuts = []
    for k in range(len(columns)):
        values = sorted(r[k] for r in sample if r[k] is not None)
        cuts.append([values[(i * len(values)) // buckets] for i in range(1, buckets)] if values else [])
    return cuts


def bucket(column: str, cuts: list) -> Column:
    """Index of the bucket holding the value (NULL in bucket 0): the number of cut points
    below it, found by a balanced tree of comparisons (log2 of the bucket count per row,
    all inside generated code)."""
    c = F.col(column)

    def search(lo: int, hi: int) -> Column:
        # answer lies in [lo, hi]: count of cuts strictly below the value
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(c > F.lit(cuts[mid]), search(mid + 1, hi)).otherwise(search(lo, mid))

    if not cuts:
        return F.lit(0)
    return F.when(c.isNull(), F.lit(0)).otherwise(search(0, len(cuts)))


def interleave(buckets: Sequence[Column]) -> Column:
    """Morton code of k buckets: bit i of bucket j goes to bit i * k + (k - 1 - j).

    A bucket's binary digits, read as digits of base 2^k, stand k bits apart.
    """
    k = len(buckets)
    spread = [F.conv(F.bin(b.cast("bigint")), 1 << k, 10).cast("bigint") for b in buckets]
    return sum((F.shiftleft(s, k - 1 - j) for j, s in enumerate(spread)), F.lit(0).cast("bigint"))


def zorder_key(df: DataFrame, columns: Sequence[str], bits: int = 8) -> Column:
    """The place of a row on a Z-order curve over up to five columns."""
    cuts = cut_points(df, columns, 1 << bits)
    return interleave([bucket(c, own) for c, own in zip(columns, cuts)])
