"""Global positions (1, 2, ...) in a total order without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowgate.session import checkpointed


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position following ``order``, which must be a total order.

    ``orderBy`` range-partitions and sorts; each row then knows its partition and its index
    inside it (the low bits of ``monotonically_increasing_id``). Per-partition counts are a
    table with one row per partition, so their running sum and the broadcast of the offsets
    are bounded by the partition count, not the data. The sorted rows are checkpointed so
    both uses see exactly the same partitioning, even if an executor is lost.
    """
    tagged = checkpointed(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), on="_part")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )
