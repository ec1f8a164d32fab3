"""Profiles of columns and of batches, to choose checks from the data and to see it drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowgate.operators.checks import Check
from rowgate.session import checkpointed

PERCENTS = (1, 99)


def _counted_values(df: DataFrame) -> DataFrame:
    """(column_name, text, number, n): how often each column holds each value."""
    values = []
    for field in df.schema.fields:
        number = isinstance(field.dataType, T.NumericType)
        # Adding zero turns -0.0 into 0.0, which is the same value.
        own = F.col(field.name).cast("double") + F.lit(0.0) if number else F.lit(None).cast("double")
        text = own.cast("string") if number else F.col(field.name).cast("string")
        values.append(F.struct(F.lit(field.name).alias("column_name"), text.alias("text"), own.alias("number")))
    return df.select(F.inline(F.array(*values))).groupBy("column_name", "text", "number").agg(F.count(F.lit(1)).alias("n"))


def _percentiles(counted: DataFrame) -> DataFrame:
    """(column_name, p01, p99): the least value with at least so many percent at or below it.

    The distinct values are sorted over many tasks. The counts of each task's range tell which
    one holds the percentile, and only that range is added up value by value.
    """
    ordered = checkpointed(counted.orderBy("column_name", "number").withColumn("part", F.spark_partition_id()))
    parts = ordered.groupBy("column_name", "part").agg(F.sum("n").alias("own"))
    column = Window.partitionBy("column_name")
    parts = parts.withColumns(
        {"before": F.sum("own").over(column.orderBy("part")) - F.col("own"), "total": F.sum("own").over(column)}
    ).withColumn("percent", F.explode(F.array(*[F.lit(p) for p in PERCENTS])))
    need = F.col("percent") * F.col("total")
    holding = parts.filter((F.col("before") * 100 < need) & ((F.col("before") + F.col("own")) * 100 >= need))
    within = Window.partitionBy("column_name", "percent").orderBy("number")
    # One row for each column and percentile.
    reached = ordered.join(F.broadcast(holding), ["column_name", "part"]).withColumn(
        "reached", F.col("before") + F.sum("n").over(within)
    )
    found = reached.filter(F.col("reached") * 100 >= need)
    picks = [F.min(F.when(F.col("percent") == p, F.col("number"))).alias(f"p{p:02d}") for p in PERCENTS]
    return found.groupBy("column_name").agg(*picks)


def column_profile(df: DataFrame, top: int = 10) -> DataFrame:
    """One row per column of ``df``: rows, NULLs and distinct values; for text also blank values
    and the most frequent ones, for numbers positive values, bounds and percentiles.

    All numbers come from one table of counted values, so repeated values are folded before
    any shuffle and no column is sorted in one task. NaN is one value, greater than zero, and
    left out of bounds and percentiles. An empty table has a row per column, too.
    """
    counted = checkpointed(_counted_values(df))
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    numbers = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    n, text, number = F.col("n"), F.col("text"), F.col("number")
    finite = ~F.isnan("number")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, n)), F.lit(0))
    measures = counted.groupBy("column_name").agg(
        F.sum(n).alias("row_count"),
        total(text.isNull()).alias("null_count"),
        F.count(text).alias("distinct_count"),
        total(F.trim(text) == "").alias("blank_count"),
        total(number > 0).alias("positive_count"),
        F.min(F.when(finite, number)).alias("min_value"),
        F.max(F.when(finite, number)).alias("max_value"),
    )
    order = Window.partitionBy("column_name").orderBy(F.desc("n"), "text")
    ranked = counted.filter(text.isNotNull() & F.col("column_name").isin(texts)).withColumn("rank", F.row_number().over(order))
    best = ranked.filter(F.col("rank") <= top).groupBy("column_name").agg(F.sort_array(F.collect_list(F.struct("rank", "text"))).alias("best"))
    percentiles = _percentiles(counted.filter(number.isNotNull() & finite))
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    whole = names.join(measures, "column_name", "left").join(best, "column_name", "left").join(percentiles, "column_name", "left")
    counts = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    only = lambda kind, c: F.when(F.col("column_name").isin(kind), c)
    return whole.select(
        "column_name",
        *map(counts, ["row_count", "null_count", "distinct_count"]),
        only(texts, counts("blank_count")).alias("blank_count"),
        only(texts, F.coalesce(F.col("best.text"), F.array().cast("array<string>"))).alias("top_values"),
        only(numbers, counts("positive_count")).alias("positive_count"),
        "min_value",
        *[f"p{p:02d}" for p in PERCENTS],
        "max_value",
    )


def batch_drift(df: DataFrame, checks: Sequence[Check], history: int = 28, deviations: float = 3.0) -> DataFrame:
    """Each batch's size and check rates next to the mean of the ``history`` batches before it.

    A measure strays if it differs from that mean by more than ``deviations`` standard
    deviations of the same batches. Batches follow each other by ingestion time; without
    enough of them before it, a batch has no expected value and does not stray. The windows
    run over a row per batch and measure, however large the batches are.
    """
    matching = [check.matching().alias(f"_{k}") for k, check in enumerate(checks)]
    sizes = df.groupBy("_batch_id").agg(F.count(F.lit(1)).alias("_rows"), F.max("_ingestion_timestamp").alias("_at"), *matching)
    value = lambda position, name, number: F.struct(
        F.lit(position).cast("int").alias("position"), F.lit(name).alias("measure"), number.cast("double").alias("value")
    )
    places = [check.position if check.position is not None else k + 1 for k, check in enumerate(checks)]
    rates = [value(at, check.name, F.col(f"_{k}") / F.col("_rows")) for k, (at, check) in enumerate(zip(places, checks))]
    measures = sizes.select("_batch_id", "_at", F.inline(F.array(value(0, "row_count", F.col("_rows")), *rates)))
    before = Window.partitionBy("position").orderBy("_at", "_batch_id").rowsBetween(-history, -1)
    enough = F.count("value").over(before) == history
    expected = F.when(enough, F.avg("value").over(before))
    spread = F.stddev_pop("value").over(before)
    compared = measures.withColumns({"expected": expected, "spread": spread})
    strays = F.abs(F.col("value") - F.col("expected")) > deviations * F.col("spread") + 1e-9
    return compared.select(
        F.col("_batch_id").alias("batch_id"), "position", "measure", "value", "expected", F.coalesce(strays, F.lit(False)).alias("strays")
    )
