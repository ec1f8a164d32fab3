"""What an append-only table of deliveries tells about the past: versions and restated months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowgate.functions.money import money, money_total
from rowgate.operators.keyed import dedup_latest


def version_history(
    df: DataFrame, columns: Sequence[str], key: str = "transaction_id", time: str = "_ingestion_timestamp"
) -> DataFrame:
    """One row per run of equal rows of a key: ``columns`` with the interval they were valid.

    Per key and ``time`` one row counts, the one that ``dedup_latest`` keeps. It starts a new
    version unless its ``columns`` equal those of the row before it (NULL equals NULL and NaN
    equals NaN), so a value that returns later is a new version. ``changed_columns`` lists
    what differs from the version before. Rows without a key have no history.

    Copies within one ``time`` are dropped before the first shuffle; after it a key has at most
    a row for each ``time``, so its history fits in one task however often it was delivered.
    """
    counted = dedup_latest(df.filter(F.col(key).isNotNull()), key, scope=[time])
    in_time = Window.partitionBy(key).orderBy(time)
    values = [c for c in columns if c != key]
    before = F.lag(F.struct(*values)).over(in_time)
    compared = counted.select(key, *values, time, before.alias("_before"))
    differs = F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in values])
    first = F.col("_before").isNull()
    changed = F.when(first, F.array().cast("array<string>")).otherwise(F.array_compact(differs))
    versions = compared.withColumn("changed_columns", changed).filter(first | (F.size("changed_columns") > 0))
    end = F.lead(time).over(in_time)
    return versions.select(
        key,
        F.row_number().over(in_time).alias("version"),
        *values,
        F.col(time).alias("valid_from"),
        end.alias("valid_to"),
        end.isNull().alias("is_current"),
        "changed_columns",
    )


def month_close(month: Column, day: int = 6) -> Column:
    """When the books of a ``yyyy-MM`` month close: midnight of a day of the next month."""
    first = F.concat(month, F.lit("-01")).cast("date")
    return F.date_add(F.add_months(first, 1), day - 1).cast("timestamp")


def month_restatement(versions: DataFrame, key: str = "transaction_id", time: str = "_ingestion_timestamp") -> DataFrame:
    """Orders and revenue of each month when its books closed and now.

    ``versions`` has a row per key and ``time`` with ``order_month``, ``total_amount`` and
    ``counts``, whether the row may enter revenue. A version belongs to its month's closed state
    if it was the latest one at that month's close, so all closes are found in one pass. Late
    orders are those first delivered after the close; what is left of the difference comes from
    corrections. Later deliveries never change the closed state of a month already closed.
    """
    in_time = Window.partitionBy(key).orderBy(time)
    close = month_close(F.col("order_month"))
    following, first = F.lead(time).over(in_time), F.min(time).over(Window.partitionBy(key))
    placed = versions.withColumns({"_close": close, "_next": following, "_first": first}).filter(
        F.col("counts") & F.col("order_month").isNotNull()
    )
    states = {
        "closed": (F.col(time) < F.col("_close")) & (F.col("_next").isNull() | (F.col("_next") >= F.col("_close"))),
        "final": F.col("_next").isNull(),
        "late": F.col("_next").isNull() & (F.col("_first") >= F.col("_close")),
    }
    flagged = placed.select("order_month", "total_amount", *[c.alias(name) for name, c in states.items()]).filter("closed or final")
    orders = [F.count_if(F.col(name)).alias(f"{name}_orders") for name in states]
    sums = [money_total(F.when(F.col(name), F.col("total_amount"))).alias(f"_{name}") for name in states]
    months = flagged.groupBy("order_month").agg(*orders, *sums)
    revenue = {name: F.coalesce(money(f"_{name}"), F.lit(0.0)) for name in states}
    cents = [F.coalesce(F.col(f"_{name}.cents"), F.lit(0)) for name in ("final", "closed", "late")]
    exact = (cents[0] - cents[1] - cents[2]).cast("double") / 100
    large = F.greatest(*[F.col(f"_{name}.large") for name in states]) > 0
    corrected = F.when(large, revenue["final"] - revenue["closed"] - revenue["late"]).otherwise(exact)
    return months.select(
        "order_month",
        *[f"{name}_orders" for name in states],
        *[c.alias(f"{name}_revenue") for name, c in revenue.items()],
        corrected.alias("corrected_revenue"),
    )
