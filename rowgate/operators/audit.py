"""Run counts, distributions and reconciliations over the layers.

Each is a single aggregation (or a union of single-row aggregations) over column-pruned
scans; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowgate.functions.money import cents
from rowgate.operators.rules import Rule, reason


def status_distribution(classified: DataFrame, status_col: str = "dq_status") -> DataFrame:
    """Rows per verdict."""
    return classified.groupBy(status_col).agg(F.count(F.lit(1)).alias("count"))


def segment_distribution(ltv: DataFrame) -> DataFrame:
    """Lifetime value rows per segment."""
    return ltv.groupBy("customer_segment").agg(F.count(F.lit(1)).alias("count"))


def verdict_reasons(classified: DataFrame, rules: Sequence[Rule], default: str = "none") -> DataFrame:
    """Rows per first-deciding rule, with that rule's verdict."""
    return classified.groupBy(reason(rules, default).alias("reason"), F.col("dq_status")).agg(
        F.count(F.lit(1)).alias("count")
    )


def duplicates_removed(bronze: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Rows before and after latest-per-key dedup, from one aggregation: every NULL-key row
    survives and each non-NULL key keeps one row."""
    agg = bronze.agg(
        F.count(F.lit(1)).alias("rows_before"),
        (F.count_if(F.col(key).isNull()) + F.count_distinct(key)).alias("rows_after"),
    )
    return agg.select(
        F.col("rows_before").cast("bigint"),
        F.col("rows_after").cast("bigint"),
        (F.col("rows_before") - F.col("rows_after")).cast("bigint").alias("duplicates_removed"),
    )


def row_counts(layers: dict[str, DataFrame]) -> DataFrame:
    """One (layer, row_count) row per named frame, as a union of global counts."""
    frames = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("layer"), "row_count") for name, df in layers.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def one_row(parts: list[DataFrame]) -> DataFrame:
    """Combine single-row aggregates with distinct column names into one row without a
    cross join: union them as sparse rows and take the max of each column."""
    names = [c for df in parts for c in df.columns]
    frames = [df.select(*[(F.col(n) if n in df.columns else F.lit(None).cast("bigint")).alias(n) for n in names]) for df in parts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.agg(*[F.max(n).alias(n) for n in names])


def layer_reconciliation(bronze: DataFrame, classified: DataFrame) -> DataFrame:
    """Bronze rows = duplicates + rejected + accepted on a first load. Duplicates are counted
    from the ids alone, so that a row lost on the way shows as an imbalance."""
    status = F.col("dq_status")
    counts = one_row(
        [
            bronze.agg(
                F.count(F.lit(1)).cast("bigint").alias("bronze_rows"),
                (F.count("transaction_id") - F.count_distinct("transaction_id")).alias("duplicates"),
            ),
            classified.agg(
                F.count_if(status == "REJECTED").cast("bigint").alias("rejected"),
                F.count_if(status == "VALID").cast("bigint").alias("valid"),
                F.count_if(status == "FLAGGED").cast("bigint").alias("flagged"),
            ),
        ]
    )
    accepted = F.col("valid") + F.col("flagged")
    duplicates = F.col("duplicates")
    return counts.select(
        "bronze_rows",
        duplicates.alias("duplicates"),
        "rejected",
        accepted.alias("accepted"),
        "valid",
        "flagged",
        (F.col("bronze_rows") == duplicates + F.col("rejected") + accepted).alias("balanced"),
    )


def bronze_batch_inventory(bronze: DataFrame) -> DataFrame:
    """Files, rows, first and last ingestion and NULL ids per batch."""
    return bronze.groupBy("_batch_id").agg(
        F.count_distinct("_source_file").cast("bigint").alias("files"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("_ingestion_timestamp").alias("first_ingested"),
        F.max("_ingestion_timestamp").alias("last_ingested"),
        F.count_if(F.col("transaction_id").isNull()).cast("bigint").alias("null_ids"),
    )


def silver_month_sizes(silver: DataFrame) -> DataFrame:
    """Rows, VALID and FLAGGED rows and distinct customers per month."""
    status = F.col("dq_status")
    return silver.groupBy("order_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(status == "VALID").cast("bigint").alias("valid_rows"),
        F.count_if(status == "FLAGGED").cast("bigint").alias("flagged_rows"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
    )


def redelivered_keys(bronze: DataFrame, raw_columns: Sequence[str], key: str = "transaction_id") -> DataFrame:
    """Keys delivered under two or more batches, with their distinct raw versions.

    A narrow first pass over (key, batch) finds the keys whose least and greatest batch
    differ; only their rows (a small share of Bronze) go through the wide aggregation with
    the distinct counts. Identical deliveries are folded by a grouping on (key, batch, raw
    row) first, which also runs map-side.
    """
    ids = bronze.filter(F.col(key).isNotNull())
    spread = (
        ids.groupBy(key)
        .agg(F.min("_batch_id").alias("_lo"), F.max("_batch_id").alias("_hi"))
        .filter(F.col("_lo") != F.col("_hi"))
        .select(key)
    )
    folded = (
        ids.join(spread, key, "left_semi")
        .groupBy(key, "_batch_id", F.struct(*raw_columns).alias("_raw"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    agg = folded.groupBy(key).agg(
        F.count_distinct("_batch_id").cast("bigint").alias("batches"),
        F.sum("_n").cast("bigint").alias("deliveries"),
        F.min("_batch_id").alias("first_batch"),
        F.max("_batch_id").alias("last_batch"),
        F.count_distinct("_raw").cast("bigint").alias("versions"),
    )
    return agg.withColumn("changed", F.col("versions") > 1)


def quarantine_summary(quarantine: DataFrame, rules: Sequence[Rule], columns: Sequence[str]) -> DataFrame:
    """Quarantined rows per batch and first rejecting rule.

    Identical rows are folded by a grouping on every column (partial aggregation collapses
    re-appended copies map-side); the distinct-row count is then the number of folded
    groups, leaving one distinct aggregate, on the id.
    """
    folded = quarantine.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return folded.groupBy("_batch_id", reason(rules, "none").alias("reason")).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.count_distinct("transaction_id").cast("bigint").alias("keys"),
    )


def late_deliveries(bronze: DataFrame, order_time, late_days: int = 7) -> DataFrame:
    """Per batch: rows, rows with a parsable order time, rows ingested more than
    ``late_days`` days after their order, and the largest lag in whole days."""
    day = 86_400_000_000
    lag = F.unix_micros(F.col("_ingestion_timestamp")) - F.unix_micros(order_time)
    return (
        bronze.select("_batch_id", lag.alias("_lag"))
        .groupBy("_batch_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count("_lag").cast("bigint").alias("dated_rows"),
            F.count_if(F.col("_lag") > late_days * day).cast("bigint").alias("late_rows"),
            F.floor(F.max("_lag") / day).cast("bigint").alias("max_lag_days"),
        )
    )


def id_variants(df: DataFrame, column: str, key_name: str) -> DataFrame:
    """Ids that differ only by case or surrounding spaces: per normalised id, the number of
    distinct raw spellings (kept when above one), their rows and the least and greatest."""
    raw = F.col(column)
    return (
        df.filter(raw.isNotNull())
        .groupBy(F.upper(F.trim(raw)).alias(key_name))
        .agg(
            F.count_distinct(raw).cast("bigint").alias("variants"),
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.min(raw).alias("first_variant"),
            F.max(raw).alias("last_variant"),
        )
        .filter(F.col("variants") > 1)
    )


def double_charges(silver: DataFrame, minutes: int = 10) -> DataFrame:
    """Orders placed at most ``minutes`` after a like one under another transaction id.

    Orders are alike if customer, product, currency and amount are the same. Days are compared
    apart, each with the last ``minutes`` of the day before, so that a busy account's orders
    spread over many tasks.
    """
    day, window = 86_400_000_000, minutes * 60_000_000
    amount = F.col("total_amount")
    whole = cents(amount)
    orders = silver.filter("product_id is not null and order_timestamp is not null and total_amount is not null and not isnan(total_amount)")
    timed = orders.select(
        "transaction_id", "customer_id", "product_id", "currency",
        # Amounts too large for cents are compared as they are.
        F.coalesce(whole.cast("double") / 100, amount).alias("amount"),
        F.unix_micros("order_timestamp").alias("_at"),
    )
    own = F.floor(F.col("_at") / day)
    days = F.array_compact(F.array(own, F.when(F.floor((F.col("_at") + window) / day) > own, own + 1)))
    placed = timed.withColumn("_own", own).withColumn("_day", F.explode(days))
    alike = Window.partitionBy("customer_id", "product_id", "currency", "amount", "_day").orderBy("_at", "transaction_id")
    before = F.lag(F.struct("transaction_id", "_at")).over(alike)
    pairs = placed.withColumn("_before", before).filter(F.col("_day") == F.col("_own"))
    gap = F.col("_at") - F.col("_before._at")
    return pairs.filter(gap <= window).select(
        "transaction_id",
        F.col("_before.transaction_id").alias("previous_id"),
        F.floor(gap / 1_000_000).alias("seconds_between"),
        "customer_id", "product_id", "currency", "amount",
    )
