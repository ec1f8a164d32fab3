"""Seeded test-data generation and fault injection.

Every draw is a hash of (seed, salt, row identity) mapped to [0, 1), so results depend only
on the seed and the row, never on partitioning or task order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowgate.functions.money import cents
from rowgate.operators.joins import BROADCAST_ROWS
from rowgate.operators.ordering import with_positions

_UNIT = float(2**53)

# Value lists drawn uniformly by the generator ('' and NULL are deliberate faults).
PAYMENT_CHOICES = ["credit_card", "paypal", "bank_transfer", "crypto", ""]
COUNTRY_CHOICES = ["FR", "MA", "US", "UK", "DE", "ES", None]
CUSTOMERS = 500
ORDER_DAYS = 181  # 2024-01-01 to 2024-06-29
RETURN_RATE = 0.08


def uniform(seed: int, salt: str, *ids: Column) -> Column:
    """Deterministic draw in [0, 1) from the seed, a salt and the row identity."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *ids)
    return F.pmod(h, F.lit(2**53)).cast("double") / _UNIT


def _index(u: Column, k: int) -> Column:
    return F.floor(u * k).cast("int")


def copy_sources(positions: DataFrame, pos: str, is_copy: Column, block_rows: int = 1 << 20) -> DataFrame:
    """For each position, the position whose row it shows when copies replace rows.

    A copied row repeats the previous output row, so its source is the last non-copied
    position at or before it. Within fixed blocks of ``block_rows`` positions a running max
    finds it; rows at the start of a block whose source lies earlier take the last
    non-copied position of the preceding blocks, from a table with one row per block. No
    window spans more than one block, so no task holds more than ``block_rows`` rows.
    """
    t = positions.select(F.col(pos), F.floor((F.col(pos) - 1) / block_rows).cast("bigint").alias("_block")).withColumn(
        "_kept", F.when(~is_copy, F.col(pos))
    )
    running = Window.partitionBy("_block").orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    t = t.withColumn("_in_block", F.max("_kept").over(running))
    per_block = t.groupBy("_block").agg(F.max("_kept").alias("_block_last"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select("_block", F.max("_block_last").over(earlier).alias("_carry"))
    return t.join(F.broadcast(carry), "_block").select(
        F.col(pos), F.coalesce("_in_block", "_carry").cast("bigint").alias("source")
    )


def synthesize_transactions(
    spark: SparkSession,
    catalogue: DataFrame,
    n: int,
    seed: int = 42,
    error_rate: float = 0.05,
    duplicate_rate: float = 0.02,
) -> DataFrame:
    """``n`` raw transactions drawn from the catalogue, with sign errors, blank payments,
    missing countries and about ``duplicate_rate`` rows replaced by the previous row."""
    products = with_positions(
        catalogue.select("product_id", "product_name", "category", "list_price"), [F.col("product_id").asc()], "_p"
    )
    n_products = catalogue.count()
    ids = spark.range(1, n + 1).withColumnRenamed("id", "pos")
    is_copy = (F.col("pos") > 1) & (uniform(seed, "copy", F.col("pos")) < duplicate_rate)
    src = copy_sources(ids, "pos", is_copy)
    s = F.col("source")

    def u(salt: str) -> Column:
        return uniform(seed, salt, s)

    qty = _index(u("quantity"), 5) + 1
    payment = F.element_at(F.array(*[F.lit(p) for p in PAYMENT_CHOICES]), _index(u("payment"), 5) + 1)
    country = F.element_at(
        F.array(*[F.lit(c).cast("string") for c in COUNTRY_CHOICES]), _index(u("country"), len(COUNTRY_CHOICES)) + 1
    )
    day = F.date_add(F.lit("2024-01-01").cast("date"), _index(u("day"), ORDER_DAYS))
    order_date = F.concat(
        F.date_format(day, "yyyy-MM-dd"),
        F.lit("T"),
        F.lpad(_index(u("hour"), 24).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(_index(u("minute"), 60).cast("string"), 2, "0"),
        F.lit(":00"),
    )
    hexid = F.lower(
        F.concat(
            F.lpad(F.hex(F.xxhash64(F.lit(seed), F.lit("id1"), s)), 16, "0"),
            F.lpad(F.hex(F.xxhash64(F.lit(seed), F.lit("id2"), s)), 16, "0"),
        )
    )
    tx_id = F.concat_ws(
        "-", F.substring(hexid, 1, 8), F.substring(hexid, 9, 4), F.substring(hexid, 13, 4),
        F.substring(hexid, 17, 4), F.substring(hexid, 21, 12),
    )
    drawn = src.select(
        "pos",
        tx_id.alias("transaction_id"),
        F.concat(F.lit("C"), F.lpad((_index(u("customer"), CUSTOMERS) + 1).cast("string"), 5, "0")).alias("customer_id"),
        (_index(u("product"), n_products) + 1).cast("bigint").alias("_p"),
        qty.alias("_qty"),
        (u("sign") < error_rate).alias("_neg"),
        payment.alias("payment_method"),
        country.alias("country"),
        order_date.alias("order_date"),
        (u("returned") < RETURN_RATE).alias("is_returned"),
    )
    joined = drawn.join(F.broadcast(products) if n_products <= BROADCAST_ROWS else products, on="_p")
    return joined.select(
        "transaction_id",
        "customer_id",
        "product_id",
        "product_name",
        "category",
        F.when(F.col("_neg"), -F.col("_qty")).otherwise(F.col("_qty")).cast("int").alias("quantity"),
        F.col("list_price").alias("unit_price"),
        ((cents("list_price") * F.col("_qty")).cast("double") / 100).alias("total_amount"),
        F.lit("EUR").alias("currency"),
        "payment_method",
        "country",
        "order_date",
        "is_returned",
    )


def inject_sign_errors(df: DataFrame, rate: float = 0.05, seed: int = 42, key: str = "transaction_id") -> DataFrame:
    """Negate ``quantity`` on a seeded share of rows chosen by key; amounts are untouched."""
    flip = uniform(seed, "sign", F.col(key)) < rate
    return df.withColumn("quantity", F.when(flip, -F.col("quantity")).otherwise(F.col("quantity")))


def inject_duplicates(df: DataFrame, rate: float = 0.02, seed: int = 42, key: str = "transaction_id") -> DataFrame:
    """Replace about ``rate`` of the rows, ordered by ``key``, with a copy of the previous
    output row; the row count stays. ``row_id`` is the 1-based position."""
    ranked = with_positions(df, [F.col(key).asc_nulls_last()], "row_id")
    is_copy = (F.col("row_id") > 1) & (uniform(seed, "copy", F.col("row_id")) < rate)
    src = copy_sources(ranked.select("row_id"), "row_id", is_copy)
    rows = ranked.withColumnRenamed("row_id", "source")
    return src.join(rows, on="source").select("row_id", *df.columns)
