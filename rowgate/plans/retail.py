"""The retail transaction model: schemas, verdict rules, the default check suite and the
Silver enrichment."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowgate.functions import columns as C
from rowgate.operators.checks import Check
from rowgate.operators.rules import Rule

RAW_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("is_returned", T.BooleanType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]
LINEAGE_COLUMNS = ["_source_file", "_ingestion_timestamp", "_batch_id"]
BRONZE_COLUMNS = RAW_COLUMNS + LINEAGE_COLUMNS
BRONZE_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("_source_file", T.StringType()),
        T.StructField("_ingestion_timestamp", T.TimestampType()),
        T.StructField("_batch_id", T.StringType()),
    ]
)
QUARANTINE_COLUMNS = BRONZE_COLUMNS + ["dq_status"]
QUARANTINE_SCHEMA = T.StructType(BRONZE_SCHEMA.fields + [T.StructField("dq_status", T.StringType())])

SILVER_SCHEMA = T.StructType(
    [f for f in RAW_SCHEMA.fields if f.name != "order_date"]
    + [
        T.StructField("_ingestion_timestamp", T.TimestampType()),
        T.StructField("dq_status", T.StringType()),
        T.StructField("order_timestamp", T.TimestampType()),
        T.StructField("order_date_key", T.StringType()),
        T.StructField("order_month", T.StringType()),
        T.StructField("country_clean", T.StringType()),
        T.StructField("payment_clean", T.StringType()),
        T.StructField("quantity_abs", T.IntegerType()),
        T.StructField("_processed_at", T.TimestampType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

KEY = "transaction_id"
SILVER_PARTITION = "order_month"
BRONZE_PARTITION = "_batch_id"

VALID, FLAGGED, REJECTED = "VALID", "FLAGGED", "REJECTED"


def verdict_rules(null_payment_is_missing: bool = True) -> list[Rule]:
    """Ordered verdict rules; the first that holds decides, a NULL test falls through.

    A blank payment arrives as NULL from CSV, so by default NULL and '' both flag the row.
    ``null_payment_is_missing=False`` keeps the literal ``IN ('', NULL)`` test, which never
    matches NULL.
    """
    pay = F.col("payment_method")
    rules = [
        Rule("transaction_id_null", F.col("transaction_id").isNull(), REJECTED),
        Rule("customer_id_null", F.col("customer_id").isNull(), REJECTED),
        Rule("quantity_not_positive", F.col("quantity") <= 0, REJECTED),
        Rule("total_amount_not_positive", F.col("total_amount") <= 0, REJECTED),
        Rule("payment_empty", pay == "", FLAGGED),
    ]
    if null_payment_is_missing:
        rules.append(Rule("payment_null", pay.isNull(), FLAGGED))
    rules.append(Rule("country_null", F.col("country").isNull(), FLAGGED))
    return rules


DEFAULT_REASON = "none"

PAYMENT_METHODS = ["credit_card", "paypal", "bank_transfer", "crypto"]
CURRENCIES = ["EUR", "USD", "GBP", "MAD"]
COUNTRIES = ["FR", "MA", "US", "UK", "DE", "ES"]

# The default ten-check suite over raw transactions, in report order.
DEFAULT_SUITE: list[Check] = [
    Check("not_null", "transaction_id", 0.99),
    Check("not_null", "customer_id", 0.99),
    Check("not_null", "product_id", 0.99),
    Check("not_null", "country", 0.90),
    Check("unique", "transaction_id", 0.98),
    Check("positive", "quantity", 0.95),
    Check("positive", "total_amount", 0.95),
    Check("values_in_set", "payment_method", 0.95, allowed=tuple(PAYMENT_METHODS)),
    Check("values_in_set", "currency", 0.95, allowed=tuple(CURRENCIES)),
    Check("range", "unit_price", 0.95, min_value=0.01, max_value=10000.0),
]


def enrich_rows(accepted: DataFrame, as_of: datetime | Column, null_payment_is_missing: bool = True) -> DataFrame:
    """Accepted rows to the Silver schema: parsed time, calendar keys, cleaned fields.

    One projection, fused into the same codegen stage as the scan and the filters before it.
    """
    clock = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    order_date = F.col("order_date")
    parsed = C.parse_order_timestamp(order_date)
    out = accepted.select(
        *[F.col(c) for c in RAW_COLUMNS if c != "order_date"],
        F.col("_ingestion_timestamp"),
        F.col("dq_status"),
        parsed.alias("order_timestamp"),
        F.when(parsed.isNotNull(), F.substring(order_date, 1, 10)).alias("order_date_key"),
        F.when(parsed.isNotNull(), F.substring(order_date, 1, 7)).alias("order_month"),
        C.normalize_country("country").alias("country_clean"),
        C.fill_blank_payment("payment_method", null_payment_is_missing).alias("payment_clean"),
        C.absolute_quantity("quantity").alias("quantity_abs"),
        clock.alias("_processed_at"),
    )
    return out
