"""Query functions over a folder of layer tables.

Each function takes a ``SparkSession`` and a folder holding ``<table>.parquet`` files
(``landing_files``, ``landing_lines``, ``bronze_transactions``, ``silver_transactions``,
``quarantine_transactions``, ``catalogue``, ``check_specs``) and returns a lazy DataFrame.
Nothing here writes; the writing jobs live in ``rowgate.plans.jobs``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions import columns as C
from rowgate.functions.money import mean_money, money, money_total, round_whole, scaled_ratio
from rowgate.operators import audit, marts, synth
from rowgate.operators.keyed import dedup_latest
from rowgate.operators.rules import accepted_rows, classify, rejected_rows, valid_rows, with_reason
from rowgate.plans import retail
from rowgate.session import DEFAULT_AS_OF, table_path, use_utc
from rowgate.sources import landing


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder (``<name>.parquet``), with the session in UTC."""
    use_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def bronze(spark, folder):
    """Bronze with its sixteen columns in table order."""
    return read(spark, folder, "bronze_transactions").select(*retail.BRONZE_COLUMNS)


def silver(spark, folder):
    """Silver with its twenty-one columns in table order."""
    return read(spark, folder, "silver_transactions").select(*retail.SILVER_COLUMNS)


def quarantine(spark, folder):
    """The quarantine with its seventeen columns in table order."""
    return read(spark, folder, "quarantine_transactions").select(*retail.QUARANTINE_COLUMNS)


# --- Silver preparation --------------------------------------------------------------


def latest_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Most recently ingested Bronze row per transaction id; NULL ids all kept."""
    return dedup_latest(bronze(spark, folder))


def classified_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated Bronze with a verdict per row from the ordered rules."""
    return classify(latest_bronze(spark, folder), retail.verdict_rules())


def rejected_bronze(spark, folder):
    """Rejected rows of the classified Bronze, headed for the quarantine (repeats kept)."""
    return rejected_rows(classified_bronze(spark, folder))


def accepted_bronze(spark, folder):
    """VALID and FLAGGED rows of the classified Bronze, headed for Silver (one per id)."""
    return accepted_rows(classified_bronze(spark, folder))


def valid_silver(spark, folder):
    """Silver rows every mart trusts (VALID only); the filter is pushed into the scan."""
    return valid_rows(silver(spark, folder))


def enriched_bronze(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Accepted Bronze rows in the Silver schema: parsed time, calendar keys, cleaned fields."""
    return retail.enrich_rows(accepted_bronze(spark, folder), as_of)


# --- Column functions over distinct values -------------------------------------------


def _distinct(spark, folder, column):
    return bronze(spark, folder).select(column).distinct()


def parsed_order_dates(spark, folder):
    """Each distinct order date text with its parsed UTC timestamp (NULL when invalid)."""
    return _distinct(spark, folder, "order_date").select(
        "order_date", C.parse_order_timestamp("order_date").alias("order_timestamp")
    )


def order_day_keys(spark, folder):
    """Each distinct order date text with its ``yyyy-MM-dd`` key (NULL when invalid)."""
    return _distinct(spark, folder, "order_date").select("order_date", C.day_key("order_date").alias("order_date_key"))


def order_month_keys(spark, folder):
    """Each distinct order date text with its ``yyyy-MM`` key (NULL when invalid)."""
    return _distinct(spark, folder, "order_date").select("order_date", C.month_key("order_date").alias("order_month"))


def clean_countries(spark, folder):
    """Each distinct country text with its trimmed, upper-cased form."""
    return _distinct(spark, folder, "country").select("country", C.normalize_country("country").alias("country_clean"))


def clean_payments(spark, folder):
    """Each distinct payment method with 'unknown' in place of a missing one."""
    return _distinct(spark, folder, "payment_method").select(
        "payment_method", C.fill_blank_payment("payment_method").alias("payment_clean")
    )


def absolute_quantities(spark, folder):
    """Each distinct quantity with its absolute value."""
    return _distinct(spark, folder, "quantity").select("quantity", C.absolute_quantity("quantity").alias("quantity_abs"))


def batch_clock(spark, folder, as_of: datetime = DEFAULT_AS_OF):
    """Each Bronze batch stamped with the processing clock."""
    return _distinct(spark, folder, "_batch_id").select("_batch_id", F.lit(as_of).cast("timestamp").alias("_processed_at"))


def product_money(spark, folder):
    """Exact sum and half-up mean of ``total_amount`` per product id; every finite amount counts."""
    agg = bronze(spark, folder).groupBy("product_id").agg(money_total("total_amount").alias("_money"))
    return agg.select(
        "product_id",
        F.col("_money.amounts").alias("amounts"),
        money("_money").alias("sum_amount"),
        mean_money("_money").alias("mean_amount"),
    )


def batch_return_rates(spark, folder):
    """Rows, returns and the return rate in percent (half-up, 2 places) per Bronze batch."""
    agg = bronze(spark, folder).groupBy("_batch_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.count_if(F.col("is_returned")).cast("bigint").alias("returns")
    )
    return agg.select("_batch_id", "rows", "returns", scaled_ratio("returns", "rows", 2, scale=100).alias("return_rate"))


def category_revenue(spark, folder):
    """Exact revenue per Bronze category and the same rounded half-up to whole units."""
    agg = bronze(spark, folder).groupBy("category").agg(money_total("total_amount").alias("_money"))
    return agg.select("category", money("_money").alias("revenue"), round_whole("_money").alias("revenue_rounded"))


# --- Marts ------------------------------------------------------------------------------


def daily_revenue(spark, folder, as_of: datetime = DEFAULT_AS_OF):
    """Revenue, orders, mean order and distinct customers per day, country and category."""
    return marts.daily_revenue(valid_silver(spark, folder), as_of)


def daily_revenue_approx(spark, folder, as_of: datetime = DEFAULT_AS_OF):
    """Daily revenue with sketch-estimated distinct customers, for very large groups."""
    return marts.daily_revenue(valid_silver(spark, folder), as_of, approximate_customers=True)


def product_performance(spark, folder):
    """Sales, revenue, mean sale, buyers, returns and return rate per product."""
    return marts.product_performance(valid_silver(spark, folder))


def customer_ltv(spark, folder):
    """Lifetime value, orders, first and last order and segment per customer and country."""
    return marts.customer_ltv(valid_silver(spark, folder))


def customer_segments(spark, folder):
    """Each customer-country's lifetime value with its segment label."""
    return marts.segment_customers(customer_ltv(spark, folder))


def products_by_revenue(spark, folder):
    """Every product with its position by revenue, highest first."""
    return marts.products_by_revenue(product_performance(spark, folder))


def customers_by_value(spark, folder):
    """Every customer-country with its position by lifetime value, highest first."""
    return marts.customers_by_value(customer_ltv(spark, folder))


def top_products(spark, folder, k: int = 10):
    """The ``k`` highest-revenue products with their positions."""
    return marts.top_products(product_performance(spark, folder), k)


def trusted_daily_revenue(spark, folder, as_of: datetime = DEFAULT_AS_OF):
    """Daily revenue straight from Bronze: dedup, classify, keep VALID, enrich, group."""
    valid = classified_bronze(spark, folder).filter(F.col("dq_status") == retail.VALID)
    return marts.daily_revenue(retail.enrich_rows(valid, as_of), as_of)


# --- Audits -----------------------------------------------------------------------------


def status_distribution(spark, folder):
    """Deduplicated Bronze rows per verdict."""
    return audit.status_distribution(classified_bronze(spark, folder))


def segment_distribution(spark, folder):
    """Customer lifetime value rows per segment."""
    return audit.segment_distribution(customer_ltv(spark, folder))


def duplicates_removed(spark, folder):
    """Bronze rows before and after dedup, and the difference."""
    return audit.duplicates_removed(bronze(spark, folder))


def layer_row_counts(spark, folder):
    """Row counts of the landing lines, Bronze, quarantine, Silver and daily revenue."""
    files, lines = read(spark, folder, "landing_files"), read(spark, folder, "landing_lines")
    return audit.row_counts(
        {
            "landing": landing.csv_scan(files, lines).select("line_no"),
            "bronze": read(spark, folder, "bronze_transactions"),
            "quarantine": read(spark, folder, "quarantine_transactions"),
            "silver": read(spark, folder, "silver_transactions"),
            "daily_revenue": daily_revenue(spark, folder),
        }
    )


def verdict_reasons(spark, folder):
    """Deduplicated Bronze rows per first deciding rule and its verdict."""
    return audit.verdict_reasons(classified_bronze(spark, folder), retail.verdict_rules())


def redelivered_keys(spark, folder):
    """Ids delivered under two or more batches, and whether their versions differ."""
    return audit.redelivered_keys(bronze(spark, folder), retail.RAW_COLUMNS)


def stale_silver_keys(spark, folder):
    """Silver rows whose newest Bronze version was rejected, so an older one survives."""
    rules = retail.verdict_rules()
    winners = with_reason(rejected_bronze(spark, folder), rules).select(
        "transaction_id", F.col("_ingestion_timestamp").alias("bronze_ingested_at"), "reason"
    )
    current = silver(spark, folder).select(
        "transaction_id",
        F.col("_ingestion_timestamp").alias("silver_ingested_at"),
        F.col("dq_status").alias("silver_status"),
    )
    return current.join(winners, "transaction_id").select(
        "transaction_id", "silver_ingested_at", "bronze_ingested_at", "silver_status", "reason"
    )


def layer_reconciliation(spark, folder):
    """Bronze rows split into duplicates, rejected and accepted rows, with the balance check."""
    return audit.layer_reconciliation(bronze(spark, folder), classified_bronze(spark, folder))


def silver_month_sizes(spark, folder):
    """Rows, verdict split and distinct customers per Silver month, to size partitions."""
    return audit.silver_month_sizes(silver(spark, folder))


def bronze_batch_inventory(spark, folder):
    """Files, rows, ingestion times and NULL ids per Bronze batch."""
    return audit.bronze_batch_inventory(bronze(spark, folder))


def late_deliveries(spark, folder, late_days: int = 7):
    """How late orders arrive, per batch, to size the window for late rows."""
    return audit.late_deliveries(bronze(spark, folder), C.parse_order_timestamp("order_date"), late_days)


def customer_id_variants(spark, folder):
    """Customer ids spelled differently only by case or spaces; dedup and marts treat them
    as different customers."""
    return audit.id_variants(bronze(spark, folder), "customer_id", "customer_key")


def quarantine_summary(spark, folder):
    """Quarantined rows, distinct rows and ids per batch and first rejecting rule."""
    rejecting = [r for r in retail.verdict_rules() if r.verdict == retail.REJECTED]
    return audit.quarantine_summary(quarantine(spark, folder), rejecting, retail.QUARANTINE_COLUMNS)


# --- Data-quality checks ----------------------------------------------------------------

BRONZE = "bronze_transactions"
SILVER = "silver_transactions"


def load_specs(spark: SparkSession, folder: str) -> list[dict]:
    """Check specs as plain mappings. The spec table is configuration of fixed, small size,
    so it is read to the driver to build the aggregate expressions."""
    rows = read(spark, folder, "check_specs").orderBy("suite", "position").collect()
    return [r.asDict() for r in rows]


SUITE_TABLES = {"silver_audit": SILVER}


# --- Landing ------------------------------------------------------------------------------


def parsed_landing(spark, folder):
    """Every landing data line parsed into the raw columns, identified by file and line."""
    return landing.csv_scan(read(spark, folder, "landing_files"), read(spark, folder, "landing_lines"))


def stamped_landing(spark, folder, as_of: datetime = DEFAULT_AS_OF):
    """Parsed landing rows with source file, ingestion clock and batch id."""
    return landing.bronze_rows(read(spark, folder, "landing_files"), read(spark, folder, "landing_lines"), as_of)


def malformed_landing_lines(spark, folder):
    """Landing lines whose field count or field types lose information."""
    return landing.malformed_lines(read(spark, folder, "landing_files"), read(spark, folder, "landing_lines"))


def silver_table(spark, folder):
    """Silver with its declared types: month and day keys stay text."""
    use_utc(spark)
    return spark.read.schema(retail.SILVER_SCHEMA).parquet(table_path(folder, "silver_transactions"))


# --- Generation -----------------------------------------------------------------------------


def synthesized_transactions(spark, folder, seed: int = 42, error_rate: float = 0.05):
    """One hundred generated raw transactions per catalogue product."""
    cat = read(spark, folder, "catalogue")
    n = 100 * cat.count()
    return synth.synthesize_transactions(spark, cat, n, seed=seed, error_rate=error_rate)


def silver_with_sign_errors(spark, folder, rate: float = 0.05, seed: int = 42):
    """Silver with quantities negated on a seeded share of rows."""
    return synth.inject_sign_errors(silver(spark, folder), rate, seed)


def silver_with_duplicates(spark, folder, rate: float = 0.02, seed: int = 42):
    """Silver ordered by id with about 2% of rows replaced by the previous row."""
    return synth.inject_duplicates(silver(spark, folder), rate, seed)
