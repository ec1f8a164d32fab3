"""Gold marts over valid Silver rows, and their orderings.

Each mart is one ``groupBy().agg()``: Spark runs it as a partial aggregation before the
shuffle and a final one after, so a hot customer or product is folded to one row per input
partition before it moves. Distinct counts over a single column use the two-level
(group + value) rewrite, which gets the same map-side folding.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowgate.functions.columns import approx_distinct, segment_label
from rowgate.functions.money import add_totals, mean_money, money, money_total, round_whole, scaled_ratio
from rowgate.operators.ordering import with_positions


def _clock(as_of: datetime | Column) -> Column:
    return as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")


DAILY_KEYS = ["order_date_key", "country_clean", "category"]
PRODUCT_KEYS = ["product_id", "product_name", "category"]
CUSTOMER_KEYS = ["customer_id", "country_clean"]


def daily_revenue(valid: DataFrame, as_of: datetime | Column, approximate_customers: bool = False) -> DataFrame:
    """Revenue, orders, mean order and distinct customers per day, country and category."""
    customers = approx_distinct(F.col("customer_id")) if approximate_customers else F.count_distinct("customer_id")
    agg = valid.groupBy(*DAILY_KEYS).agg(
        money_total("total_amount").alias("_money"),
        F.count(F.lit(1)).alias("order_count"),
        customers.alias("unique_customers"),
    )
    return agg.select(
        *DAILY_KEYS,
        money("_money").alias("total_revenue"),
        F.col("order_count").cast("bigint"),
        mean_money("_money").alias("avg_order_value"),
        F.col("unique_customers").cast("bigint"),
        _clock(as_of).alias("calculated_at"),
    )


def product_performance(valid: DataFrame) -> DataFrame:
    """Sales, revenue, mean sale, buyers and returns per product id, name and category."""
    agg = valid.groupBy(*PRODUCT_KEYS).agg(
        F.count(F.lit(1)).alias("times_sold"),
        money_total("total_amount").alias("_money"),
        F.count_distinct("customer_id").alias("unique_buyers"),
        F.count_if(F.col("is_returned")).alias("return_count"),
    )
    return agg.select(
        *PRODUCT_KEYS,
        F.col("times_sold").cast("bigint"),
        money("_money").alias("total_revenue"),
        mean_money("_money").alias("avg_sale_value"),
        F.col("unique_buyers").cast("bigint"),
        F.col("return_count").cast("bigint"),
        scaled_ratio("return_count", "times_sold", 2, scale=100).alias("return_rate"),
        # Revenue rounded to whole units; the name is kept from the original mart.
        round_whole("_money").alias("rank_by_revenue"),
    )


def customer_ltv(valid: DataFrame) -> DataFrame:
    """Lifetime value, orders, first/last order, categories and segment per customer and
    country. Returned orders count as revenue; currencies are not converted."""
    agg = valid.groupBy(*CUSTOMER_KEYS).agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_total("total_amount").alias("_money"),
        F.min("order_timestamp").alias("first_order"),
        F.max("order_timestamp").alias("last_order"),
        F.count_distinct("category").alias("categories_bought"),
    )
    return agg.select(
        *CUSTOMER_KEYS,
        F.col("total_orders").cast("bigint"),
        money("_money").alias("lifetime_value"),
        mean_money("_money").alias("avg_order_value"),
        "first_order",
        "last_order",
        F.col("categories_bought").cast("bigint"),
        segment_label(money("_money")).alias("customer_segment"),
    )


def segment_customers(ltv: DataFrame) -> DataFrame:
    """Customer, country, lifetime value and segment of the lifetime value mart."""
    return ltv.select(*CUSTOMER_KEYS, "lifetime_value", "customer_segment")


def products_by_revenue(products: DataFrame) -> DataFrame:
    """Every product with its position by revenue (highest first, NULL last), ties by key."""
    order = [F.col("total_revenue").desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in PRODUCT_KEYS]
    ranked = with_positions(products, order)
    return ranked.select("position", *products.columns)


def customers_by_value(ltv: DataFrame) -> DataFrame:
    """Every customer-country with its position by lifetime value, highest first."""
    order = [F.col("lifetime_value").desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in CUSTOMER_KEYS]
    ranked = with_positions(ltv, order)
    return ranked.select("position", *ltv.columns)


def top_products(products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue products with their positions.

    A top-k is one ``TakeOrderedAndProject``: each partition keeps its k best, so only
    k rows per partition reach the final merge. Positions follow from that small result.
    """
    order = [F.col("total_revenue").desc_nulls_last()] + [F.col(key).asc_nulls_last() for key in PRODUCT_KEYS]
    top = products.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("bigint").alias("position"), *products.columns)


def cohort_retention(valid: DataFrame) -> DataFrame:
    """Customers who come back, and what they spend, per month since their first order.

    A customer is an id across all countries, in the cohort of their earliest month. Orders are
    folded to a row per customer and month first, so a customer who places a tenth of all
    orders costs a few rows. Orders without a time are left out.
    """
    month = F.date_format("order_timestamp", "yyyy-MM")
    monthly = (
        valid.filter(F.col("order_timestamp").isNotNull())
        .groupBy("customer_id", month.alias("_month"))
        .agg(money_total("total_amount").alias("_money"))
    )
    first = F.min("_month").over(Window.partitionBy("customer_id"))
    cohorts = monthly.withColumn("cohort_month", first).groupBy("cohort_month", "_month").agg(
        F.count(F.lit(1)).alias("active_customers"), add_totals("_money").alias("_money")
    )
    months = lambda c: F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")
    since = months("_month") - months("cohort_month")
    # Every customer of a cohort ordered in its first month.
    size = F.max(F.when(F.col("_month") == F.col("cohort_month"), F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    sized = cohorts.withColumns({"months_since": since, "cohort_size": size})
    return sized.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        scaled_ratio("active_customers", "cohort_size", 2, scale=100).alias("retention_rate"),
        money("_money").alias("revenue"),
    )


def catalogue_conformance(silver: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Products with rows that disagree with the catalogue, and the mart rows they split into.

    A row disagrees if the catalogue lacks its product, or has another name or category for it
    (letter case and spaces count; NULL disagrees). Silver is folded to its distinct products,
    names and categories before it meets the catalogue.
    """
    spellings = silver.groupBy(*PRODUCT_KEYS).agg(
        F.count(F.lit(1)).alias("_rows"), F.max(F.col("dq_status") == "VALID").alias("_valid")
    )
    known = catalogue.select("product_id", F.col("product_name").alias("_name"), F.col("category").alias("_category"))
    joined = spellings.join(known, "product_id", "left")
    agrees = lambda own, listed: F.coalesce(F.col(own) == F.col(listed), F.lit(False))
    wrong = lambda own, listed: F.sum(F.when(agrees(own, listed), 0).otherwise(F.col("_rows")))
    products = joined.groupBy("product_id").agg(
        F.max(F.col("_name").isNotNull()).alias("in_catalogue"),
        F.sum("_rows").alias("row_count"),
        wrong("product_name", "_name").alias("name_mismatches"),
        wrong("category", "_category").alias("category_mismatches"),
        F.count_if("_valid").alias("mart_rows"),
    )
    listed = lambda c: F.when(F.col("in_catalogue"), F.col(c)).alias(c)
    found = products.select("product_id", "in_catalogue", "row_count", listed("name_mismatches"), listed("category_mismatches"), "mart_rows")
    return found.filter(~F.col("in_catalogue") | (F.col("name_mismatches") > 0) | (F.col("category_mismatches") > 0))
