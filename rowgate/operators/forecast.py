"""Forecast of each customer's revenue, learned from how customers like them went on to order.

Customers are put into cells by how many orders they have and how long ago the last one was.
What the customers of a cell ordered in the newest ``days`` days, when they are placed by the
orders before those days, is what customers who are in that cell today are expected to order
next. Both views come from one row per customer, and the cells' table has a fixed size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowgate.functions.money import add_totals, money, money_total

#: Where the next band of orders, or of days since the last order, begins.
ORDER_BOUNDS = (2, 3, 4, 6, 10, 20, 50)
DAY_BOUNDS = (7, 30, 60, 120, 240)
CELLS = (len(ORDER_BOUNDS) + 1) * (len(DAY_BOUNDS) + 1)
#: A cell's orders are averaged with so many customers, and a customer's order value with so
#: many orders, that are like all others.
USUAL_CUSTOMERS, USUAL_ORDERS = 20, 3
DAY = 86_400_000_000


def newest_order(orders: DataFrame) -> int | None:
    """Time of the newest order in microseconds since 1970, leaving out orders dated after the
    delivery that brought them."""
    believed = F.col("order_timestamp") <= F.col("_ingestion_timestamp")
    return orders.agg(F.max(F.when(believed, F.unix_micros("order_timestamp")))).first()[0]


def _cell(orders: Column, last: Column, now: int) -> Column:
    """The cell of a customer at a time, -1 for one without orders by then."""
    band = lambda value, bounds: sum((F.when(value >= b, 1).otherwise(0) for b in bounds), F.lit(0))
    place = band(F.lit(now) - last, [b * DAY for b in DAY_BOUNDS]) * (len(ORDER_BOUNDS) + 1) + band(orders, ORDER_BOUNDS)
    return F.when(orders > 0, place).otherwise(-1).cast("long")


def forecast_revenue(valid: DataFrame, now: int | None, days: int = 90) -> DataFrame:
    """Orders and revenue to expect of each customer in the ``days`` days after ``now``.

    ``now`` is in microseconds since 1970; later orders and orders without a time are left out.
    A customer is an id across all countries; returned orders count and currencies are not
    converted. ``expected_orders`` and ``expected_revenue`` are NULL if no customer had ordered
    by ``days`` days before ``now``, since nothing can be learned then. One row per customer.
    """
    now = now or 0
    start, at = now - days * DAY, F.unix_micros("order_timestamp")
    customers = (
        valid.filter(at <= now)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.max(at).alias("_last"),
            F.count_if(at <= start).alias("_before"),
            F.max(F.when(at <= start, at)).alias("_last_before"),
            money_total("total_amount").alias("_money"),
        )
    )
    tallies = customers.groupBy(_cell(F.col("_before"), F.col("_last_before"), start).alias("_cell")).agg(
        F.count(F.lit(1)).alias("_customers"),
        F.sum(F.col("total_orders") - F.col("_before")).alias("_next"),
        F.sum("total_orders").alias("_orders"),
        add_totals("_money").alias("_money"),
    )
    cells = valid.sparkSession.range(-1, CELLS).withColumnRenamed("id", "_cell").join(tallies, "_cell", "left")
    # Some fifty rows, whatever the number of customers.
    every = Window.partitionBy(F.lit(0))
    known = lambda c: F.when(F.col("_cell") >= 0, F.col(c))
    usual = F.sum(known("_next")).over(every) / F.sum(known("_customers")).over(every)
    own = lambda c: F.coalesce(F.col(c), F.lit(0))
    whole = F.struct(*[F.sum(F.col("_money")[p]).over(every).alias(p) for p in ("cents", "above", "below", "large", "amounts")])
    rates = cells.select(
        "_cell",
        ((own("_next") + USUAL_CUSTOMERS * usual) / (own("_customers") + USUAL_CUSTOMERS)).alias("expected_orders"),
        (F.coalesce(money(whole), F.lit(0.0)) / F.sum("_orders").over(every)).alias("_usual_value"),
    )
    placed = customers.withColumn("_cell", _cell(F.col("total_orders"), F.col("_last"), now)).join(F.broadcast(rates), "_cell")
    spent = F.coalesce(money("_money"), F.lit(0.0))
    value = (spent + USUAL_ORDERS * F.col("_usual_value")) / (F.col("total_orders") + USUAL_ORDERS)
    return placed.select(
        "customer_id",
        "total_orders",
        F.timestamp_micros("_last").alias("last_order"),
        "expected_orders",
        value.alias("expected_order_value"),
        (F.col("expected_orders") * value).alias("expected_revenue"),
    )
