"""Revenue forecasts: accuracy on the quarter after the one learned from, and odd rows."""

import math

from pyspark.sql import functions as F

from rowgate.functions.money import money, money_total
from rowgate.operators.forecast import DAY, forecast_revenue, newest_order
from rowgate.plans import queries
from table_helpers import data_dir


def test_the_held_out_quarter_is_forecast(spark):
    valid = queries.valid_silver(spark, data_dir("sf0.1")).filter("order_timestamp is not null")
    now = newest_order(valid) - 90 * DAY
    # The forecast is given the later orders as well and has to leave them out.
    made = forecast_revenue(valid, now)
    later = valid.filter(F.unix_micros("order_timestamp") > now).groupBy("customer_id").agg(money_total("total_amount").alias("m"))
    rows = made.join(later, "customer_id", "left").select("expected_revenue", F.coalesce(money("m"), F.lit(0.0)).alias("came")).collect()
    expected, came = sum(r.expected_revenue for r in rows), sum(r.came for r in rows)
    assert 0.8 < expected / came < 1.25
    # It also tells customers apart: the tenth with the highest forecasts spends well over a tenth.
    rows.sort(key=lambda r: -r.expected_revenue)
    assert sum(r.came for r in rows[: len(rows) // 10]) > 0.2 * came


def test_customers_are_expected_to_do_as_others_like_them_did(spark):
    # Made-up orders: (customer, day, amount). Old regulars came back, single buyers did not.
    given = [(f"r{k}", day, 10.0) for k in range(200) for day in (1, 20, 40, 80, 175)]
    given += [(f"s{k}", 80, 10.0) for k in range(200)] + [("new", 170, None), ("rich", 170, 1e30), ("late", 400, 5.0), (None, 175, 4.0), ("undated", None, 1.0)]
    orders = spark.createDataFrame(given, "customer_id string, day int, total_amount double").selectExpr(
        "*", "timestamp_micros(day * 86400000000L) order_timestamp", "timestamp_micros(176 * 86400000000L) _ingestion_timestamp", "1 n", "2 _cell"
    )
    assert newest_order(orders) == 175 * DAY
    found = {r.customer_id: r for r in forecast_revenue(orders, 175 * DAY).collect()}
    assert len(found) == 403 and "late" not in found and "undated" not in found
    assert found["r1"].expected_orders > 0.9 and found["new"].expected_orders < 0.1
    assert found["rich"].expected_revenue > 1e28 and all(math.isfinite(r.expected_revenue) for r in found.values())
    # Too short a history teaches nothing.
    assert all(r.expected_orders is None for r in forecast_revenue(orders, 50 * DAY).collect())
    none = orders.limit(0)
    assert newest_order(none) is None and forecast_revenue(none, None).count() == 0
