"""Money stays exact whatever its size."""

import math
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from rowgate.functions.money import mean_money, money, money_total, round_whole
from rowgate.operators import marts
from rowgate.operators.audit import late_deliveries
from rowgate.operators.keyed import dedup_latest
from rowgate.session import DEFAULT_AS_OF


def test_large_amounts_count_in_sums_and_means(spark):
    df = spark.createDataFrame([(1e16,), (2e17,), (-2e17,), (0.01,), (None,), (float("nan"),)], "v double")
    row = df.agg(money_total("v").alias("t")).select("t.*", money("t").alias("total"), mean_money("t").alias("mean")).first()
    assert row.cents == Decimal(10**18 + 1) and row.amounts == 4 and row.large == 0
    assert row.total == 1e16 and row.mean == 2.5e15


@pytest.mark.parametrize("amounts", [[2e30], [1e24, 1.5], [9.99e23, 9.99e23], [2e30, 1e31, 2e34], [1e300, 1e300], [-2e30, 7.5, 2e30], [1.2345678901234567e200]])
def test_every_finite_amount_counts(spark, amounts):
    rows = [(v,) for v in [0.01, *amounts, None, math.nan, math.inf, -math.inf]]
    totals = set()
    for order in (rows, rows[::-1]):
        row = spark.createDataFrame(order, "v double").coalesce(1).agg(money_total("v").alias("t")).select(
            "t.amounts", money("t").alias("total"), mean_money("t").alias("mean"), round_whole("t").alias("whole")
        ).first()
        totals.add(row)
    exact = sum(map(Fraction, amounts)) + Fraction(1, 100)
    assert len(totals) == 1 and row.amounts == len(amounts) + 1
    assert math.isclose(row.total, exact, rel_tol=1e-15) and math.isclose(row.mean, exact / row.amounts, rel_tol=1e-15, abs_tol=0.005)
    assert math.isclose(row.whole, exact, rel_tol=1e-15, abs_tol=0.5)


def test_marts_take_damaged_amounts(spark):
    # Made-up rows: one line of each product with an absurd amount.
    rows = [(f"c{k}", "p", k, v) for k, v in enumerate([2e30, 1e31, 2e34, 10.0])]
    columns = "'EUR' currency, 'FR' country_clean, 'x' category, 'n' product_name, false is_returned, '2025-01-01' order_date_key, timestamp'2025-01-01' order_timestamp"
    valid = spark.createDataFrame(rows, "customer_id string, product_id string, quantity int, total_amount double").selectExpr("*", *columns.split(", "))
    day = marts.daily_revenue(valid, DEFAULT_AS_OF).first()
    product = marts.product_performance(valid).first()
    assert day.total_revenue == product.total_revenue == 2.0012e34 and day.order_count == 4
    assert math.isclose(day.avg_order_value, 2.0012e34 / 4) and product.rank_by_revenue == 2.0012e34
    values = {r.customer_id: (r.lifetime_value, r.customer_segment) for r in marts.customer_ltv(valid).collect()}
    assert values == {"c0": (2e30, "VIP"), "c1": (1e31, "VIP"), "c2": (2e34, "VIP"), "c3": (10.0, "One-time")}


def test_a_part_of_a_day_beyond_the_limit_is_late(spark):
    df = spark.sql("select 'b' _batch_id, timestamp'2025-01-09 12:00:00' _ingestion_timestamp, timestamp'2025-01-02 00:00:00' t")
    row = late_deliveries(df, F.col("t")).first()
    assert (row.late_rows, row.max_lag_days) == (1, 7)


def test_dedup_reads_its_input_once(spark, tmp_path):
    rows = [("a", 1, "x"), ("a", 2, "x"), (None, 1, "x"), (None, 1, "x")]
    path = str(tmp_path / "t")
    spark.createDataFrame(rows, "id string, at int, file string").write.parquet(path)
    latest = dedup_latest(spark.read.parquet(path), "id", ("at", "file"))
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "WindowGroupLimit" in plan
    assert sorted(latest.collect(), key=str) == [("a", 2, "x"), (None, 1, "x"), (None, 1, "x")]
