"""Approximate distinct counts stay within their stated error of the exact counts."""

from pyspark.sql import functions as F

from table_helpers import data_dir
from rowgate.functions.columns import approx_distinct
from rowgate.plans import queries as Q

KEYS = ["order_date_key", "country_clean", "category"]


def test_daily_revenue_approx_within_bounds(spark):
    folder = data_dir("sf0.01")
    approx = Q.daily_revenue_approx(spark, folder)
    exact = Q.daily_revenue(spark, folder)
    joined = approx.alias("a").join(exact.alias("e"), [approx[k].eqNullSafe(exact[k]) for k in KEYS])
    assert joined.count() == exact.count() == approx.count()
    a, e = F.col("a.unique_customers"), F.col("e.unique_customers")
    bad = joined.filter(((e < 20) & (a != e)) | (F.abs(a - e) > 0.05 * e)).count()
    assert bad == 0
    others = ["total_revenue", "order_count", "avg_order_value"]
    assert joined.filter(~F.expr(" AND ".join(f"a.{c} <=> e.{c}" for c in others))).count() == 0


def test_empty_text_counts_as_a_value(spark):
    df = spark.createDataFrame([("",), ("a",), ("a",), (None,)], "v string")
    assert df.agg(approx_distinct(F.col("v"))).first()[0] == 2
