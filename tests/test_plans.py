"""Plan shape of the read-only queries: no Python evaluation, filters reach the scans."""

import pytest

from table_helpers import data_dir
from rowgate.plans import queries as Q


def test_valid_filter_reaches_the_scan(spark):
    plan = Q.daily_revenue(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(dq_status), EqualTo(dq_status,VALID)]" in plan
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "order_timestamp" not in scan and "payment_method" not in scan


def test_dedup_limits_rows_before_the_shuffle(spark):
    plan = Q.latest_bronze(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
