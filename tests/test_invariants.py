"""Results do not depend on how many shuffle or input partitions Spark uses."""

import pytest

from table_helpers import data_dir, rows_of
from rowgate.plans import queries as Q

QUERIES = [Q.latest_bronze, Q.trusted_daily_revenue, Q.customers_by_value, Q.redelivered_keys]


@pytest.mark.parametrize("query", QUERIES, ids=lambda f: f.__name__)
def test_same_rows_under_other_partition_counts(spark, query):
    folder = data_dir("odd")
    base = rows_of(query(spark, folder).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        other = rows_of(query(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert base == other
