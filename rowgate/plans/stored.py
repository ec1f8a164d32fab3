"""Query functions that write a fresh table under the checkpoint folder and read it back:
creating the month-partitioned Silver, overwriting a mart and the clustered rewrite."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowgate.operators import marts
from rowgate.operators.layout import zorder_key

__all__ = ["created_silver", "stored_product_performance", "stored_malformed_lines", "zorder_silver", "clustered_silver", "zorder_key"]
from rowgate.plans import jobs, queries as Q, retail
from rowgate.session import DEFAULT_AS_OF, scratch_path
from rowgate.sources.tables import overwrite_table, read_layer, write_clustered


def created_silver(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Silver created from Bronze (dedup, classify, accept, enrich), stored by month."""
    return jobs.create_partitioned(spark, Q.enriched_bronze(spark, folder, as_of), scratch_path(spark, "silver"))


def stored_product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """The product performance mart written to a fresh table and read back."""
    path = scratch_path(spark, "product-performance")
    overwrite_table(marts.product_performance(Q.valid_silver(spark, folder)), path)
    return spark.read.parquet(path)


def stored_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed landing lines kept in a side table, and read back."""
    files, lines = Q.read(spark, folder, "landing_files"), Q.read(spark, folder, "landing_lines")
    return jobs.keep_malformed(spark, files, lines, scratch_path(spark, "malformed"))


def zorder_silver(silver: DataFrame, path: str, rows_per_file: int = 500_000, bits: int = 8) -> None:
    """Rewrite Silver by month with files clustered on a Z-order of customer and order time."""
    keyed = silver.withColumn("_z", zorder_key(silver, ["customer_id", "order_timestamp"], bits))
    write_clustered(keyed, path, retail.SILVER_PARTITION, "_z", rows_per_file, drop=["_z"])


def clustered_silver(spark: SparkSession, folder: str, rows_per_file: int = 500_000) -> DataFrame:
    """Silver rewritten with Z-order clustered files and read back."""
    path = scratch_path(spark, "silver-zorder")
    zorder_silver(Q.silver(spark, folder), path, rows_per_file)
    return read_layer(spark, path, retail.SILVER_SCHEMA)
