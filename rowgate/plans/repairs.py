"""Jobs that put stored layers right: products renamed after the catalogue, batches taken back.

They rewrite only partitions that change, and a run that was stopped can be repeated.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.operators import marts
from rowgate.operators.joins import checked_broadcast
from rowgate.operators.keyed import dedup_latest
from rowgate.operators.rules import accepted_rows, classify, valid_rows
from rowgate.plans import retail
from rowgate.plans.jobs import Layout, gold_job
from rowgate.session import checkpointed, scratch_path, use_utc
from rowgate.sources import loads
from rowgate.sources.tables import (
    overwrite_table,
    partition_filter,
    partition_values,
    read_layer,
    replace_partitions,
    resume_replacement,
)


def catalogued(silver: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Silver rows with the catalogue's names and categories, and a flag ``repaired``.

    A row without a product id gets the id of the one product with its name, compared in lower
    case without spaces at the ends; a name that several products share gives none. Rows whose
    product the catalogue lacks stay as they are.
    """
    name = lambda c: F.lower(F.trim(c))
    unique = catalogue.groupBy(name("product_name").alias("_name")).agg(F.count(F.lit(1)).alias("_n"), F.min("product_id").alias("_found"))
    unique = unique.filter("_n = 1 and _name is not null").select("_name", "_found")
    listed = catalogue.select(F.col("product_id").alias("_id"), F.col("product_name").alias("_listed"), F.col("category").alias("_category"))
    # Only rows without an id look for a name.
    missing = F.when(F.col("product_id").isNull(), name("product_name"))
    named = silver.withColumn("_name", missing).join(checked_broadcast(unique), "_name", "left")
    named = named.withColumn("_id", F.coalesce("product_id", "_found"))
    joined = named.join(checked_broadcast(listed), "_id", "left")
    known = F.col("_listed").isNotNull()
    right = {"product_id": F.col("_id"), "product_name": F.col("_listed"), "category": F.col("_category")}
    changed = F.greatest(*[~F.col(c).eqNullSafe(value) for c, value in right.items()])
    columns = [F.when(known, right[c]).otherwise(F.col(c)).alias(c) if c in right else F.col(c) for c in silver.columns]
    return joined.select(*columns, (known & changed).alias("repaired"))


def repair_products(spark: SparkSession, catalogue: DataFrame, layout: Layout) -> DataFrame:
    """Write the catalogue's products to the stored Silver and rebuild the product mart.

    Only months with repaired rows are rewritten. Returns Silver after the run.
    """
    use_utc(spark)
    resume_replacement(spark, layout.silver, retail.SILVER_SCHEMA, retail.SILVER_PARTITION)
    rows = catalogued(read_layer(spark, layout.silver, retail.SILVER_SCHEMA), catalogue)
    months = partition_values(rows.filter("repaired"), retail.SILVER_PARTITION)
    if months:
        replace_partitions(
            spark, rows.filter(partition_filter(retail.SILVER_PARTITION, months)), layout.silver, retail.SILVER_SCHEMA,
            retail.SILVER_PARTITION, months, scratch_path(spark, "product-repair"), within=[retail.KEY],
        )
    silver = read_layer(spark, layout.silver, retail.SILVER_SCHEMA)
    overwrite_table(marts.product_performance(valid_rows(silver)), layout.product_performance)
    return silver


def earlier_versions(bronze: DataFrame, replaced: DataFrame) -> DataFrame:
    """For each row of ``replaced`` (key, ``before``) the last accepted Bronze row of its key
    that was ingested earlier, if there is one."""
    older = bronze.join(replaced, retail.KEY).filter(F.col("_ingestion_timestamp") < F.col("before")).drop("before")
    versions = classify(dedup_latest(older, scope=["_ingestion_timestamp"]), retail.verdict_rules())
    return dedup_latest(accepted_rows(versions))


def rollback_batches(spark: SparkSession, layout: Layout, batch_ids: list[str], as_of: datetime) -> DataFrame:
    """Take delivery batches back out of all layers and rebuild the marts.

    A Silver row that came from them is replaced by the last accepted version before it, or
    removed. Silver goes first, while Bronze still tells which rows came from the batches, so a
    stopped run can be repeated. Afterwards Bronze counts the batches as not loaded, and takes
    a corrected delivery. Returns Silver after the run.
    """
    use_utc(spark)
    stores = [(layout.bronze, retail.BRONZE_SCHEMA), (layout.quarantine, retail.QUARANTINE_SCHEMA)]
    for path, schema in stores:
        resume_replacement(spark, path, schema, retail.BRONZE_PARTITION)
    resume_replacement(spark, layout.silver, retail.SILVER_SCHEMA, retail.SILVER_PARTITION)
    named = partition_filter(retail.BRONZE_PARTITION, list(batch_ids))
    bronze, silver = read_layer(spark, layout.bronze, retail.BRONZE_SCHEMA), read_layer(spark, layout.silver, retail.SILVER_SCHEMA)
    faulty = bronze.filter(named).select(retail.KEY, "_ingestion_timestamp").distinct()
    hit = checkpointed(
        silver.join(faulty, [retail.KEY, "_ingestion_timestamp"], "left_semi")
        .select(retail.KEY, F.col("_ingestion_timestamp").alias("before"), retail.SILVER_PARTITION)
    )
    restored = earlier_versions(bronze.filter(~named), hit.drop(retail.SILVER_PARTITION))
    restored = checkpointed(retail.enrich_rows(restored, as_of))
    months = partition_values(hit.select(retail.SILVER_PARTITION).unionByName(restored.select(retail.SILVER_PARTITION)), retail.SILVER_PARTITION)
    if months:
        kept = silver.filter(partition_filter(retail.SILVER_PARTITION, months)).join(hit.select(retail.KEY), retail.KEY, "left_anti")
        replace_partitions(
            spark, kept.select(*retail.SILVER_COLUMNS).unionByName(restored), layout.silver, retail.SILVER_SCHEMA,
            retail.SILVER_PARTITION, months, scratch_path(spark, "rollback"), within=None,
        )
    for path, schema in stores:
        held = partition_values(read_layer(spark, path, schema).filter(named), retail.BRONZE_PARTITION)
        if held:
            nothing = spark.createDataFrame([], schema)
            replace_partitions(spark, nothing, path, schema, retail.BRONZE_PARTITION, held, scratch_path(spark, "rollback"))
    # A load that is begun and not finished: the next delivery of these batches completes it.
    loads.begin_load(spark, layout.bronze, spark.createDataFrame([(b,) for b in batch_ids], "batch_id string"))
    gold_job(spark, layout.silver, layout, as_of)
    return read_layer(spark, layout.silver, retail.SILVER_SCHEMA)
