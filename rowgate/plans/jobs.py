"""Layer jobs: landing to Bronze, Bronze to Silver and quarantine, Silver to the marts.

Jobs take table paths and a clock ``as_of``; they write through Spark's Parquet writers
and return lazy reads of what they produced. A rerun with the same inputs and clock
changes nothing: Bronze skips loaded batches, the quarantine appends only rows it lacks,
Silver upserts identical rows and the marts are rebuilt whole.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowgate.functions.money import money, money_total
from rowgate.operators import marts
from rowgate.operators.checks import Check, evaluate
from rowgate.operators.joins import checked_broadcast
from rowgate.operators.keyed import dedup_latest, dedup_stored
from rowgate.operators.rules import accepted_rows, classify, rejected_rows, valid_rows
from rowgate.plans import retail
from rowgate.session import checkpointed, scratch_path, use_utc
from rowgate.sources import landing, loads
from rowgate.sources.tables import (
    append_missing,
    append_partitioned,
    erase_rows,
    listed_partition_values,
    overwrite_table,
    partition_filter,
    path_exists,
    read_layer,
    replace_partitions,
    resume_replacement,
    upsert_partitioned,
    write_partitions,
)


@dataclass(frozen=True)
class Layout:
    """Where each layer is stored."""

    bronze: str
    silver: str
    quarantine: str
    daily_revenue: str
    product_performance: str
    customer_ltv: str
    check_results: str

    @classmethod
    def under(cls, root: str) -> "Layout":
        r = root.rstrip("/")
        return cls(
            bronze=f"{r}/bronze",
            silver=f"{r}/silver",
            quarantine=f"{r}/quarantine",
            daily_revenue=f"{r}/gold/daily_revenue",
            product_performance=f"{r}/gold/product_performance",
            customer_ltv=f"{r}/gold/customer_ltv",
            check_results=f"{r}/checks",
        )


DAILY_SCHEMA = T.StructType(
    [
        T.StructField("order_date_key", T.StringType()),
        T.StructField("country_clean", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("avg_order_value", T.DoubleType()),
        T.StructField("unique_customers", T.LongType()),
        T.StructField("calculated_at", T.TimestampType()),
    ]
)


def loaded_batches(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Batch ids that Bronze holds whole: those with rows, from its partition folder names when
    it is laid out by ``_batch_id`` (no file is opened), and those its record lists as done,
    without the ones whose load was begun and never completed."""
    if not path_exists(spark, bronze_path):
        return spark.createDataFrame([], "_batch_id string")
    listed = listed_partition_values(spark, bronze_path, retail.BRONZE_PARTITION)
    if listed is not None:
        held = spark.createDataFrame([(b,) for b in listed], "_batch_id string")
    else:
        held = read_layer(spark, bronze_path, retail.BRONZE_SCHEMA).select("_batch_id").distinct()
    whole = loads.units_by_state(spark, bronze_path).filter("source_file is null").withColumnRenamed("batch_id", "_batch_id")
    done, stopped = (whole.filter(F.col("done") == state).select("_batch_id") for state in (True, False))
    return held.unionByName(done).distinct().join(stopped, "_batch_id", "left_anti")


# --- Bronze ------------------------------------------------------------------------------


def bronze_job(
    spark: SparkSession,
    files: DataFrame,
    lines: DataFrame,
    bronze_path: str,
    as_of: datetime,
    schema: T.StructType = retail.RAW_SCHEMA,
) -> DataFrame:
    """Append every file of batches Bronze does not hold yet, one ``_batch_id`` partition
    per batch, and return the appended rows.

    Lines are parsed against ``schema`` by position; lineage is the file name, ``as_of``
    and the file's batch. Nothing is deduplicated or validated here.
    """
    use_utc(spark)
    todo = landing.new_files(files, loaded_batches(spark, bronze_path))
    rows = landing.bronze_rows(todo, lines, as_of, schema)
    return _load_batches(spark, rows, todo.select("batch_id"), bronze_path, schema)


def _load_batches(
    spark: SparkSession, rows: DataFrame, batches: DataFrame, bronze_path: str, schema: T.StructType = retail.RAW_SCHEMA
) -> DataFrame:
    """Store whole batches and return their rows. Rows that a stopped load of the same batches
    left behind are replaced."""
    if batches.isEmpty():
        return spark.createDataFrame([], _bronze_schema(schema))
    load = loads.begin_load(spark, bronze_path, batches)
    write_partitions(rows, bronze_path, retail.BRONZE_PARTITION, within=["_source_file"])
    loads.finish_load(spark, bronze_path, load)
    stored = read_layer(spark, bronze_path, _bronze_schema(schema), merge_schema=schema is not retail.RAW_SCHEMA)
    own = loads.load_units(spark, bronze_path, load).select(F.col("batch_id").alias("_batch_id"))
    # A load brings a batch for each delivery day, so its list is short.
    return stored.join(F.broadcast(own), "_batch_id", "left_semi").select(*stored.columns)


def load_folder(spark: SparkSession, config: dict, batch_id: str, as_of: datetime) -> DataFrame:
    """Load every CSV file of the folder ``paths.raw`` into the Bronze table ``paths.bronze`` as
    one batch, and return the rows that Bronze gains: none if it holds the batch already.

    ``config`` is the mapping of a pipeline's configuration file. Nothing is deduplicated or
    validated here.
    """
    use_utc(spark)
    paths = config["paths"]
    batch = spark.createDataFrame([(batch_id,)], "batch_id string")
    todo = batch.join(loaded_batches(spark, paths["bronze"]), F.col("batch_id") == F.col("_batch_id"), "left_anti")
    stamps = {"_ingestion_timestamp": F.lit(as_of).cast("timestamp"), "_batch_id": F.lit(batch_id)}
    rows = landing.csv_folder(spark, paths["raw"]).withColumns(stamps).select(*retail.BRONZE_COLUMNS)
    return _load_batches(spark, rows, todo, paths["bronze"])


def verified_load(
    spark: SparkSession, files: DataFrame, lines: DataFrame, manifests: DataFrame, bronze_path: str, as_of: datetime
) -> DataFrame:
    """Load the landing files that arrived whole, by their manifests, and report all files.

    A file that Bronze has rows of is not loaded again, so one that arrives whole later still
    gets in, beside the files of its batch that came first. Returns (file_id, batch_id,
    declared_lines, received_lines, status, loaded_rows) for every file.
    """
    use_utc(spark)
    _drop_stopped_files(spark, bronze_path)
    status = landing.delivery_status(files, lines, manifests)
    whole = status.filter("status = 'intact'").select(F.col("file_name").alias("_source_file"))
    held = read_layer(spark, bronze_path, retail.BRONZE_SCHEMA).select("_source_file")
    held = held.join(checked_broadcast(whole), "_source_file", "left_semi").distinct()
    known = held.select(F.col("_source_file").alias("file_name"), F.lit(True).alias("_held"))
    fresh = (F.col("status") == "intact") & F.col("_held").isNull()
    # Kept before Bronze changes: afterwards the new files would count as held.
    report = checkpointed(status.join(known, "file_name", "left").withColumn("_fresh", fresh))
    todo = files.join(report.filter("_fresh").select("file_id"), "file_id", "left_semi")
    if not todo.isEmpty():
        load = loads.begin_load(spark, bronze_path, todo.select("batch_id", F.col("file_name").alias("source_file")))
        rows = landing.bronze_rows(todo, lines, as_of)
        append_partitioned(rows, bronze_path, retail.BRONZE_PARTITION, within=["_source_file"])
        loads.finish_load(spark, bronze_path, load)
    loaded = F.when(F.col("_fresh"), F.col("data_lines")).otherwise(F.lit(0)).cast("bigint")
    return report.select("file_id", "batch_id", "declared_lines", "received_lines", "status", loaded.alias("loaded_rows"))


def keep_malformed(spark: SparkSession, files: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """Store the lines that lose information under the raw schema in a side table, by batch, and
    return it without the batch. Running again replaces the same batches."""
    use_utc(spark)
    batches = checked_broadcast(files.select("file_name", "batch_id"))
    bad = landing.malformed_lines(files, lines)
    found = bad.join(batches, "file_name")
    write_partitions(found, path, "batch_id")
    schema = T.StructType([*bad.schema.fields, T.StructField("batch_id", T.StringType())])
    return read_layer(spark, path, schema).drop("batch_id")


def _drop_stopped_files(spark: SparkSession, bronze_path: str) -> None:
    """Take out what stopped loads of single files left in Bronze."""
    stopped = loads.units_by_state(spark, bronze_path).filter("source_file is not null and not done")
    batches = [r[0] for r in stopped.select("batch_id").distinct().collect()]
    if not batches:
        return
    stored = read_layer(spark, bronze_path, retail.BRONZE_SCHEMA).filter(partition_filter("_batch_id", batches))
    gone = stopped.select(F.col("source_file").alias("_source_file"))
    kept = stored.join(gone, "_source_file", "left_anti")
    replace_partitions(
        spark, kept, bronze_path, retail.BRONZE_SCHEMA, "_batch_id", batches, scratch_path(spark, "bronze-repair"),
        within=["_source_file"],
    )
    loads.finish_load(spark, bronze_path, loads.begin_load(spark, bronze_path, stopped))


def _bronze_schema(raw: T.StructType) -> T.StructType:
    extra = [f for f in raw.fields if f.name not in retail.RAW_COLUMNS]
    return T.StructType(retail.BRONZE_SCHEMA.fields + extra)


def append_evolving(
    spark: SparkSession, files: DataFrame, lines: DataFrame, bronze_path: str, as_of: datetime, extra: list[str]
) -> DataFrame:
    """Append batches whose files carry extra string fields after the raw 13 and admit the
    new columns: earlier rows read NULL there. Returns all of Bronze after the append."""
    schema = T.StructType(retail.RAW_SCHEMA.fields + [T.StructField(n, T.StringType()) for n in extra])
    bronze_job(spark, files, lines, bronze_path, as_of, schema)
    return read_layer(spark, bronze_path, _bronze_schema(schema), merge_schema=True)


# --- Silver ------------------------------------------------------------------------------


@dataclass
class SilverRun:
    silver: DataFrame
    status_counts: DataFrame
    duplicates_removed: int


def classify_bronze(bronze: DataFrame) -> DataFrame:
    """Dedup then verdicts, the first two steps of every Silver run."""
    return classify(dedup_latest(bronze), retail.verdict_rules())


def silver_job(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    quarantine_path: str,
    as_of: datetime,
    batch_ids: list[str] | None = None,
) -> SilverRun:
    """Deduplicate and classify Bronze, append new rejects to the quarantine and upsert
    accepted rows into the month-partitioned Silver.

    With ``batch_ids`` only these delivery batches are read and deduplicated together, as if
    Bronze held no others: the nightly form for a long history. A key whose row is rejected
    there keeps its Silver row.

    The classified rows feed three consumers (quarantine, Silver, counts), so they are
    checkpointed once: the dedup shuffle runs once and the split survives executor loss.
    """
    use_utc(spark)
    bronze = read_layer(spark, bronze_path, retail.BRONZE_SCHEMA)
    if batch_ids is not None:
        bronze = bronze.filter(partition_filter(retail.BRONZE_PARTITION, list(batch_ids)))
    classified = checkpointed(classify(dedup_stored(bronze), retail.verdict_rules()))
    append_missing(spark, rejected_rows(classified), quarantine_path, retail.QUARANTINE_SCHEMA, retail.BRONZE_PARTITION)
    enriched = retail.enrich_rows(accepted_rows(classified), as_of)
    upsert_partitioned(
        spark, enriched, silver_path, retail.SILVER_SCHEMA, retail.KEY, retail.SILVER_PARTITION,
        scratch_path(spark, "silver-merge"),
    )
    before = bronze.count()
    return SilverRun(
        silver=read_layer(spark, silver_path, retail.SILVER_SCHEMA),
        status_counts=classified.groupBy("dq_status").count(),
        duplicates_removed=before - classified.count(),
    )


def unseen_batches(bronze: DataFrame, silver: DataFrame) -> list[str]:
    """The delivery batches with rows ingested later than all of Silver's; all of them if Silver
    is empty. There is a batch for each day, so the list is short."""
    latest = silver.agg(F.max("_ingestion_timestamp")).first()[0]
    later = bronze if latest is None else bronze.filter(F.col("_ingestion_timestamp") > latest)
    return sorted(r[0] for r in later.select("_batch_id").distinct().collect())


def create_partitioned(spark: SparkSession, enriched: DataFrame, silver_path: str) -> DataFrame:
    """Create the month-partitioned Silver from enriched rows, or upsert if it exists.

    The rows are checkpointed: finding the months to rewrite and writing them both use them.
    """
    upsert_partitioned(
        spark, checkpointed(enriched), silver_path, retail.SILVER_SCHEMA, retail.KEY, retail.SILVER_PARTITION,
        scratch_path(spark, "silver-merge"),
    )
    return read_layer(spark, silver_path, retail.SILVER_SCHEMA)


def upsert_silver(spark: SparkSession, enriched: DataFrame, silver_path: str) -> DataFrame:
    """Upsert enriched rows into the Silver table (created when absent)."""
    return create_partitioned(spark, enriched, silver_path)


def repair_quarantined(quarantine: DataFrame) -> DataFrame:
    """The standard repair: negative quantity and amount become their absolute values."""
    q, a = F.col("quantity"), F.col("total_amount")
    return quarantine.select(*retail.BRONZE_COLUMNS).withColumns(
        {"quantity": F.when(q < 0, -q).otherwise(q), "total_amount": F.when(a < 0, -a).otherwise(a)}
    )


def quarantine_replay(
    spark: SparkSession, quarantine_path: str, silver_path: str, as_of: datetime, repair=repair_quarantined
) -> DataFrame:
    """Repair quarantined rows, re-run dedup and the rules, and upsert those that now pass,
    unless Silver already holds the key from a later ingestion. Still-rejected rows stay in
    the quarantine (it is append-only). Returns Silver after the upsert."""
    use_utc(spark)
    repaired = repair(read_layer(spark, quarantine_path, retail.QUARANTINE_SCHEMA))
    passing = checkpointed(retail.enrich_rows(accepted_rows(classify_bronze(repaired)), as_of))
    current = read_layer(spark, silver_path, retail.SILVER_SCHEMA).select(
        retail.KEY, F.col("_ingestion_timestamp").alias("_current_ts")
    )
    # Only the keys in question are shuffled, not those of all of Silver.
    current = current.join(checked_broadcast(passing.select(retail.KEY)), retail.KEY, "left_semi")
    fresh = (
        passing.join(current, retail.KEY, "left")
        .filter(F.col("_current_ts").isNull() | (F.col("_current_ts") <= F.col("_ingestion_timestamp")))
        .drop("_current_ts")
    )
    return upsert_silver(spark, fresh, silver_path)


# --- Gold --------------------------------------------------------------------------------


def gold_job(spark: SparkSession, silver_path: str, layout: Layout, as_of: datetime) -> DataFrame:
    """Rebuild the three marts from VALID Silver rows and overwrite each whole.

    Returns one row per mart: its row count and the exact cents total of its revenue
    column, which must agree across the marts.
    """
    use_utc(spark)
    valid = valid_rows(read_layer(spark, silver_path, retail.SILVER_SCHEMA))
    overwrite_table(
        marts.daily_revenue(valid, as_of), layout.daily_revenue, partition="order_date_key",
        within=["country_clean", "category"],
    )
    overwrite_table(marts.product_performance(valid), layout.product_performance)
    overwrite_table(marts.customer_ltv(valid), layout.customer_ltv)
    return mart_totals(spark, layout)


def read_marts(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    """The three stored marts by name."""
    daily = read_layer(spark, layout.daily_revenue, DAILY_SCHEMA)
    return {
        "daily_revenue": daily,
        "product_performance": spark.read.parquet(layout.product_performance),
        "customer_ltv": spark.read.parquet(layout.customer_ltv),
    }


def mart_totals(spark: SparkSession, layout: Layout) -> DataFrame:
    """Row count and exact revenue total of each stored mart."""
    revenue = {"daily_revenue": "total_revenue", "product_performance": "total_revenue", "customer_ltv": "lifetime_value"}
    frames = []
    for name, df in read_marts(spark, layout).items():
        frames.append(
            df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"), money_total(revenue[name]).alias("_money")).select(
                F.lit(name).alias("mart"), "row_count", F.coalesce(money("_money"), F.lit(0.0)).alias("total_revenue")
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --- Erasure -----------------------------------------------------------------------------


def erase_customers(spark: SparkSession, layout: Layout, customers: list[str], as_of: datetime) -> DataFrame:
    """Erase customers from Bronze, the quarantine and Silver, and rebuild the marts.

    An id matches in any letter case and with spaces around it. Other rows stay as they are,
    and partitions without matching rows are not rewritten. A run that was stopped can be
    repeated: it completes what was begun and erases the rest. Returns each layer's rows
    before and after.
    """
    use_utc(spark)
    keys = spark.createDataFrame([(c,) for c in customers], "key string")
    stores = {
        "bronze": (layout.bronze, retail.BRONZE_SCHEMA, retail.BRONZE_PARTITION),
        "quarantine": (layout.quarantine, retail.QUARANTINE_SCHEMA, retail.BRONZE_PARTITION),
        "silver": (layout.silver, retail.SILVER_SCHEMA, retail.SILVER_PARTITION),
    }

    def layer_counts() -> dict[str, int]:
        frames = {name: read_layer(spark, path, schema) for name, (path, schema, _) in stores.items()}
        valid = valid_rows(frames["silver"])
        keyed = {"daily_revenue": marts.DAILY_KEYS, "product_performance": marts.PRODUCT_KEYS, "customer_ltv": marts.CUSTOMER_KEYS}
        frames |= {name: valid.select(*columns).distinct() for name, columns in keyed.items()}
        return {name: frame.count() for name, frame in frames.items()}

    for path, schema, partition in stores.values():
        resume_replacement(spark, path, schema, partition)
    before = layer_counts()
    for path, schema, partition in stores.values():
        erase_rows(spark, path, schema, partition, "customer_id", keys, scratch_path(spark, "erasure"), within=[retail.KEY])
    gold_job(spark, layout.silver, layout, as_of)
    after = layer_counts()
    return spark.createDataFrame([(name, before[name], after[name]) for name in before], "layer string, rows_before long, rows_after long")


# --- Whole run ---------------------------------------------------------------------------


def batch_checks(bronze_rows: DataFrame, checks: list[Check]) -> DataFrame:
    """The suite scored on each batch as its own table."""
    scored = evaluate(bronze_rows, checks, F.col("_batch_id"), group_by=["_batch_id"])
    return scored.withColumnRenamed("_batch_id", "batch_id")


def score_loaded(spark: SparkSession, layout: Layout, checks: list[Check]) -> None:
    """Store the suite's results for each loaded batch that has none yet, those of earlier,
    stopped runs included."""
    scored = listed_partition_values(spark, layout.check_results, "batch_id") or []
    done = loads.units_by_state(spark, layout.bronze).filter("done and source_file is null")
    known = spark.createDataFrame([(b,) for b in scored], "batch_id string")
    todo = done.join(known, "batch_id", "left_anti").select(F.col("batch_id").alias("_batch_id"))
    if todo.isEmpty():
        return
    rows = read_layer(spark, layout.bronze, retail.BRONZE_SCHEMA).join(F.broadcast(todo), "_batch_id", "left_semi")
    results = batch_checks(rows, checks)
    results.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
        layout.check_results
    )


def end_to_end_run(
    spark: SparkSession, files: DataFrame, lines: DataFrame, layout: Layout, checks: list[Check], as_of: datetime
) -> DataFrame:
    """Landing to Bronze, the suite on each new batch (reported, never blocking), Silver
    and the marts, all with one clock. Returns the row count of every layer."""
    bronze_job(spark, files, lines, layout.bronze, as_of)
    if checks:
        score_loaded(spark, layout, checks)
    run = silver_job(spark, layout.bronze, layout.silver, layout.quarantine, as_of)
    gold_job(spark, layout.silver, layout, as_of)
    counts = {
        "bronze": read_layer(spark, layout.bronze, retail.BRONZE_SCHEMA),
        "quarantine": read_layer(spark, layout.quarantine, retail.QUARANTINE_SCHEMA),
        "silver": run.silver,
        **read_marts(spark, layout),
    }
    frames = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(k).alias("layer"), "row_count") for k, df in counts.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
