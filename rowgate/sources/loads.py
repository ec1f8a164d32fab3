"""The record of loads that a stored table keeps in its own folder.

Before a load writes, the record lists what it brings: whole batches, or single files of
them. Once the rows are stored, the same list is written again as done. So a load that was
stopped halfway is known, whatever rows it left, and the next run completes it.

The folder's name begins with ``_``, so readers of the table pass over it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.sources.journal import path_exists

SCHEMA = "batch_id string, source_file string, load string, done boolean, at timestamp"


def _path(table: str) -> str:
    return f"{table.rstrip('/')}/_loads"


def _record(spark: SparkSession, table: str) -> DataFrame:
    if not path_exists(spark, _path(table)):
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).parquet(_path(table))


def begin_load(spark: SparkSession, table: str, units: DataFrame) -> str:
    """List ``units`` as begun and return the load's name. A unit is a ``batch_id``, or one
    ``source_file`` of it if the column is there."""
    load = uuid.uuid4().hex
    file = F.col("source_file") if "source_file" in units.columns else F.lit(None).cast("string")
    rows = units.select("batch_id", file.alias("source_file"), F.lit(load).alias("load"), F.lit(False).alias("done"), F.current_timestamp().alias("at"))
    rows.distinct().coalesce(1).write.mode("append").parquet(_path(table))
    return load


def load_units(spark: SparkSession, table: str, load: str) -> DataFrame:
    """(batch_id, source_file) of one load."""
    return _record(spark, table).filter((F.col("load") == load) & ~F.col("done")).select("batch_id", "source_file")


def finish_load(spark: SparkSession, table: str, load: str) -> None:
    """List the units of a load as done."""
    rows = load_units(spark, table, load).withColumns({"load": F.lit(load), "done": F.lit(True), "at": F.current_timestamp()})
    rows.coalesce(1).write.mode("append").parquet(_path(table))


def units_by_state(spark: SparkSession, table: str) -> DataFrame:
    """(batch_id, source_file, done): everything that a load has begun, and whether the last
    load of it was completed."""
    loads = _record(spark, table).groupBy("batch_id", "source_file", "load").agg(F.max("done").alias("done"), F.min("at").alias("at"))
    return loads.groupBy("batch_id", "source_file").agg(F.max_by("done", "at").alias("done"))
