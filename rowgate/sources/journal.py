"""Small records in a stored table's own folder: what a run has begun, and what it completed.

An entry is written before a change that cannot be made in one step, and again, as done, after
it. What is left open tells the next run where an earlier one stopped. The folder's name
begins with ``_``, so readers of the table pass over it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

SCHEMA = "name string, items array<string>, done boolean"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system."""
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def _path(table: str, topic: str) -> str:
    return f"{table.rstrip('/')}/_journal/{topic}"


def note(spark: SparkSession, table: str, topic: str, name: str, items: list, done: bool) -> None:
    """Add an entry to a table's journal."""
    note_all(spark, table, topic, [(name, items, done)])


def note_all(spark: SparkSession, table: str, topic: str, rows: list[tuple[str, list, bool]]) -> None:
    """Add several entries (name, items, done) at once."""
    if rows:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(_path(table, topic))


def entries(spark: SparkSession, table: str, topic: str, done: bool = False) -> list[tuple[str, list]]:
    """(name, items) of the entries that were never completed, or with ``done`` of those that
    were. Runs are few, so their entries are read to the driver."""
    if not path_exists(spark, _path(table, topic)):
        return []
    noted = spark.read.schema(SCHEMA).parquet(_path(table, topic))
    runs = noted.groupBy("name").agg(F.max("done").alias("done"), F.first("items").alias("items"))
    return [(r["name"], r["items"]) for r in runs.filter(F.col("done") == done).orderBy("name").collect()]
