"""Parquet layers: append a batch partition, keyed upsert by month, multiset append,
whole-table overwrite and clustered rewrite.

Writes go through Spark's writers only. Month-partitioned upserts rewrite just the
affected months with dynamic partition overwrite; a month whose rows have all moved away
is overwritten with no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowgate.operators.joins import BROADCAST_ROWS, checked_broadcast
from rowgate.operators.keyed import upsert_stored
from rowgate.session import CODEC, checkpointed
from rowgate.sources import journal
from rowgate.sources.journal import path_exists

# Upper bound on rows per written file, so a huge partition becomes several files.
ROWS_PER_FILE = 5_000_000


def read_layer(spark: SparkSession, path: str, schema: T.StructType, merge_schema: bool = False) -> DataFrame:
    """Read a stored layer with its declared schema, so partition keys such as
    ``order_month`` (``yyyy-MM``) stay strings instead of being inferred as dates."""
    reader = spark.read.schema(schema)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(path).select(*[f.name for f in schema.fields])


def for_partitioned_write(df: DataFrame, partition: str, within: Sequence[str] = ()) -> DataFrame:
    """Range-partition on (partition value, secondary order) before a partitioned write.

    Each task then holds a contiguous run of partition values, so a small partition lands
    in one file, while a huge one (a month of Silver, a day's delivery) is split over many
    tasks instead of being funnelled into one. A hash of the whole row comes last, so even a
    hot value of ``within`` (one source file holding much of a batch) is split.
    """
    second = [F.col(c) for c in within] + [F.xxhash64(*[F.col(c) for c in df.columns])]
    return df.repartitionByRange(F.col(partition).asc_nulls_first(), *second)


def append_partitioned(df: DataFrame, path: str, partition: str, within: Sequence[str] = ()) -> None:
    """Append rows as new files under their partition directories."""
    data = for_partitioned_write(df, partition, within)
    data.write.mode("append").option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy(partition).parquet(path, compression=CODEC)


def write_partitions(df: DataFrame, path: str, partition: str, within: Sequence[str] = ()) -> None:
    """Make each partition that ``df`` has rows of hold exactly these rows; others stay."""
    writer = for_partitioned_write(df, partition, within).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy(partition).parquet(path, compression=CODEC)


def overwrite_table(df: DataFrame, path: str, partition: str | None = None, within: Sequence[str] = ()) -> None:
    """Replace the whole table; with ``partition`` every earlier partition goes too."""
    if partition:
        data = for_partitioned_write(df, partition, within)
        writer = data.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy(partition).parquet(path, compression=CODEC)
    else:
        df.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE).parquet(path)


COPY_CHUNK = 100_000


def multiset_difference(rows: DataFrame, stored: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of ``rows`` not matched in ``stored``, as multisets: a row present k times in
    ``rows`` and j times in ``stored`` comes out max(0, k - j) times.

    Both sides are folded together, stored rows counting down, with map-side partial
    aggregation: a group of identical rows costs one row per partition to shuffle. More than
    ``COPY_CHUNK`` missing copies are emitted in chunks, which are shuffled apart before each
    is expanded, so a huge group of identical rows is rebuilt by many tasks.
    """
    key = [F.col(c) for c in cols]
    signed = rows.select(*key, F.lit(1).alias("_n")).unionByName(stored.select(*key, F.lit(-1).alias("_n")))
    missing = signed.groupBy(*key).agg(F.sum("_n").alias("_missing")).filter("_missing > 0")
    copies = lambda df, n: df.withColumn("_copy", F.explode(F.sequence(F.lit(1), n.cast("bigint")))).select(*cols)
    chunks = missing.filter(F.col("_missing") > COPY_CHUNK).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_missing") - 1) / COPY_CHUNK).cast("bigint")))
    )
    spread = chunks.repartition(F.xxhash64(*key), F.col("_chunk"))
    size = F.least(F.lit(COPY_CHUNK), F.col("_missing") - F.col("_chunk") * COPY_CHUNK)
    return copies(missing.filter(F.col("_missing") <= COPY_CHUNK), F.col("_missing")).unionByName(copies(spread, size))


def append_missing(spark: SparkSession, rows: DataFrame, path: str, schema: T.StructType, partition: str) -> None:
    """Append the rows a stored multiset lacks: a row present k times in ``rows`` and j
    times in storage is appended max(0, k - j) times, so repeating an append adds nothing.
    Only the partitions ``rows`` touch are read back for the comparison."""
    cols = [f.name for f in schema.fields]
    if path_exists(spark, path):
        # Used for the partitions they touch and for the comparison.
        rows = checkpointed(rows)
        touched = partition_values(rows.select(partition), partition)
        if not touched:
            return
        stored = read_layer(spark, path, schema).filter(partition_filter(partition, touched))
        new = multiset_difference(rows.select(*cols), stored, cols)
    else:
        new = rows.select(*cols)
    append_partitioned(new, path, partition)


def listed_partition_values(spark: SparkSession, path: str, partition: str) -> list | None:
    """Partition values of a partitioned folder from its directory names (no data read).
    None when ``path`` is not laid out as ``<partition>=<value>`` folders."""
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath) or not fs.getFileStatus(jpath).isDirectory():
        return None
    prefix = f"{partition}="
    names = [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]
    values = [unquote(n[len(prefix):]) for n in names if n.startswith(prefix)]
    if not values:
        return None
    return [None if v == "__HIVE_DEFAULT_PARTITION__" else v for v in values]


def partition_values(df: DataFrame, partition: str) -> list:
    """Distinct values of a partition column. Partition keys here are calendar months,
    days or delivery batches, a bounded list, so it may come to the driver."""
    return [r[0] for r in df.select(partition).distinct().collect()]


def replace_partitions(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    schema: T.StructType,
    partition: str,
    values: list,
    staging: str,
    within: Sequence[str] | None = (),
) -> None:
    """Make partitions ``values`` of the table at ``path`` hold exactly ``rows``.

    With ``within=None`` the rows are not shuffled: each task writes files of its own, which
    suits large tables of few partitions.

    ``rows`` may read the table itself, so it is staged first. The table's own record then
    names the staged copy until it has replaced the partitions: Spark takes away a partition's
    old files before it moves the new ones in, and ``resume_replacement`` completes a run that
    was stopped there. Partitions not listed are never touched.
    """
    cols = [f.name for f in schema.fields]
    staged_rows = rows.select(*cols)
    if within is not None:
        staged_rows = for_partitioned_write(staged_rows, partition, within)
    staged_rows.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy(partition).parquet(staging, compression=CODEC)
    journal.note(spark, path, "replaced", staging, values, done=False)
    _replace_from(spark, path, schema, partition, staging, values)


def resume_replacement(spark: SparkSession, path: str, schema: T.StructType, partition: str) -> None:
    """Complete replacements of partitions that an earlier run began and did not finish."""
    for staging, values in journal.entries(spark, path, "replaced"):
        _replace_from(spark, path, schema, partition, staging, values)


def _replace_from(spark: SparkSession, path: str, schema: T.StructType, partition: str, staging: str, values: list) -> None:
    """Replace partitions ``values`` by the staged ones; those that are not staged become empty."""
    staged = read_layer(spark, staging, schema)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path, compression=CODEC)
    left = set(partition_values(staged, partition))
    emptied = [v for v in values if v not in left]
    if emptied:
        empty = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != partition]))
        for v in emptied:
            empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition}={partition_dir_value(v)}")
    journal.note(spark, path, "replaced", staging, values, done=True)


def erase_rows(
    spark: SparkSession, path: str, schema: T.StructType, partition: str, column: str, keys: DataFrame, staging: str,
    within: Sequence[str] = (),
) -> None:
    """Take the rows out of a stored table whose ``column``, without spaces at its ends and in
    any letter case, is among ``keys`` (one column, ``key``). Only partitions that hold such
    rows are rewritten; a NULL never matches."""
    resume_replacement(spark, path, schema, partition)
    stored = read_layer(spark, path, schema)
    listed = keys.select(F.lower(F.trim("key")).alias("_key")).distinct()
    own = F.lower(F.trim(F.col(column)))
    named = stored.select(partition, own.alias("_key")).join(checked_broadcast(listed), "_key", "left_semi")
    touched = partition_values(named, partition)
    if touched:
        rows = stored.filter(partition_filter(partition, touched)).withColumn("_key", own)
        kept = rows.join(checked_broadcast(listed), "_key", "left_anti")
        replace_partitions(spark, kept, path, schema, partition, touched, staging, within)


# Characters Spark percent-escapes in partition folder names (besides control characters).
PATH_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^')


def partition_dir_value(value) -> str:
    """A partition value as it appears in a ``<column>=<value>`` folder name."""
    if value is None:
        return "__HIVE_DEFAULT_PARTITION__"
    return "".join(f"%{ord(c):02X}" if c in PATH_ESCAPED or ord(c) < 0x20 else c for c in str(value))


def partition_filter(partition: str, values: list):
    """Filter matching the given partition values, NULL included when listed."""
    non_null = [v for v in values if v is not None]
    cond = F.col(partition).isin(non_null) if non_null else F.lit(False)
    if None in values:
        cond = cond | F.col(partition).isNull()
    return cond


def upsert_partitioned(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    schema: T.StructType,
    key: str,
    partition: str,
    staging: str,
    few: int = BROADCAST_ROWS,
) -> None:
    """Upsert ``source`` (one row per key) into a table partitioned by ``partition``.

    Affected partitions are the source's plus those of stored rows whose key is in the
    source (a key may move, e.g. to another month); only those are read, merged and
    rewritten, and a partition whose rows all moved away is emptied. The partition list is
    bounded by the calendar, so it is collected to plan the rewrite.

    If ``source`` has more than ``few`` rows, its keys are compared with the stored ones once:
    the stored keys that it lacks tell both the partitions to rewrite and the rows to keep.
    """
    cols = [f.name for f in schema.fields]
    source = source.select(*cols)
    if not path_exists(spark, path):
        data = for_partitioned_write(source, partition, [key])
        data.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy(partition).parquet(path, compression=CODEC)
        return
    resume_replacement(spark, path, schema, partition)
    stored = read_layer(spark, path, schema)
    keys, absent = stored.select(key, partition), None
    if source.count() <= few:
        moved = keys.join(source.select(key), on=key, how="left_semi")
    else:
        absent = checkpointed(keys.join(source.select(key), on=key, how="left_anti"))
        # Partitions with more rows than absent keys hold a row whose key is in the source.
        signed = keys.select(partition, F.lit(1).alias("n")).unionByName(absent.select(partition, F.lit(-1).alias("n")))
        moved = signed.groupBy(partition).agg(F.sum("n").alias("n")).filter("n > 0")
    affected = partition_values(source.select(partition).unionByName(moved.select(partition)), partition)
    if not affected:
        return
    merged = upsert_stored(stored.filter(partition_filter(partition, affected)), source, key, few, absent)
    replace_partitions(spark, merged, path, schema, partition, affected, staging, within=None)


def write_clustered(
    df: DataFrame, path: str, partition: str, cluster_key: str, rows_per_file: int, drop: Sequence[str] = ()
) -> None:
    """Rewrite partitioned by ``partition`` with files holding contiguous runs of
    ``cluster_key``: range-partition on (partition, key), sort inside, cap file size."""
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    ordered = df.repartitionByRange(F.col(partition), F.col(cluster_key), spread).sortWithinPartitions(
        partition, cluster_key
    )
    (
        ordered.drop(*drop)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy(partition)
        .parquet(path)
    )
