"""Landing files delivered as text lines: parse, stamp lineage, find malformed lines.

The landing area is described by two tables: ``landing_files`` (one row per delivered CSV
file: id, name, batch, feeder, delivery time) and ``landing_lines`` (one row per text line).
Line 1 of each file is its header; fields bind by position to a fixed schema, header names
are ignored.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowgate.functions.csvline import CSV_OPTIONS, field_count, field_fails, parse_line, text_fields, typed_field
from rowgate.operators.joins import checked_broadcast
from rowgate.plans.retail import BRONZE_COLUMNS, RAW_SCHEMA

FILE_COLUMNS = ["file_id", "file_name", "batch_id", "feeder", "delivered_at"]


def data_lines(lines: DataFrame) -> DataFrame:
    """Every line except each file's header and empty lines."""
    return lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))


def csv_scan(files: DataFrame, lines: DataFrame, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """One typed row per data line, identified by ``file_name`` and ``line_no``.

    The file list is broadcast when a count shows it is small, so the lines of one huge file
    never meet in a single shuffle partition.
    """
    parsed = data_lines(lines).join(checked_broadcast(files.select("file_id", "file_name")), on="file_id")
    return parsed.select("file_name", "line_no", *parse_line(F.col("line"), schema))


def csv_folder(spark: SparkSession, folder: str, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """A typed row for each data line of every CSV file in a folder, with ``_source_file``, the
    file's name.

    The first line of each file is its header; names are ignored. Spark's CSV reader finds it
    however a file is split, but passes over lines of white space, which hold a first field:
    those are read as text.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    reader = spark.read.options(**CSV_OPTIONS).option("header", "true").option("enforceSchema", "true")
    filled = reader.schema(text_schema).csv(folder)
    typed = [typed_field(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields]
    name = F.col("_metadata.file_name").alias("_source_file")
    blank = spark.read.text(folder).filter(F.col("value").rlike(r"^[\x00-\x20]+\z"))
    return filled.select(*typed, name).unionByName(blank.select(*parse_line("value", schema), name))


def with_lineage(
    files: DataFrame,
    lines: DataFrame,
    ingested_at: datetime | Column | None,
    schema: T.StructType = RAW_SCHEMA,
) -> DataFrame:
    """Parsed rows of every given file stamped with ``_source_file``, ``_ingestion_timestamp``
    and ``_batch_id``. ``ingested_at=None`` uses each file's delivery time."""
    meta = checked_broadcast(files.select("file_id", "file_name", "batch_id", "delivered_at"))
    joined = data_lines(lines).join(meta, on="file_id")
    if ingested_at is None:
        clock = F.col("delivered_at").cast("timestamp")
    elif isinstance(ingested_at, Column):
        clock = ingested_at
    else:
        clock = F.lit(ingested_at).cast("timestamp")
    return joined.select(
        *parse_line(F.col("line"), schema),
        F.col("file_name").alias("_source_file"),
        clock.alias("_ingestion_timestamp"),
        F.col("batch_id").alias("_batch_id"),
    )


def received_files(lines: DataFrame) -> DataFrame:
    """(file_id, received_lines, received_checksum, data_lines) of the lines that arrived. The
    checksum is the sum of the lines' CRC-32, so it does not depend on their order."""
    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("received_lines"),
        F.sum(F.crc32(F.col("line").cast("binary"))).alias("received_checksum"),
        F.count_if((F.col("line_no") > 1) & (F.col("line") != "")).alias("data_lines"),
    )


def delivery_status(files: DataFrame, lines: DataFrame, manifests: DataFrame) -> DataFrame:
    """Every file that arrived or was announced, compared with its shop's manifest.

    ``status`` is the first that holds: ``missing`` (announced only), ``unannounced`` (no
    manifest), ``incomplete`` (fewer lines than declared), ``altered`` (more lines, or another
    checksum than the declared one, where there is one) or ``intact``.
    """
    told = manifests.select("file_id", F.col("batch_id").alias("told_batch"), "line_count", "checksum")
    arrived = files.select("file_id", "file_name", F.col("batch_id").alias("own_batch"), F.lit(True).alias("here"))
    both = arrived.join(told.withColumn("told", F.lit(True)), "file_id", "full").join(received_files(lines), "file_id", "left")
    received = F.coalesce("received_lines", F.lit(0))
    status = (
        F.when(F.col("here").isNull(), "missing")
        .when(F.col("told").isNull(), "unannounced")
        .when(received < F.col("line_count"), "incomplete")
        .when((received > F.col("line_count")) | (F.coalesce("received_checksum", F.lit(0)) != F.col("checksum")), "altered")
        .otherwise("intact")
    )
    return both.select(
        "file_id",
        "file_name",
        F.coalesce("own_batch", "told_batch").alias("batch_id"),
        F.col("line_count").alias("declared_lines"),
        received.alias("received_lines"),
        F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
        status.alias("status"),
    )


def new_files(files: DataFrame, loaded_batches: DataFrame) -> DataFrame:
    """Files whose batch no stored row carries; a batch is loaded whole or not at all."""
    return files.join(loaded_batches.select(F.col("_batch_id").alias("batch_id")).distinct(), "batch_id", "left_anti")


def malformed_lines(files: DataFrame, lines: DataFrame, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Data lines that lose information under ``schema``: a field count different from the
    file's header, or a non-empty field that does not parse as its column's type."""
    headers = lines.filter(F.col("line_no") == 1).select("file_id", field_count("line").alias("expected_fields"))
    names_by_id = files.select("file_id", "file_name").join(headers, "file_id", "left")
    body = data_lines(lines).join(checked_broadcast(names_by_id), "file_id")
    names = [f.name for f in schema.fields]
    fields = text_fields(F.col("line"), names)
    checked = [f for f in schema.fields if not isinstance(f.dataType, T.StringType)]
    bad = F.filter(
        F.array(*[F.when(field_fails(fields[f.name], f.dataType), F.lit(f.name)) for f in checked]),
        lambda x: x.isNotNull(),
    )
    out = body.select(
        "file_name",
        "line_no",
        field_count("line").alias("field_count"),
        F.col("expected_fields").cast("int"),
        bad.alias("bad_columns"),
        "line",
    )
    return out.filter(
        (F.col("field_count") != F.coalesce(F.col("expected_fields"), F.lit(-1))) | (F.size("bad_columns") > 0)
    )


def bronze_rows(files: DataFrame, lines: DataFrame, ingested_at, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Landing rows in Bronze column order with lineage."""
    cols = [f.name for f in schema.fields] + BRONZE_COLUMNS[len(RAW_SCHEMA.fields):]
    return with_lineage(files, lines, ingested_at, schema).select(*cols)
