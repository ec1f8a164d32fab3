"""Keyed operators: latest row per key and upsert by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowgate.operators.joins import BROADCAST_ROWS
from rowgate.operators.keyset import FEW_ROWS, split_repeated, without_keys


def dedup_latest(
    df: DataFrame,
    key: str = "transaction_id",
    order_by: Sequence[str] = ("_ingestion_timestamp", "_source_file"),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Keep one row per non-NULL key: the greatest by ``order_by`` and then by every other
    column in table order, all descending with NULLs losing, so the survivor is the same
    under any partitioning. Rows with a NULL key are all kept, repeats included.

    ``row_number() == 1`` lets Spark insert a partial ``WindowGroupLimit`` before the
    shuffle, so a hot key is cut to one row per input partition before it moves. Each
    NULL-key row is a group of its own; together they would form one giant window partition.
    ``scope`` adds columns that split a key into independent groups (e.g. one per batch).
    """
    ties = [c for c in df.columns if c not in (key, *order_by, *scope)]
    own = F.when(F.col(key).isNull(), F.monotonically_increasing_id())
    w = Window.partitionBy(key, "_own", *scope).orderBy(*[F.col(c).desc_nulls_last() for c in (*order_by, *ties)])
    ranked = df.withColumn("_own", own).withColumn("_rank", F.row_number().over(w))
    return ranked.filter(F.col("_rank") == 1).drop("_rank", "_own")


def dedup_stored(
    df: DataFrame, key: str = "transaction_id", scope: Sequence[str] = (), few: int = FEW_ROWS
) -> DataFrame:
    """What ``dedup_latest`` keeps of a stored table, which is read twice: beyond ``few`` rows,
    only those whose key may occur again are shuffled and sorted."""
    alone, others = split_repeated(df, key, scope, few)
    latest = dedup_latest(others, key, scope=scope)
    return latest if alone is None else latest.unionByName(alone)


def upsert_frames(target: DataFrame, source: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Target rows whose key is not in ``source``, plus every source row.

    ``source`` must hold one row per key. Nothing is deleted: a target key absent from the
    source stays as it is. The anti join shuffles only the key column of the source.
    """
    keys = source.select(key).filter(F.col(key).isNotNull())
    kept = target.join(keys, on=key, how="left_anti")
    return kept.unionByName(source.select(*target.columns))


def upsert_stored(
    target: DataFrame, source: DataFrame, key: str = "transaction_id", few: int = BROADCAST_ROWS, absent: DataFrame | None = None
) -> DataFrame:
    """``upsert_frames`` for large stored tables: rows of ``target`` stay where they are read.
    ``absent`` has the target keys that ``source`` lacks, if they are known."""
    return without_keys(target, source, key, few, absent).unionByName(source.select(*target.columns))
