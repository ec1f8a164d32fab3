"""Session settings and scratch locations shared by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Codec of stored and staged tables: a third smaller than Spark's default.
CODEC = "zstd"

# Clock used when a caller gives none; jobs take ``as_of`` so reruns are repeatable.
DEFAULT_AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)


def use_utc(spark: SparkSession) -> None:
    """All stored times are UTC; keep formatting and parsing in UTC too."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage. Only a local-mode session with no
    setting gets a fresh private folder, as tests need.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="rowgate-ckpt-")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the checkpoint folder, which is chosen first if none is set.

    Kept as Parquet, which takes a fraction of a checkpoint's space and lets each consumer
    read only its own columns.
    """
    path = scratch_path(df.sparkSession, "kept")
    df.write.parquet(path, compression=CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the checkpoint folder for one run's staged tables."""
    root = checkpoint_root(spark)
    return os.path.join(root, "rowgate", f"{name}-{uuid.uuid4().hex[:12]}")


def table_path(root: str, name: str) -> str:
    """The Parquet path of a named table in a folder."""
    return f"{root.rstrip('/')}/{name}.parquet"
