"""A training corpus from raw documents: judged, deduplicated, decontaminated, mixed, tokenized.

Each stage takes the documents its predecessor kept; the last one writes token files and
returns each document's place in them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.llm import decontam, mixing, quality, simhash, tokenfile
from rowgate.llm.columns import stored
from rowgate.session import scratch_path, table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", F.col("quality").alias("label"))
    return quality.good_documents(docs, quality.fit_voters(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.distinct_documents(docs, shingle=4, distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontam.clean_documents(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents' token ids; returns doc_id, start, n_tokens and ids_crc32."""
    path = scratch_path(spark, "token-files")
    tokenfile.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokenfile.read_token_files(spark.read.parquet(path))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each stage's result written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
