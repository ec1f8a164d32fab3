"""The text operators applied to whole tables of a folder, with production settings."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.llm import decontam, filteraudit, katz, linededup, mixing, quality, sdigest, simhash, tokenalign, tokencount, tokenfile, webtext
from rowgate.llm.columns import byte_texts, str_texts, stored
from rowgate.session import scratch_path, table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _share(divisor: int, rest: int) -> Column:
    """Whether a document falls in a fixed share of all, by the CRC-32 of its id; rows without
    an id do not."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor)) == rest, F.lit(False))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the passage and its edits."""
    return decontam.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's size in bytes and tokens."""
    return tokencount.count_tokens(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, learned from the labels outside the held-out fifth."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    known = labels.filter(~_share(5, 0)).select("doc_id", F.col("quality").alias("label"))
    scored = quality.score_quality(docs, quality.fit_voters(docs, known))
    return scored.select("doc_id", _share(5, 0).alias("held_out"), "score", "predicted")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words in a mix of the sources by target weight."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"))
    of_source = F.col("source_sizes")[0].alias("source_size"), F.col("targets")[0].alias("target")
    return mixed.select("doc_id", "source", "size", *of_source, "copies", "taken")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each web page's visible text."""
    return webtext.extract_text(_table(spark, folder, "pages"))


_REPORT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _report(ids: list, texts: list[str], after: list[str], ranks: np.ndarray) -> pa.RecordBatch:
    """Fingerprints of texts and of their edited forms, whose last third is taken from the
    text after."""
    import base64
    import hashlib

    edited = [t[: len(t) - len(t) // 3] + n[: len(t) // 3] for t, n in zip(texts, after)]
    own, changed, others = ([t.encode() for t in some] for some in (texts, edited, after))
    prints = sdigest.digests([*own, *others[-1:]], ranks)
    altered = sdigest.digests(changed, ranks)
    text = lambda some: [base64.b64encode(d.tobytes()).decode() for d in some]
    columns = [
        ids,
        [len(t) for t in texts],
        [hashlib.sha256(t).hexdigest() for t in changed],
        text(prints[: len(texts)]),
        text(altered),
        [sdigest.likeness(a, b) for a, b in zip(prints, altered)],
        [sdigest.likeness(a, b) for a, b in zip(prints, prints[1:])],
    ]
    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
    names = [field.split()[0] for field in _REPORT.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How alike each document's fingerprint is to that of an edited copy and of the next
    document in descending doc_id order (after the last comes the first)."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    ranks = spark.sparkContext.broadcast(sdigest.entropy_ranks(docs))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            packed = pa.array([press.compress(t) for t in byte_texts(batch.column(1))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), packed], ["doc_id", "packed"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare neighbours within a part; its first and last text go on as they are."""
        press, part = zstandard.ZstdDecompressor(), TaskContext.get().partitionId()
        ids, texts, first = [], [], True

        def edge(at: int, kind: int) -> pa.RecordBatch:
            row = {"doc_id": ids[at], "part": part, "edge": kind, "text": texts[at]}
            return pa.RecordBatch.from_pylist([row], _EDGES)

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                ids += rows.column(0).to_pylist()
                texts += [press.decompress(t).decode() for t in rows.column(1).to_pylist()]
                if first:
                    yield edge(0, 0)
                    first = False
                if len(texts) > 1:
                    done = _report(ids[:-1], texts[:-1], texts[1:], ranks.value)
                    blank = [pa.nulls(done.num_rows, f.type) for f in list(_EDGES)[-3:]]
                    yield pa.RecordBatch.from_arrays([*done.columns, *blank], schema=_EDGES)
                    ids, texts = ids[-1:], texts[-1:]
        if texts:
            yield edge(-1, 1)

    def join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                yield _report(row.column(0).to_pylist(), str_texts(row.column(1)), str_texts(row.column(2)), ranks.value)

    tie = F.xxhash64("packed")
    packed = docs.mapInArrow(pack, "doc_id long, packed binary")
    parts = packed.repartitionByRange(F.desc("doc_id"), tie).sortWithinPartitions(F.desc("doc_id"), tie)
    done = stored(parts.mapInArrow(compare, _REPORT + ", part int, edge int, text string"), "compared")
    # Parts are few; each one's last text is followed by the first text of the next.
    heads = done.filter("edge = 0").select("part", F.col("text").alias("after"))
    order = heads.selectExpr("part as next", "lag(part) over (order by part) as before", "max(part) over () as final")
    order = order.select("next", F.coalesce("before", "final").alias("part"))
    heads = heads.withColumnRenamed("part", "next").join(order, "next")
    edges = done.filter("edge = 1").select("doc_id", "text", "part").join(heads, "part").select("doc_id", "text", "after")
    return done.filter("edge is null").drop("part", "edge", "text").unionByName(edges.mapInArrow(join_edges, _REPORT))


_EDGES = pa.schema(
    [("doc_id", pa.int64()), ("n_chars", pa.int64())]
    + [(c, pa.string()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")]
    + [("near_edited", pa.float64()), ("near_next", pa.float64()), ("part", pa.int32()), ("edge", pa.int32()), ("text", pa.string())]
)


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place and checksum, read back from newly written token files."""
    path = scratch_path(spark, "token-files")
    tokenfile.write_token_files(_table(spark, folder, "documents"), path, _tokenizer("byte_bpe_50k.json"))
    return tokenfile.read_token_files(spark.read.parquet(path))


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability under a Katz model of the documents that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", _share(7, 2).alias("held_out"))
    scored = katz.score_texts(docs)
    return scored.select("doc_id", _share(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's lines, how many of them went as copies, and the digest of the rest."""
    kept = linededup.drop_shared_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in each order in which they can run."""
    return filteraudit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers correspond in each document."""
    docs = _table(spark, folder, "documents")
    return tokenalign.align_tokens(docs, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
