"""Quality scores by voting of the nearest labelled texts in a latent-semantic space.

Texts become weighted counts of hashed byte pairs and repeated words; a truncated singular value decomposition
of the labelled texts gives the latent space. Every document is compared with all labelled
vectors, in blocks, and its nearest neighbours vote with their cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm.columns import byte_texts

PAIRS = 2048
#: Byte pairs, then words that repeat the word before them.
FEATURES = PAIRS + 1
#: How much heavier than a byte pair a repeated word counts.
REPEAT_WEIGHT = 4.0
#: Cosines of equal texts may differ by so much.
ROUNDING = 1e-6
#: Bytes of a text that are counted at a time; all of a text is counted.
PART = 1 << 20


def term_counts(text: bytes) -> np.ndarray:
    """Counts of a text's adjacent byte pairs, hashed to PAIRS slots, and of its repeated words."""
    codes = np.frombuffer(text, np.uint8)
    counts = np.zeros(FEATURES, np.int64)
    for at in range(0, max(len(codes) - 1, 0), PART):
        part = codes[at : at + PART + 1].astype(np.uint32)
        pairs = (part[:-1] << 8 | part[1:]) * np.uint32(2_654_435_761)
        counts[:PAIRS] += np.bincount(pairs >> np.uint32(32 - 11), minlength=PAIRS)
    words = text.split()
    counts[PAIRS] = sum(map(eq, words, words[1:]))
    return counts


@dataclass
class Voters:
    """Labelled vectors with the projection that made them; small enough to broadcast."""

    weights: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def project(self, counts: np.ndarray) -> np.ndarray:
        return unit((np.log1p(counts) * self.weights).astype(np.float32) @ self.basis)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among each row's nearest labelled texts. All that
        are as near as the last of them vote too, so that ties don't depend on any order."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        cosines = self.project(counts) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        last = np.partition(cosines, len(self.labels) - k, axis=1)[:, -k, None]
        votes = np.where(cosines >= last - ROUNDING, np.maximum(cosines, 0.0), 0.0).astype(np.float64)
        total = votes.sum(axis=1)
        shares = votes @ self.labels / np.where(total > 0, total, 1.0)
        return np.clip(np.where(total > 0, shares, self.labels.mean()), 0.0, 1.0)


def unit(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms > 0, norms, 1.0)


def fit_voters(
    docs: DataFrame, labels: DataFrame, sample: int = 6000, dimensions: int = 48, neighbours: int = 15
) -> Voters:
    """Voters from at most ``sample`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); rows with a NULL are left out, and a
    doc_id labelled both ways counts as 0. Only the bounded sample reaches the driver.
    """
    known = labels.dropna(subset=["doc_id", "label"]).groupBy("doc_id").agg(F.min("label").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [term_counts(t).astype("<u4").tobytes() for t in byte_texts(batch.column(0))]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(rows, pa.binary())], ["label", "counts"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("label").cast("int"))
    rows = texts.orderBy(F.xxhash64("text"), "label").limit(sample).mapInArrow(count, "label int, counts binary").toArrow()
    votes = rows["label"].to_numpy().astype(np.float64)
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), "<u4").reshape(-1, FEATURES)
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 0.1
    weights[PAIRS] *= REPEAT_WEIGHT
    weighted = unit((np.log1p(counts) * weights).astype(np.float32))
    # Power iterations towards the leading right singular vectors.
    basis = np.random.default_rng(0).standard_normal((FEATURES, dimensions)).astype(np.float32)
    for _ in range(6 if len(counts) else 0):
        basis = np.linalg.qr(weighted.T @ (weighted @ basis))[0]
    voters = Voters(weights, basis, np.empty((0, dimensions), np.float32), votes, neighbours)
    voters.vectors = voters.project(counts)
    return voters


def score_quality(docs: DataFrame, voters: Voters, threshold: float = 0.3) -> DataFrame:
    """(doc_id, score, predicted) for every document: ``predicted`` is 1 from ``threshold`` on.

    Empty and NULL texts, which are near to nothing, get the labelled texts' mean label. If more
    labelled texts than ``neighbours`` are equally near, all of them vote.
    """
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                scores = shared.value.score(np.stack([term_counts(t) for t in byte_texts(part.column(1))]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(vote, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def good_documents(docs: DataFrame, voters: Voters, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``threshold`` or more."""
    shared, text = docs.sparkSession.sparkContext.broadcast(voters), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                scores = shared.value.score(np.stack([term_counts(t) for t in byte_texts(part.column(text))]))
                yield part.filter(pa.array(scores >= threshold))

    return docs.mapInArrow(keep, docs.schema)
