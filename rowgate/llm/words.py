"""Corpus-wide word counts, and per-document sums of values kept once per distinct word.

Words are runs of bytes between ASCII white space (0x20, 0x09-0x0D).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.llm.columns import byte_texts

#: Most frequent words whose values every task holds; all other words are joined by shuffle.
SHARED_WORDS = 65_536
#: Longer words are joined by shuffle however frequent they are, which bounds the shared table.
SHARED_BYTES = 64
#: Distinct words a counting task holds before it passes its partial counts on.
HELD_WORDS = 500_000


def row_digest(doc_id: int | None, text: bytes) -> int:
    """A signed 64-bit digest of a document's id and text."""
    seed, end = (0, b"\0") if doc_id is None else (doc_id % (1 << 64), b"")
    return xxhash.xxh3_64_intdigest(text + end, seed) - (1 << 63)


def count_words(docs: DataFrame, lower: bool) -> DataFrame:
    """(word binary, n): occurrences of each distinct word of the column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in byte_texts(batch.column(0)):
                seen.update((text.lower() if lower else text).split())
                if len(seen) > HELD_WORDS:
                    yield from _counted(seen)
                    seen = Counter()
        yield from _counted(seen)

    partial = docs.select("text").mapInArrow(count, "word binary, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def _counted(seen: Counter) -> Iterator[pa.RecordBatch]:
    words, counts = list(seen), list(seen.values())
    for at in range(0, len(words), 50_000):
        yield pa.RecordBatch.from_arrays(
            [pa.array(words[at : at + 50_000], pa.binary()), pa.array(counts[at : at + 50_000], pa.int64())], ["word", "n"]
        )


def frequent(words: DataFrame, limit: int) -> Column:
    """Whether a word belongs to the most frequent short ones, of which there are at most
    ``limit``. Words are cut off at a frequency, in steps of about one percent, so only a
    histogram of bounded size reaches the driver and equally frequent words stay together."""
    step, short = F.floor(F.log2("n") * 64), F.octet_length("word") <= SHARED_BYTES
    total, cut = 0, None
    for row in words.filter(short).groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        total += row["count"]
        if total > limit:
            break
        cut = row["step"]
    return short & (step >= cut) if cut is not None else F.lit(False)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4, *[pa.float64()] * (len(names) - 7)]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)


def sums_by_document(docs: DataFrame, words: DataFrame, values: list[str], lower: bool) -> DataFrame:
    """One row per document: doc_id, digest (of both id and text), n_bytes, n_words and, for each column named in
    ``values``, its sum over the document's word occurrences.

    ``words`` has a row per distinct word with columns ``word``, ``n`` and the values; words
    it lacks add nothing. The most frequent words' values travel to every task (a table of
    bounded size); each document's other words are counted and joined by shuffle.
    """
    top = words.filter(frequent(words, SHARED_WORDS)).select("word", *values).toArrow()
    places = {word: k for k, word in enumerate(top["word"].to_pylist())}
    table = np.column_stack([top[v].to_numpy() for v in values])
    shared = docs.sparkSession.sparkContext.broadcast((places, table))
    n_values, nothing = len(values), [0.0] * len(values)
    names = ["doc_id", "digest", "word", "times", "copies", "n_bytes", "n_words", *[f"s{k}" for k in range(n_values)]]

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, table = shared.value
        for batch in batches:
            ids = batch.column(0).to_pylist()
            rows: list[tuple] = []
            for doc_id, text in zip(ids, byte_texts(batch.column(1))):
                digest = row_digest(doc_id, text)
                counts = Counter((text.lower() if lower else text).split())
                held, times = [], []
                for word, n in counts.items():
                    place = places.get(word)
                    if place is None:
                        rows.append((None, digest, word, n, 0, 0, 0, *nothing))
                    else:
                        held.append(place)
                        times.append(n)
                sums = np.array(times, np.float64) @ table[np.array(held, np.int64)]
                # The document's own row: its key holds a space, so no word matches it.
                rows.append((doc_id, digest, b" %d" % digest, 0, 1, len(text), counts.total(), *sums))
                if len(rows) > 100_000:
                    yield _batch(rows, names)
                    rows = []
            if rows:
                yield _batch(rows, names)

    fields = ", ".join(f"s{k} double" for k in range(n_values))
    schema = f"doc_id long, digest long, word binary, times long, copies long, n_bytes long, n_words long, {fields}"
    rows = docs.select("doc_id", "text").mapInArrow(tally, schema)
    found = rows.join(words.select("word", *values), "word", "left")
    sums = [F.sum(F.col(f"s{k}") + F.coalesce(F.col("times") * F.col(v), F.lit(0.0))).alias(v) for k, v in enumerate(values)]
    whole = found.groupBy("digest").agg(F.max("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in ("copies", "n_bytes", "n_words")], *sums)
    # Repeated rows were summed together; each gets its share and its own row again.
    shares = [(F.col(c) / F.col("copies")).alias(c) for c in values]
    counts = [F.expr(f"{c} div copies").alias(c) for c in ("n_bytes", "n_words")]
    return whole.select("doc_id", "digest", *counts, *shares, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy")
