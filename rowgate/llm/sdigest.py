"""Similarity digests of improbable byte windows, kept in chained Bloom filters.

The entropy of every WINDOW-byte stretch of a text is ranked by how rarely that entropy
occurs in the whole corpus. A stretch that is the rarest of its surroundings often enough is
a feature; features fill Bloom filters of FILTER_BITS bits, a new one after every
FILTER_FEATURES features. Two digests are alike as far as their filters share more bits than
chance would give.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm.columns import byte_texts

WINDOW = 32
#: Windows whose rarest one is looked for, and how many such surroundings a feature must win.
AROUND, WINS = 32, 8
LEVELS = 256
FILTER_BITS, FILTER_FEATURES, HASHES = 2048, 128, 4
#: Bytes of texts measured together; a longer text is measured alone.
PART = 1 << 18
_STEP = 1 << 10
_COUNTS = np.arange(WINDOW + 1)
#: c log2 c in whole steps, so that running sums stay exact.
_TERMS = np.round(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * _STEP).astype(np.int32)
_RISE = np.append(np.diff(_TERMS), 0).astype(np.int32)
_FULL = int(_TERMS[WINDOW])


def entropy_levels(codes: np.ndarray) -> np.ndarray:
    """Entropy of each window of WINDOW bytes, from 0 (one byte) to LEVELS - 1 (all differ).

    A step to the next window takes one byte out and one in, so the entropy changes by what
    the counts of those two bytes say; the counts come from comparing the text with itself
    at every lag within a window.
    """
    n = len(codes) - WINDOW + 1
    later, earlier = np.zeros(len(codes), np.uint8), np.zeros(len(codes), np.uint8)
    first = int(_TERMS[np.unique(codes[:WINDOW], return_counts=True)[1]].sum())
    for lag in range(1, WINDOW):
        same = codes[lag:] == codes[:-lag]
        later[:-lag] += same
        earlier[lag:] += same
    # later/earlier: equal bytes in the same window after the first, before the last byte.
    change = _RISE[earlier[WINDOW:]] - _RISE[later[: n - 1]]
    sums = first + np.concatenate([[0], np.cumsum(change)])
    return ((_FULL - sums) * (LEVELS - 1) // _FULL).astype(np.uint8)


def groups(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in order, in groups of about PART bytes that are measured together."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > PART:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def _measured(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Entropy levels of all windows of the joined texts, and which lie within one text."""
    codes = np.frombuffer(b"\0".join([*texts, bytes(WINDOW)]), np.uint8)
    levels, inside = entropy_levels(codes), np.zeros(len(codes), bool)
    start = 0
    for text in texts:
        inside[start : start + max(len(text) - WINDOW + 1, 0)] = True
        start += len(text) + 1
    return levels, inside[: len(levels)]


def features(texts: list[bytes], rarity: np.ndarray) -> list[list[bytes]]:
    """The improbable windows of each text; a shorter text than a window is its own feature.

    Two texts' windows are at least AROUND apart, so no surroundings reach into the next text
    and a text has the same features in any company.
    """
    levels, inside = _measured(texts)
    # The lowest key is the rarest window, the first among equals.
    keys = np.where(inside, rarity[levels], LEVELS) << 32 | np.arange(len(levels))
    keys = np.concatenate([np.full(AROUND, LEVELS << 32), keys, np.full(AROUND, LEVELS << 32)])
    lowest, width = keys, 1
    while width < AROUND:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    lowest = lowest[lowest < LEVELS << 32] & 0xFFFFFFFF
    starts = np.flatnonzero(np.diff(lowest, prepend=-1))
    chosen = lowest[starts[np.diff(starts, append=len(lowest)) >= WINS]]
    found, start = [], 0
    bounds = np.searchsorted(chosen, np.cumsum([0, *[len(t) + 1 for t in texts]]))
    for text, a, b in zip(texts, bounds, bounds[1:]):
        places = (chosen[a:b] - start).tolist()
        short = [text] if 0 < len(text) < WINDOW else []
        found.append(short or [text[at : at + WINDOW] for at in places])
        start += len(text) + 1
    return found


def digests(texts: list[bytes], rarity: np.ndarray) -> list[np.ndarray]:
    """Each text's chained Bloom filters, one row of bytes each; no row for an empty text."""
    made = []
    for group in groups(texts):
        for found in features(group, rarity):
            distinct = list(dict.fromkeys(found))
            hashes = np.array([xxhash.xxh3_64_intdigest(f) for f in distinct], "<u8")
            bits = hashes.view("<u2").reshape(-1, HASHES) % FILTER_BITS
            filters = np.zeros((-(-len(distinct) // FILTER_FEATURES), FILTER_BITS), bool)
            filters[(np.arange(len(distinct)) // FILTER_FEATURES)[:, None], bits] = True
            made.append(np.packbits(filters, axis=1))
    return made


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Shared bits beyond chance, from 0 to 1: each filter of the shorter digest takes its
    best match in the other, weighted by its bits. Two empty digests are alike."""
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    if one.tobytes() == other.tobytes():
        return 1.0
    few, many = sorted((one, other), key=lambda d: (len(d), d.tobytes()))
    sizes, others = (np.bitwise_count(d).sum(axis=1, dtype=np.int64) for d in (few, many))
    best = np.zeros(len(few))
    for k, row in enumerate(few):
        shared = np.bitwise_count(row & many).sum(axis=1, dtype=np.int64)
        chance, most = sizes[k] * others / FILTER_BITS, np.minimum(sizes[k], others)
        best[k] = np.max((shared - chance) / np.maximum(most - chance, 1e-9))
    return float(np.clip((best * sizes).sum() / sizes.sum(), 0.0, 1.0))


def entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy level by its windows in all texts: 0 for the rarest level."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for group in groups(byte_texts(batch.column(0))):
                levels, inside = _measured(group)
                totals += np.bincount(levels[inside], minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(range(LEVELS), pa.int32()), pa.array(totals)], ["level", "n"])

    rows = docs.select("text").mapInArrow(count, "level int, n long").groupBy("level").agg(F.sum("n").alias("n")).collect()
    totals = np.zeros(LEVELS, np.int64)
    for row in rows:
        totals[row["level"]] = row["n"]
    return np.argsort(np.argsort(totals, kind="stable"), kind="stable")


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint binary) of every text; no bytes for NULL and empty texts."""
    shared = docs.sparkSession.sparkContext.broadcast(entropy_ranks(docs))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [d.tobytes() for d in digests(byte_texts(batch.column(1)), shared.value)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.binary())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, fingerprint binary")
