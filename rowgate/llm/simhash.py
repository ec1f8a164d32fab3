"""SimHash near-duplicate groups through an inverted index over fingerprint bytes.

A 64-bit fingerprint has eight bytes. Two fingerprints that differ in at most four bits
differ in at most four bytes, so they share at least four bytes in place. The index posts
each distinct fingerprint under byte triples, chosen so that any four shared positions hold
one whole triple; pairs that meet are tallied by shared bytes and then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm.columns import byte_texts, stored
from rowgate.llm.components import connected_components

BYTES = 8
#: Fingerprints of one index entry compared in one task; longer entries are split in blocks.
BLOCK = 16_384
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's lower-cased word shingles (repeats count); 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    joined, width = b" ".join(words), min(shingle, len(words))
    starts = [0, *ends[: len(words) - width].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s : e - 1], 42) for s, e in zip(starts, ends[width - 1 :].tolist())], "<u8")
    places = hashes.view(np.uint8).reshape(-1, BYTES) + np.arange(0, 256 * BYTES, 256)
    counts = np.bincount(places.ravel(), minlength=256 * BYTES).reshape(BYTES, 256) @ _BITS
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "little")


def position_triples() -> list[tuple[int, ...]]:
    """Byte triples such that every four of the eight positions contain one of them.

    The positions form three classes; a triple lies within one class, or has two positions
    in a class and one in the next (Turan's construction, 20 triples for eight positions).
    """
    chosen = []
    for triple in combinations(range(BYTES), 3):
        classes = [p % 3 for p in triple]
        if any(classes.count(c) == 3 or (classes.count(c) == 2 and classes.count((c + 1) % 3) == 1) for c in range(3)):
            chosen.append(triple)
    return chosen


_MASKS = np.array([sum(0xFF << (8 * p) for p in t) for t in position_triples()], np.uint64)


def _linked(one: np.ndarray, other: np.ndarray, entry: np.ndarray | int, distance: int) -> np.ndarray:
    """Whether pairs share enough bytes, are near enough, and meet here for the first time."""
    differing = one ^ other
    shared = (differing[..., None].view(np.uint8).reshape(*differing.shape, BYTES) == 0).sum(-1)
    near = (shared >= BYTES - distance) & (np.bitwise_count(differing) <= distance)
    if near.any():
        first = ((differing[near][:, None] & _MASKS) == 0).argmax(-1)
        near[near] = first == (entry[near] if isinstance(entry, np.ndarray) else entry)
    return near


def _forest(prints: np.ndarray, entry: int, distance: int) -> list[tuple[int, int]]:
    """Edges that connect what the links of one long index entry connect: fewer than nodes."""
    edges, rest = [], prints
    while len(rest):
        root, queue, rest = rest[0], [rest[0]], rest[1:]
        while queue and len(rest):
            near = _linked(rest, np.full(len(rest), queue.pop()), entry, distance)
            edges += [(root, found) for found in rest[near]]
            queue += list(rest[near])
            rest = rest[~near]
    return edges


def _entry_links(rows: pa.Table, distance: int) -> pa.RecordBatch:
    """Links within each index entry of ``rows``, which are sorted by entry."""
    prints = rows["print"].to_numpy().view(np.uint64)
    entry = rows["entry"].to_numpy()
    change = np.any([np.diff(rows[c].to_numpy()) != 0 for c in ("entry", "part", "i", "j")], axis=0)
    bounds = np.concatenate([[0], np.flatnonzero(change) + 1, [len(prints)]])
    sizes, group = np.diff(bounds), np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    long = sizes > 64
    found = [edge for g in np.flatnonzero(long) for edge in _forest(prints[bounds[g] : bounds[g + 1]], int(entry[bounds[g]]), distance)]
    left, right = [np.array([e[k] for e in found], np.uint64) for k in (0, 1)]
    ends, short = [(left, right)], ~long[group]
    for lag in range(1, int(sizes[~long].max(initial=1))):
        at = np.flatnonzero(short[:-lag] & (group[:-lag] == group[lag:]))
        at = at[_linked(prints[at], prints[at + lag], entry[at], distance)]
        ends.append((prints[at], prints[at + lag]))
    a, b = (np.concatenate([e[k] for e in ends]).view(np.int64) for k in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def near_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """(a, b): links that connect every two of the distinct ``print`` values within
    ``distance`` (at most 4) differing bits, directly or through other links given.

    An entry longer than BLOCK is dealt to several tasks as pairs of blocks, so one large
    group of near copies neither meets in one task nor returns all of its pairs.
    """
    if not 0 <= distance <= 4:
        raise ValueError("the index finds distances from 0 to 4 bits")
    masks = F.array(*[F.lit(int(m) - (1 << 64) if m >> np.uint64(63) else int(m)) for m in _MASKS])
    posted = prints.select("print", F.posexplode(masks).alias("entry", "mask")).select(
        "print", "entry", F.col("print").bitwiseAND(F.col("mask")).alias("part")
    )
    blocks = posted.groupBy("entry", "part").count().filter(F.col("count") > BLOCK)
    blocks = blocks.select("entry", "part", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    dealt = posted.join(blocks, ["entry", "part"], "left").na.fill(1, ["blocks"]).withColumn("own", own)
    dealt = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "entry", "part", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "print"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, rows]) if held is not None else rows
            last, keys = held.num_rows - 1, ("entry", "part", "i", "j")
            same = np.all([held[c].to_numpy() == held[c][last].as_py() for c in keys], axis=0)
            start = int(same.argmax())
            if start:
                yield _entry_links(held.slice(0, start), distance)
            held = held.slice(start)
        if held is not None:
            yield _entry_links(held, distance)

    keys = ["entry", "part", "i", "j"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long")


def _grouped(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """(doc_id, digest, print, root, component_id) of every document; ``digest`` is Spark's
    xxhash64 of the text and ``root`` the smallest fingerprint of the component."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = byte_texts(batch.column(1))
            found = ([fingerprint(t, shingle) for t in texts], [xxhash.xxh64_intdigest(t, 42) for t in texts])
            prints, digests = (pa.array(np.array(f, np.uint64).view(np.int64)) for f in found)
            yield pa.RecordBatch.from_arrays([batch.column(0), digests, prints], ["doc_id", "digest", "print"])

    signed = docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, digest long, print long")
    signed = stored(signed, "fingerprints")
    prints = stored(signed.groupBy("print").agg(F.min("doc_id").alias("low")), "distinct-fingerprints")
    roots = connected_components(near_links(prints, distance))
    member = prints.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "low", F.coalesce("root", "print").alias("root")
    )
    named = member.groupBy("root").agg(F.min("low").alias("component_id"))
    return signed.join(member.join(named, "root").select("print", "root", "component_id"), "print")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    Documents whose SimHash fingerprints differ in at most ``distance`` bits are linked, and
    ``component_id`` is the smallest doc_id reachable over links. Texts of fewer words than
    ``shingle`` hash as one shingle. NULL and empty texts have fingerprint zero and are linked
    like any other. Repeated rows stay repeated; a NULL doc_id never names a component unless
    the component has no other id.
    """
    text = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return _grouped(docs, shingle, distance).select("doc_id", text.alias("fingerprint"), "component_id")


def distinct_documents(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row of ``docs``, with all its columns, for each near-duplicate group: the one with
    the smallest doc_id (rows without an id only where the group has no other)."""
    key = F.struct(F.col("doc_id").isNull(), "doc_id", "digest")
    keys = _grouped(docs, shingle, distance).groupBy("root", "doc_id", "digest").count()
    keys = stored(keys.withColumn("key", key), "document-keys")
    first = keys.groupBy("root").agg(F.min("key").alias("first"))
    marked = keys.join(first, "root").select("doc_id", "digest", (F.col("key") == F.col("first")).alias("stays"), "count")

    digest = F.xxhash64(F.coalesce(F.col("d.text"), F.lit("")))
    same = F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")) & (digest == F.col("k.digest"))
    rows, single = docs.alias("d"), F.col("stays") & (F.col("count") == 1)
    once = rows.join(marked.filter(~single).alias("k"), same, "left_anti")
    # Rows that repeat an id and its text are all first in their group; one of them stays.
    repeated = rows.join(marked.filter("stays and count > 1").alias("k"), same, "left_semi")
    return once.unionByName(repeated.dropDuplicates(["doc_id", "text"]))
