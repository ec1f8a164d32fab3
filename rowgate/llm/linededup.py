"""Dropping lines that many documents share, by a sharded minimal perfect hash.

A line's key is the line without white space (0x20, 0x09-0x0D) at its ends and with A-Z in
lower case; keys are known by 128-bit hashes. The index has a row per shard of the hashes. A
minimal perfect hash gives each of a shard's keys a slot of its own in three arrays: a
fingerprint, the number of documents with the line and the largest doc_id among them. So a
line costs 16 bytes and a few bits, and documents look their lines up in the arrays.

Documents travel in blocks of bounded size. A line is counted and looked up once a block, so
one that every document holds costs a row for each block, not for each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm.columns import byte_texts, stored

#: Text bytes after which a block closes; a longer document is a block of its own.
BLOCK_BYTES = 16_000_000
#: Lines a shard holds on average, each counted once a block.
SHARD_LINES = 250_000
#: Stands for a missing doc_id, which is smaller than any other.
NO_ID = -(1 << 63)

_BLOCKS = "block long, doc_ids array<long>, sizes array<long>, texts binary, keys binary, counts binary, lasts binary"
_LINES = pa.schema([("shard", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("block", pa.int64()), ("n", pa.int64()), ("last", pa.int64())])
_INDEX = "shard long, levels array<int>, bits binary, prints binary, counts binary, lasts binary"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The 128-bit hash of a line's key, or None if the key is shorter than ``min_chars``."""
    key = line.strip().lower()
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode()) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key)


def _slots(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = a + b * np.uint64(2 * level + 1)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


def build_hash(a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
    """Levels of a minimal perfect hash over distinct pairs of unsigned 64-bit integers.

    Each level is a bit array. Keys that are alone at their bit set it; the others go on to
    the next level. A key's slot is the number of set bits before its own.
    """
    levels: list[np.ndarray] = []
    while len(a):
        at = _slots(a, b, len(levels), 2 * len(a) + 1)
        held = np.bincount(at, minlength=2 * len(a) + 1)
        levels.append(held == 1)
        rest = held[at] > 1
        a, b = a[rest], b[rest]
    return levels


def find_slots(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Each key's slot. A key that was not in the hash gets any slot, or -1."""
    slots, rest, before = np.full(len(a), -1), np.arange(len(a)), 0
    for level, bits in enumerate(levels):
        at = _slots(a[rest], b[rest], level, len(bits))
        hit, ranks = bits[at], np.cumsum(bits)
        slots[rest[hit]] = before + ranks[at[hit]] - 1
        before, rest = before + ranks[-1], rest[~hit]
    return slots


def document_blocks(docs: DataFrame, min_chars: int) -> DataFrame:
    """Documents in compressed blocks, each with its distinct line hashes, the number of its
    documents that hold each and the largest of their doc_ids."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press, part, done = zstandard.ZstdCompressor(level=1), TaskContext.get().partitionId(), 0
        ids: list[int | None] = []
        texts: list[bytes] = []
        held: dict[bytes, list[int]] = {}
        size = 0

        def block() -> pa.RecordBatch:
            numbers = np.array(list(held.values()), np.int64).reshape(-1, 2)
            row = {
                "block": (part << 32) + done,
                "doc_ids": ids,
                "sizes": [len(t) for t in texts],
                "texts": press.compress(b"".join(texts)),
                "keys": b"".join(held),
                "counts": numbers[:, 0].tobytes(),
                "lasts": numbers[:, 1].tobytes(),
            }
            return pa.RecordBatch.from_pylist([row], _BLOCK_ROW)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1))):
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
                own = NO_ID if doc_id is None else doc_id
                for key in {line_key(line, min_chars) for line in set(text.split(b"\n"))} - {None}:
                    seen = held.get(key)
                    if seen is None:
                        held[key] = [1, own]
                    else:
                        seen[0] += 1
                        seen[1] = max(seen[1], own)
                if size >= BLOCK_BYTES:
                    yield block()
                    ids, texts, held, size, done = [], [], {}, 0, done + 1
        if ids:
            yield block()

    return docs.select("doc_id", "text").mapInArrow(pack, _BLOCKS)


_BLOCK_ROW = pa.schema(
    [("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64()))]
    + [(c, pa.binary()) for c in ("texts", "keys", "counts", "lasts")]
)


def block_lines(blocks: DataFrame, shards: int) -> DataFrame:
    """(shard, a, b, block, n, last): a row per distinct line of a block; ``a`` and ``b`` are
    the halves of its hash."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, keys, counts, lasts in zip(*(c.to_pylist() for c in batch.columns)):
                halves = np.frombuffer(keys, np.uint64).reshape(-1, 2)
                shard = (halves[:, 0] >> np.uint64(20)) % np.uint64(shards)
                columns = [shard, halves[:, 0], halves[:, 1]]
                numbers = [np.full(len(halves), block), np.frombuffer(counts, np.int64), np.frombuffer(lasts, np.int64)]
                columns = [np.ascontiguousarray(c).view(np.int64) for c in columns] + numbers
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=_LINES)

    fields = ", ".join(f"{name} long" for name in _LINES.names)
    return blocks.select("block", "keys", "counts", "lasts").mapInArrow(unpack, fields)


def line_index(lines: DataFrame) -> DataFrame:
    """The index: for each shard the levels and bits of its minimal perfect hash, and the
    arrays of fingerprints, document counts and largest doc_ids."""

    def build(table: pa.Table) -> pa.Table:
        shard, a, b, _, n, last = (c.to_numpy() for c in table.columns)
        order = np.lexsort((b, a))
        a, b, n, last = a[order], b[order], n[order], last[order]
        starts = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
        keys = a[starts].view(np.uint64), b[starts].view(np.uint64)
        levels = build_hash(*keys)
        slots = find_slots(levels, *keys)
        arrays = (keys[1] >> np.uint64(32)).astype(np.uint32), np.add.reduceat(n, starts).astype(np.uint32), np.maximum.reduceat(last, starts)
        placed = []
        for values in arrays:
            placed.append(np.empty_like(values))
            placed[-1][slots] = values
        row = [int(shard[0]), [len(bits) for bits in levels], np.packbits(np.concatenate(levels)).tobytes(), *[p.tobytes() for p in placed]]
        kinds = [pa.int64(), pa.list_(pa.int32()), *[pa.binary()] * 4]
        return pa.table([pa.array([v], k) for v, k in zip(row, kinds)], [f.split()[0] for f in _INDEX.split(", ")])

    return lines.groupBy("shard").applyInArrow(build, _INDEX)


def shared_lines(lines: DataFrame, index: DataFrame, min_docs: int) -> DataFrame:
    """(block, a, b, last) for each line of a block that at least ``min_docs`` documents hold,
    with the largest doc_id of them."""

    def probe(lines: pa.Table, index: pa.Table) -> pa.Table:
        if not (lines.num_rows and index.num_rows):
            return lines.slice(0, 0).select(["block", "a", "b", "last"])
        row = index.to_pylist()[0]
        ends = np.cumsum(row["levels"])
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=ends[-1]).astype(bool)
        a, b = (lines[c].to_numpy().view(np.uint64) for c in "ab")
        slots = find_slots(np.split(bits, ends[:-1]), a, b)
        prints, counts = np.frombuffer(row["prints"], np.uint32), np.frombuffer(row["counts"], np.uint32)
        found = (slots >= 0) & (prints[slots] == b >> np.uint64(32)) & (counts[slots] >= min_docs)
        kept = lines.filter(pa.array(found)).select(["block", "a", "b"])
        return kept.append_column("last", pa.array(np.frombuffer(row["lasts"], np.int64)[slots[found]]))

    return lines.groupBy("shard").cogroup(index.groupBy("shard")).applyInArrow(probe, "block long, a long, b long, last long")


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """(doc_id, n_lines, n_dropped, text): every document without the lines that others share.

    Lines end at ``\\n``. A line goes if its key has at least ``min_chars`` characters and at
    least ``min_docs`` documents hold it, unless its document has the largest doc_id of
    these. The other lines stay, joined by ``\\n``; ``n_lines`` counts all lines before. A NULL
    or empty text is one empty line. Every row is a document: repeated rows count one by one,
    and rows that share the largest doc_id all keep the line. A missing doc_id is smaller
    than any other. An empty table gives no rows.
    """
    blocks = stored(document_blocks(docs, min_chars), "line-blocks")
    total = blocks.agg(F.sum(F.octet_length("keys") / 16)).first()[0] or 0
    lines = block_lines(blocks, int(total // SHARD_LINES) + 1)
    index = stored(line_index(lines), "line-index")
    shared = shared_lines(lines, index, min_docs)

    def cut(block: pa.Table, shared: pa.Table) -> pa.Table:
        halves = np.stack([shared[c].to_numpy() for c in "ab"], axis=1).tobytes()
        last = {halves[16 * k : 16 * k + 16]: owner for k, owner in enumerate(shared["last"].to_pylist())}
        rows = []
        for row in block.to_pylist():
            texts, at = zstandard.ZstdDecompressor().decompress(row["texts"]), 0
            for doc_id, size in zip(row["doc_ids"], row["sizes"]):
                parts, at = texts[at : at + size].split(b"\n"), at + size
                own = NO_ID if doc_id is None else doc_id
                kept = [p for p in parts if len(p) < min_chars or last.get(line_key(p, min_chars), own) == own]
                rows.append((doc_id, len(parts), len(parts) - len(kept), b"\n".join(kept)))
        columns = list(zip(*rows)) or [()] * 4
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        table = pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "n_lines", "n_dropped", "text"])
        return table.set_column(3, "text", table["text"].cast(pa.string()))

    whole = blocks.select("block", "doc_ids", "sizes", "texts")
    fields = "doc_id long, n_lines long, n_dropped long, text string"
    return whole.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(cut, fields)


#: Each document's line counts and the digest of its remaining text, in DuckDB's SQL over the
#: table ``documents``, for the limits of 20 characters and 3 documents.
SHARED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
  FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents) d),
keyed AS (
  SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
shared AS (
  SELECT key, max(doc_id) AS last FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
judged AS (SELECT k.*, coalesce(last > doc_id, false) AS gone FROM keyed k LEFT JOIN shared USING (key))
SELECT doc_id, count(*) AS n_lines, CAST(count_if(gone) AS BIGINT) AS n_dropped,
  sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
