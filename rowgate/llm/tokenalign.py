"""Where two tokenizers cut the same texts, and which tokens of one stand for those of the other.

A byte-level BPE (A) and a sentence-piece BPE (B) both cover a text, with a space before it,
byte for byte. Their end offsets are compared along the current diagonal: while tokens are
one to one, the difference of their places stays the same, so whole stretches are compared at
once, in steps that double until one fails. Only tokens that do not match are walked through
one by one, up to the next offset where both end, which gives the new difference.

Documents travel in blocks of bounded size. A block keeps its links as places in the list of
its distinct id pairs, and pairs are counted over the corpus once a block.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm import tokenfile
from rowgate.llm.columns import str_texts, stored

#: Text characters after which a block closes; a longer document is a block of its own.
BLOCK_CHARS = 8_000_000
#: Chunks whose ids a Python worker remembers; then it drops the half learned last.
HELD_CHUNKS = 800_000

#: White space as byte-level tokenizers take it.
_SPACES = "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
_CHUNKS = re.compile(f"[{_SPACES}]*[^{_SPACES}]+|[{_SPACES}]+")
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_BLOCK = pa.schema(
    [("block", pa.int64()), ("doc_ids", pa.list_(pa.int64()))]
    + [(c, pa.list_(pa.int64())) for c in _COUNTS]
    + [("digests", pa.list_(pa.string())), ("links", pa.list_(pa.binary())), ("pairs", pa.binary()), ("times", pa.binary())]
)
_BLOCK_SQL = (
    "block long, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
    "digests array<string>, links array<binary>, pairs binary, times binary"
)


class TwinEncoder:
    """Ids of whole texts from a byte-level BPE and a sentence-piece model, encoding each chunk once.

    A chunk is a run of white space with the characters up to the next one. No token of either
    goes on from other characters to white space, so chunks are encoded apart. Special strings
    inside texts are plain text.
    """

    def __init__(self, byte_file: str, piece_file: str) -> None:
        import sentencepiece

        encoder = tokenfile.Encoder(byte_file)
        self.first, self.a_sizes = encoder.tokenizer, encoder.sizes
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        pieces = [self.second.id_to_piece(k) for k in range(self.second.get_piece_size())]
        #: The bytes of text behind each id of the second.
        self.bytes = [
            bytes([int(p[3:5], 16)]) if self.second.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)
        ]
        self.b_sizes = np.array([len(b) for b in self.bytes])
        #: White space for which the rule about chunks does not hold.
        self.joining = {c for p in pieces if len(p) > 1 for c in p if c.isspace()}
        self.held: dict[str, tuple[bytes, bytes] | None] = {}

    def _encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of a text with a space before it, or None if one tokenizer changes the text."""
        a = np.array(self.first.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids, "<u4")
        ids, raw = self.second.encode(text, num_threads=1), (" " + text).encode()
        same = self.a_sizes[a].sum() == len(raw) and b"".join([self.bytes[k] for k in ids]) == raw
        return (a, np.array(ids, "<u4")) if same else None

    def _learn(self, chunks: list[str]) -> None:
        """Remember the ids of new chunks, encoded as one text after a letter and told apart by size."""
        found = self._encode("a" + "".join(chunks))
        if found is None:
            if len(chunks) == 1:
                self.held[chunks[0]] = None
            else:
                for chunk in chunks:
                    self._learn([chunk])
            return
        ends = np.cumsum([2] + [len(c.encode()) for c in chunks])
        parts = []
        for ids, sizes in zip(found, (self.a_sizes, self.b_sizes)):
            cuts = (4 * np.searchsorted(np.cumsum(sizes[ids]), ends, "right")).tolist()
            raw = ids.tobytes()
            parts.append([raw[a:b] for a, b in zip(cuts, cuts[1:])])
        self.held.update(zip(chunks, zip(*parts)))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """What ``_encode`` gives, for a text that is not empty."""
        if any(c in text for c in self.joining):
            return self._encode(text)
        chunks, held = _CHUNKS.findall(" " + text), self.held
        try:
            found = [held[c] for c in chunks]
        except KeyError:
            if len(held) > HELD_CHUNKS:
                # Chunks learned early are mostly the frequent ones.
                held = self.held = dict(islice(held.items(), HELD_CHUNKS // 2))
            new = {c for c in chunks if c not in held}
            blank = {c for c in new if c[-1] in _SPACES}
            self._learn(list(new - blank))
            for chunk in blank:
                self._learn([chunk])
            found = [held[c] for c in chunks]
        if None in found:
            return None
        a, b = zip(*found)
        return np.frombuffer(b"".join(a), "<u4"), np.frombuffer(b"".join(b), "<u4")


@cache
def encoder(byte_file: str, piece_file: str) -> TwinEncoder:
    """One encoder for all tasks of a Python worker, so that common chunks stay known."""
    return TwinEncoder(byte_file, piece_file)


def align(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All overlaps of two lists of tokens, given by their end offsets, which have the same last
    one: the places of both tokens of each overlap, and whether both end there."""
    a, b = memoryview(a_ends), memoryview(b_ends)
    a_raw, b_raw, wide, size = a_ends.tobytes(), b_ends.tobytes(), a_ends.itemsize, len(a_ends)
    number = int.from_bytes
    starts: list[int] = []
    shifts: list[int] = []
    widths: list[int] = []
    i, shift = 0, 0
    while i < size:
        at, width, ahead = i, 4, shift * wide
        while i < size:
            low, high = i * wide, (i + width) * wide
            differs = number(a_raw[low:high], "little") ^ number(b_raw[low + ahead : high + ahead], "little")
            if differs:
                # The lowest bit that differs lies in the first offset that does.
                i += ((differs & -differs).bit_length() - 1) // (8 * wide)
                break
            i += width
            width *= 2
        i = min(i, size)
        if i > at:
            starts.append(at)
            shifts.append(shift)
            widths.append(i - at)
        if i < size:
            # Tokens that do not match: each step is an overlap; a width of 0 keeps it apart.
            j = i + shift
            a_end, b_end = a[i], b[j]
            while a_end != b_end:
                starts.append(i)
                shifts.append(j - i)
                widths.append(0)
                if a_end < b_end:
                    i += 1
                    a_end = a[i]
                else:
                    j += 1
                    b_end = b[j]
            shift = j - i
    start, shifted, width = np.array(starts, np.int64), np.array(shifts, np.int64), np.array(widths, np.int64)
    times = np.maximum(width, 1)
    before = np.cumsum(times) - times
    left = np.arange(times.sum()) + np.repeat(start - before, times)
    return left, left + np.repeat(shifted, times), np.repeat(width > 0, times)


@cache
def _id_texts(size: int) -> np.ndarray:
    return np.array([f"{k}{sign}" for sign in ",|;" for k in range(size)], "S")


def group_text(a: np.ndarray, b: np.ndarray, left: np.ndarray, right: np.ndarray, ends: np.ndarray, size: int) -> bytes:
    """The groups between common ends as text: ``a1,a2|b1;a3|b2,b3`` with ids below ``size``."""
    a_last, b_last = left[ends], right[ends]
    # A group's ids of A come before its ids of B, so each place moves by the other's ids.
    a_moved = np.repeat(np.concatenate([[0], b_last[:-1] + 1]), np.diff(a_last, prepend=-1))
    b_moved = np.repeat(a_last + 1, np.diff(b_last, prepend=-1))
    a_codes, b_codes = a.astype(np.int64), b.astype(np.int64)
    a_codes[a_last] += size
    b_codes[b_last] += 2 * size
    codes = np.empty(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + a_moved] = a_codes
    codes[np.arange(len(b)) + b_moved] = b_codes
    return _id_texts(size)[codes].tobytes().replace(b"\0", b"")[:-1]


def aligned_blocks(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Documents in blocks, each with its distinct id pairs and how often they are linked."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twin = encoder(byte_file, piece_file)
        size = max(len(twin.a_sizes), len(twin.b_sizes))
        part, done, chars = TaskContext.get().partitionId(), 0, 0
        rows: list[tuple] = []
        pairs: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            linked = np.concatenate(pairs) if pairs else np.empty(0, np.int64)
            places, distinct = pd.factorize(linked)
            times = np.bincount(places, minlength=len(distinct))
            # Frequent pairs get small places, which compress better.
            order = np.argsort(-times, kind="stable")
            rank = np.empty_like(order)
            rank[order] = np.arange(len(order))
            values = [(part << 32) + done, *map(list, zip(*rows)), tokenfile.pack(rank[places])]
            values += [distinct[order].tobytes(), times[order].astype(np.int64).tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, _BLOCK)], schema=_BLOCK)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), str_texts(batch.column(1))):
                counts, digest = [0] * 4, ""
                found = twin.encode(text) if text else None
                if found:
                    a, b = found
                    left, right, ends = align(np.cumsum(twin.a_sizes[a]), np.cumsum(twin.b_sizes[b]))
                    counts = [len(a), len(b), int(ends.sum()), len(left)]
                    digest = hashlib.sha256(group_text(a, b, left, right, ends, size)).hexdigest()
                    pairs.append(a[left].astype(np.int64) << 32 | b[right])
                rows.append((doc_id, *counts, digest))
                chars += len(text)
                if chars >= BLOCK_CHARS:
                    yield block()
                    rows, pairs, chars, done = [], [], 0, done + 1
        if rows:
            yield block()

    return docs.select("doc_id", "text").mapInArrow(encode, _BLOCK_SQL)


def block_pairs(blocks: DataFrame) -> DataFrame:
    """(pair, block, place, times): a row per distinct id pair of a block."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, pairs, times in zip(*(c.to_pylist() for c in batch.columns)):
                found = np.frombuffer(pairs, np.int64)
                columns = [found, np.full(len(found), block), np.arange(len(found)), np.frombuffer(times, np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["pair", "block", "place", "times"])

    return blocks.select("block", "pairs", "times").mapInArrow(unpack, "pair long, block long, place long, times long")


def pair_counts(pairs: DataFrame) -> DataFrame:
    """(pair, n, best): how many links hold each id pair, and whether no other pair with its
    id of B has more."""
    totals = stored(pairs.groupBy("pair").agg(F.sum("times").alias("n")), "pair-counts")
    own = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).alias("b")
    # At most a row for each id of B's vocabulary.
    most = totals.groupBy(own).agg(F.max("n").alias("most"))
    return totals.withColumn("b", own).join(F.broadcast(most), "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) per document.

    A are the tokens of ``byte_file`` (byte-level BPE), B those of ``piece_file`` (sentence
    pieces with byte fallback), both for the text with a space before it. Offsets where tokens
    of A and B both end cut them into groups; two tokens are linked if they share bytes. An id
    pair's count is the number of links that hold it in all documents: ``count_sum`` adds the
    counts of a document's links, ``n_best`` counts links whose pair is the most frequent one
    of its id of B, ties included. ``groups_sha256`` is the digest of ``group_text``.

    NULL and empty texts, and texts that either tokenizer does not give back byte for byte,
    have zeros and an empty digest. Repeated rows stay repeated and count each time. An empty
    table gives no rows. Both files must exist on every executor.
    """
    blocks = stored(aligned_blocks(docs, byte_file, piece_file), "aligned-blocks")
    pairs = block_pairs(blocks)
    counted = pairs.join(pair_counts(pairs), "pair").select("block", "place", "n", "best")

    def add(block: pa.Table, counts: pa.Table) -> pa.Table:
        n, best = np.zeros(counts.num_rows, np.int64), np.zeros(counts.num_rows, np.int64)
        places = counts["place"].to_numpy()
        n[places], best[places] = counts["n"].to_numpy(), counts["best"].to_numpy(zero_copy_only=False)
        tables = []
        for row in block.to_pylist():
            links, sizes = tokenfile.unpack(row["links"]), np.array(row["n_links"], np.int64)
            ends = np.cumsum(sizes)
            sums = [np.concatenate([[0], np.cumsum(v[links])]) for v in (best, n)]
            columns = [row["doc_ids"], *[row[c] for c in _COUNTS], *[s[ends] - s[ends - sizes] for s in sums], row["digests"]]
            kinds = [pa.int64()] * 7 + [pa.string()]
            names = ["doc_id", *_COUNTS, "n_best", "count_sum", "groups_sha256"]
            tables.append(pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names))
        return pa.concat_tables(tables)

    whole = blocks.drop("pairs", "times")
    fields = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return whole.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(add, fields)
