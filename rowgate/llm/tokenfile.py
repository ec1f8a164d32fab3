"""Token-id files: byte planes of fixed-size id blocks, compressed with zstandard.

A stored row is one chunk of whole documents in doc_id order. ``planes`` holds, for each
block of BLOCK_IDS ids (the last may be shorter), four zstandard frames: all lowest bytes of
the block's little-endian 32-bit ids, then all second bytes, and so on. ``doc_ids`` and
``lengths`` are the chunk's index, and (``part``, ``first``) its place in the corpus: the
ids before it within its part. The rows are kept as Parquet, whose committer gives whole
files whatever happens to an executor.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm.columns import str_texts

BLOCK_IDS = 65_536
#: A chunk closes once it holds so many ids; a longer document makes a longer chunk.
CHUNK_IDS = 1_048_576
#: Pieces whose ids a Python worker remembers before it starts afresh.
HELD_PIECES = 400_000

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A byte-level tokenizer never joins text across these pieces.
_PIECES = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

FILE_SCHEMA = "part int, first long, doc_ids array<long>, lengths array<long>, planes array<binary>"


class Encoder:
    """Ids of whole texts from a byte-level BPE tokenizer file, encoding each piece once."""

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        #: Bytes of text behind each id: a byte-level token has one character for each.
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.held: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _learn(self, pieces: set[str]) -> None:
        """Remember the ids of new pieces. Those that open with a space and go on without one
        stay apart when joined, so they are encoded as one text and told apart by size."""
        joined = [p for p in pieces if p[0] == " " and not p[1:2].isspace() and len(p) > 1]
        others = list(pieces.difference(joined))
        self.held.update(zip(others, self._encode(others)))
        if joined:
            ids = self._encode(["".join(joined)])[0]
            ends = np.cumsum([len(p.encode()) for p in joined])
            reached = np.cumsum(self.sizes[np.frombuffer(ids, "<u4")])
            cuts = [0, *(4 * np.searchsorted(reached, ends, "right")).tolist()]
            self.held.update((p, ids[a:b]) for p, a, b in zip(joined, cuts, cuts[1:]))

    def encode(self, text: str) -> bytes:
        """A text's ids as little-endian unsigned 32-bit integers."""
        if any(s in text for s in self.special):
            return self._encode([text])[0]
        pieces, held = _PIECES.findall(text), self.held
        try:
            return b"".join([held[p] for p in pieces])
        except KeyError:
            if len(held) > HELD_PIECES:
                held.clear()
            self._learn({p for p in pieces if p not in held})
            return b"".join([held[p] for p in pieces])


@cache
def _encoder(tokenizer_file: str) -> Encoder:
    """One encoder for all tasks of a Python worker, so that common pieces stay known."""
    return Encoder(tokenizer_file)


def pack(ids: np.ndarray) -> list[bytes]:
    """Four compressed byte planes for each block of ``ids``."""
    press = zstandard.ZstdCompressor(level=3)
    blocks = (ids[at : at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4).T for at in range(0, len(ids), BLOCK_IDS))
    return [press.compress(np.ascontiguousarray(plane)) for block in blocks for plane in block]


def unpack(planes: list[bytes]) -> np.ndarray:
    """The ids that ``pack`` was given."""
    press = zstandard.ZstdDecompressor()
    raw = [np.frombuffer(press.decompress(p), np.uint8) for p in planes]
    blocks = [np.stack(raw[at : at + 4], axis=1).reshape(-1).view("<u4") for at in range(0, len(raw), 4)]
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Write every text's ids, each closed by ``end_id``, to a new folder in doc_id order.

    NULL texts are empty: their document is the end id alone. NULL doc_ids come first, and
    rows of one doc_id are ordered by their text. The order is spread over parts by range,
    so no task holds more than its range. ``tokenizer_file`` must exist on every executor.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = _encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        doc_ids, texts, size = [], [], 0

        def chunk() -> pa.RecordBatch:
            row = [part, first, doc_ids, [len(t) // 4 for t in texts], pack(np.frombuffer(b"".join(texts), "<u4"))]
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], k) for v, k in zip(row, kinds)], ["part", "first", "doc_ids", "lengths", "planes"]
            )

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), str_texts(batch.column(1))):
                doc_ids.append(doc_id)
                texts.append(encoder.encode(text) + end)
                size += len(texts[-1]) // 4
                if size >= CHUNK_IDS:
                    yield chunk()
                    doc_ids, texts, first, size = [], [], first + size, 0
        if doc_ids:
            yield chunk()

    tie = F.xxhash64("text")
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
    ordered.mapInArrow(encode, FILE_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) per document, decoded from the stored chunks.

    ``start`` counts the ids of all documents before; ``ids_crc32`` is the checksum of the
    document's ids as little-endian unsigned 32-bit integers, end id included.
    """
    sizes = files.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    totals = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    # One row per part of the corpus, so this running sum is short.
    before = totals.selectExpr("part", "sum(n) over (order by part) - n as before")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths = unpack(row["planes"]), np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends - lengths, ends)]
                columns = [[row["part"]] * len(sums), row["doc_ids"], ends - lengths + row["first"], lengths, sums]
                kinds = [pa.int32(), *[pa.int64()] * 4]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "doc_id", "place", "n_tokens", "ids_crc32"]
                )

    read = files.mapInArrow(decode, "part int, doc_id long, place long, n_tokens long, ids_crc32 long")
    return read.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"
    )
