"""Benchmark decontamination: documents that hold a benchmark item, exactly or with edits.

The CGK embedding walks through a text with a random function of step and character that
says whether to move on; texts a few edits apart fall into step again after each edit, so
edit distance becomes Hamming distance between walks. Keys of a walk's characters at
regular places find, for every start (see ``window_starts``), the items whose walk agrees there (repeated
with other walks for recall); each find is then verified by its exact edit distance. An item has a window at
each of its own starts that leaves room for one, so an edit spoils only some of them.

The random functions repeat every STEPS steps. The place a walk reaches in STEPS steps then
depends on where it starts alone, and is computed once per character for all windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rowgate.llm.columns import str_texts

STEPS = 8
#: Window lengths; an item uses the longest within FILL of its own length. Items too short for
#: a window of LEAST that way use the longest that they fill, or the shortest.
LENGTHS = (16, 32, 64, 128, 256, 512, 1024)
FILL, LEAST = 0.6, 64
#: Independent walks, keys sampled from each walk, and characters in a key.
WALKS, KEYS, SAMPLES = 3, 1, 12
#: Bytes of item text compared in one pass over the documents; more items take more passes.
PASS_BYTES = 8 << 20
#: Starts embedded at a time, so that intermediate arrays stay in the processor's cache.
AT_ONCE = 1 << 16
#: Bytes of text searched at a time, as the search takes many times a text's size in memory.
SEARCH_BYTES = 2 << 20
_BITS = 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def normal(text: str) -> str:
    """Lower-cased text with single spaces."""
    return " ".join(text.lower().split())


def edits(item: str, text: str, most: int) -> tuple[int, int] | None:
    """(distance, end) of the substring of ``text`` nearest to ``item`` by edit distance, if
    at most ``most``: Myers' bit-parallel recurrence with a free start."""
    masks: dict[str, int] = {}
    for at, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << at
    full, top = (1 << len(item)) - 1, (1 << len(item) - 1) - 1
    plus, minus, distance, best = full, 0, len(item), (len(item), 0)
    for end, char in enumerate(text, 1):
        match = masks.get(char, 0)
        across = (((match & plus) + plus) ^ plus) | match
        up, down = minus | full & ~(across | plus), plus & across
        if up > top:
            distance += 1
        elif down > top:
            distance -= 1
            if distance < best[0]:
                best = (distance, end)
        kept, up = match | minus, up << 1 & full
        plus, minus = down << 1 & full | full & ~(kept | up), up & kept
    return best if best[0] <= most else None


def _characters(*ranges: tuple[int, int]) -> np.ndarray:
    """Whether the first two bytes of a character, as one number, occur in ranges of code points."""
    found = np.zeros(1 << 16, bool)
    for first, last in ranges:
        low, high = (int.from_bytes(chr(c).encode()[:2]) for c in (first, last))
        found[low : high + 1] = True
    return found


#: Thai to Tibetan, Burmese, Khmer, kana and Chinese characters: scripts without spaces between words.
_UNSPACED = _characters((0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3000, 0x9FFF), (0xF900, 0xFAFF), (0xFF00, 0xFFEF), (0x20000, 0x3FFFF))
#: Other characters that a word may follow: Latin and general punctuation.
_BREAKS = _UNSPACED | _characters((0x80, 0xBF), (0x2000, 0x206F))
_BREAKS[: 128 << 8] = np.repeat([not chr(c).isalnum() for c in range(128)], 256)
_WIDTH = np.repeat([1, 2, 3, 4], [0xC0, 0x20, 0x10, 0x10])


def window_starts(codes: np.ndarray) -> np.ndarray:
    """Where words may start in a text's bytes: after white space and punctuation, and at
    every character of scripts written without spaces."""
    pairs = codes.astype(np.uint16) << 8
    pairs[:-1] |= codes[1:]
    starts = np.zeros(len(codes) + 4, bool)
    breaks = np.flatnonzero(_BREAKS[pairs])
    starts[breaks + _WIDTH[codes[breaks]]] = True
    starts[0] = True
    return np.flatnonzero((starts[: len(codes)] | _UNSPACED[pairs]) & (codes > 32))


def _jumps(codes: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Where a walk from each character stands after STEPS steps; bit s of ``moves`` says
    whether step s moves on from a character. Doubles the steps three times over; a stretch
    of k steps moves at most k on, so whole shifted arrays replace look-ups."""
    bits = moves[codes]
    parts = [bits >> step & 1 for step in range(STEPS)]
    while len(parts) > 1:
        most = STEPS // len(parts)
        joined = []
        for one, then in zip(parts[::2], parts[1::2]):
            total = one.copy()
            for shift in range(most + 1):
                total[: len(codes) - shift] += (one[: len(codes) - shift] == shift) * then[shift:]
            joined.append(total)
        parts = joined
    return np.minimum(np.arange(len(codes)) + parts[0], len(codes) - 1)


def window_keys(codes: np.ndarray, starts: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, int, np.ndarray]]:
    """(window length, key number, keys) of the windows at ``starts`` of a text's bytes."""
    for walk in range(WALKS):
        random = np.random.default_rng(walk)
        jump = _jumps(codes, random.integers(0, 1 << STEPS, 256).astype(np.uint8))
        # Walks advance half a character a step; the samples stay within the window.
        # Longer windows sample every second, fourth, ... place, reached by joined jumps.
        chosen = {n: _samples(random, min(n, 64) * 2 * 4 // 5 // STEPS) * max(1, n // 64) for n in LENGTHS}
        places, seen, done, stride = starts, {}, 0, 1
        for sample in sorted({int(m) for n in lengths for m in chosen[n].ravel()}):
            while done < sample:
                if done % (2 * stride) == 0 and sample % (2 * stride) == 0 and done >= 12 * stride:
                    jump, stride = jump[jump], 2 * stride
                places, done = jump[places], done + stride
            seen[sample] = codes[places].astype(np.uint64)
        for n in lengths:
            for number, samples in enumerate(chosen[n]):
                key = np.full(len(starts), n, np.uint64)
                for sample in samples:
                    key *= _MIX
                    key += seen[int(sample)]
                yield n, walk * KEYS + number, key * _MIX


def _samples(random: np.random.Generator, places: int) -> np.ndarray:
    """SAMPLES different places (all, if there are fewer) for each of KEYS keys."""
    return np.array([random.permutation(max(places, 2))[:SAMPLES] for _ in range(KEYS)])


@dataclass
class Items:
    """Normalised benchmark items with the index of their keys; bounded by PASS_BYTES."""

    texts: list[str]
    ids: list[list[int]]
    #: Of each window length and key number: sorted keys, their items, the windows' places in
    #: those, and which leading bits of keys occur.
    index: dict[tuple[int, int], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, by_text: dict[str, list[int]]) -> Items:
        items = cls(list(by_text), list(by_text.values()), {})
        codes = _codes(items.texts, LENGTHS[-1])
        windows: dict[int, list[tuple[int, int, int]]] = {}
        begin = 0
        for item, text in enumerate(items.texts):
            size = len(text.encode())
            room = max(size * FILL, min(size, LEAST))
            length = max((n for n in LENGTHS if n <= room), default=LENGTHS[0])
            places = window_starts(codes[begin : begin + size])
            places = places[places <= max(size - length, 0)].tolist()
            windows.setdefault(length, []).extend((begin + place, item, place) for place in places)
            begin += size + LENGTHS[-1]
        for length, found in windows.items():
            starts, members, places = np.array(found).T
            for _, number, keys in window_keys(codes, starts, [length]):
                order, present = np.argsort(keys), np.zeros(1 << _BITS, bool)
                present[keys >> np.uint64(64 - _BITS)] = True
                items.index[length, number] = (keys[order], members[order], places[order], present)
        return items

    def candidates(self, codes: np.ndarray, starts: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int, int]]:
        """(text, item, place where the item would begin) wherever keys agree at least once."""
        found = set()
        for at in range(0, len(starts), AT_ONCE):
            part = starts[at : at + AT_ONCE]
            low, high = int(part[0]), int(part[-1]) + 2 * LENGTHS[-1]
            for n, number, keys in window_keys(codes[low:high], part - low, sorted({n for n, _ in self.index})):
                own, members, places, present = self.index[n, number]
                hits = np.flatnonzero(present[keys >> np.uint64(64 - _BITS)])
                first, last = np.searchsorted(own, keys[hits], "left"), np.searchsorted(own, keys[hits], "right")
                equal = last - first
                match = np.repeat(first - np.cumsum(equal) + equal, equal) + np.arange(equal.sum())
                start = np.repeat(part[hits], equal)
                text = np.searchsorted(bounds, start, "right") - 1
                found.update(zip(text.tolist(), members[match].tolist(), (start - places[match]).tolist()))
        return found


def _codes(texts: list[str], gap: int = 1) -> np.ndarray:
    """The texts' bytes, each text followed by ``gap`` zeros."""
    gap = bytes(gap)
    return np.frombuffer(gap.join([*(t.encode() for t in texts), gap]), np.uint8)


def _passes(benchmark: DataFrame) -> Iterator[Items]:
    """The items of a benchmark table, in blocks of bounded size; at least one block."""
    by_text, size = {}, 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        text = normal(row["text"] or "")
        if text:
            by_text.setdefault(text, []).append(row["item_id"])
            size += len(text)
        if size > PASS_BYTES:
            yield Items.build(by_text)
            by_text, size = {}, 0
    yield Items.build(by_text)


def find_items(texts: list[str], items: Items, similarity: float) -> dict[tuple[int, int], tuple[int, str]]:
    """The nearest passage of each item held by each text: (text, item) to (edits, passage)."""
    texts = [normal(t) for t in texts]
    codes = _codes(texts)
    bounds = np.cumsum([0, *[len(t.encode()) + 1 for t in texts]])
    starts = window_starts(codes)
    nearest: dict[tuple[int, int], tuple[int, str]] = {}
    compared: dict[tuple[int, str], tuple[int, int] | None] = {}
    width = [int(_WIDTH[max(t.encode())]) for t in items.texts]
    for text, item, start in sorted(items.candidates(codes, starts, bounds)):
        wanted, before = items.texts[item], nearest.get((text, item))
        if before and before[0] == 0:
            continue
        slack = int(len(wanted) * (1 - similarity) + 1e-9)
        first, last, size = int(bounds[text]), int(bounds[text + 1]) - 1, len(wanted.encode())
        # Edits count characters and places bytes, so wide characters need more room.
        near = codes[max(start - 4 * slack, first) : min(start + size + 4 * slack, last)]
        room = slack * max(width[item], int(_WIDTH[near.max(initial=0)]))
        low, high = max(start - room, first), min(start + size + room, last)
        here = codes[low:high].tobytes().decode(errors="ignore")
        if (item, here) not in compared:  # repeated lines give the same window over and over
            at = here.find(wanted)
            compared[item, here] = (0, at + len(wanted)) if at >= 0 else edits(wanted, here, slack)
        match = compared[item, here]
        if match and (before is None or match[0] < before[0]):
            nearest[text, item] = (match[0], here[max(0, match[1] - len(wanted)) : match[1]])
    return nearest


def find_in_column(texts: pa.Array, items: Items, similarity: float) -> dict[tuple[int, int], tuple[int, str]]:
    """``find_items`` over a string column in parts, so that its memory doesn't grow with the
    column but with the longest text alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // SEARCH_BYTES)) + 1).tolist(), len(texts)]
    nearest = {}
    for first, last in pairwise(cuts):
        found = find_items(str_texts(texts[first:last]), items, similarity)
        nearest.update(((first + text, item), match) for (text, item), match in found.items())
    return nearest


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, edits, similarity, passage) for each benchmark item in a document.

    An item is held by a document when a passage of it lies within (1 - ``similarity``) times
    the item's length in edits, over lower-cased texts with single spaces; ``passage`` is the
    nearest such passage. ``benchmark`` has ``item_id`` and ``text``. NULL, empty and blank
    items match nothing, nor do such documents; items with equal texts are all returned, and
    repeated documents repeat their rows. Clean documents have no row.

    The items are compared in passes of bounded size, each against every document.
    """
    return reduce(DataFrame.unionByName, [_matches(docs, items, similarity) for items in _passes(benchmark)])


def _matches(docs: DataFrame, items: Items, similarity: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)
    names = ["doc_id", "item_id", "edits", "similarity", "passage"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.float64(), pa.string()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            ids, found = batch.column(0).to_pylist(), find_in_column(batch.column(1), items, similarity)
            rows = [
                (ids[doc], item_id, n, 1 - n / len(items.texts[item]), passage)
                for (doc, item), (n, passage) in found.items()
                for item_id in items.ids[item]
            ]
            columns = list(zip(*rows)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    schema = "doc_id long, item_id long, edits int, similarity double, passage string"
    return docs.select("doc_id", "text").mapInArrow(search, schema)


def clean_documents(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark item."""
    text = docs.columns.index("text")
    for items in _passes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                held = {doc for doc, _ in find_in_column(batch.column(text), shared.value, similarity)}
                yield batch.filter(pa.array([k not in held for k in range(batch.num_rows)], pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
