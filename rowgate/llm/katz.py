"""A Katz back-off language model over the full vocabulary, counted and evaluated in blocks.

Tokens are lower-cased words and one end a text; ends are also the context of a first word.
Counts of word sequences ("grams") are discounted by Good-Turing, and what a context saves goes
to the words that never followed it in proportion to their probability after the shorter
context, down to smoothed single words, normalised exactly.

Texts are kept in blocks of numbered words. A block asks for each of its different grams once,
by 64-bit hash; the hashes are dealt to buckets, which add up what all blocks counted and answer
each. So a gram found in every text costs one entry a block, and no table of grams ever meets in
one task. A block writes to at most FAN ranges of hashes. Where the corpus needs more buckets
than that, tasks between add up a range for some blocks and pass it on in narrower ranges, so
the rows exchanged grow with the text and not with blocks times buckets.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm.columns import byte_texts, stored
from rowgate.llm.tokenfile import pack, unpack

#: What ends a text; no word holds a space. It is word 0 of every block.
END = b" "
#: Tokens of the corpus for each bucket; set it by the memory of a task.
BUCKET_TOKENS = 2_000_000
#: A block takes no more texts once it has so many tokens.
BLOCK_TOKENS = 1_000_000
#: Ranges of hashes to which a block writes at most. A full block still has over a hundred grams
#: for each, and another step costs more than rows of that size do.
FAN = 4096
#: Counts up to this one are discounted.
DISCOUNTED = 5
#: The lowest bits of a gram's hash are its length less one, which bounds the order.
_LENGTH, _MIX, _HALF = np.uint64(3), np.uint64(0x9E3779B97F4A7C15), np.uint64(32)
MOST_WORDS = 4
#: Probabilities are added up as whole numbers of this share, so that their order is no matter.
_UNIT = 2.0**50


@dataclass
class Backoff:
    """The model's part for some contexts."""

    total: np.ndarray  # training grams of each context
    alpha: np.ndarray  # back-off weight of each context
    halved: np.ndarray  # whether half a count comes off each gram, in place of Good-Turing
    discount: np.ndarray  # factor for counts 0 to DISCOUNTED + 1 (and above)

    def probability(self, context: np.ndarray, counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """P(word | context) of grams, from their own counts or else backed off to ``shorter``,
        the word's probability after the context without its first word."""
        turing = counts * self.discount[np.minimum(counts, DISCOUNTED + 1)]
        seen = np.where(self.halved[context], counts - 0.5, turing) / np.maximum(self.total[context], 1)
        return np.where(counts > 0, seen, self.alpha[context] * shorter)


def good_turing(numbers: np.ndarray) -> np.ndarray | None:
    """Katz's factors for counts 0 to DISCOUNTED + 1, from how many pairs have each count
    (1 to DISCOUNTED + 1); None where the numbers give no proper discount."""
    r = np.arange(1, DISCOUNTED + 1)
    if (numbers[: DISCOUNTED + 1] <= 0).any():
        return None
    common = (DISCOUNTED + 1) * numbers[DISCOUNTED] / numbers[0]
    factors = ((r + 1) * numbers[1:] / (r * numbers[:-1]) - common) / (1 - common)
    return np.concatenate([[1.0], factors, [1.0]]) if ((factors > 0) & (factors < 1)).all() else None


def backoff(sums: np.ndarray, numbers: np.ndarray, unit: float) -> Backoff:
    """The model of contexts from their ``sums`` (see ``_context_sums``), in which ``unit`` stands
    for a probability of 1, and the corpus's ``numbers`` of grams by count.

    One share of the single words is for words never seen, so every context has some to save for.
    """
    factors = good_turing(numbers)
    discount = factors if factors is not None else np.ones(DISCOUNTED + 2)
    saved = ((1 - discount[1:-1]) * np.arange(1, DISCOUNTED + 1)) @ sums[:DISCOUNTED]
    grams, shorter, total = sums[DISCOUNTED:]
    # A context whose counts are all large saves nothing by Good-Turing.
    halved = saved <= 0
    saved = np.where(halved, grams / 2, saved)
    alpha = np.where(total > 0, saved / np.maximum(total, 1) * unit / np.maximum(unit - shorter, 1), 1.0)
    return Backoff(total, alpha, halved, discount)


def _pack(values: np.ndarray) -> list[bytes]:
    """Compressed 64-bit numbers."""
    values = values.astype(np.uint64)
    return pack(values & np.uint64(0xFFFFFFFF)) + pack(values >> _HALF)


def _unpack(planes: list[bytes]) -> np.ndarray:
    half = len(planes) // 2
    return unpack(planes[:half]) | unpack(planes[half:]).astype(np.uint64) << _HALF


def _blocks(docs: DataFrame) -> DataFrame:
    """The texts as blocks of numbered words, each text closed by word 0."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            texts, at = byte_texts(batch.column(1)), 0
            while at < batch.num_rows:
                words: dict[bytes, int] = defaultdict(count().__next__)
                end, tokens, begin = words[END], [], at
                while at < batch.num_rows and len(tokens) < BLOCK_TOKENS:
                    tokens += map(words.__getitem__, texts[at].lower().split())
                    tokens.append(end)
                    at += 1
                hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
                ids, held = (batch.column(k)[begin:at].to_pylist() for k in (0, 2))
                row = [next(numbers), len(tokens), ids, held, pack(np.array(tokens, np.uint32)), hashes.tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _BLOCK)], schema=_BLOCK)

    return docs.mapInArrow(number, "block long, size long, doc_ids array<long>, held array<boolean>, tokens array<binary>, hashes binary")


_BLOCK = pa.schema(
    [("block", pa.int64()), ("size", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held", pa.list_(pa.bool_()))]
    + [("tokens", pa.list_(pa.binary())), ("hashes", pa.binary())]
)
_ASKED = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("keys", pa.list_(pa.binary())), ("counts", pa.list_(pa.binary()))])
_ASKED_SQL = "bucket long, block long, keys array<binary>, counts array<binary>"


@dataclass
class Grams:
    """A block's different word sequences of one length."""

    keys: np.ndarray
    context: np.ndarray  # place of each one's words but the last, among the grams one shorter
    shorter: np.ndarray  # place of each one's words but the first, likewise
    at: np.ndarray  # which of them ends at each token


class Block:
    """A block's words and longer grams, and the order in which it asks for them."""

    def __init__(self, row: dict, order: int = 2) -> None:
        self.block, self.doc_ids = row["block"], row["doc_ids"]
        hashes = np.frombuffer(row["hashes"], np.uint64)
        word = unpack(row["tokens"]).astype(np.int64)
        self.doc = np.cumsum(word == 0) - (word == 0)
        self.learnt = ~np.array(row["held"], bool)[self.doc]
        # The end of the text before is the context of a first word; longer contexts need more
        # ends between texts, which are no tokens themselves.
        spare = max(order - 2, 0)
        self.token = np.arange(len(word)) + spare * (self.doc + 1)
        padded = np.zeros(len(word) + spare * (len(self.doc_ids) + 1), np.int64)
        padded[self.token] = word
        none = np.zeros(0, np.int64)
        self.grams = [Grams(hashes & ~_LENGTH, none, none, padded)]
        for length in range(1, order):
            last = self.grams[-1].at
            # The block closes with as many ends as the context of its first token needs.
            types, first, at = np.unique(np.roll(last, 1) * len(self.grams[0].keys) + padded, return_index=True, return_inverse=True)
            context, follower = np.divmod(types, len(self.grams[0].keys))
            mixed = (self.grams[-1].keys[context] * _MIX + hashes[follower]) & ~_LENGTH | np.uint64(length)
            self.grams.append(Grams(mixed, context, last[first], at))
        self.keys = np.concatenate([g.keys for g in self.grams])
        self.ends = np.cumsum([len(g.keys) for g in self.grams])[:-1]

    def counts(self) -> np.ndarray:
        """How often training texts of the block hold each of its grams, the shorter ones first."""
        learnt = self.token[self.learnt]
        return np.concatenate([np.bincount(g.at[learnt], minlength=len(g.keys)) for g in self.grams])


def _ask(block: int, keys: np.ndarray, counts: np.ndarray, buckets: int, width: int) -> pa.Table:
    """A block's counts (one or more rows of them) by key, one table row for each ``width`` of
    the ``buckets`` that has any. Buckets are ranges of keys, so answers in their order are in
    the order of the keys."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], np.atleast_2d(counts)[:, order]
    parts, begins = np.unique(((keys >> _HALF) * np.uint64(buckets) >> _HALF) // np.uint64(width), return_index=True)
    rows = [
        (int(k), block, _pack(np.diff(keys[a:b], prepend=np.uint64(0))), _pack(counts[:, a:b].ravel()))
        for k, a, b in zip(parts, begins, [*begins[1:], len(keys)])
    ]
    return pa.table([pa.array(column, f.type) for column, f in zip(zip(*rows), _ASKED)], schema=_ASKED)


class Merged:
    """What several blocks ask of one range of keys, added up by key."""

    def __init__(self, table: pa.Table) -> None:
        self.table = table
        keys = [np.cumsum(_unpack(k), dtype=np.uint64) for k in table["keys"].to_pylist()]
        counts = np.concatenate([_unpack(c).reshape(-1, len(k)) for c, k in zip(table["counts"].to_pylist(), keys)], axis=1)
        self.keys, self.first, self.place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        self.sums = np.stack([np.bincount(self.place, row) for row in counts]).astype(np.int64)
        self.ends = np.cumsum([0, *map(len, keys)])

    def answer(self, sums: np.ndarray, marks: np.ndarray, numbers: list[int]) -> pa.Table:
        """Give every block the sums of its keys. ``first`` marks each key of ``marks`` for one
        block only, and ``numbers`` go into one row."""
        marked = np.zeros(len(self.place), bool)
        marked[self.first] = marks
        parts = list(zip(self.ends, self.ends[1:]))
        columns = {
            "sums": pa.array([_pack(sums[:, self.place[a:b]].ravel()) for a, b in parts], pa.list_(pa.binary())),
            "first": pa.array([np.packbits(marked[a:b]).tobytes() for a, b in parts], pa.binary()),
            "numbers": pa.array([numbers, *[None] * (len(parts) - 1)], pa.list_(pa.int64())),
        }
        sizes = pa.array(np.diff(self.ends), pa.int64())
        return pa.table({"block": self.table["block"], "bucket": self.table["bucket"], "size": sizes, **columns})


_NUMBERS = DISCOUNTED + 2


def _answer(table: pa.Table) -> pa.Table:
    """Add up a bucket and answer its blocks. For each length of grams, ``numbers`` are their
    tokens and how many have each count up to DISCOUNTED + 1 (of single words: any count)."""
    merged = Merged(table)
    numbers: list[int] = []
    for length in range(MOST_WORDS):
        sums = merged.sums[0, merged.keys & _LENGTH == length]
        by_count = np.bincount(np.minimum(sums, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:]
        numbers += [int(sums.sum()), *(by_count[:-1].tolist() if length else [int((sums > 0).sum()), *[0] * DISCOUNTED])]
    return merged.answer(merged.sums, np.ones(len(merged.keys), bool), numbers)


_ANSWERED = "block long, bucket long, size long, sums array<binary>, first binary, numbers array<long>"


def _sums(keys: np.ndarray, answers: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """The answered sums (rows of them) and marks of a block's keys."""
    answers = sorted(answers, key=lambda a: a["bucket"])
    order = np.argsort(keys, kind="stable")
    found = np.concatenate([_unpack(a["sums"]).astype(np.int64).reshape(-1, a["size"]) for a in answers], axis=1)
    first = np.concatenate([np.unpackbits(np.frombuffer(a["first"], np.uint8), count=a["size"]) for a in answers])
    sums, marks = np.empty_like(found), np.empty(len(keys), bool)
    sums[:, order], marks[order] = found, first
    return sums, marks


def ranges(buckets: int) -> tuple[int, int]:
    """Into how many parts each exchange splits a range of keys (FAN at most), and how many
    buckets wide the first ranges are."""
    steps = next(k for k in count(1) if FAN**k >= buckets)
    fan = next(f for f in range(1, FAN + 1) if f**steps >= buckets)
    return fan, fan ** (steps - 1)


def _exchanged(asked: DataFrame, blocks: int, buckets: int, width: int, fan: int) -> DataFrame:
    """The answers to ``asked``, whose ranges are ``width`` buckets wide and have up to ``blocks``
    rows each."""
    if width == 1:
        return asked.groupBy("bucket").applyInArrow(_answer, _ANSWERED)
    # As many blocks as there are ranges ask for about as much in one range as one block in all.
    groups = -(-blocks // fan)
    asker = F.col("bucket") * groups + F.pmod(F.xxhash64("block"), F.lit(groups))
    asked = stored(asked.withColumn("asker", asker), "asked-ranges")

    def pass_on(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        merged = Merged(table)
        return _ask(key[0].as_py(), merged.keys, merged.sums, buckets, width // fan)

    def hand_out(table: pa.Table, answers: pa.Table) -> pa.Table:
        merged, rows = Merged(table), answers.to_pylist()
        numbers = np.sum([r["numbers"] for r in rows if r["numbers"]] or [[0] * _NUMBERS * MOST_WORDS], axis=0)
        return merged.answer(*_sums(merged.keys, rows), numbers.tolist())

    passed = asked.groupBy("asker").applyInArrow(pass_on, _ASKED_SQL)
    answers = _exchanged(passed, groups, buckets, width // fan, fan)
    return asked.groupBy("asker").cogroup(answers.groupBy("block")).applyInArrow(hand_out, _ANSWERED)


class Model:
    """What the whole corpus says about a block's grams."""

    def __init__(self, block: Block, answers: list[dict], numbers: np.ndarray) -> None:
        """``answers`` are to the block's counts (``contexts`` 0) and to its contexts of each
        number of words."""
        self.block, self.numbers = block, numbers
        (counts,), marks = _sums(block.keys, [a for a in answers if a["contexts"] == 0])
        self.counts, self.marks = np.split(counts, block.ends), np.split(marks, block.ends)
        self.size = numbers[0, 0] + numbers[0, 1] + 1
        self.probability = (self.counts[0] + 1) / self.size
        known = max(a["contexts"] for a in answers)
        for length in range(1, known + 1):
            sums, _ = _sums(block.grams[length - 1].keys, [a for a in answers if a["contexts"] == length])
            part = backoff(sums, numbers[length, 1:], self.unit(length))
            grams = block.grams[length]
            self.probability = part.probability(grams.context, self.counts[length], self.probability[grams.shorter])

    def unit(self, length: int) -> float:
        """What stands for a probability of 1; the model of single words has whole shares of its own."""
        return self.size if length == 1 else _UNIT

    def context_sums(self, length: int) -> np.ndarray:
        """Of each gram of ``length`` words as a context: grams with each count up to DISCOUNTED,
        all grams, their last words' probability after the shorter context, and their tokens; over
        the training grams marked for this block."""
        grams, counts = self.block.grams[length], self.counts[length]
        own = np.flatnonzero(self.marks[length] & (counts > 0))
        context, times, size = grams.context[own], counts[own], len(self.block.grams[length - 1].keys)
        parts = [np.bincount(context[times == r], minlength=size) for r in range(1, DISCOUNTED + 1)]
        shorter = np.rint(self.probability[grams.shorter[own]] * self.unit(length))
        return np.stack([*parts, *[np.bincount(context, weight, minlength=size) for weight in (None, shorter, times)]])


def score_texts(docs: DataFrame, order: int = 2) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every text.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``; the model learns from the rows where
    that is false (all rows are scored). ``score`` is the log10 probability of the text with
    its end, each token seen after the ``order`` - 1 before it (``order`` is 2 to MOST_WORDS).
    ``base_score`` is that of an add-one unigram model; ``n_known`` counts the tokens
    seen in training. NULL and empty texts consist of their end alone. Without any training
    row every token is unseen. Repeated rows stay repeated.
    """
    if not 2 <= order <= MOST_WORDS:
        raise ValueError(f"order must be 2 to {MOST_WORDS}, not {order}")
    blocks = stored(_blocks(docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)))), "text-blocks")
    tokens, n_blocks = blocks.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    buckets = tokens * (order - 1) // BUCKET_TOKENS + 1
    fan, width = ranges(buckets)

    def ask_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                block = Block(batch.slice(k, 1).to_pylist()[0], order)
                yield from _ask(block.block, block.keys, block.counts(), buckets, width).to_batches()

    asked = blocks.mapInArrow(ask_counts, _ASKED_SQL)
    counted = stored(_exchanged(asked, n_blocks, buckets, width, fan), "gram-counts")
    totals = counted.agg(*[F.coalesce(F.sum(F.col("numbers")[k]), F.lit(0)) for k in range(_NUMBERS * MOST_WORDS)]).first()
    numbers = np.array(totals, np.float64).reshape(MOST_WORDS, _NUMBERS)
    by_block, answers = blocks.groupBy("block"), counted.drop("numbers").withColumn("contexts", F.lit(0))

    def asker(length: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def ask_contexts(rows: pa.Table, answers: pa.Table) -> pa.Table:
            block = Block(rows.to_pylist()[0], order)
            sums = Model(block, answers.to_pylist(), numbers).context_sums(length)
            return _ask(block.block, block.grams[length - 1].keys, sums, buckets, width)

        return ask_contexts

    for length in range(1, order):
        asked = by_block.cogroup(answers.groupBy("block")).applyInArrow(asker(length), _ASKED_SQL)
        contexts = _exchanged(asked, n_blocks, buckets, width, fan).drop("numbers").withColumn("contexts", F.lit(length))
        # The next length needs these answers as well as the scores do.
        answers = answers.unionByName(stored(contexts, "contexts") if length < order - 1 else contexts)

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(rows.to_pylist()[0], order)
        model = Model(block, answers.to_pylist(), numbers)
        word, gram = (g.at[block.token] for g in (block.grams[0], block.grams[-1]))
        words, logs = model.counts[0], np.log10(model.probability)
        base = np.log10((words + 1) / model.size)
        columns = [np.bincount(block.doc), np.bincount(block.doc, words[word] > 0).astype(np.int64)]
        columns += [np.full(len(block.doc_ids), int(numbers[0, 0])), np.bincount(block.doc, base[word]), np.bincount(block.doc, logs[gram])]
        names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        return pa.table([pa.array(block.doc_ids, pa.int64()), *map(pa.array, columns)], names)

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(score, schema)
