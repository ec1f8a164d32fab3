"""The back-off language model against a plain recursive one, and how its exchanges grow."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from rowgate.llm import katz

END = " "


def plain_scores(rows: list[tuple], order: int) -> tuple[list[float], float]:
    """log10 probability of each text, and the sum of all words' probabilities after a context."""
    counts: dict[int, Counter] = defaultdict(Counter)
    followers = defaultdict(set)

    def grams(text):
        tokens = [END] * (order - 1) + (text or "").lower().split() + [END]
        return [tuple(tokens[k - order + 1 : k + 1]) for k in range(order - 1, len(tokens))]

    for _, text, held_out in rows:
        for gram in grams(text) if not held_out else []:
            for n in range(1, order + 1):
                counts[n][gram[-n:]] += 1
                followers[gram[-n:-1]].add(gram[-1])
    size = counts[1].total() + len(counts[1]) + 1
    factors = {}
    for n in range(2, order + 1):
        having = Counter(counts[n].values())
        common = 6 * having[6] / having[1]
        factors[n] = {r: ((r + 1) * having[r + 1] / (r * having[r]) - common) / (1 - common) for r in range(1, 6)}
        if not all(0 < f < 1 for f in factors[n].values()):
            # Such counts give no discount; each context gives up half a count a follower.
            assert n == 4
            factors[n] = {}

    @cache
    def context(h):
        """Tokens after a context, whether half a count comes off, and its back-off weight."""
        own = {w: counts[len(h) + 1][*h, w] for w in followers[h]}
        saved = sum((1 - factors[len(h) + 1].get(c, 1)) * c for c in own.values())
        total = sum(own.values())
        return total, saved == 0, (saved or len(own) / 2) / total / (1 - sum(chance(h[1:], w) for w in own))

    @cache
    def chance(h, w):
        if not h:
            return (counts[1][w,] + 1) / size
        if not followers[h]:
            return chance(h[1:], w)
        total, halved, weight = context(h)
        n = counts[len(h) + 1][*h, w]
        if not n:
            return weight * chance(h[1:], w)
        return (n - 0.5 if halved else n * factors[len(h) + 1].get(n, 1)) / total

    some = grams(rows[0][1])[5][:-1]
    whole = sum(chance(some, w) for (w,) in counts[1]) + chance(some, "never seen")
    return [sum(math.log10(chance(g[:-1], g[-1])) for g in grams(text)) for _, text, _ in rows], whole


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_a_plain_recursive_model(spark, monkeypatch, order):
    # Several exchanges, several blocks in a partition.
    for name, value in {"FAN": 3, "BUCKET_TOKENS": 2500, "BLOCK_TOKENS": 900}.items():
        monkeypatch.setattr(katz, name, value)
    random = np.random.default_rng(4)
    # Each word depends on the one before, so that longer sequences come back too.
    rows = []
    for k in range(300):
        words = [int(random.zipf(1.6)) % 50]
        for _ in range(int(random.integers(0, 60))):
            words.append((words[-1] * 3 + int(random.zipf(1.7))) % 60)
        rows.append((k, " ".join(f"W{w}" for w in words), k % 7 == 2))
    rows += [(300, None, False), (301, "", False), (302, "never w1 seen w2 w3", True), (303, rows[0][1], False)]
    scores, whole = plain_scores(rows, order)
    assert math.isclose(whole, 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(3)
    found = {r.doc_id: r.score for r in katz.score_texts(docs, order).collect()}
    assert len(found) == len(rows) and all(math.isclose(found[k], score, rel_tol=1e-9) for k, score in enumerate(scores))


@pytest.mark.parametrize("buckets", [1, 67, 1024, 1025, 4000, 50_000_000])
def test_a_block_writes_few_rows_however_large_the_corpus(buckets):
    fan, width = katz.ranges(buckets)
    assert fan <= katz.FAN and fan * width >= buckets
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64) * np.uint64(2)
    asked = katz._ask(1, keys, np.ones(len(keys), np.int64), buckets, width)
    assert asked.num_rows <= fan
    # The next exchange splits one such range into as few.
    inner = keys[((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)) // np.uint64(width) == 0]
    if width > 1:
        assert 1 < katz._ask(1, inner, np.ones(len(inner), np.int64), buckets, width // fan).num_rows <= fan


def test_order_is_checked(spark):
    with pytest.raises(ValueError, match="order"):
        katz.score_texts(spark.createDataFrame([], "doc_id long, text string, held_out boolean"), 5)
