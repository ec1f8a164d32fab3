"""Token alignment, against a brute-force version that compares all pairs of tokens."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from rowgate.llm import tokenalign

ROWS = [
    (1, "The quick brown fox jumps over the unbelievably lazy dog."),
    (2, "The quick brown fox jumps over the unbelievably lazy dog."),
    (2, "The quick brown fox jumps over the unbelievably lazy dog."),
    (3, "  two  spaces\n\n\tand tabs   "),
    (4, "Zażółć gęślą jaźń, 日本語 🙂 é"),
    (5, None),
    (6, ""),
    (7, " "),
    (8, "marked▁text is not given back"),
    (None, "<|endoftext|> <s> </s> <unk> <0x41> are plain text"),
    (9, "nul \x00 and \x7f bytes ﬁ ½\r\n"),
    (10, "antidisestablishmentarianism 12345678 " * 50),
]


def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def letters():
    """The byte behind each character of a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


def tokens(text):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    byte_file, piece_file = files()
    first, second, known = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file), letters()
    first.encode_special_tokens = True
    found = first.encode(" " + text, add_special_tokens=False)
    a = [(k, bytes(known[c] for c in t)) for k, t in zip(found.ids, found.tokens)]
    ids = second.encode(text)
    pieces = [second.id_to_piece(k) for k in ids]
    b = [(k, bytes([int(p[3:5], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode()) for k, p in zip(ids, pieces)]
    whole = (" " + text).encode()
    return (a, b) if text and b"".join(t for _, t in a) == whole == b"".join(t for _, t in b) else ([], [])


def spans(own):
    ends = np.cumsum([len(t) for _, t in own]).tolist()
    return [(k, end - len(t), end) for (k, t), end in zip(own, ends)]


def expected(rows):
    known = {text: tuple(map(spans, tokens(text or ""))) for _, text in rows}
    links = {}
    for text, (a, b) in known.items():
        links[text] = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
    counts = Counter(pair for _, text in rows for pair in links[text])
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    out = []
    for doc_id, text in rows:
        a, b = known[text]
        cuts = sorted({x[2] for x in a} & {y[2] for y in b})
        inside = lambda own, s, t: ",".join(str(k) for k, _, end in own if s < end <= t)
        groups = ";".join(f"{inside(a, s, t)}|{inside(b, s, t)}" for s, t in zip([0, *cuts], cuts))
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        own = links[text]
        numbers = (len(a), len(b), len(cuts), len(own), sum(counts[p] == best[p[1]] for p in own), sum(counts[p] for p in own))
        out.append((doc_id, *numbers, digest))
    return out


@pytest.mark.parametrize("block_chars", [8_000_000, 50])
def test_alignment(spark, monkeypatch, block_chars):
    monkeypatch.setattr(tokenalign, "BLOCK_CHARS", block_chars)
    docs = spark.createDataFrame([(*r, 1, "x") for r in ROWS], "doc_id long, text string, block long, pair string").repartition(2)
    found = tokenalign.align_tokens(docs, *files())
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected(ROWS), key=repr)
    assert tokenalign.align_tokens(docs.limit(0), *files()).count() == 0


def test_overlaps_of_random_ends():
    random = np.random.default_rng(2)
    for size in [*range(2, 60), 5000]:
        cuts = [np.append(np.flatnonzero(random.random(size - 1) < share) + 1, size) for share in (0.5, 0.7)]
        if size % 3:
            cuts[1] = np.union1d(cuts[0], cuts[1][:3])
        left, right, ends = tokenalign.align(*cuts)
        both = np.union1d(*cuts)
        assert (left == np.searchsorted(cuts[0], both)).all() and (right == np.searchsorted(cuts[1], both)).all()
        assert (both[ends] == np.intersect1d(*cuts)).all()


def test_chunks_give_the_ids_of_whole_texts(monkeypatch):
    monkeypatch.setattr(tokenalign, "HELD_CHUNKS", 500)
    twin = tokenalign.TwinEncoder(*files())
    random = np.random.default_rng(3)
    parts = ["a", "the", " ", "  ", "\n", "\t", "é", "\u0301", "\r", "();", "7", "'ll", "\x1c", "\x85", "\u3000", "日本", "!", "▁"]
    for size in range(3000):
        text = "".join(random.choice(parts[: 18 - size % 3], 1 + size % 12)) + random.choice(["", " ", "b\x00"])
        found, whole = twin.encode(text), twin._encode(text)
        assert (found is None) == (whole is None) == ("▁" in text)
        assert found is None or all((x == y).all() for x, y in zip(found, whole, strict=True))
