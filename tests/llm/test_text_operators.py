"""The text operators against brute-force versions, on small rows made up for these tests."""

import hashlib
import math
import os
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from rowgate.llm import decontam, katz, mixing, quality, queries, sdigest, simhash, tokencount, tokenfile, transcripts, webtext
from rowgate.session import scratch_path

SCHEMA = "doc_id long, text string, source string, digest string, n long"
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "Tu", "re") for b in ("no", "st", "ve,", "ra", "é.")]


def sentence(k: int, n: int) -> str:
    return " ".join(WORDS[(k * 7 + i * i * (k + 3) + i) % len(WORDS)] for i in range(n))


#: Nulls, empty, blank and long texts, repeated rows and ids, and columns named like the operators' own.
ROWS = [
    *[(k, sentence(k, 5 + 9 * k), f"s{k % 3}", "x", k) for k in range(24)],
    (24, sentence(3, 32), "s0", "x", 1),
    (24, sentence(3, 32), "s0", "x", 1),
    (25, None, None, None, None),
    (26, "", "s1", "x", 2),
    (27, " \t\n ", "s1", "x", 2),
    (None, "alone", "s2", "x", 3),
    (None, None, "s2", "x", 3),
    (28, sentence(5, 4000), "s0", "x", 4),
    (28, "another text of this id <|endoftext|>  it ends\n", "s0", "x", 4),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def words(text):
    return (text or "").encode().lower().split()


def simple_print(text):
    own = words(text)
    hashes = [xxhash.xxh64_intdigest(b" ".join(own[i : i + 4]), 42) for i in range(max(1, len(own) - 3))] if own else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_triples_cover_every_four_positions():
    triples = [set(t) for t in simhash.position_triples()]
    assert len(triples) == 20 and all(any(t <= set(four) for t in triples) for four in combinations(range(8), 4))


def test_near_duplicate_groups(docs, empty):
    prints = [simple_print(r[1]) for r in ROWS]
    group = list(range(len(ROWS)))
    for _ in ROWS:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    low = {g: min((r[0] for r, h in zip(ROWS, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = [(r[0], f"{p:016x}", low[g]) for r, p, g in zip(ROWS, prints, group)]
    assert ordered(simhash.near_duplicate_groups(docs).collect()) == ordered(expected)
    kept = simhash.distinct_documents(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_links_of_a_large_entry_connect_it(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 40)
    near = [5 ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(a)]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in near], "print long")).collect()
    reached = {near[0]}
    while more := {x for a, b in links for x in (a, b) if {a, b} & reached} - reached:
        reached |= more
    assert reached == set(near)


def test_token_counts_and_files(spark, docs, empty):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    word, byte = (os.path.join(folder, f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    encode = Tokenizer.from_file(word).encode
    sizes = [(r[0], len((r[1] or "").encode()), len(encode(r[1] or "", add_special_tokens=False).ids)) for r in ROWS]
    assert ordered(tokencount.count_tokens(docs, word).collect()) == ordered((*s, s[2] > 2048) for s in sizes)
    assert tokencount.count_tokens(empty, word).count() == 0

    path = scratch_path(spark, "test-tokens")
    tokenfile.write_token_files(docs, path, byte)
    read = tokenfile.read_token_files(spark.read.parquet(path)).orderBy("start").collect()
    encode = Tokenizer.from_file(byte).encode
    ids = [(r[0], np.array([*encode(r[1] or "", add_special_tokens=False).ids, 0], "<u4")) for r in ROWS]
    assert ordered((r.doc_id, r.n_tokens, r.ids_crc32) for r in read) == ordered((d, len(i), zlib.crc32(i.tobytes())) for d, i in ids)
    assert [r.start for r in read] == [0, *np.cumsum([r.n_tokens for r in read])[:-1]]
    known = [r.doc_id for r in read if r.doc_id is not None]
    assert known == sorted(known)


def test_pieces_give_the_ids_of_whole_texts():
    encoder = tokenfile.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    random = np.random.default_rng(3)
    parts = ["a", "bc", "'s", " ", "  ", "\n", "\t", "é", "\u0301", "\x1c", "\x85", "\u3000", "7", "\x00", "'ll", "日本", "!"]
    for size in range(2000):
        text = "".join(random.choice(parts, size % 12))
        assert encoder.encode(text) == encoder._encode([text])[0]


def test_planes_round_trip():
    ids = np.random.default_rng(1).integers(0, 2**32, tokenfile.BLOCK_IDS + 7, np.uint32)
    assert (tokenfile.unpack(tokenfile.pack(ids)) == ids).all() and len(tokenfile.unpack(tokenfile.pack(ids[:0]))) == 0


def test_quality_held_out(spark, docs, empty):
    # Invented junk: the same words with symbols, next to plain sentences.
    rows = [(k, sentence(k, 40) if k % 3 else sentence(k, 40).replace(" ", "$$$ "), int(k % 3 > 0)) for k in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    voters = quality.fit_voters(df, df.filter("doc_id % 5 <> 0").select("doc_id", "label"))
    scored = {r.doc_id: r for r in quality.score_quality(df, voters).collect()}
    assert all(scored[k].predicted == label for k, _, label in rows if k % 5 == 0)
    assert quality.score_quality(docs, voters).filter("score between 0 and 1").count() == len(ROWS)
    assert quality.good_documents(df, voters).count() == 200 and quality.score_quality(empty, voters).count() == 0


def test_all_of_equally_near_texts_vote(spark):
    rows = [(k, "the same words in each text", k % 2) for k in range(60)] + [(k, f"{k} other things {k}", 1) for k in range(60, 80)]
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    for order in (df, df.orderBy(F.desc("label")), df.repartition(7)):
        scores = quality.score_quality(order, quality.fit_voters(order, order.select("doc_id", "label"))).filter("doc_id < 60")
        assert all(math.isclose(r.score, 0.5, abs_tol=1e-6) for r in scores.collect())


def test_mixture(docs, empty):
    rows = mixing.mix_sources(docs).collect()
    sizes = Counter()
    for r in ROWS:
        sizes[r[2]] += len(words(r[1]))
    assert len(rows) == len(ROWS) and all(r.source_sizes == [sizes[r.source]] and 0 <= r.taken <= 2 * r["size"] for r in rows)
    assert math.isclose(sum({r.source: r.targets[0] for r in rows}.values()), 1.5 * sum(sizes.values()))
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in rows)
    assert mixing.mix_sources(empty).count() == 0


def test_documents_of_two_sources_fill_both_targets(spark):
    # The only way to fill source a is to leave it what it shares with b, which has enough.
    kinds = [["a", "b"], ["b"], ["b", "a", "b"], ["c", None], None, []]
    rows = [(k, " ".join(["w"] * (k % 9)), kinds[k % 6]) for k in range(3000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source array<string>").repartition(3), (3, 2, 1), 1.0).collect()
    sizes, taken = Counter(), Counter()
    for _, text, names in rows:
        for name in set(names or [None]):
            sizes[name] += len(text.split())
    targets = {}
    for r in mixed:
        names = sorted(set(r.source or [None]), key=lambda s: s or "")
        assert r.source_sizes == [sizes[s] for s in names] and r.copies <= 2
        targets |= zip(names, r.targets)
        taken[tuple(names)] += r.taken
    assert math.isclose(sum(targets.values()), sum(len(text.split()) for _, text, _ in rows))
    assert math.isclose(sum(taken.values()), sum(targets.values()), abs_tol=4 * 9)
    # What only b can use stays within b's target; what a or b can use covers both.
    assert taken["b",] <= targets["b"] + 9
    assert math.isclose(taken["a", "b"] + taken["b",], targets["a"] + targets["b"], abs_tol=2 * 9)


def test_blank_documents_are_not_taken_a_third_time(spark):
    rows = [(k, " " if k % 2 else "one two", "s") for k in range(400)] + [(-1, "", "blank")]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), share=2.0).collect()
    assert {r.copies for r in mixed if r.source == "s"} == {2} and [r.copies for r in mixed if r.source == "blank"] == [0]


def test_flow_hands_tokens_on():
    given = mixing.route({("a", "b"): 10, ("a",): 5, ("b",): 1}, {"a": 9, "b": 7}, repeats=1)
    assert sum(g["a"] for g in given.values()) == 9 and sum(g["b"] for g in given.values()) == 7
    assert mixing.shared_targets({"a": 10, "b": 1}, {"a": 1, "b": 9}, 12) == {"a": 10, "b": 2}


def test_benchmark_items_are_found(spark, docs, empty):
    item = sentence(11, 30)
    changed = item[:90] + "x" + item[91:]
    held = spark.createDataFrame([(1, f"Before it. {item.upper()}\nafter"), (2, f"so {changed} on"), (3, sentence(2, 60)), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, item), (9, None), (10, " ")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontam.contaminated(held, items).collect()}
    assert found == {(1, 7): 0, (1, 8): 0, (2, 7): 1, (2, 8): 1}
    assert [r.doc_id for r in decontam.clean_documents(held, items).orderBy("doc_id").collect()] == [3, 4]
    assert decontam.contaminated(empty, items).count() == 0 and decontam.contaminated(docs, items.limit(0)).count() == 0
    assert decontam.edits("abcd", "xxabdxx", 2) == (1, 5) and decontam.edits("abcd", "wxyz", 2) is None


def test_edited_items_are_found():
    random = np.random.default_rng(5)
    letters = np.array(list("etaoin shrdlu"))
    texts = [decontam.normal("".join(random.choice(letters, 240))) for _ in range(60)]
    items = decontam.Items.build({text: [k] for k, text in enumerate(texts)})
    held = []
    for text in texts:
        for at in random.integers(0, len(text) - 1, 4).tolist():
            text = text[:at] + text[at + 1 :] if at % 2 else text[:at] + "q" + text[at:]
        held.append(f"some words before {text} and after")
    found = decontam.find_items(held, items, 0.8)
    assert all(text == item and edits <= 8 for (text, item), (edits, _) in found.items())
    assert len(found) >= 54

def test_items_without_a_space_before_them_are_found():
    random = np.random.default_rng(3)
    # Invented texts: random Chinese and Thai characters, and short items in quotes and brackets.
    chinese, thai = ("".join(map(chr, random.integers(low, high, 90))) for low, high in ((0x4E00, 0x9000), (0x0E01, 0x0E2E)))
    short = ["which river is long?", "name the largest moon of saturn now", "how many whole apples are left in the basket after lunch today?  yes"]
    texts = [decontam.normal(t) for t in (chinese, thai, *short)]
    items = decontam.Items.build({text: [k] for k, text in enumerate(texts)})
    for before, after in (("\u4e2d\u6587", "\u5b57"), ('so "', '"'), ("(", ")"), ("said \u201c", "\u201d"), ("\u00ab", "\u00bb"), ('("', '")')):
        found = decontam.find_items([before + text + after for text in texts], items, 0.8)
        assert {pair: edits for pair, (edits, _) in found.items()} == {(k, k): 0 for k in range(len(texts))}


def test_allowed_edits_count_characters_not_bytes():
    random = np.random.default_rng(8)
    # Invented texts of random Chinese characters, with a passage put in.
    text = lambda size: "".join(map(chr, random.integers(0x4E00, 0x9000, size)))
    texts = [text(120) for _ in range(20)]
    items = decontam.Items.build({text: [k] for k, text in enumerate(texts)})
    held = [text(40) + t[:at] + text(20) + t[at:] + text(40) for t, at in zip(texts, random.integers(30, 90, 20).tolist())]
    found = decontam.find_items(held, items, 0.8)
    nearest = {(k, k): decontam.edits(t, h, 24)[0] for k, (t, h) in enumerate(zip(texts, held))}
    assert {pair: edits for pair, (edits, _) in found.items()} == nearest


def test_search_for_items_needs_little_memory():
    item = "the quick brown fox jumps over the lazy dog while seven wizards mix a jug of liquid boxes"
    filler = " ".join(f"word{n}" for n in range(2500))
    texts = pa.array([None, f"{filler} {item}", *[filler] * 800, item])
    items = decontam.Items.build({item: [1]})
    tracemalloc.start()
    found = decontam.find_in_column(texts, items, 0.8)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {place: edits for place, (edits, _) in found.items()} == {(1, 0): 0, (802, 0): 0}
    assert peak < 4 * texts.nbytes



def test_fingerprints(docs, empty):
    ranks = sdigest.entropy_ranks(docs)
    texts = [(r[1] or "").encode() for r in ROWS]
    together = sdigest.digests(texts, ranks)
    assert all(sdigest.digests([t], ranks)[0].tobytes() == d.tobytes() for t, d in zip(texts, together))
    long, other = together[20], together[21]
    assert sdigest.likeness(long, long) == 1.0 and sdigest.likeness(together[26], long) == 0.0
    half = sdigest.digests([texts[20][: len(texts[20]) // 2]], ranks)[0]
    assert sdigest.likeness(half, long) > sdigest.likeness(other, long)
    assert sdigest.fingerprints(docs).count() == len(ROWS) and sdigest.fingerprints(empty).count() == 0


def test_edited_copies_take_from_the_next_document(spark, tmp_path):
    rows = [(k, sentence(k, 3 + 5 * k)) for k in range(30)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in queries.edited_fingerprints(spark, str(tmp_path)).collect()}
    for k, text in rows:
        after, third = rows[k - 1][1], len(text) // 3
        assert found[k].edited_sha256 == hashlib.sha256((text[: len(text) - third] + after[:third]).encode()).hexdigest()


def test_katz_is_normalised_and_scores(docs, empty, monkeypatch):
    monkeypatch.setattr(katz, "BUCKET_TOKENS", 500)
    held = docs.withColumn("held_out", F.col("doc_id") % 7 == 2)
    rows = katz.score_texts(held).collect()
    seen = Counter(w for r in ROWS if r[0] is None or r[0] % 7 != 2 for w in [*words(r[1]), b" end"])
    total = math.log10(sum(seen.values()) + len(seen) + 1)
    base = [(len(words(r[1])) + 1, round(sum(math.log10(seen[w] + 1) - total for w in [*words(r[1]), b" end"]), 6)) for r in ROWS]
    assert sorted((r.n_tokens, round(r.base_score, 6)) for r in rows) == sorted(base)
    assert all(math.isfinite(r.score) and r.score < 0 and r.train_tokens == sum(seen.values()) for r in rows)
    assert katz.score_texts(empty.withColumn("held_out", F.lit(False))).count() == 0


def test_every_word_has_bigram_counts_of_its_own(spark, monkeypatch):
    monkeypatch.setattr(katz, "BUCKET_TOKENS", 20_000)
    monkeypatch.setattr(katz, "BLOCK_TOKENS", 9_000)
    # More different words than 16 bits number, each seen twice after its own neighbour.
    texts = [" ".join(f"w{k}" for k in range(at, at + 100)) for at in range(0, 70_000, 100)] * 2
    rows = [(k, text, False) for k, text in enumerate(texts)] + [(-1, "w69950 w69951 w3 new", True)]
    found = {r.doc_id: r.score for r in katz.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(5)).collect()}
    # All pairs have count 2, so each gives up half a count; a text's first word follows 1400 ends.
    size, ends = 140_000 + 1400 + 70_001 + 1, 1400
    inner = math.log10(1.5 / 2)
    for k in range(0, 1400, 77):
        assert math.isclose(found[k], math.log10(1.5 / ends) + 100 * inner, rel_tol=1e-9)
    spare = math.log10(0.25 * size / (size - 3))
    begun = math.log10(350 / ends * size / (size - 700 * 3) * 3 / size)
    unseen, end = math.log10(1 / size), math.log10((ends + 1) / size)
    assert math.isclose(found[-1], begun + inner + spare + math.log10(3 / size) + spare + unseen + end, rel_tol=1e-9)


def test_pairs_are_counted_once_a_block():
    texts = ["same pair"] * 5000
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in (katz.END, b"same", b"pair")], np.uint64).tobytes()
    row = {"doc_ids": list(range(5000)), "held": [False] * 5000, "tokens": tokenfile.pack(np.array([1, 2, 0] * len(texts))), "hashes": hashes}
    blocks = [katz.Block(row | {"block": k}) for k in range(2)]
    assert all(len(b.keys) == 6 and b.counts().tolist() == [5000] * 6 for b in blocks)


def test_backoff_weights_complete_each_context():
    counts = defaultdict(int, {(0, 1): 9, (0, 2): 7, (1, 0): 1, (1, 2): 2, (2, 0): 8, (2, 1): 1, (2, 2): 3})
    tokens = np.array([16, 3, 12])
    size = int(tokens.sum()) + 3 + 1
    # The last word was never seen, neither as a word nor as a context.
    unigram = np.array([*(tokens + 1), 1]) / size
    sums = np.zeros((katz.DISCOUNTED + 3, 4))
    for (a, b), n in counts.items():
        if n <= katz.DISCOUNTED:
            sums[n - 1, a] += 1
        sums[katz.DISCOUNTED :, a] += (1, tokens[b] + 1, n)
    for numbers in (np.zeros(6), np.array([100, 40, 22, 14, 10, 7])):
        model = katz.backoff(sums, numbers, size)
        for a in range(4):
            own = np.array([counts[a, b] for b in range(4)])
            assert math.isclose(model.probability(np.full(4, a), own, unigram).sum(), 1.0)


def test_page_layout(spark):
    page = """<title>no</title><h1>A &amp; B</h1><p>one <b>two</b><p>three<ul><li>x<li>y<ol><li>z</ol></ul>
    <table><tr><th>Name<th>N<tr><td>apple<td>12</table><div hidden>no</div><script>no</script><p style="display: none">no"""
    text = "A & B\n\none two\n\nthree\n\n- x\n- y\n  1. z\n\nName   N\napple  12"
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "<"), (None, "u", "<b>" * 3000 + "x")], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in webtext.extract_text(pages).collect()} == {1: text, 2: "", 3: "<", None: "x"}


def test_highlighted_code_keeps_its_lines():
    code = "<p>so:<pre>\n\n<code><span><i><b><u>def</u> f</b>(x):</i></span>\n    <b>return</b> <i>x</i>  + 1\n\n\n<em>f</em>(2)\n</code></pre>then"
    assert webtext.render(webtext.parse(code)) == "so:\n\ndef f(x):\n    return x  + 1\n\n\nf(2)\n\nthen"


def test_cells_that_span_rows_keep_their_columns():
    page = "<table><tr><td rowspan=2>a<td>b<td rowspan=3>c<tr><td>d<tr><td colspan=2>e<tr><td>f<td>g<td>h</table>"
    assert webtext.render(webtext.parse(page)) == "a  b  c\n   d\ne\nf  g  h"


def test_deep_nesting_takes_little_time_and_keeps_text():
    start = time.process_time()
    for tags in ("<b>x", "<div>x", "<table><tr><td><p><div>x", "<ul><li>x"):
        assert webtext.render(webtext.parse("<p>" + tags * 100_000)).count("x") == 100_000
    assert time.process_time() - start < 40


def test_stray_quotes_hide_no_text():
    # Made-up pages with deliberately misplaced quotes.
    for tag in ('<a href="x"">', "<a title=don't>", '<a "x>', '<a href=x="y>', '<a title="a > b" href=\'>\'>'):
        assert webtext.render(webtext.parse(f'{tag}one</a> two <b class="c">three</b> it\'s')) == "one two three it's"


def test_formulas_and_drawings_are_visible():
    formula = "<math><semantics><mrow><mi>a</mi><mo>+</mo><mi>b</mi></mrow><annotation>a+b</annotation></semantics></math>"
    drawn = '<span class="katex-html" aria-hidden="true"><span>a</span><span>+</span><span>b</span></span>'
    for copies in (formula, drawn, f'<span class="katex-mathml">{formula}</span>{drawn}'):
        assert webtext.render(webtext.parse(f'<p>so <span class="katex">{copies}</span> is')) == "so a+b is"
    chart = '<svg><defs/><desc>no</desc><path d="M0"/><text x="1">May</text><text>June</text></svg>'
    assert webtext.render(webtext.parse(f'<p>{chart} <i aria-hidden="true">seen</i>')) == "May June seen"


def test_transcripts(spark):
    # Invented chats between a made-up customer and a helper.
    chats = [f"User: question {k}?\nAssistant: answer {k}.\nIt has two lines.\nUser: thanks" for k in range(20)]
    starts, roles = [True, True, False, True], ["user", "assistant", "assistant", "user"]
    model = transcripts.fit_roles(spark.createDataFrame([(t, starts, roles) for t in chats], "text string, starts array<boolean>, roles array<string>"))
    given = [(1, "User: hi\nAssistant: hello\nthere <|im_end|>"), (2, None), (3, " ")]
    rows = {r.conv_id: r for r in transcripts.format_transcripts(spark.createDataFrame(given, "conv_id long, text string"), model).collect()}
    assert rows[1].roles == ["user", "assistant"] and rows[1].texts == ["hi", "hello\nthere <|im_end|>"]
    assert rows[1].chat == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello\nthere < |im_end|><|im_end|>\n"
    assert rows[2].chat == rows[3].chat == ""
