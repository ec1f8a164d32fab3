"""The corpus pipeline on a small corpus with known bad, repeated and contaminated documents."""

from __future__ import annotations

from collections import Counter

import numpy as np

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, source string, lang string"
ORDINARY = """the a river town people walked slowly towards old bridge where morning light fell across quiet water and
children watched boats carry fresh bread fruit letters from distant villages while teachers explained how seasons change""".split()
# Made-up spam.
SPAM = "WIN $$$ FREE!!! click>>> 100% CASH now!!! xXx http://spam BUY CHEAP pills $$$ 0000 ### @@@ !!!".split()


def written(spark, folder, documents, labels, items):
    tables = {
        "documents": spark.createDataFrame(documents, DOCUMENTS).repartition(3),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(items, "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_only_good_distinct_clean_documents_are_tokenized(spark, tmp_path):
    random = np.random.default_rng(2)
    text = lambda words, n: " ".join(random.choice(words, n))
    good = [(k, text(ORDINARY, 120), f"s{k % 2}", "en") for k in range(80)]
    bad = [(k, text(SPAM, 120), "s0", "en") for k in range(100, 160)]
    copies = [(k, good[5][1], "s1", "en") for k in range(200, 230)] + [(230, good[6][1].upper(), "s0", None)]
    items = [(k, text(ORDINARY, 30)) for k in range(4)]
    held = [(300 + k, f"{text(ORDINARY, 50)} {item} {text(ORDINARY, 50)}", "s0", "en") for k, item in items]
    # The last documents of either kind have no label.
    labels = [(r[0], 1) for r in good[:60]] + [(r[0], 0) for r in bad[:45]]
    folder = written(spark, tmp_path, good + bad + copies + held, labels, items)
    found = corpus_pipeline.run(spark, folder).orderBy("start").collect()

    taken = Counter(r.doc_id for r in found)
    groups = {k: {k} for k in range(80)} | {5: {5, *range(200, 230)}, 6: {6, 230}}
    assert all(len(group & set(taken)) == 1 for group in groups.values())
    assert set(taken) <= set().union(*groups.values()) and set(taken.values()) <= {1, 2}
    # Half as many words again as the corpus holds, to within a document of each source.
    assert abs(len(found) - 1.5 * 80) <= 2
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:k]) for k in range(len(found))]


def test_a_pipeline_without_documents(spark, tmp_path):
    folder = written(spark, tmp_path, [], [], [(1, "some item")])
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"] and result.count() == 0
