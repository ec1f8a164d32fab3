"""The filter audit, against a brute-force version and the reference SQL."""

import re
from collections import defaultdict
from itertools import permutations

import pytest

from rowgate.llm import filteraudit, queries
from table_helpers import data_dir, rows_of
from text_tables import duck_texts

LONG = " ".join(f"word{k}" for k in range(60))
ROWS = [
    (1, LONG, "a"),
    (2, LONG, "a"),
    (3, LONG, "b"),
    (3, LONG, "b"),
    (None, LONG, None),
    (4, "SHOUTED WORDS", "a"),
    (5, "SHOUTED WORDS", ""),
    (6, "so so so so cheap: 5 $", "b"),
    (7, None, "a"),
    (8, "", "b"),
    (9, LONG + " & " + LONG, "b"),
    (10, "é ü\x0bü " * 3000, None),
]
LABELS = [(1, 1, 0), (2, 1, 1), (4, 0, 1), (6, None, None), (9, 1, 0), (9, 0, 1), (99, 1, 1)]


def fails(doc_id, text, copies):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = [
        len(words) < 50,
        100 * len(set(words)) < 65 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        bool(re.search(r"[#$%&*|]", text)),
        copies > 0,
    ]
    return {name for name, failed in zip("ABCDE", tests) if failed}


def expected(rows, labels):
    seen, docs = defaultdict(int), defaultdict(list)
    for doc_id, text, source in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        good = any(d == doc_id and q == 1 for d, q, _ in labels)
        toxic = any(d == doc_id and t == 1 for d, _, t in labels)
        docs[source or ""].append((fails(doc_id, text or "", seen[text or ""]), good, toxic))
        seen[text or ""] += 1
    out = []
    for part, own in docs.items():
        removed, steps = defaultdict(int), []
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                failed = [d for d in own if name in d[0]]
                removed[name] += len(gone)
                unique = sum(d[0] == {name} for d in own)
                counts = [len(left), len(gone), len(failed) - len(gone), unique, sum(d[1] for d in gone), sum(d[2] for d in gone)]
                steps.append((part, "".join(order), step, *counts, name))
        out += [(*row[:-1], removed[row[-1]]) for row in steps]
    return out


def test_every_order_is_worked_out(spark):
    docs = spark.createDataFrame([(*row, "x", 1) for row in ROWS], "doc_id long, text string, source string, part string, mask int")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    rows = filteraudit.audit_filters(docs.repartition(3), labels).collect()
    assert len(rows) == 3 * 600 and rows_of(rows) == rows_of(expected(ROWS, LABELS))
    assert filteraudit.audit_filters(docs.limit(0), labels).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_matches_the_reference_sql(spark, folder):
    got = queries.filter_interactions(spark, data_dir(folder))
    cursor = duck_texts(data_dir(folder)).execute(filteraudit.FILTER_AUDIT_SQL)
    assert got.columns == [c[0] for c in cursor.description]
    assert rows_of(got.collect()) == rows_of(cursor.fetchall())
