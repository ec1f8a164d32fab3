"""Dropping shared lines, against a brute-force version and the reference SQL."""

from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest

from rowgate.llm import linededup, queries
from rowgate.llm.columns import stored
from table_helpers import data_dir, rows_of
from text_tables import duck_texts

SCHEMA = "doc_id long, text string, shard string, block long, n long"
LICENCE = "All rights are Reserved by the owner"
SHORT = "nineteen characters"
ROWS = [
    (1, f"{LICENCE}\none\n{SHORT}"),
    (2, f" \t{LICENCE.upper()}\r\ntwo\n{LICENCE}\n{SHORT}"),
    (3, f"three\n\n{LICENCE}\x0b\n{LICENCE}\n{SHORT}"),
    (4, "a line that only two hold here\nfour"),
    (5, "a line that only two hold here\n"),
    (6, None),
    (7, ""),
    (8, "\n\n"),
    (None, f"{LICENCE}\nno id"),
    (9, "twenty é characters.\nnine"),
    (10, "twenty é characters.\nten"),
    (11, "twenty É characters.\ntwenty é characters."),
    (12, "twenty é characters.\ntwelve"),
    # A repeated row counts as a document of its own; both keep what their doc_id keeps.
    (13, "a line of a repeated row\nthirteen"),
    (13, "a line of a repeated row\nthirteen"),
    (2, "a line of a repeated row\n" + "very long " * 5000),
]


def expected(rows, min_chars=20, min_docs=3):
    def key(line):
        own = line.strip(" \t\n\x0b\x0c\r")
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in own)

    order = lambda doc_id: -1 if doc_id is None else doc_id
    held = {}
    for doc_id, text in rows:
        for own in {key(line) for line in (text or "").split("\n")}:
            held.setdefault(own, []).append(order(doc_id))
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        shared = [len(k := key(line)) >= min_chars and len(held[k]) >= min_docs and order(doc_id) < max(held[k]) for line in lines]
        out.append((doc_id, len(lines), sum(shared), "\n".join(line for line, gone in zip(lines, shared) if not gone)))
    return out


@pytest.mark.parametrize("block_bytes, shard_lines", [(16_000_000, 250_000), (60, 3)])
def test_shared_lines_go(spark, monkeypatch, block_bytes, shard_lines):
    monkeypatch.setattr(linededup, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(linededup, "SHARD_LINES", shard_lines)
    docs = spark.createDataFrame([(*row, "x", 0, 1) for row in ROWS], SCHEMA).repartition(3)
    kept = linededup.drop_shared_lines(docs)
    assert kept.columns == ["doc_id", "n_lines", "n_dropped", "text"]
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(expected(ROWS), key=repr)
    assert linededup.drop_shared_lines(docs.limit(0)).count() == 0


def test_each_key_has_a_slot_of_its_own():
    random = np.random.default_rng(4)
    a, b = (random.integers(0, 2**64, 20_000, np.uint64) for _ in range(2))
    a[:500] = a[0]
    levels = linededup.build_hash(a, b)
    assert sorted(linededup.find_slots(levels, a, b).tolist()) == list(range(len(a)))
    assert sum(len(bits) for bits in levels) < 5 * len(a)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shared_lines_match_the_reference_sql(spark, folder):
    got = queries.documents_without_shared_lines(spark, data_dir(folder))
    cursor = duck_texts(data_dir(folder)).execute(linededup.SHARED_LINES_SQL)
    assert got.columns == [c[0] for c in cursor.description]
    assert rows_of(got.collect()) == rows_of(cursor.fetchall())


def test_large_rows_are_stored_in_small_groups(spark, tmp_path):
    """Rows that hold blocks of documents must not pile up in one group: writing it takes time
    that grows with its square."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("parquet.block.size")
    conf.set("parquet.block.size", str(1 << 20))
    try:
        rows = spark.range(0, 20, 1, 1).selectExpr("id", "array_join(transform(sequence(1, 4000), n -> sha2(concat(id, '-', n), 512)), '') as text")
        kept = stored(rows, "large-rows")
    finally:
        conf.unset("parquet.block.size") if before is None else conf.set("parquet.block.size", before)
    groups = [pq.ParquetFile(unquote(urlparse(f).path)).num_row_groups for f in kept.inputFiles()]
    assert sum(groups) > 1
    assert kept.count() == 20
