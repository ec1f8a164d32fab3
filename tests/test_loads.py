"""Loading files into Bronze: whole folders, checked files, and loads that were stopped.

All rows are made up for these tests.
"""

import zlib
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from rowgate.plans import jobs, retail
from rowgate.sources import landing
from rowgate.sources.tables import path_exists, read_layer
from table_helpers import rows_of

CLOCK = datetime(2026, 1, 1, tzinfo=timezone.utc)
HEADER = ",".join(retail.RAW_COLUMNS)


def line(key, quantity=1):
    return f'{key},C1,P1,"name, ""{key}""",toys,{quantity},2.5,2.50,EUR,paypal,FR,2025-12-01T10:00:00,True'


def tables(spark, deliveries, changed=()):
    """Files, lines and manifests of ``{file_id: (batch, lines sent)}``; ``changed`` maps a
    file to the lines that arrived instead, or to None if it did not arrive."""
    changed = dict(changed)
    here = {k: (batch, changed.get(k, sent)) for k, (batch, sent) in deliveries.items()}
    here = {k: v for k, v in here.items() if v[1] is not None}
    files = [(k, f"in/{k}.csv", batch, "shop", CLOCK, 0) for k, (batch, _) in here.items()]
    lines = [(k, n, text) for k, (_, own) in here.items() for n, text in enumerate(own, 1)]
    told = [(k, batch, len(sent), sum(zlib.crc32(t.encode()) for t in sent)) for k, (batch, sent) in deliveries.items()]
    return (
        spark.createDataFrame(files, "file_id long, file_name string, batch_id string, feeder string, delivered_at timestamp, size_bytes long"),
        spark.createDataFrame(lines, "file_id long, line_no int, line string"),
        spark.createDataFrame(told, "file_id long, batch_id string, line_count long, checksum long"),
    )


DELIVERIES = {
    1: ("b1", [HEADER, line("a"), "", line("b"), line("b")]),
    2: ("b1", [HEADER, line("é"), "   "]),
    3: ("b2", [HEADER, line("c", "x")]),
}


def stored(spark, path):
    return rows_of(read_layer(spark, path, retail.BRONZE_SCHEMA).collect())


def test_a_folder_gives_the_rows_of_its_lines(spark, tmp_path):
    raw, bronze = tmp_path / "raw", str(tmp_path / "bronze")
    raw.mkdir()
    for k, (_, lines) in DELIVERIES.items():
        (raw / f"{k}.csv").write_text("\n".join(lines) + "\n")
    config = {"paths": {"raw": str(raw), "bronze": bronze}}
    earlier = jobs.load_folder(spark, config, "batch_000", CLOCK)
    assert earlier.count() == 6
    gained = jobs.load_folder(spark, config, "batch_001", CLOCK)
    files, lines, _ = tables(spark, DELIVERIES)
    scanned = landing.csv_scan(files, lines)
    names = F.substring_index("file_name", "/", -1)
    assert rows_of(gained.select(*retail.RAW_COLUMNS, "_source_file").collect()) == rows_of(scanned.select(*retail.RAW_COLUMNS, names).collect())
    assert gained.select("_batch_id", "_ingestion_timestamp").distinct().count() == 1
    assert jobs.load_folder(spark, config, "batch_001", CLOCK).count() == 0 and len(stored(spark, bronze)) == 12


def test_only_whole_files_are_loaded(spark, tmp_path):
    bronze = str(tmp_path / "bronze")
    jobs.bronze_job(spark, *tables(spark, {9: ("b0", [HEADER, line("z")])})[:2], bronze, CLOCK)
    sent = DELIVERIES | {4: ("b3", [HEADER, line("d")]), 5: ("b3", [HEADER, line("e")]), 9: ("b0", [HEADER, line("z")])}
    changed = {1: sent[1][1][:-1], 3: [HEADER, line("c", 7)], 4: None, 5: [HEADER, line("e"), line("e")]}
    files, lines, manifests = tables(spark, sent, changed)
    extra, extra_lines, _ = tables(spark, {6: ("b3", [HEADER, line("f")])})
    files, lines = files.unionByName(extra), lines.unionByName(extra_lines)
    report = {r.file_id: tuple(r)[1:] for r in jobs.verified_load(spark, files, lines, manifests, bronze, CLOCK).collect()}
    assert report == {
        1: ("b1", 5, 4, "incomplete", 0),
        2: ("b1", 3, 3, "intact", 2),
        3: ("b2", 2, 2, "altered", 0),
        4: ("b3", 2, 0, "missing", 0),
        5: ("b3", 2, 3, "altered", 0),
        6: ("b3", None, 2, "unannounced", 0),
        9: ("b0", 2, 2, "intact", 0),
    }
    first = stored(spark, bronze)
    assert len(first) == 3
    again = jobs.verified_load(spark, files, lines, manifests, bronze, CLOCK)
    assert again.agg(F.sum("loaded_rows")).first()[0] == 0 and stored(spark, bronze) == first
    # The first file arrives whole, after others of its batch.
    late = jobs.verified_load(spark, *tables(spark, sent), bronze, CLOCK)
    assert {r.file_id: r.loaded_rows for r in late.collect()} == {1: 3, 2: 0, 3: 1, 4: 1, 5: 1, 9: 0}
    assert len(stored(spark, bronze)) == 9


class Stopped(Exception):
    """Raised in place of the end of a load."""


def stop_halfway(monkeypatch, keep):
    """Let a load write only the rows that ``keep`` holds for, then fail before it is recorded."""
    write, append = jobs.write_partitions, jobs.append_partitioned

    def partly(real):
        def run(rows, *args, **named):
            real(rows.filter(keep), *args, **named)
            raise Stopped
        return run

    monkeypatch.setattr(jobs, "write_partitions", partly(write))
    monkeypatch.setattr(jobs, "append_partitioned", partly(append))


@pytest.mark.parametrize("checked", [False, True])
def test_a_stopped_load_is_completed(spark, tmp_path, monkeypatch, checked):
    files, lines, manifests = tables(spark, DELIVERIES)
    older = tables(spark, {8: ("b1" if checked else "b0", [HEADER, line("y"), line("y")])})

    def load(tables_, path):
        if checked:
            return jobs.verified_load(spark, *tables_, path, CLOCK)
        return jobs.bronze_job(spark, *tables_[:2], path, CLOCK)

    for name in ("once", "stopped"):
        jobs.bronze_job(spark, *older[:2], str(tmp_path / name), CLOCK)
    load((files, lines, manifests), str(tmp_path / "once"))
    with monkeypatch.context() as patch:
        stop_halfway(patch, "transaction_id <> 'b'")
        with pytest.raises(Stopped):
            load((files, lines, manifests), str(tmp_path / "stopped"))
    assert stored(spark, str(tmp_path / "stopped")) != stored(spark, str(tmp_path / "once"))
    load((files, lines, manifests), str(tmp_path / "stopped"))
    assert stored(spark, str(tmp_path / "stopped")) == stored(spark, str(tmp_path / "once"))


def test_batches_of_a_stopped_run_are_scored(spark, tmp_path):
    layout = jobs.Layout.under(str(tmp_path))
    files, lines, _ = tables(spark, DELIVERIES)
    jobs.bronze_job(spark, files, lines, layout.bronze, CLOCK)
    assert not path_exists(spark, layout.check_results)
    jobs.end_to_end_run(spark, files, lines, layout, retail.DEFAULT_SUITE, CLOCK)
    scored = spark.read.parquet(layout.check_results).groupBy("batch_id").count().collect()
    assert {tuple(r) for r in scored} == {("b1", 10), ("b2", 10)}


def test_malformed_lines_are_kept_by_batch(spark, tmp_path):
    path = str(tmp_path / "malformed")
    good, bad = {2: ("b1", [HEADER, line("a")])}, {3: ("b2", [HEADER, line("c", "x"), "short,row"])}
    assert jobs.keep_malformed(spark, *tables(spark, good)[:2], path).count() == 0
    for _ in range(2):
        kept = jobs.keep_malformed(spark, *tables(spark, bad)[:2], path)
        assert {(r.line_no, r.field_count, tuple(r.bad_columns)) for r in kept.collect()} == {(2, 13, ("quantity",)), (3, 2, ())}
        assert kept.count() == 2
