"""Runs that stop halfway, or get their input in pieces, end like uninterrupted ones.

All rows are made up for these tests.
"""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from rowgate.plans import jobs, repairs, retail
from rowgate.sources import tables
from rowgate.sources.tables import read_layer, upsert_partitioned
from table_helpers import rows_of

CLOCK = datetime(2026, 1, 1, tzinfo=timezone.utc)


def delivered(spark, batch, day, rows, file="f"):
    """Bronze rows (id, quantity, order day) of one file."""
    values = [(k, q, f"2025-01-{at:02d}T10:00:00", file) for k, q, at in rows]
    given = spark.createDataFrame(values, "transaction_id string, quantity int, order_date string, _source_file string")
    fixed = {
        "customer_id": "'C1'", "product_id": "'P1'", "product_name": "'Pan'", "category": "'home'", "unit_price": "2.5D",
        "total_amount": "2.5D * quantity", "currency": "'EUR'", "payment_method": "'paypal'", "country": "'FR'",
        "is_returned": "false", "_ingestion_timestamp": f"timestamp'2025-02-{day:02d} 00:00:00'", "_batch_id": f"'{batch}'",
    }
    return given.withColumns({c: F.expr(e) for c, e in fixed.items()}).select(*retail.BRONZE_COLUMNS)


def deliver(spark, layout, *given):
    for rows in given:
        rows.write.mode("append").partitionBy("_batch_id").parquet(layout.bronze)


def results(spark, layout):
    return [rows_of(read_layer(spark, path, schema).collect()) for path, schema in ((layout.silver, retail.SILVER_SCHEMA), (layout.daily_revenue, jobs.DAILY_SCHEMA))]


def test_a_stopped_replacement_is_completed(spark, tmp_path, monkeypatch):
    schema = read_layer(spark, str(tmp_path), retail.SILVER_SCHEMA).select("transaction_id", "quantity", "order_month").schema
    path = str(tmp_path / "t")
    upsert = lambda rows, name: upsert_partitioned(
        spark, spark.createDataFrame(rows, schema), path, schema, "transaction_id", "order_month", str(tmp_path / name)
    )
    upsert([("a", 1, "2025-01"), ("b", 1, "2025-01"), ("c", 1, "2025-02")], "s0")
    replace = tables._replace_from

    def stop(spark, path, *rest):
        # What is left if Spark has taken a month's old files away and not yet moved the new ones in.
        spark.createDataFrame([], "transaction_id string, quantity int").write.mode("overwrite").parquet(f"{path}/order_month=2025-01")
        raise RuntimeError("stopped")

    monkeypatch.setattr(tables, "_replace_from", stop)
    with pytest.raises(RuntimeError):
        upsert([("a", 2, "2025-01")], "s1")
    monkeypatch.setattr(tables, "_replace_from", replace)
    upsert([("d", 1, "2025-03")], "s2")
    assert sorted(map(tuple, read_layer(spark, path, schema).collect())) == [("a", 2, "2025-01"), ("b", 1, "2025-01"), ("c", 1, "2025-02"), ("d", 1, "2025-03")]


def test_an_increment_counts_only_its_batches(spark, tmp_path):
    layout = jobs.Layout.under(str(tmp_path))
    deliver(spark, layout, delivered(spark, "b1", 1, [("a", 1, 5), ("b", 1, 5), ("c", 1, 5)]))
    assert jobs.silver_job(spark, layout.bronze, layout.silver, layout.quarantine, CLOCK).silver.count() == 3
    deliver(spark, layout, delivered(spark, "b2", 2, [("a", 5, 5), ("b", 5, 5)]), delivered(spark, "b3", 3, [("a", -1, 5), ("b", 6, 5)]))
    ids = jobs.unseen_batches(read_layer(spark, layout.bronze, retail.BRONZE_SCHEMA), read_layer(spark, layout.silver, retail.SILVER_SCHEMA))
    assert ids == ["b2", "b3"]
    for _ in range(2):
        run = jobs.silver_job(spark, layout.bronze, layout.silver, layout.quarantine, CLOCK, ids)
        # The newest named version of "a" is rejected, so its row in Silver stays as it was.
        assert {r.transaction_id: r.quantity for r in run.silver.collect()} == {"a": 1, "b": 6, "c": 1}
        assert run.duplicates_removed == 2 and read_layer(spark, layout.quarantine, retail.QUARANTINE_SCHEMA).count() == 1


def test_erased_customers_leave_every_layer(spark, tmp_path):
    layout = jobs.Layout.under(str(tmp_path))
    kept = delivered(spark, "b1", 1, [("a", 1, 5), ("a", 1, 5), ("r", -1, 5)])
    gone = delivered(spark, "b2", 2, [("d", 1, 9), ("s", -1, 9)]).withColumn("customer_id", F.lit(" c2 "))
    nobody = delivered(spark, "b2", 2, [("n", 1, 9)]).withColumn("customer_id", F.lit(None).cast("string"))
    deliver(spark, layout, kept, gone, nobody)
    jobs.silver_job(spark, layout.bronze, layout.silver, layout.quarantine, CLOCK)
    counts = [{r.layer: tuple(r)[1:] for r in jobs.erase_customers(spark, layout, ["C2"], CLOCK).collect()} for _ in range(2)]
    assert counts[0] == {"bronze": (6, 4), "quarantine": (3, 2), "silver": (2, 1), "daily_revenue": (2, 1), "product_performance": (1, 1), "customer_ltv": (2, 1)}
    assert counts[1] == {layer: (after, after) for layer, (_, after) in counts[0].items()}
    assert rows_of(read_layer(spark, layout.bronze, retail.BRONZE_SCHEMA).collect()) == rows_of(kept.unionByName(nobody).collect())


def test_a_rolled_back_batch_can_be_delivered_again(spark, tmp_path):
    layout = jobs.Layout.under(str(tmp_path))
    first = delivered(spark, "b1", 1, [("a", 1, 5), ("b", 1, 5)])
    faulty = delivered(spark, "b2", 2, [("a", 3, 5), ("c", 1, 5), ("d", -1, 5)])
    last = delivered(spark, "b3", 3, [("b", 4, 5)])
    deliver(spark, layout, first, faulty, last)
    jobs.silver_job(spark, layout.bronze, layout.silver, layout.quarantine, CLOCK)
    for _ in range(2):
        silver = repairs.rollback_batches(spark, layout, ["b2"], CLOCK)
        assert {r.transaction_id: r.quantity for r in silver.collect()} == {"a": 1, "b": 4}
        assert rows_of(read_layer(spark, layout.bronze, retail.BRONZE_SCHEMA).collect()) == rows_of(first.unionByName(last).collect())
        assert read_layer(spark, layout.quarantine, retail.QUARANTINE_SCHEMA).count() == 0
    assert {r[0] for r in jobs.loaded_batches(spark, layout.bronze).collect()} == {"b1", "b3"}
    files = spark.createDataFrame([(1, "f", "b2", "shop", CLOCK, 0)], "file_id long, file_name string, batch_id string, feeder string, delivered_at timestamp, size_bytes long")
    lines = spark.createDataFrame([(1, 1, "header"), (1, 2, "a,C1,P1")], "file_id long, line_no int, line string")
    assert jobs.bronze_job(spark, files, lines, layout.bronze, CLOCK).count() == 1
    assert {r[0] for r in jobs.loaded_batches(spark, layout.bronze).collect()} == {"b1", "b2", "b3"}


def test_rollback_restores_months_without_another_shuffle(spark, tmp_path, monkeypatch):
    layout = jobs.Layout.under(str(tmp_path))
    deliver(spark, layout, delivered(spark, "b1", 1, [("a", 1, 5), ("b", 1, 5)]), delivered(spark, "b2", 2, [("a", 3, 5)]))
    jobs.silver_job(spark, layout.bronze, layout.silver, layout.quarantine, CLOCK)
    shuffled, lay_out = [], tables.for_partitioned_write
    monkeypatch.setattr(tables, "for_partitioned_write", lambda df, name, within=(): shuffled.append(name) or lay_out(df, name, within))
    silver = repairs.rollback_batches(spark, layout, ["b2"], CLOCK)
    assert {r.transaction_id: r.quantity for r in silver.collect()} == {"a": 1, "b": 1}
    assert retail.SILVER_PARTITION not in shuffled


def test_products_are_named_after_the_catalogue(spark):
    # Made-up products: two share a name in different letter case.
    listed = [("p1", "Pan", "home"), ("p2", "Pot ", "home"), ("p3", "Cup", "bar"), ("p4", "cup", "home")]
    catalogue = spark.createDataFrame(listed, "product_id string, product_name string, category string")
    given = [("p1", "pan", None), ("p1", "Pan", "home"), (None, " POT", "x"), (None, "Cup", "bar"), (None, None, "x"), ("p9", "Pan", "x")]
    silver = spark.createDataFrame(given, "product_id string, product_name string, category string")
    found = {tuple(r) for r in repairs.catalogued(silver, catalogue).collect()}
    assert found == {
        ("p1", "Pan", "home", True), ("p1", "Pan", "home", False), ("p2", "Pot ", "home", True), (None, "Cup", "bar", False),
        (None, None, "x", False), ("p9", "Pan", "x", False),
    }
