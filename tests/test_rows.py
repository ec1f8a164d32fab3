"""Dedup, verdict rules, enrichment, money rounding and segments on hand-built rows.

Rows here are made up for the tests.
"""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from rowgate.functions import columns as C
from rowgate.functions.money import cents, half_up_div, mean_money, money, money_total
from rowgate.operators.keyed import dedup_latest, upsert_frames
from rowgate.operators.rules import accepted_rows, classify, rejected_rows, with_reason
from rowgate.plans import retail

T1 = datetime(2025, 1, 1, tzinfo=timezone.utc)
T2 = datetime(2025, 1, 2, tzinfo=timezone.utc)


def bronze_row(tid="t1", cust="C1", qty=1, amount=10.0, pay="paypal", country="FR", date="2025-01-01T10:00:00",
               ts=T1, src="a.csv", batch="b1", name="P"):
    return (tid, cust, "P1", name, "Cat", qty, amount, amount, "EUR", pay, country, date, False, src, ts, batch)


def frame(spark, rows):
    return spark.createDataFrame(rows, retail.BRONZE_SCHEMA)


def test_dedup_keeps_latest_and_every_null_key(spark):
    rows = [bronze_row(ts=T1), bronze_row(ts=T2, qty=2), bronze_row(tid=None), bronze_row(tid=None), bronze_row(tid=None)]
    out = dedup_latest(frame(spark, rows)).collect()
    assert len(out) == 4
    assert [r.quantity for r in out if r.transaction_id == "t1"] == [2]


def test_dedup_tie_break_ignores_partitioning(spark):
    rows = [bronze_row(src="a.csv", name=n) for n in ("x", "z", None, "y")] + [bronze_row(src="b.csv", name="a")]
    df = frame(spark, rows)
    winners = {dedup_latest(df.repartition(k)).collect()[0].product_name for k in (1, 3, 7)}
    assert winners == {"a"}
    same_file = frame(spark, [bronze_row(name=n) for n in ("x", "z", None, "y")])
    assert {dedup_latest(same_file.repartition(k)).collect()[0].product_name for k in (1, 2, 5)} == {"z"}


def test_dedup_ids_compare_as_exact_text(spark):
    rows = [bronze_row(tid="t1"), bronze_row(tid="T1"), bronze_row(tid="t1 ")]
    assert dedup_latest(frame(spark, rows)).count() == 3


def test_rules_first_match_and_null_fallthrough(spark):
    rows = [
        bronze_row(tid="a", qty=-1, country=None),
        bronze_row(tid="b", qty=None),
        bronze_row(tid="c", pay=""),
        bronze_row(tid="d", pay=None),
        bronze_row(tid="e", country="  "),
        bronze_row(tid="f", amount=float("nan")),
        bronze_row(tid="g", cust=None, qty=0),
        bronze_row(tid="h", amount=0.0),
    ]
    classified = with_reason(classify(frame(spark, rows), retail.verdict_rules()), retail.verdict_rules())
    got = {r.transaction_id: (r.dq_status, r.reason) for r in classified.collect()}
    assert got == {
        "a": ("REJECTED", "quantity_not_positive"),
        "b": ("VALID", "none"),
        "c": ("FLAGGED", "payment_empty"),
        "d": ("FLAGGED", "payment_null"),
        "e": ("VALID", "none"),
        "f": ("VALID", "none"),
        "g": ("REJECTED", "customer_id_null"),
        "h": ("REJECTED", "total_amount_not_positive"),
    }


def test_literal_payment_rule_lets_null_through(spark):
    rows = [bronze_row(tid="c", pay=""), bronze_row(tid="d", pay=None)]
    literal = classify(frame(spark, rows), retail.verdict_rules(null_payment_is_missing=False))
    got = {r.transaction_id: r.dq_status for r in literal.collect()}
    assert got == {"c": "FLAGGED", "d": "VALID"}
    enriched = retail.enrich_rows(literal, T1, null_payment_is_missing=False)
    assert {r.transaction_id: r.payment_clean for r in enriched.collect()} == {"c": "unknown", "d": None}


def test_split_keeps_every_row_once(spark):
    rows = [bronze_row(tid=str(i), qty=(i % 3) - 1, pay=None if i % 4 == 0 else "paypal") for i in range(20)]
    classified = classify(frame(spark, rows), retail.verdict_rules())
    assert rejected_rows(classified).count() + accepted_rows(classified).count() == 20


def test_enrich_parses_dates_and_cleans(spark):
    rows = [
        bronze_row(tid="a", date="2025-03-31T23:59:59", country=" fr ", pay=""),
        bronze_row(tid="b", date="2025-03-31 23:59:59.25", country=""),
        bronze_row(tid="c", date="2025-02-30", pay=None),
        bronze_row(tid="d", date="not-a-date"),
        bronze_row(tid="e", date="2025-12-31"),
        bronze_row(tid="f", date="31/12/2025 10:00"),
        bronze_row(tid="g", date="2025-13-45T10:00:00", qty=-3),
        bronze_row(tid="h", date=None),
        bronze_row(tid="i", date="2025-01-01T24:00:00"),
    ]
    df = classify(frame(spark, rows), retail.verdict_rules()).withColumn("dq_status", F.lit("VALID"))
    out = {r.transaction_id: r for r in retail.enrich_rows(df, T2).collect()}
    assert out["a"].order_timestamp == datetime(2025, 3, 31, 23, 59, 59)
    assert (out["a"].order_date_key, out["a"].order_month, out["a"].country_clean, out["a"].payment_clean) == (
        "2025-03-31", "2025-03", "FR", "unknown")
    assert out["b"].order_timestamp == datetime(2025, 3, 31, 23, 59, 59, 250000) and out["b"].country_clean == ""
    assert out["c"].order_timestamp is None and out["c"].order_date_key is None and out["c"].payment_clean == "unknown"
    assert out["e"].order_timestamp == datetime(2025, 12, 31) and out["e"].order_month == "2025-12"
    for k in ("d", "f", "g", "h", "i"):
        assert out[k].order_timestamp is None and out[k].order_month is None
    assert out["g"].quantity_abs == 3
    assert out["a"]._processed_at == datetime(2025, 1, 2)


def test_country_normalisation_is_idempotent(spark):
    df = spark.createDataFrame([(" fr",), ("FR ",), ("  ",), (None,), ("ma",)], "c string")
    once = df.select(C.normalize_country("c").alias("c"))
    twice = once.select(C.normalize_country("c").alias("c"))
    assert [r.c for r in once.collect()] == [r.c for r in twice.collect()] == ["FR", "FR", "", None, "MA"]


def test_money_is_exact_and_half_up(spark):
    df = spark.createDataFrame([(1.00,), (1.01,), (None,), (float("nan"),)], "a double")
    r = df.agg(money_total("a").alias("s")).select(money("s").alias("sum"), mean_money("s").alias("mean"), "s.amounts").collect()[0]
    assert (r.sum, r.mean, r.amounts) == (2.01, 1.01, 2)
    neg = spark.createDataFrame([(-1.00,), (-1.01,)], "a double")
    r = neg.agg(money_total("a").alias("s")).select(mean_money("s").alias("m")).collect()[0]
    assert r.m == -1.01
    assert spark.createDataFrame([(26.39,), (1.005,)], "a double").select(cents("a").alias("c")).collect() == [
        (2639,), (101,)]


def test_half_up_division_exact(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (7, 3), (1, 3), (2**60 + 1, 2)], "n bigint, d bigint")
    assert [r.q for r in df.select(half_up_div("n", "d").alias("q")).collect()] == [3, -3, 2, 0, 2**59 + 1]


def test_segments(spark):
    df = spark.createDataFrame([(5000.01,), (5000.0,), (1000.0,), (200.0,), (None,), (200.01,)], "c double")
    labels = [r.s for r in df.select(C.segment_label("c").alias("s")).collect()]
    assert labels == ["VIP", "Regular", "Occasional", "One-time", "One-time", "Occasional"]


def test_upsert_frames_replaces_and_keeps(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    source = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v int")
    assert sorted(upsert_frames(target, source, "k").collect()) == [("a", 1), ("b", 20), ("c", 30)]
