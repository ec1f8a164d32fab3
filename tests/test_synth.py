"""Positions, copy chains, generation and fault injection, checked against brute force."""

import math

from pyspark.sql import functions as F

from table_helpers import data_dir
from rowgate.operators.ordering import with_positions
from rowgate.operators.synth import copy_sources, inject_duplicates, inject_sign_errors, synthesize_transactions, uniform
from rowgate.plans import queries as Q


def within(count, n, p, sigmas=4.0):
    se = math.sqrt(p * (1 - p) / n)
    return abs(count / n - p) <= sigmas * se


def test_positions_match_a_sorted_list(spark):
    rows = [(i % 37, f"k{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "v int, k string").repartition(7)
    got = with_positions(df, [F.col("v").desc(), F.col("k").asc()]).collect()
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert sorted((r.position, r.v, r.k) for r in got) == [(i + 1, v, k) for i, (v, k) in enumerate(expected)]


def test_copy_sources_cross_blocks_like_a_sequential_scan(spark):
    n, rate, seed = 5000, 0.3, 7
    ids = spark.range(1, n + 1, numPartitions=5).withColumnRenamed("id", "pos")
    is_copy = (F.col("pos") > 1) & (uniform(seed, "copy", F.col("pos")) < rate)
    flags = dict(ids.select("pos", is_copy.alias("c")).collect())
    got = dict(copy_sources(ids, "pos", is_copy, block_rows=64).collect())
    last, expected = None, {}
    for pos in range(1, n + 1):
        if not flags[pos]:
            last = pos
        expected[pos] = last
    assert got == expected


def test_synthesized_rows_follow_the_draws(spark):
    cat = Q.read(spark, data_dir("sf0.01"), "catalogue")
    n = 20000
    a = synthesize_transactions(spark, cat, n, seed=5).cache()
    rows = a.collect()
    assert len(rows) == n
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = synthesize_transactions(spark, cat, n, seed=5).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(rows, key=repr) == sorted(b, key=repr)
    assert within(sum(r.quantity < 0 for r in rows), n, 0.05 * 0.98 + 0.05 * 0.02, 5)
    assert within(sum(r.payment_method == "" for r in rows), n, 0.2)
    assert within(sum(r.country is None for r in rows), n, 1 / 7)
    assert within(sum(bool(r.is_returned) for r in rows), n, 0.08)
    assert all(1 <= abs(r.quantity) <= 5 and r.currency == "EUR" for r in rows)
    assert all(round(r.unit_price * abs(r.quantity), 2) == r.total_amount for r in rows)
    assert all(1 <= int(r.customer_id[1:]) <= 500 and len(r.customer_id) == 6 for r in rows)
    assert min(r.order_date for r in rows) >= "2024-01-01T00:00:00" and max(r.order_date for r in rows) <= "2024-06-29T23:59:00"
    assert all(r.order_date.endswith(":00") and r.order_date[10] == "T" for r in rows)
    ids = [r.transaction_id for r in rows]
    assert within(len(ids) - len(set(ids)), n, 0.02)
    prices = {r.product_id: r.list_price for r in cat.collect()}
    assert all(prices[r.product_id] == r.unit_price for r in rows)


def test_sign_errors_only_touch_quantity(spark):
    silver = Q.silver(spark, data_dir("sf0.01"))
    out = inject_sign_errors(silver, 0.05, seed=3)
    joined = (
        silver.select("transaction_id", F.col("quantity").alias("q0"))
        .join(out.select("transaction_id", F.col("quantity").alias("q1")), "transaction_id")
        .collect()
    )
    eligible = [r for r in joined if r.q0 is not None and r.q0 != 0]
    flipped = [r for r in eligible if r.q1 == -r.q0]
    assert all(r.q1 in (r.q0, None if r.q0 is None else -r.q0) for r in joined)
    assert within(len(flipped), len(eligible), 0.05)
    assert out.count() == silver.count()
    assert out.drop("quantity").exceptAll(silver.drop("quantity")).count() == 0


def test_duplicates_copy_the_previous_output_row(spark):
    silver = Q.silver(spark, data_dir("sf0.01"))
    ordered = sorted(silver.collect(), key=lambda r: r.transaction_id)
    out = sorted(inject_duplicates(silver, 0.02, seed=9).collect(), key=lambda r: r.row_id)
    assert [r.row_id for r in out] == list(range(1, len(ordered) + 1))
    copies = 0
    for i, r in enumerate(out):
        body = tuple(r)[1:]
        if body == tuple(ordered[i]):
            continue
        assert i > 0 and body == tuple(out[i - 1])[1:]
        copies += 1
    assert within(copies, len(out), 0.02)
