"""Histories, profiles, drift, cohorts and the catalogue: reference SQL, laws and odd rows."""

import math

import pytest

from rowgate.functions.money import money, money_total
from rowgate.operators import audit, marts
from rowgate.operators.history import version_history
from rowgate.operators.profiling import column_profile
from rowgate.plans import insight, queries
from table_helpers import data_dir, duck, norm


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query", insight.REFERENCE_SQL, ids=lambda q: q.__name__)
def test_query_matches_its_reference_sql(spark, folder, query):
    got = query(spark, data_dir(folder))
    cursor = duck(data_dir(folder)).execute(insight.REFERENCE_SQL[query])
    assert got.columns == [c[0] for c in cursor.description]
    # The first columns identify a row; sums of doubles may differ in their last digits.
    order = lambda rows: sorted((tuple(map(norm, r)) for r in rows), key=lambda r: repr(r[:3]))
    actual, expected = order(got.collect()), order(cursor.fetchall())
    assert len(actual) == len(expected) > 0
    for a, b in zip(actual, expected):
        assert all(map(close, a, b)), (a, b)


def rows(spark, schema, values):
    return spark.createDataFrame(values, schema)


def test_a_value_that_returns_is_a_new_version(spark):
    # Made-up deliveries: (id, day, file, price, note).
    given = [
        ("a", 1, "f", 1.0, "x"), ("a", 2, "f", math.nan, None), ("a", 3, "f", math.nan, None), ("a", 4, "f", 1.0, "x"),
        ("a", 4, "e", 9.0, "loses"), ("a", 4, "f", 1.0, "x"), ("b", 2, "f", None, None), (None, 1, "f", 1.0, "x"), (None, 2, "f", 2.0, "x"),
    ]
    df = rows(spark, "transaction_id string, day int, _source_file string, price double, note string", given)
    df = df.selectExpr("transaction_id", "price", "note", "make_timestamp(2025, 3, day, 0, 0, 0) _ingestion_timestamp", "_source_file")
    found = version_history(df, ["transaction_id", "price", "note"]).orderBy("transaction_id", "version").collect()
    days = [(r.transaction_id, r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current, r.changed_columns) for r in found]
    both = ["price", "note"]
    assert days == [("a", 1, 1, 2, False, []), ("a", 2, 2, 4, False, both), ("a", 3, 4, None, True, both), ("b", 1, 2, None, True, [])]
    assert version_history(df.limit(0), ["transaction_id", "price", "note"]).count() == 0


def test_profile_of_odd_columns(spark):
    schema = "words string, size double, flag boolean, nothing string"
    given = [(f"w{k % 12:02d}", float(k), None, None) for k in range(1, 201)] + [("", math.nan, True, None), ("  ", -0.0, True, None), (None, 0.0, False, None)]
    found = {r.column_name: r for r in column_profile(rows(spark, schema, given).repartition(5)).collect()}
    words, size, flag, nothing = (found[c] for c in ("words", "size", "flag", "nothing"))
    assert (words.row_count, words.null_count, words.distinct_count, words.blank_count) == (203, 1, 14, 2)
    assert words.top_values == [f"w{k:02d}" for k in [*range(1, 9), 0, 9]] and words.positive_count is None
    # 202 values are neither NULL nor NaN, so the third and the 200th reach 1 and 99 percent.
    assert (size.distinct_count, size.positive_count, size.min_value, size.p01, size.p99, size.max_value) == (202, 201, 0.0, 1.0, 198.0, 200.0)
    assert (flag.null_count, flag.distinct_count, flag.top_values) == (200, 2, None)
    assert (nothing.null_count, nothing.distinct_count, nothing.top_values) == (203, 0, [])
    empty = column_profile(rows(spark, schema, []))
    assert {tuple(r) for r in empty.select("column_name", "row_count", "p01").collect()} == {(c, 0, None) for c in found}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cohorts_add_up(spark, folder):
    valid = queries.valid_silver(spark, data_dir(folder)).filter("order_timestamp is not null")
    found = marts.cohort_retention(valid).collect()
    starts = [r for r in found if r.months_since == 0]
    assert all(r.active_customers == r.cohort_size and r.retention_rate == 100.0 for r in starts)
    assert len(starts) == len({r.cohort_month for r in found})
    total = valid.agg(money_total("total_amount").alias("t")).select(money("t")).first()[0]
    assert sum(r.cohort_size for r in starts) == valid.select("customer_id").distinct().count()
    assert math.isclose(sum(r.revenue or 0.0 for r in found), total, rel_tol=1e-12)
    assert marts.cohort_retention(valid.limit(0)).count() == 0


def test_products_that_disagree_with_the_catalogue(spark):
    # Made-up products: one spelled in two ways, one correct, one unknown, one without an id.
    given = [("p1", "Pan", "home", "VALID"), ("p1", "pan", "home", "VALID"), ("p1", None, None, "FLAGGED"), ("p2", "Pot", "home", "VALID"),
             ("p3", "Cup", "home", "FLAGGED"), (None, "Pan", "home", "VALID")]
    silver = rows(spark, "product_id string, product_name string, category string, dq_status string", given)
    listed = rows(spark, "product_id string, product_name string, category string", [("p1", "Pan", "home"), ("p2", "Pot", "home"), ("p4", "Jar", "home")])
    found = {tuple(r) for r in marts.catalogue_conformance(silver, listed).collect()}
    assert found == {("p1", True, 3, 2, 1, 2), ("p3", False, 1, None, None, 0), (None, False, 1, None, None, 1)}
    assert marts.catalogue_conformance(silver, listed.limit(0)).count() == 4 and marts.catalogue_conformance(silver.limit(0), listed).count() == 0


def test_charges_close_to_midnight_are_compared(spark):
    # Made-up orders: (id, product, amount, time).
    given = [("a", "p", 5.0, "01 23:55:00"), ("b", "p", 5.001, "02 00:04:59.9"), ("c", "p", 5.0, "02 00:15:00"), ("d", "q", 5.0, "02 00:04:00"),
             ("e", "p", 5.0, "02 00:04:59.9"), ("f", None, 5.0, "02 00:04:00"), ("g", "p", None, "02 00:04:00"), ("h", "q", 1e30, "02 00:04:00"), ("i", "q", 1e30, "02 00:04:00")]
    df = rows(spark, "transaction_id string, product_id string, total_amount double, at string", given)
    silver = df.selectExpr("*", "cast('2025-01-' || at as timestamp) order_timestamp", "'c' customer_id", "cast(null as string) currency")
    found = {(r.transaction_id, r.previous_id, r.seconds_between, r.amount) for r in audit.double_charges(silver.repartition(3)).collect()}
    assert found == {("b", "a", 599, 5.0), ("e", "b", 0, 5.0), ("i", "h", 0, 1e30)}
    assert audit.double_charges(silver.limit(0)).count() == 0
