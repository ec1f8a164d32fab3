"""Property tests: exact arithmetic and date parsing against Python's decimal and datetime.

Each generated list runs as one Spark job. The date texts are made up for the tests.
"""

import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rowgate.functions import columns as C
from rowgate.functions.money import cents, half_up_div, ratio_text, scaled_ratio

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def half_up(n: int, d: int) -> int:
    return int((Decimal(n) / Decimal(d)).quantize(Decimal(1), rounding=ROUND_HALF_UP))


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(1, 10**6)), min_size=1, max_size=200))
def test_half_up_division(spark, pairs):
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = [r.q for r in df.select(half_up_div("n", "d").alias("q")).collect()]
    assert got == [half_up(n, d) for n, d in pairs]


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**9)), min_size=1, max_size=200))
def test_rates_and_percent_text(spark, pairs):
    pairs = [(min(m, t), t) for m, t in pairs]
    df = spark.createDataFrame(pairs, "m bigint, t bigint")
    rows = df.select(scaled_ratio("m", "t", 4).alias("rate"), ratio_text("m", "t").alias("pct")).collect()
    for (m, t), r in zip(pairs, rows):
        basis = half_up(m * 10000, t)
        assert r.rate == basis / 10000
        assert r.pct == f"{basis // 100}.{basis % 100:02d}"


@SETTINGS
@given(st.lists(st.decimals(min_value=-10**6, max_value=10**6, places=2, allow_nan=False), min_size=1, max_size=200))
def test_cents_of_two_decimal_amounts(spark, amounts):
    df = spark.createDataFrame([(float(a),) for a in amounts], "a double")
    got = [r.c for r in df.select(cents("a").alias("c")).collect()]
    assert got == [int(a * 100) for a in amounts]


PATTERN = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?)?")


def python_parse(text):
    if text is None or not PATTERN.fullmatch(text):
        return None
    try:
        base = datetime(int(text[0:4]), int(text[5:7]), int(text[8:10]))
    except ValueError:
        return None
    if len(text) == 10:
        return base
    micros = int((text[20:26] + "000000")[:6]) if len(text) > 19 else 0
    return base + timedelta(hours=int(text[11:13]), minutes=int(text[14:16]), seconds=int(text[17:19]), microseconds=micros)


def digits(n):
    return st.text("0123456789", min_size=n, max_size=n)


def date_texts():
    structured = st.tuples(
        digits(4), digits(2), digits(2), st.sampled_from(["", "T", " ", "t", "/"]), digits(2), digits(2), digits(2),
        st.sampled_from(["", ".5", ".123456", ".1234567", "."]),
    ).map(lambda p: f"{p[0]}-{p[1]}-{p[2]}" + ("" if p[3] == "" else f"{p[3]}{p[4]}:{p[5]}:{p[6]}{p[7]}"))
    trailing = structured.map(lambda t: t + "\n")
    return st.one_of(structured, trailing, st.text(max_size=25), st.none())


@SETTINGS
@given(st.lists(date_texts(), min_size=1, max_size=200))
def test_order_date_parsing(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(
        C.parse_order_timestamp("t").alias("ts"), C.day_key("t").alias("day"), C.month_key("t").alias("month")
    ).collect()
    for text, r in zip(texts, rows):
        expected = python_parse(text)
        assert r.ts == expected, text
        assert r.day == (text[:10] if expected else None)
        assert r.month == (text[:7] if expected else None)


FIELD = st.text(alphabet=st.sampled_from(list('ab ,"é;\'x1')), max_size=8)


def _greatest_key(row, cols):
    """Order where NULL loses and NaN is the greatest double."""
    out = []
    for v in (row[c] for c in cols):
        if v is None:
            out.append((0, 0))
        elif isinstance(v, float) and v != v:
            out.append((2, 0))
        else:
            out.append((1, v))
    return tuple(out)


SMALL_ROW = st.tuples(
    st.sampled_from(["t1", "t2", "T1", None]),
    st.sampled_from(["C1", "C2", None]),
    st.sampled_from([1, -1, None]),
    st.sampled_from([1.0, float("nan"), None]),
    st.sampled_from(["a.csv", "b.csv"]),
    st.sampled_from([datetime(2025, 1, 1), datetime(2025, 1, 2)]),
    st.sampled_from(["b1", "b2", None]),
)


@SETTINGS
@given(st.lists(SMALL_ROW, min_size=1, max_size=120))
def test_dedup_keeps_the_greatest_row_per_key(spark, rows):
    from rowgate.operators.keyed import dedup_latest

    names = ["transaction_id", "customer_id", "quantity", "total_amount", "_source_file", "_ingestion_timestamp", "_batch_id"]
    schema = "transaction_id string, customer_id string, quantity int, total_amount double, _source_file string, _ingestion_timestamp timestamp, _batch_id string"
    df = spark.createDataFrame(rows, schema).repartition(3)
    got = [tuple(r) for r in dedup_latest(df).collect()]
    dicts = [dict(zip(names, r)) for r in rows]
    order = ["_ingestion_timestamp", "_source_file", "customer_id", "quantity", "total_amount", "_batch_id"]
    winners = {}
    for d in dicts:
        k = d["transaction_id"]
        if k is not None and (k not in winners or _greatest_key(d, order) > _greatest_key(winners[k], order)):
            winners[k] = d
    expected = [tuple(d[n] for n in names) for d in winners.values()]
    expected += [tuple(d[n] for n in names) for d in dicts if d["transaction_id"] is None]

    def norm(t):
        return tuple("NaN" if isinstance(v, float) and v != v else v for v in t)

    assert sorted(map(norm, got), key=repr) == sorted(map(norm, expected), key=repr)


ROW2 = st.tuples(st.sampled_from(["r", "s", None]), st.sampled_from(["b1", "b2"]))


@SETTINGS
@given(st.lists(ROW2, max_size=60), st.lists(ROW2, max_size=30))
def test_multiset_difference_matches_counter(spark, incoming, stored):
    from collections import Counter

    from rowgate.sources import tables

    schema = "x string, b string"
    chunk = tables.COPY_CHUNK
    tables.COPY_CHUNK = 4
    try:
        out = tables.multiset_difference(
            spark.createDataFrame(incoming, schema), spark.createDataFrame(stored, schema), ["x", "b"]
        ).collect()
    finally:
        tables.COPY_CHUNK = chunk
    assert Counter(tuple(r) for r in out) == Counter(incoming) - Counter(stored)
