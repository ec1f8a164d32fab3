"""Landing CSV lines: strict field typing, lineage, malformed lines.

The lines are made up for the tests.
"""

from datetime import datetime, timezone
from rowgate.sources import landing

HEADER = "transaction_id,customer_id,product_id,product_name,category,quantity,unit_price,total_amount,currency,payment_method,country,order_date,is_returned"
HEADER_V2 = HEADER + ",coupon_code"


def tables(spark, lines_by_file):
    files, lines = [], []
    for fid, (name, batch, body) in enumerate(lines_by_file, start=1):
        files.append((fid, name, batch, "shopfeed-v1", datetime(2025, 12, fid, tzinfo=timezone.utc), 0))
        for no, line in enumerate(body, start=1):
            lines.append((fid, no, line))
    f = spark.createDataFrame(files, "file_id bigint, file_name string, batch_id string, feeder string, delivered_at timestamp, size_bytes bigint")
    l = spark.createDataFrame(lines, "file_id bigint, line_no int, line string")
    return f, l


BODY = [
    HEADER,
    't1,C1,P1,"Desk, ""oak""",Furniture,2,10.5,21.0,EUR,paypal,FR,2025-01-01T10:00:00,True',
    "t2,C2,P2,Lamp,Home,x,NaN,1e2,EUR,,fr ,2025-01-01,yes",
    "",
    "t3,C3,P3,Mouse,Tech,+3,12,99,36.0,EUR,paypal,DE,2025-01-02T00:00:00,false",
    "t4,C4,P4,Short,Tech,1,2.0,2.0,EUR",
    't5,C5,P5,"",Tech,99999999999,1.5 ,-2.0,EUR,crypto,MA,2025-01-03T00:00:00,FALSE',
]


def test_csv_scan_binds_by_position_with_strict_types(spark):
    f, l = tables(spark, [("landing/a.csv", "batch_1", BODY)])
    rows = {r.line_no: r for r in landing.csv_scan(f, l).collect()}
    assert sorted(rows) == [2, 3, 5, 6, 7]
    r = rows[2]
    assert (r.product_name, r.quantity, r.unit_price, r.total_amount, r.is_returned) == ('Desk, "oak"', 2, 10.5, 21.0, True)
    r = rows[3]
    assert r.quantity is None and r.unit_price != r.unit_price and r.total_amount == 100.0
    assert r.payment_method is None and r.country == "fr " and r.is_returned is None
    r = rows[5]
    assert (r.quantity, r.unit_price, r.total_amount, r.currency, r.country) == (3, 12.0, 99.0, "36.0", "paypal")
    r = rows[6]
    assert (r.quantity, r.currency, r.payment_method, r.is_returned) == (1, "EUR", None, None)
    r = rows[7]
    assert (r.product_name, r.quantity, r.unit_price, r.total_amount, r.is_returned) == (None, None, None, -2.0, False)


def test_lineage_and_repeats(spark):
    body = [HEADER, "t1,C1,P1,A,B,1,1.0,1.0,EUR,paypal,FR,2025-01-01,False"] * 1
    body = body + [body[1]]
    f, l = tables(spark, [("landing/a.csv", "batch_1", body), ("landing/b.csv", "batch_2", [HEADER])])
    clock = datetime(2026, 1, 1, tzinfo=timezone.utc)
    out = landing.bronze_rows(f, l, clock).collect()
    assert len(out) == 2
    assert {(r._source_file, r._batch_id, r._ingestion_timestamp) for r in out} == {("landing/a.csv", "batch_1", datetime(2026, 1, 1))}
    delivered = landing.bronze_rows(f, l, None).collect()
    assert {r._ingestion_timestamp for r in delivered} == {datetime(2025, 12, 1)}


def test_malformed_lines(spark):
    v2 = [HEADER_V2, "t9,C9,P9,A,B,1,1.0,1.0,EUR,paypal,FR,2025-01-01,False,SAVE10"]
    f, l = tables(spark, [("landing/a.csv", "batch_1", BODY), ("landing/b.csv", "batch_2", v2)])
    got = {(r.file_name, r.line_no): r for r in landing.malformed_lines(f, l).collect()}
    assert sorted(got) == [("landing/a.csv", 3), ("landing/a.csv", 5), ("landing/a.csv", 6), ("landing/a.csv", 7)]
    assert got[("landing/a.csv", 3)].bad_columns == ["quantity", "is_returned"]
    assert (got[("landing/a.csv", 5)].field_count, got[("landing/a.csv", 5)].expected_fields) == (14, 13)
    assert got[("landing/a.csv", 6)].field_count == 9 and got[("landing/a.csv", 6)].bad_columns == []
    assert got[("landing/a.csv", 7)].bad_columns == ["quantity", "unit_price"]
