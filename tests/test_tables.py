"""Stored layers: keyed upsert across months, multiset appends, overwrite, evolution,
clustering. Rows are made up for the tests."""

import os
from datetime import datetime, timezone
from urllib.parse import unquote

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowgate.plans import jobs, retail
from rowgate.session import checkpointed
from rowgate.sources import tables
from rowgate.sources.tables import append_missing, overwrite_table, read_layer, upsert_partitioned

SCHEMA = T.StructType(
    [T.StructField("k", T.StringType()), T.StructField("v", T.IntegerType()), T.StructField("m", T.StringType())]
)


def upsert(spark, rows, path, tmp_path):
    src = spark.createDataFrame(rows, SCHEMA)
    upsert_partitioned(spark, src, path, SCHEMA, "k", "m", str(tmp_path / f"stage{len(os.listdir(tmp_path))}"))
    return sorted(read_layer(spark, path, SCHEMA).collect())


def test_upsert_moves_key_and_empties_month(spark, tmp_path):
    path = str(tmp_path / "t")
    assert upsert(spark, [("a", 1, "2025-01"), ("b", 2, "2025-02"), ("c", 3, None)], path, tmp_path) == [
        ("a", 1, "2025-01"), ("b", 2, "2025-02"), ("c", 3, None)]
    after = upsert(spark, [("a", 10, "2025-03"), ("c", 30, "2025-02")], path, tmp_path)
    assert after == [("a", 10, "2025-03"), ("b", 2, "2025-02"), ("c", 30, "2025-02")]
    months = read_layer(spark, path, SCHEMA).groupBy("m").count().collect()
    assert {r.m for r in months} == {"2025-02", "2025-03"}
    assert upsert(spark, [("a", 10, "2025-03"), ("c", 30, "2025-02")], path, tmp_path) == after


def test_large_upserts_do_what_small_ones_do(spark, tmp_path):
    stored = [("a", 1, "2025-01"), ("b", 2, "2025-02"), ("c", 3, None), ("d", 4, "2025-02"), (None, 5, "2025-04"), (None, 6, "2025-02")]
    for few in (0, 3, 100):
        path = str(tmp_path / f"t{few}")
        spark.createDataFrame(stored, SCHEMA).write.partitionBy("m").parquet(path)
        source = checkpointed(spark.createDataFrame([("a", 10, "2025-03"), ("b", 20, "2025-02"), ("c", 30, "2025-02"), ("e", 50, "2025-03")], SCHEMA))
        upsert_partitioned(spark, source, path, SCHEMA, "k", "m", str(tmp_path / f"large{few}"), few)
        expected = [("a", 10, "2025-03"), ("b", 20, "2025-02"), ("c", 30, "2025-02"), ("d", 4, "2025-02"), ("e", 50, "2025-03"), (None, 5, "2025-04"), (None, 6, "2025-02")]
        assert sorted(map(tuple, read_layer(spark, path, SCHEMA).collect()), key=repr) == sorted(expected, key=repr)


def test_month_key_stays_text(spark, tmp_path):
    path = str(tmp_path / "t")
    upsert(spark, [("a", 1, "2025-01")], path, tmp_path)
    assert dict(read_layer(spark, path, SCHEMA).dtypes)["m"] == "string"


QS = T.StructType([T.StructField("x", T.StringType()), T.StructField("b", T.StringType())])


def test_append_missing_is_a_multiset_difference(spark, tmp_path):
    path = str(tmp_path / "q")
    stored = spark.createDataFrame([("r", "b1"), ("s", "b1")], QS)
    stored.write.partitionBy("b").parquet(path)
    incoming = spark.createDataFrame([("r", "b1"), ("r", "b1"), ("r", "b1"), ("s", "b1"), ("t", "b2"), (None, "b2"), (None, "b2")], QS)
    append_missing(spark, incoming, path, QS, "b")
    got = sorted(read_layer(spark, path, QS).collect(), key=repr)
    assert sorted(got, key=repr) == sorted([("r", "b1")] * 3 + [("s", "b1"), ("t", "b2"), (None, "b2"), (None, "b2")], key=repr)
    append_missing(spark, incoming, path, QS, "b")
    assert read_layer(spark, path, QS).count() == 7


def test_overwrite_partitioned_drops_old_partitions(spark, tmp_path):
    path = str(tmp_path / "mart")
    old = spark.createDataFrame([("2024-01-01", 1), ("2024-01-02", 2)], "d string, n int")
    overwrite_table(old, path, partition="d")
    new = spark.createDataFrame([("2024-02-01", 5), (None, 6)], "d string, n int")
    overwrite_table(new, path, partition="d")
    back = spark.read.schema("n int, d string").parquet(path)
    assert sorted(back.collect(), key=repr) == sorted([(5, "2024-02-01"), (6, None)], key=repr)


def landing_tables(spark, files):
    f = spark.createDataFrame(
        [(i, n, b, feeder, datetime(2025, 12, i, tzinfo=timezone.utc), 0) for i, (n, b, feeder, _) in enumerate(files, 1)],
        "file_id bigint, file_name string, batch_id string, feeder string, delivered_at timestamp, size_bytes bigint",
    )
    lines = [(i, no, line) for i, (_, _, _, body) in enumerate(files, 1) for no, line in enumerate(body, 1)]
    return f, spark.createDataFrame(lines, "file_id bigint, line_no int, line string")


HEADER = "transaction_id,customer_id,product_id,product_name,category,quantity,unit_price,total_amount,currency,payment_method,country,order_date,is_returned"


def test_bronze_job_skips_loaded_batches_and_reruns_nothing(spark, tmp_path):
    bronze = str(tmp_path / "bronze")
    row = "t1,C1,P1,A,B,1,1.0,1.0,EUR,paypal,FR,2025-01-01,False"
    files = [("a.csv", "batch_1", "shopfeed-v1", [HEADER, row, row]), ("b.csv", "batch_1", "shopfeed-v1", [HEADER, row]),
             ("c.csv", "batch_2", "shopfeed-v1", [HEADER, row])]
    f, l = landing_tables(spark, files)
    clock = datetime(2026, 1, 1, tzinfo=timezone.utc)
    first = jobs.bronze_job(spark, f.filter("batch_id = 'batch_1'"), l, bronze, clock)
    assert first.count() == 3
    second = jobs.bronze_job(spark, f, l, bronze, clock)
    assert second.count() == 1 and second.collect()[0]._batch_id == "batch_2"
    assert jobs.bronze_job(spark, f, l, bronze, clock).count() == 0
    assert read_layer(spark, bronze, retail.BRONZE_SCHEMA).count() == 4


def test_append_evolving_admits_new_column(spark, tmp_path):
    bronze = str(tmp_path / "bronze")
    row = "t1,C1,P1,A,B,1,1.0,1.0,EUR,paypal,FR,2025-01-01,False"
    f1, l1 = landing_tables(spark, [("a.csv", "batch_1", "shopfeed-v1", [HEADER, row])])
    clock = datetime(2026, 1, 1, tzinfo=timezone.utc)
    jobs.bronze_job(spark, f1, l1, bronze, clock)
    f2, l2 = landing_tables(spark, [("a.csv", "batch_1", "shopfeed-v1", [HEADER, row]),
                                    ("v2.csv", "batch_2", "shopfeed-v2", [HEADER + ",coupon_code", row + ",SAVE10", row + ","])])
    out = jobs.append_evolving(spark, f2, l2, bronze, clock, ["coupon_code"])
    assert out.columns[-1] == "coupon_code"
    got = sorted(((r._batch_id, r.coupon_code) for r in out.collect()), key=repr)
    assert got == sorted([("batch_1", None), ("batch_2", None), ("batch_2", "SAVE10")], key=repr)


def test_zorder_keeps_rows_and_narrows_files(spark, tmp_path):
    rows = [
        (f"t{i}", f"C{(i * 7919) % 1000:06d}", datetime(2025, 1, 1 + (i * 31) % 28, (i * 13) % 24, tzinfo=timezone.utc))
        for i in range(4000)
    ]
    df = spark.createDataFrame(rows, "transaction_id string, customer_id string, order_timestamp timestamp").withColumn(
        "order_month", F.lit("2025-01")
    )
    clustered, plain = str(tmp_path / "z"), str(tmp_path / "p")
    import rowgate.plans.stored as stored

    keyed = df.withColumn("_z", stored.zorder_key(df, ["customer_id", "order_timestamp"], 4))
    from rowgate.sources.tables import write_clustered

    write_clustered(keyed, clustered, "order_month", "_z", 500, drop=["_z"])
    df.repartition(8).write.option("maxRecordsPerFile", 500).partitionBy("order_month").parquet(plain)
    assert sorted(spark.read.parquet(clustered).collect()) == sorted(df.collect())

    def mean_span(path, column, measure):
        spans = []
        for root, _, names in os.walk(path):
            for n in names:
                if n.endswith(".parquet"):
                    t = pq.read_table(os.path.join(root, n), columns=[column]).column(0).to_pylist()
                    spans.append(measure(max(t)) - measure(min(t)))
        return sum(spans) / len(spans)

    def by_id(v):
        return int(v[1:])

    def by_time(v):
        return v.timestamp()

    assert mean_span(clustered, "customer_id", by_id) < mean_span(plain, "customer_id", by_id)
    assert mean_span(clustered, "order_timestamp", by_time) < mean_span(plain, "order_timestamp", by_time)


def test_bucket_counts_cut_points_below(spark):
    import bisect
    import random

    from rowgate.operators.layout import bucket

    rnd = random.Random(3)
    cuts = sorted(rnd.sample(range(1000), 63))
    values = [rnd.randrange(-5, 1005) for _ in range(500)] + cuts + [None]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = [r.b for r in df.select(bucket("v", cuts).alias("b")).collect()]
    assert got == [0 if v is None else bisect.bisect_left(cuts, v) for v in values]


def test_multiset_difference_rebuilds_large_copy_groups_in_chunks(spark, monkeypatch):
    from rowgate.sources import tables

    monkeypatch.setattr(tables, "COPY_CHUNK", 7)
    rows = spark.createDataFrame([("hot", "b1")] * 50 + [("x", "b1")] * 3 + [(None, "b2")] * 2 + [("y", "b2")], QS)
    stored = spark.createDataFrame([("hot", "b1")] * 9 + [("x", "b1")] * 5 + [(None, "b2")], QS)
    out = tables.multiset_difference(rows, stored, ["x", "b"]).collect()
    got = {}
    for r in out:
        got[(r.x, r.b)] = got.get((r.x, r.b), 0) + 1
    assert got == {("hot", "b1"): 41, (None, "b2"): 1, ("y", "b2"): 1}


def test_emptied_partition_names_follow_spark_escaping(spark, tmp_path):
    from rowgate.sources.tables import listed_partition_values, partition_dir_value

    values = ["a/b", "c:d e", "50%", "plain"]
    df = spark.createDataFrame([(1, v) for v in values], "n int, p string")
    path = str(tmp_path / "esc")
    df.write.partitionBy("p").parquet(path)
    names = sorted(os.listdir(path))
    assert sorted(f"p={partition_dir_value(v)}" for v in values) == [n for n in names if n.startswith("p=")]
    assert sorted(listed_partition_values(spark, path, "p")) == sorted(values)


def test_buckets_are_interleaved_bit_by_bit(spark):
    from rowgate.operators.layout import interleave

    df = spark.range(300).selectExpr("id a", "(id * 7) % 256 b", "id div 2 c")
    for row in df.select("a", "b", "c", interleave([F.col("a"), F.col("b"), F.col("c")]).alias("z")).collect():
        assert row.z == sum((v >> i & 1) << (3 * i + 2 - j) for i in range(9) for j, v in enumerate((row.a, row.b, row.c)))


def test_kept_rows_take_little_space_and_can_be_read_by_column(spark):
    rows = spark.range(20_000).select("id", F.lit("the same long text in each row " * 8).alias("text"))
    kept = checkpointed(rows)
    files = kept.inputFiles()
    assert files and sum(os.path.getsize(unquote(f.removeprefix("file://"))) for f in files) < 1_000_000
    assert kept.agg(F.sum("id"), F.min("text")).first() == rows.agg(F.sum("id"), F.min("text")).first()


def test_upsert_writes_merged_months_without_another_shuffle(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    upsert(spark, [("a", 1, "2025-01"), ("b", 2, "2025-01")], path, tmp_path)
    shuffled = []
    monkeypatch.setattr(tables, "for_partitioned_write", lambda df, *_: shuffled.append(df) or df)
    assert upsert(spark, [("a", 5, "2025-02")], path, tmp_path) == [("a", 5, "2025-02"), ("b", 2, "2025-01")]
    assert not shuffled
