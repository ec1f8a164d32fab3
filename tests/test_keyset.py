"""Large keyed tables: rows told apart by bitmaps of their keys. Rows are made up for the tests."""
from rowgate.operators.keyed import dedup_latest, dedup_stored
from rowgate.session import checkpointed

DELIVERED = "k string, at int, file string, b string, v int"


def deliveries(spark):
    """Keys 0-299, every tenth delivered twice and key 7 often, and rows without a key."""
    rows = [(str(n), 1, "f", "b1", n) for n in range(300)] + [(str(n), 2, "f", "b2", -n) for n in range(0, 300, 10)]
    rows += [("7", 3, "g", "b2", n) for n in range(50)] + [(None, 1, "f", "b1", 1)] * 3
    return checkpointed(spark.createDataFrame(rows, DELIVERED).withColumnsRenamed({"k": "transaction_id", "at": "_ingestion_timestamp", "file": "_source_file"}))


def test_large_tables_keep_the_same_latest_rows(spark):
    df = deliveries(spark)
    for scope in ([], ["b"]):
        expected = sorted(dedup_latest(df, scope=scope).collect(), key=repr)
        assert sorted(dedup_stored(df, scope=scope, few=0).collect(), key=repr) == expected
