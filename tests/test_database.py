"""Tables without a declared schema are replicated like the one that has it."""

import json

from pyspark.sql import functions as F

from rivulet.operators import database
from rivulet.plans import replication
from rivulet.sources import changes as chg


def test_the_log_table_equals_its_own_replica(spark, data_root):
    for sf in ("sf0.001", "odd"):
        folder = f"{data_root}/{sf}"
        rows = replication.cdc_replicate_database(spark, folder)
        assert rows.select("table_name").distinct().count() > 1
        one = rows.where(F.col("table_name") == replication.TABLE).select(
            "id", F.col("fields")["loginfo"].alias("loginfo"), F.col("fields")["create_timestamp"].cast("bigint").alias("create_timestamp"))
        want = replication.cdc_replicate(spark, folder)
        assert sorted(one.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_fields_of_any_table(spark):
    # Made-up messages: two tables with different fields, and some that can't be applied.
    def message(seq, table, op, before, after):
        return f"srv.db.{table}", json.dumps({"before": before, "after": after, "op": op, "ts_ms": seq}), seq

    log = [
        message(1, "users", "c", None, {"id": 1, "name": "ann", "score": 1.5, "note": None}),
        message(2, "users", "u", None, {"id": 1, "name": "", "score": 2.5, "extra": "new"}),
        message(3, "items", "r", None, {"id": 1, "price": 10}),
        message(4, "items", "u", {"id": 1}, {"id": 2, "price": 11}),
        message(5, "items", "c", None, {"id": 2, "price": 12}),
        message(6, "items", "c", None, {"id": "3", "price": 12}),
        message(7, "items", "insert", None, {"id": 4}),
        ("srv.db.items", "[]", 8), ("srv.other.items", "[]", 9),
        message(10, "users", "c", None, {"id": 7}), message(11, "users", "d", {"id": 7}, None),
    ]
    classified = chg.classify_tables(spark.createDataFrame(log, "topic STRING, value STRING, seq BIGINT"), "db", "srv")
    rows = database.replay_tables(classified.where("is_object AND type IS NOT NULL")).collect()
    assert {(r["table_name"], r["id"]): r["fields"] for r in rows} == {
        ("users", 1): {"id": "1", "name": "ann", "score": "2.5", "note": None, "extra": "new"},
        ("items", 2): {"id": "2", "price": "11"}}
    assert {r["seq"]: r["reason"] for r in database.rejected_changes(classified).collect()} == {
        5: "duplicate_insert", 6: "no_key", 7: "unknown_type", 8: "malformed"}
