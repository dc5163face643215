"""Splitting long lines, and change envelopes with unusual texts."""

import time

from pyspark.sql import functions as F

from rivulet.functions.text import comma_items, whitespace_tokens
from rivulet.operators import copy
from rivulet.session import run_folder
from rivulet.sources import changes


def test_long_runs_of_delimiters_split_quickly(spark):
    lines = spark.createDataFrame([("a" + " " * 100_000 + "b  ",), ("a" + "," * 100_000 + "b,,",), (" \t a\u00a0 \r\n",)], "value string")
    start = time.monotonic()
    found = lines.select(whitespace_tokens(F.col("value")), F.size(comma_items(F.col("value")))).collect()
    assert time.monotonic() - start < 10
    assert found[0][0] == ["a", "b"] and found[1][1] == 100_001 and found[2][0] == ["", "a\u00a0"]


# Made-up change messages.
MESSAGES = [
    (1, '{"op":"c","ts_ms":5,"before":null,"after":{"id":1.10,"n":1e3,"loginfo":"x: 5, y","s":", "}}'),
    (2, '{"op":"insert","after":{"id":2}}'), (3, '{"op":"c","after":{"id":3}} and more'), (4, '{"op":"c"}{"op":"c"}'),
    (5, '{"op":"D","before":{"id":5}} '), (6, "[1]"), (7, None), (5, '{"op":"D","before":{"id":5}} '),
]


def messages(spark):
    return spark.createDataFrame([("s.db.items", v, i) for i, v in MESSAGES] + [("s.db.other", '{"op":"c"}', 9)],
                                 "topic string, value string, seq bigint")


def test_numbers_stay_as_written(spark):
    found = {r.seq: r for r in changes.normalize_envelopes(messages(spark)).collect()}
    assert set(found) == {1, 2, 5, 9}
    assert found[1].after == {"id": "1.10", "n": "1e3", "loginfo": "x: 5, y", "s": ", "} and found[1].ts_ms == 5
    assert found[2].type == "insert" and found[5].type == "delete"


def test_only_known_operation_codes_are_decoded(spark):
    raw = messages(spark)
    assert {r.seq for r in changes.decode_changes(raw, "db", "items", image_ddl="id DOUBLE").collect()} == {1, 5}
    kinds = {r.seq: (r.is_object, r.type) for r in changes.classify(changes.captured(raw, "db", "items")).collect()}
    assert kinds[2] == (True, None) and not kinds[3][0] and not kinds[4][0] and not kinds[7][0]


def test_other_tables_are_left_out_before_the_shuffle_and_messages_parsed_once(spark, tmp_path):
    messages(spark).write.parquet(str(tmp_path / "log"))
    decoded = changes.decode_changes(spark.read.parquet(str(tmp_path / "log")), "db", "items")
    plan = decoded._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange") < plan.index("Filter") and "items" in plan[plan.index("Exchange"):]
    assert plan.count("from_json(") == 1


def test_rows_that_arrive_during_a_poll_wait_for_the_next(spark):
    base = run_folder(spark, "test_poll")
    kinds = "id bigint, loginfo string, create_timestamp bigint"
    spark.createDataFrame([(1, "a", 10), (2, "b", 11)], kinds).write.parquet(f"{base}/source")

    class Late(copy.PolledCopy):
        def target(self, up_to_batch=None):
            if up_to_batch == -1:  # while the first poll runs
                spark.createDataFrame([(3, "c", 12)], kinds).write.mode("append").parquet(f"{base}/source")
            return super().target(up_to_batch)

    job = Late(spark, f"{base}/target", f"{base}/cursor", 0)
    source = lambda: spark.read.schema(kinds).parquet(f"{base}/source")
    assert job.poll_once(source()) == 11
    assert job.poll_once(source()) == 12
    assert {r.id for r in job.target().collect()} == {1, 2, 3}
    assert job.poll_once(source()) == 12 and job._committed() == (1, 12)
