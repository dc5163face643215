"""Streams resume from their checkpoints without counting twice, and equal their batch form."""

import datetime as dt
import json

import pytest

from rivulet.operators import clicks
from rivulet.streaming import aggregates

CLICK_SCHEMA = "seq BIGINT, name STRING, data INT, timestamp BIGINT, event_time TIMESTAMP"
T0 = dt.datetime(2024, 1, 1)


def click_rows(start, pairs):
    return [(start + i, n, d, 1000 + start + i, T0 + dt.timedelta(seconds=start + i))
            for i, (n, d) in enumerate(pairs)]


# Odd rows on purpose: a null name, negative and extreme values, and repeated rows.
PARTS = [
    click_rows(0, [("a", 1), (None, 5), ("b", -3), ("a", 1)]),
    click_rows(4, [("a", 2147483647), ("b", 0), (None, -5)]),
    click_rows(7, [("c", 7), ("a", 1), ("a", 1)]),
]


def write_part(spark, folder, i):
    spark.createDataFrame(PARTS[i], CLICK_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/input/part-{i:04d}")


def totals(df):
    return {r["name"]: (r["total_data"], r["last_timestamp"]) for r in df.collect()}


def test_click_totals_resume_without_double_counting(spark, tmp_path):
    folder = str(tmp_path)
    args = (f"{folder}/input/part-*", f"{folder}/out", f"{folder}/checkpoint")
    write_part(spark, folder, 0)
    write_part(spark, folder, 1)
    aggregates.run_click_totals(spark, *args, max_files_per_trigger=1)
    write_part(spark, folder, 2)
    resumed = totals(aggregates.run_click_totals(spark, *args, max_files_per_trigger=1))
    everything = spark.createDataFrame([r for p in PARTS for r in p], CLICK_SCHEMA)
    assert resumed == totals(clicks.reduce_by_key(everything))
    # Running again with no new input changes nothing.
    assert totals(aggregates.run_click_totals(spark, *args, max_files_per_trigger=1)) == resumed


CHANGE_SCHEMA = "topic STRING, value STRING, seq BIGINT"
TOPIC = "srv.db.items"


def change(seq, op, before, after):
    body = {"before": before, "after": after, "op": op, "source": {"db": "db", "table": "items"}}
    return (TOPIC, json.dumps(body), seq)


def image(key, info="x"):
    return {"id": key, "loginfo": info, "create_timestamp": 10}


def windows(df):
    return sorted(((r["name"], r["window_start"], r["total_data"], r["last_timestamp"]) for r in df.collect()), key=repr)


def test_late_windows_resume_like_an_uninterrupted_run(spark, tmp_path):
    stopped, straight = str(tmp_path / "stopped"), str(tmp_path / "straight")
    for i in range(3):
        write_part(spark, straight, i)
    want = aggregates.run_late_windows(spark, f"{straight}/input/part-*", f"{straight}/out",
                                       f"{straight}/checkpoint", max_files_per_trigger=1)
    args = (f"{stopped}/input/part-*", f"{stopped}/out", f"{stopped}/checkpoint")
    write_part(spark, stopped, 0)
    aggregates.run_late_windows(spark, *args, max_files_per_trigger=1)
    write_part(spark, stopped, 1)
    write_part(spark, stopped, 2)
    got = aggregates.run_late_windows(spark, *args, max_files_per_trigger=1)
    assert windows(got) == windows(want) and len(windows(want)) > 0


LINE_SCHEMA = "line_id BIGINT, value STRING, arrival_time TIMESTAMP"
# Odd lines on purpose: empty, blank-only, leading and repeated separators.
LINES = [["a b", "", "  a"], ["b\tb ", "a", "   "], ["c  a", "b"]]


def test_word_count_stream_resumes_without_counting_a_line_twice(spark, tmp_path):
    folder = str(tmp_path)
    start = 0
    for i, part in enumerate(LINES):
        rows = [(start + j, v, T0) for j, v in enumerate(part)]
        start += len(part)
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/input/part-{i:04d}")
        counts = aggregates.run_word_count(spark, f"{folder}/input/part-*", f"{folder}/out", f"{folder}/checkpoint",
                                           max_files_per_trigger=1)
    got = {r["word"]: r["count"] for r in counts.collect()}
    assert got == {"a": 4, "b": 4, "": 2, "c": 1}
