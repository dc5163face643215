"""A live query over a changing table, compared with a plain replay. All changes are made up."""

import json
import random
from collections import Counter

from rivulet.sources.changes import decode_changes
from rivulet.sources.tables import SCHEMAS
from rivulet.streaming import live

HOUR = 3600


def image(key, time):
    return {"id": key, "loginfo": f"entry {key}", "create_timestamp": time}


def made(seed, count=120):
    """Messages that insert, move, rename and delete rows, some of them sent twice."""
    rng, rows, log = random.Random(seed), {}, []
    for seq in range(count):
        key, time = rng.randint(1, 12), rng.choice([None, rng.randint(0, 4 * HOUR)])
        if key not in rows:
            change, rows[key] = {"op": "c", "before": None, "after": image(key, time)}, time
        elif rng.random() < 0.3:
            change = {"op": "d", "before": image(key, rows.pop(key)), "after": None}
        else:
            new = rng.choice([key, key, 100 + seq])
            change = {"op": "u", "before": image(key, rows.pop(key)), "after": image(new, time)}
            rows[new] = time
        log += [("srv.db.log", json.dumps(change), seq)] * rng.choice([1, 1, 2])
    return log, rows


def brute(rows):
    hours = {}
    for time in rows.values():
        hours.setdefault(None if time is None else time // HOUR, []).append(time)
    return sorted(((len(times), None if hour is None else max(times)) for hour, times in hours.items()), key=repr)


def found(result):
    return sorted(((r["row_count"], r["last_timestamp"]) for r in result.collect()), key=repr)


def added_up(messages):
    sums = Counter()
    for r in messages.collect():
        sums[r["create_hour"], r["row_count"], r["last_timestamp"]] += 1 if r["is_add"] else -1
    assert min(sums.values()) >= 0
    return sorted(((n, last) for (_, n, last), times in sums.items() for _ in range(times)), key=repr)


def test_messages_add_up_to_the_result_after_restarts(spark, tmp_path):
    log, rows = made(1)
    for part, (start, end) in enumerate([(0, 60), (60, 61), (61, None)]):
        columns = "topic STRING, value STRING, seq BIGINT"
        spark.createDataFrame(log[start:end], columns).coalesce(1).write.parquet(f"{tmp_path}/in/part-{part}")
        result = live.run_live_query(spark, f"{tmp_path}/in/part-*", f"{tmp_path}/out", "db", "log")
    assert found(result) == brute(rows)
    assert added_up(live.LiveResult(spark, f"{tmp_path}/out", live.HOURLY_ROWS).messages()) == brute(rows)


def test_batches_repeated_halfway_or_out_of_order_count_once(spark, tmp_path):
    log, rows = made(2)
    random.Random(3).shuffle(log)
    kept = live.LiveResult(spark, str(tmp_path), live.HOURLY_ROWS)
    parts = [decode_changes(spark.createDataFrame(log[at::2], "topic STRING, value STRING, seq BIGINT"), "db", "log") for at in (0, 1)]
    kept.apply(parts[0], 0)
    kept.apply(parts[0], 0)
    add, kept.table.add = kept.table.add, lambda *_, **__: 1 / 0  # the batch fails before its last write
    try:
        kept.apply(parts[1], 1)
    except ZeroDivisionError:
        kept.table.add = add
    kept.apply(parts[1], 1)
    assert found(kept.rows()) == brute(rows)
    assert added_up(kept.messages()) == brute(rows)


def test_log_without_changes_of_the_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMAS["log_changes"]).write.parquet(f"{tmp_path}/in/part-0")
    assert live.run_live_query(spark, f"{tmp_path}/in/part-*", f"{tmp_path}/out", "db", "log").collect() == []
