"""Golden tests on small hand-built inputs, including odd rows."""

import datetime as dt

from pyspark.sql import functions as F

from rivulet.functions.text import comma_items, whitespace_tokens
from rivulet.operators import alarms, clicks, enrich, knn, lines, scan, windows, words

CLICK_SCHEMA = "seq BIGINT, name STRING, data INT, timestamp BIGINT, event_time TIMESTAMP"
T100 = dt.datetime(1970, 1, 1, 0, 1, 40)


def click_df(spark, pairs, ts=100, time=T100):
    return spark.createDataFrame([(i + 1, n, d, ts, time) for i, (n, d) in enumerate(pairs)], CLICK_SCHEMA)


MIXED = [("ann", 6), ("bo", 9), ("bo", 2), ("ann", 1), ("ann", 8)]
LONG = MIXED + [("bo", 7)] * 3
SINGLE = [("cy", v) for v in (4, 7, 2, 9, 0)]


def by_seq(df, col):
    return [r[col] for r in df.orderBy("seq").collect()]


def test_split_rules(spark):
    df = spark.createDataFrame([(" a b ",), ("",), ("  ",), ("a b\tc",), (None,)], "v STRING")
    got = [r.t for r in df.select(whitespace_tokens(F.col("v")).alias("t")).collect()]
    assert got == [["", "a", "b"], [""], [], ["a b", "c"], None]
    commas = spark.createDataFrame([("a,,b,,",), (",,",), ("",), (",x",)], "v STRING")
    got = [r.t for r in commas.select(comma_items(F.col("v")).alias("t")).collect()]
    assert got == [["a", "", "b"], [], [""], ["", "x"]]


def test_word_count_of_a_short_text(spark):
    text = ["plum fig plum", "fig kiwi", "plum"]
    df = spark.createDataFrame(list(enumerate(text)), "line_id BIGINT, value STRING")
    got = {r.word: (r["count"], r.weighted_fold) for r in words.word_counts(words.tokens(df)).collect()}
    assert got == {"plum": (3, 21), "fig": (2, 11), "kiwi": (1, 1)}
    running = words.running_word_count(words.tokens(df), block_lines=1).where("word = 'plum'")
    assert [r.running_count for r in running.orderBy("line_id", "position").collect()] == [1, 2, 3]


def test_click_reduce_and_rolling(spark):
    got = {r.name: (r.total_data, r.last_timestamp) for r in clicks.reduce_by_key(click_df(spark, LONG)).collect()}
    assert got == {"ann": (15, 100), "bo": (32, 100)}
    rolled = clicks.rolling_reduce(click_df(spark, MIXED), block_rows=2).orderBy("seq").collect()
    assert [r.running_total for r in rolled if r.name == "ann"] == [6, 7, 15]
    assert [r.running_total for r in rolled if r.name == "bo"] == [9, 11]


def test_carries_and_doubling(spark):
    df = click_df(spark, SINGLE)
    assert by_seq(clicks.odd_carry(df, block_rows=2), "output") == [4, 7, 9, 9, 16]
    assert by_seq(clicks.doubling_aggregate(df), "result") == [8, 14, 4, 18, 0]
    # Negative odd values are not remembered; an even value first adds nothing.
    odd = click_df(spark, [("u", 2), ("u", -3), ("u", 4), ("u", 2147483647), ("u", 2)])
    assert by_seq(clicks.odd_carry(odd), "output") == [2, -3, 4, 2147483647, 2147483649]


def test_running_stats(spark):
    out = clicks.running_stats(click_df(spark, [("a", 3), ("a", -1), (None, 5), ("a", 10)]), block_rows=2)
    got = [(r.run_count, r.run_sum, r.run_min, r.run_max, r.run_avg) for r in out.orderBy("seq").collect()]
    assert got == [(1, 3, 3, 3, 3.0), (2, 2, -1, 3, 1.0), (1, 5, 5, 5, 5.0), (3, 12, -1, 10, 4.0)]


def test_threshold_split(spark):
    out = clicks.threshold_split(click_df(spark, SINGLE)).orderBy("seq").collect()
    assert [r.data for r in out if r.branch == "main"] == [2, 0]
    assert [r.data for r in out if r.branch == "side"] == [4, 7, 9]


def test_sliding_windows(spark):
    out = windows.window_click_sums(click_df(spark, MIXED)).collect()
    starts = {(r.name, r.window_start.second, r.total_data) for r in out}
    assert starts == {(n, s, t) for n, t in (("ann", 15), ("bo", 11)) for s in (36, 38, 40)}


def test_alarms(spark):
    rows = [("1", 1, 0), ("1", 2, 400), ("1", 4, 900), ("2", 3, 0), ("2", 2, 500), ("3", 1, 0), ("3", 0, 1500),
            ("3", 5, 2000)]
    base = dt.datetime(2025, 3, 1)
    df = spark.createDataFrame(
        [(i, k, v, 0, base + dt.timedelta(milliseconds=ms)) for i, (k, v, ms) in enumerate(rows)], CLICK_SCHEMA)
    got = sorted((r.name, int((r.alarm_time - base).total_seconds() * 1000))
                 for r in alarms.rising_value_alarms(df, blocks=3).collect())
    assert got == [("1", 1000), ("3", 1000), ("3", 3000)]


def test_clicks_are_dealt_out_before_they_are_put_into_windows(spark):
    plan = windows.window_click_sums(click_df(spark, MIXED))._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("Expand") < plan.index("RebalancePartitions")  # the steps below come first


def test_alarm_blocks_grow_in_number_and_not_in_size(spark, monkeypatch):
    df = click_df(spark, [(name, i * 7 % 5) for i in range(60) for name in ("a", "b")])
    want, used = sorted(map(tuple, alarms.rising_value_alarms(df).collect())), []
    monkeypatch.setattr(scan, "DEFAULT_BLOCK_ROWS", 8)
    monkeypatch.setattr(alarms, "range_blocks", lambda rows, order, blocks: used.append(blocks) or scan.range_blocks(rows, order, blocks))
    assert want and sorted(map(tuple, alarms.rising_value_alarms(df).collect())) == want
    assert used == [15]


def test_iterate_seeds(spark):
    df = click_df(spark, [("s", 95), ("s", 60), ("s", 99), ("s", 120)])
    out = clicks.iterate_below(df, chunk=7).collect()
    assert len(out) == 47 and sum(r.value for r in out) == 485 + 3180 + 99 + 120
    assert max(r.value for r in out if r.seq != 4) == 99


def test_route_tokens(spark):
    df = spark.createDataFrame([(0, "ab,c,de,xy:z")], "line_id BIGINT, value STRING")
    assert [r.token for r in lines.route_tokens(df).orderBy("position").collect()] == ["demoab.txt", "de.txt", "xy"]


def test_asof_enrichment(spark):
    raw = [(1, "main", "1,ann"), (2, "dim", "1,30,rome"), (3, "main", "1,ann"), (4, "dim", "1,31,oslo"),
           (5, "main", "1,ann"), (6, "main", "01,bob"), (7, "dim", "7,,"), (8, "main", " 1 ,cy")]
    df = spark.createDataFrame([(s, c, v, None) for s, c, v in raw], "seq BIGINT, channel STRING, value STRING, "
                                                                     "received_at TIMESTAMP")
    parsed = enrich.parse_delimited_lines(df)
    out = enrich.asof_enrich(parsed, block_rows=2).orderBy("seq").collect()
    assert [r.line for r in out] == ["1,ann,null,null", "1,ann,30,rome", "1,ann,31,oslo", "01,bob,null,null",
                                     " 1 ,cy,null,null"]
    assert [r.seq for r in enrich.rejected_lines(parsed).collect()] == [7]


def test_knn_on_a_small_grid(spark):
    rows = [(0, [0.0, 0.0], 7.0), (1, [0.0, 2.0], 7.0), (2, [2.0, 0.0], 7.0), (3, [5.0, 5.0], 9.0),
            (4, [10.0, 0.0], 8.0), (5, [10.0, 1.0], 8.0), (6, [11.0, 0.0], 8.0),
            (100, [1.0, 1.0], None), (101, [9.0, 0.0], None), (102, None, None), (103, [5.0, 2.0], None)]
    points = spark.createDataFrame(rows, "point_id BIGINT, features ARRAY<DOUBLE>, label DOUBLE")
    got = {r.point_id: r.predicted_label for r in
           knn.classify(knn.training_points(points), knn.query_points(points), 4).collect()}
    # Squared distances from (5, 2): 9 to the point labelled 9, 13 and 25 to two labelled 7, 26 to one labelled 8.
    assert got == {100: 7.0, 101: 8.0, 103: 7.0}


def test_feedback_loop_spreads_the_seeds_of_one_task(spark):
    seeds = spark.range(0, 1000, 1, 1).selectExpr("id AS seq", "90 AS data")
    counts = clicks.iterate_below(seeds).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in counts) == 10_000 and max(r["count"] for r in counts) < 5000
