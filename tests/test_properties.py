"""Ordered per-key operators against short sequential models on random inputs.

Block sizes and block counts are tiny, so values carried from earlier blocks are exercised.
"""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from rivulet.operators import alarms, clicks, enrich, folds
from rivulet.plans.clicks import WEIGHTED_FOLD

CLICK_SCHEMA = "seq BIGINT, name STRING, data INT, timestamp BIGINT, event_time TIMESTAMP"
RULE_SCHEMA = "rule_id BIGINT, rule_time TIMESTAMP, value INT"
T0 = dt.datetime(2025, 1, 1)

# Few names (one of them null) and few instants, so keys repeat and times tie often.
names = st.sampled_from(["a", "b", None])
click = st.tuples(names, st.integers(-5, 5), st.integers(0, 8))


def click_rows(drawn):
    return [(i, n, v, 1000 + i, T0 + dt.timedelta(milliseconds=300 * t)) for i, (n, v, t) in enumerate(drawn)]


def by_name(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    return groups


def alarm_model(rows, delay=dt.timedelta(seconds=1)):
    out = []
    for name, group in by_name(rows).items():
        prev, deadline, rose = 0, None, False
        for _, _, v, _, t in sorted(group, key=lambda r: (r[4], r[0])):
            if v < prev:
                if deadline is not None and t > deadline:
                    out.append((name, deadline))
                deadline, rose = None, False
            elif v > prev and not rose:
                deadline, rose = t + delay, True
            prev = v
        if deadline is not None:
            out.append((name, deadline))
    return sorted(out, key=repr)


@settings(max_examples=15, deadline=None)
@given(st.lists(click, max_size=30), st.integers(1, 4))
def test_alarms_match_sequential_model(spark, drawn, blocks):
    rows = click_rows(drawn)
    df = spark.createDataFrame(rows, CLICK_SCHEMA)
    got = sorted(((r.name, r.alarm_time) for r in alarms.rising_value_alarms(df, blocks=blocks).collect()), key=repr)
    assert got == alarm_model(rows)


@settings(max_examples=15, deadline=None)
@given(st.lists(click, max_size=30))
def test_odd_carry_and_weighted_fold_match_sequential_model(spark, drawn):
    rows = click_rows(drawn)
    df = spark.createDataFrame(rows, CLICK_SCHEMA)
    carry_want, fold_want = {}, {}
    for name, group in by_name(rows).items():
        remembered, fold = 0, None
        for seq, _, v, _, _ in sorted(group):
            if v % 2 == 1 and v > 0:
                remembered += v
                carry_want[seq] = v
            else:
                carry_want[seq] = v + remembered
            fold = v if fold is None else fold + 10 * v
            fold_want[seq] = fold
    carry = {r.seq: r.output for r in clicks.odd_carry(df, block_rows=3).collect()}
    fold = {r.seq: r.running_fold for r in folds.running_aggregate(
        df, "name", "data", "seq", WEIGHTED_FOLD, "running_fold BIGINT", block_rows=3).collect()}
    assert carry == carry_want
    assert fold == fold_want


@settings(max_examples=15, deadline=None)
@given(st.lists(click, max_size=30))
def test_sessions_and_delays_match_sequential_models(spark, drawn):
    # Half-second steps, so that pauses of exactly the gap of two seconds occur.
    rows = [(i, n, v, 0, T0 + dt.timedelta(seconds=t / 2)) for i, (n, v, t) in enumerate(drawn)]
    df = spark.createDataFrame(rows, CLICK_SCHEMA)
    want = []
    for name, group in by_name(rows).items():
        session = []
        for row in sorted(group, key=lambda r: r[4]):
            if session and row[4] - session[-1][4] > dt.timedelta(seconds=2):
                want.append((name, session[0][4], session[-1][4], len(session), sum(r[2] for r in session)))
                session = []
            session.append(row)
        want.append((name, session[0][4], session[-1][4], len(session), sum(r[2] for r in session)))
    assert sorted(map(tuple, clicks.sessions(df, 2).collect()), key=repr) == sorted(want, key=repr)

    delays = [max(0, math.ceil((max((r[4] for r in rows[:i]), default=t) - t).total_seconds())) for i, (*_, t) in enumerate(rows)]
    profile = {r["delay_s"]: (r["clicks"], r["covered"]) for r in clicks.delay_profile(df, block_rows=3).collect()}
    assert profile == {d: (delays.count(d), sum(x <= d for x in delays) / len(delays)) for d in set(delays)}


rule = st.tuples(st.integers(0, 8), st.integers(-3, 3))


@settings(max_examples=15, deadline=None)
@given(st.lists(click, max_size=20), st.lists(rule, max_size=8), st.integers(1, 4))
def test_latest_rule_matches_sequential_model(spark, drawn, drawn_rules, blocks):
    rows = click_rows(drawn)
    rules = [(i, T0 + dt.timedelta(milliseconds=300 * t), v) for i, (t, v) in enumerate(drawn_rules)]
    got = {r.seq: (r.rule_id, r.value) for r in enrich.attach_latest_rule(
        spark.createDataFrame(rows, CLICK_SCHEMA), spark.createDataFrame(rules, RULE_SCHEMA), blocks=blocks).collect()}
    want = {}
    for seq, _, _, _, t in rows:
        seen = [r for r in rules if r[1] <= t]
        latest = max(seen, key=lambda r: (r[1], r[0])) if seen else None
        want[seq] = (latest[0], latest[2]) if latest else (None, None)
    assert got == want


line = st.tuples(st.sampled_from(["main", "dim"]), st.sampled_from(["1", "2", ""]), st.sampled_from(["x", "", "y"]))


@settings(max_examples=15, deadline=None)
@given(st.lists(line, max_size=30))
def test_asof_enrichment_matches_sequential_model(spark, drawn):
    parsed = [(i, ch, key, v if ch == "main" else None, v if ch == "dim" else None,
               f"c{i}" if ch == "dim" else None, True) for i, (ch, key, v) in enumerate(drawn)]
    df = spark.createDataFrame(
        parsed, "seq BIGINT, channel STRING, id STRING, name STRING, age STRING, city STRING, valid BOOLEAN")
    current, want = {}, {}
    for seq, ch, key, name, age, city, _ in parsed:
        if ch == "dim":
            current[key] = (age, city)
        else:
            want[seq] = (key, name) + current.get(key, (None, None))
    got = {r.seq: (r.id, r.name, r.age, r.city) for r in enrich.asof_enrich(df, block_rows=3).collect()}
    assert got == want
