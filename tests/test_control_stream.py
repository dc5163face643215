"""Clicks steered by a control stream. All clicks and rules are made up."""

import datetime as dt
import random

from pyspark.sql import functions as F

from rivulet.operators import enrich
from rivulet.sources.tables import SCHEMAS
from rivulet.streaming import control

START = dt.datetime(2025, 3, 1)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def made(seed):
    rng = random.Random(seed)
    clicks = [(i, "a", rng.randint(-5, 9), 0, at(rng.choice([rng.randint(0, 20_000), 7200, 7201]))) for i in range(200)]
    rules = [(i, at(rng.choice([rng.randint(-500, 19_000), 7200])), rng.choice([None, 1, 2])) for i in range(14)]
    return clicks, rules


def brute(clicks, rules):
    totals = {}
    for _, _, data, _, time in clicks:
        rule = max((r for r in rules if r[1] <= time), key=lambda r: (r[1], r[0]), default=(None, None, None))
        n, total = totals.get((rule[0], rule[2]), (0, 0))
        totals[rule[0], rule[2]] = n + 1, total + data
    return sorted(((*rule, *sums) for rule, sums in totals.items()), key=repr)


def test_periods_equal_the_interleaved_scan(spark):
    clicks, rules = made(1)
    table = spark.createDataFrame(clicks + [(999, None, None, None, None)], SCHEMAS["click_events"])
    found = [enrich.attach_latest_rule(table, spark.createDataFrame(some, SCHEMAS["rule_updates"]), blocks)
             for some in (rules, []) for blocks in (None, 3)]
    rows = [sorted(map(tuple, f.collect()), key=repr) for f in found]
    assert rows[0] == rows[1] and rows[2] == rows[3] and len(rows[0]) == len(rows[2]) == 201


def test_clicks_are_not_shuffled_to_meet_a_few_rules(spark):
    clicks, rules = made(1)
    found = enrich.attach_latest_rule(spark.createDataFrame(clicks, SCHEMAS["click_events"]), spark.createDataFrame(rules, SCHEMAS["rule_updates"]))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_rules_count_however_late_they_come(spark, tmp_path):
    clicks, rules = made(2)

    def run(some_clicks, some_rules, part):
        for name, rows, table in (("clicks", some_clicks, "click_events"), ("rules", some_rules, "rule_updates")):
            spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(f"{tmp_path}/{name}/part-{part}")
        totals = control.run_rule_effect(spark, f"{tmp_path}/clicks/part-*", f"{tmp_path}/rules/part-*", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        return sorted(map(tuple, totals.collect()), key=repr)

    assert run(clicks[:80], rules[3:6], 0) == brute(clicks[:80], rules[3:6])
    assert run([], rules[:3], 1) == brute(clicks[:80], rules[:6])
    assert run(clicks[80:], rules[6:], 2) == brute(clicks, rules)


def test_repeated_batch_counts_once(spark, tmp_path):
    clicks, rules = made(3)
    effect = control.RuleEffect(spark, str(tmp_path))
    batches = [spark.createDataFrame(clicks[i:i + 100], SCHEMAS["click_events"]).unionByName(
        spark.createDataFrame(rules[i // 10:i // 10 + 7], SCHEMAS["rule_updates"]), allowMissingColumns=True) for i in (0, 100)]
    for number in (0, 0, 1, 1):
        effect.apply(batches[number], number)
    assert sorted(map(tuple, effect.totals().collect()), key=repr) == brute(clicks, rules[:7] + rules[10:])
    assert effect.parts.rows().agg(F.sum("clicks")).first()[0] == len(clicks)
