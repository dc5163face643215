"""Functions that a caller passes in see each key's values in order."""

from functools import reduce

from rivulet.operators import folds

# Odd keys on purpose: a null name and an empty one beside each other.
ROWS = [(i, [None, "", "a", "a", "b"][i % 5], (i * 7) % 11 - 3) for i in range(60)] + [(60, "single", 7)]


def values(name):
    return [v for _, n, v in sorted(ROWS) if n == name]


def clicks(spark):
    return spark.createDataFrame(ROWS[::-1], "seq BIGINT, name STRING, data BIGINT").repartition(3)


def test_reduce_runs_a_function_that_depends_on_order(spark):
    def function(a, b):
        return a * 3 % 1009 - b

    got = {r["name"]: r["reduced"] for r in folds.reduce_values(clicks(spark), "name", "data", "seq", function).collect()}
    assert got == {n: reduce(function, values(n)) for n in {r[1] for r in ROWS}}


def test_aggregate_merges_blocks_in_order(spark):
    joined = folds.Aggregate(create=list, add=lambda seen, v: [*seen, v], result=lambda seen: ",".join(map(str, seen)),
                             merge=lambda earlier, later: earlier + later)
    out = folds.aggregate_values(clicks(spark), "name", "data", "seq", joined, "text STRING", block_rows=7)
    assert {r["name"]: r["text"] for r in out.collect()} == {n: ",".join(map(str, values(n))) for n in {r[1] for r in ROWS}}


def test_no_rows_give_no_results(spark):
    assert folds.reduce_values(clicks(spark).where("false"), "name", "data", "seq", max).count() == 0


def test_running_aggregate_carries_over_blocks(spark):
    joined = folds.Aggregate(create=list, add=lambda seen, v: [*seen, v], result=lambda seen: ",".join(map(str, seen)),
                             merge=lambda earlier, later: earlier + later)
    out = folds.running_aggregate(clicks(spark), "name", "data", "seq", joined, "text STRING", block_rows=7)
    want = {s: ",".join(str(v) for i, m, v in sorted(ROWS) if m == n and i <= s) for s, n, _ in ROWS}
    assert {r["seq"]: r["text"] for r in out.collect()} == want and out.columns == ["seq", "name", "text"]
