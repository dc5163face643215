"""Click-stream jobs over the ``click_events`` table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import alarms, clicks, folds, windows
from rivulet.session import ensure_utc
from rivulet.sources.tables import read_table

# Partitions of the custom routing rule.
ROUTING_PARTITIONS = 4
# The feedback loop adds one while the result stays below this limit.
ITERATION_LIMIT = 100


def _clicks(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, folder, "click_events")


def click_reduce_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Per name: total of values and timestamp of the last-arrived click."""
    return clicks.reduce_by_key(_clicks(spark, folder))


def click_rolling_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """After every click: its name's running total and the click's timestamp."""
    return clicks.rolling_reduce(_clicks(spark, folder))


def odd_carry(spark: SparkSession, folder: str) -> DataFrame:
    """Odd values remembered per name and added to every other value, in arrival order."""
    return clicks.odd_carry(_clicks(spark, folder))


def doubling_aggregate_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per click, the doubling accumulator's result."""
    return clicks.doubling_aggregate(_clicks(spark, folder))


def running_stats_per_name(spark: SparkSession, folder: str) -> DataFrame:
    """Running count, sum, min, max and average per name."""
    return clicks.running_stats(_clicks(spark, folder))


def threshold_split(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks tagged into a main (value <= 2) and a side branch."""
    return clicks.threshold_split(_clicks(spark, folder))


def write_threshold_split(spark: SparkSession, folder: str, out: str) -> None:
    """Write the main and side branches as two outputs."""
    clicks.write_branches(threshold_split(spark, folder), out)


def rising_value_alarm(spark: SparkSession, folder: str) -> DataFrame:
    """Alarms one second after values start rising, unless a fall comes first."""
    return alarms.rising_value_alarms(_clicks(spark, folder))


def custom_partition_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Each click placed in partition ((data mod 2) mod 4)."""
    return clicks.partition_by_rule(_clicks(spark, folder), ROUTING_PARTITIONS)


def iterate_below_hundred(spark: SparkSession, folder: str) -> DataFrame:
    """Every value of the add-one feedback loop started from each click."""
    return clicks.iterate_below(_clicks(spark, folder), ITERATION_LIMIT)


def sliding_window_click_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per name and 5 s window sliding by 2 s: total and last-arrived timestamp."""
    return windows.window_click_sums(_clicks(spark, folder), "5 seconds", "2 seconds")


def tumbling_window_click_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per name and tumbling 5 s window: total and last-arrived timestamp."""
    return windows.window_click_sums(_clicks(spark, folder), "5 seconds", None)


# reduce((a, b) -> a + 10 * b) as an aggregate that can merge: the first value, and ten times the rest.
WEIGHTED_FOLD = folds.Aggregate(
    create=lambda: None, add=lambda seen, value: (value, 0) if seen is None else (seen[0], seen[1] + 10 * value),
    result=lambda seen: seen[0] + seen[1], merge=lambda a, b: (a[0], a[1] + 10 * b[0] + b[1]))


def custom_keyed_fold(spark: SparkSession, folder: str, aggregate: folds.Aggregate = WEIGHTED_FOLD) -> DataFrame:
    """After each click, a caller's aggregate over its name's values in arrival order (by default the
    fold ``a + 10 * b``)."""
    values = _clicks(spark, folder).select("name", "seq", F.col("data").cast("long").alias("data"))
    return folds.running_aggregate(values, "name", "data", "seq", aggregate, "running_fold BIGINT")


def click_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each name's visits: clicks with at most half an hour between one and the next."""
    return clicks.sessions(_clicks(spark, folder))


def click_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How far clicks arrive out of order, as a basis for the disorder that windows tolerate."""
    return clicks.delay_profile(_clicks(spark, folder))


# An accumulator that keeps the latest value and reports twice that value.
DOUBLED_LATEST = folds.Aggregate(create=lambda: 0, add=lambda _, value: value, result=lambda latest: 2 * latest,
                                 merge=lambda _, later: later)


def caller_reduce_aggregate(spark: SparkSession, folder: str, reduce=lambda a, b: a + 10 * b,
                            aggregate: folds.Aggregate = DOUBLED_LATEST) -> DataFrame:
    """Per name, a caller's reduce and a caller's aggregate over its values in arrival order."""
    values = _clicks(spark, folder).select("name", "seq", F.col("data").cast("long").alias("data"))
    reduced = folds.reduce_values(values, "name", "data", "seq", reduce)
    aggregated = folds.aggregate_values(values, "name", "data", "seq", aggregate)
    same = reduced["name"].eqNullSafe(aggregated["name"])
    return reduced.join(aggregated, same).select(reduced["name"], "reduced", "aggregated")
