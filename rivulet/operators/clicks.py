"""Keyed reductions and running per-key computations over click events.

Clicks carry ``name`` (the key; null names form one group), ``data`` (an INT value),
``timestamp`` (epoch seconds), ``event_time`` and ``seq``, the unique arrival position that
defines "arrival order". Sums are taken as BIGINT so values near the INT maximum do not wrap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.scan import order_block, running_aggregates

# seq ranges per scan block: bounds the work of one (name, block) group.
SEQ_BLOCK = 1 << 20
# Tasks for each part of the input where a row becomes many.
SPREAD = 8


def reduce_by_key(clicks: DataFrame, key: str = "name") -> DataFrame:
    """Per key: ``total_data`` (BIGINT sum) and ``last_timestamp`` of the last-arrived row.

    Both aggregates are partial-aggregation friendly, so a hot key is combined map-side.
    """
    return clicks.groupBy(key).agg(
        F.sum(F.col("data").cast("long")).alias("total_data"),
        F.max_by("timestamp", "seq").alias("last_timestamp"),
    )


def rolling_reduce(clicks: DataFrame, key: str = "name", block_rows: int = SEQ_BLOCK) -> DataFrame:
    """After every click, its key's running total and the arriving row's timestamp."""
    scanned = running_aggregates(
        clicks, [key], ["seq"], order_block(F.col("seq"), block_rows),
        {"running_total": ("sum", F.col("data").cast("long"))},
    )
    return scanned.select("seq", key, "running_total", F.col("timestamp").alias("last_timestamp"))


def is_positive_odd(value: Column) -> Column:
    """Remainder 1 modulo 2 with the sign of the dividend: negative odd values do not qualify."""
    return (value % 2) == 1


def odd_carry(clicks: DataFrame, key: str = "name", block_rows: int = SEQ_BLOCK) -> DataFrame:
    """Per key in arrival order: odd values are remembered and emitted as they are; any other
    value is emitted plus the sum of all values remembered so far (zero when none).

    Keeping a list of remembered values and keeping their running sum give the same output,
    so both forms are this one running sum.
    """
    data = F.col("data").cast("long")
    remembered = F.when(is_positive_odd(F.col("data")), data).otherwise(F.lit(0).cast("long"))
    scanned = running_aggregates(
        clicks, [key], ["seq"], order_block(F.col("seq"), block_rows),
        {"_remembered": ("sum", remembered)},
    )
    output = F.when(is_positive_odd(F.col("data")), data).otherwise(data + F.col("_remembered"))
    return scanned.select("seq", key, output.alias("output"))


def doubling_aggregate(clicks: DataFrame, key: str = "name") -> DataFrame:
    """An aggregating state whose accumulator reports twice the value just added.

    The result depends only on the current row, so no state or shuffle is needed.
    """
    return clicks.select("seq", key, (F.col("data").cast("long") * 2).alias("result"))


def running_stats(clicks: DataFrame, key: str = "name", block_rows: int = SEQ_BLOCK) -> DataFrame:
    """Running count, sum, min, max and average of ``data`` per key, after each click."""
    scanned = running_aggregates(
        clicks, [key], ["seq"], order_block(F.col("seq"), block_rows),
        {
            "run_count": ("count", F.col("data")),
            "run_sum": ("sum", F.col("data").cast("long")),
            "run_min": ("min", F.col("data")),
            "run_max": ("max", F.col("data")),
        },
    )
    return scanned.select(
        "seq", key, "run_count", "run_sum", "run_min", "run_max",
        (F.col("run_sum") / F.col("run_count")).cast("double").alias("run_avg"),
    )


def sessions(clicks: DataFrame, gap_seconds: int = 1800, key: str = "name") -> DataFrame:
    """Visits of each name: clicks by event time, cut where more than ``gap_seconds`` pass without one.

    Clicks in one stretch of the clock as long as the gap always belong together, so they are
    combined before any row is shuffled. What is left per name is bounded by the time covered and
    not by the name's clicks.
    """
    gap = gap_seconds * 1_000_000
    stretch = F.floor(F.unix_micros("event_time") / F.lit(gap))
    parts = clicks.groupBy(key, stretch.alias("_stretch")).agg(
        F.min("event_time").alias("_start"), F.max("event_time").alias("_end"),
        F.count(F.lit(1)).alias("_clicks"), F.sum(F.col("data").cast("long")).alias("_data"))
    in_time = Window.partitionBy(key).orderBy("_stretch")
    idle = F.unix_micros("_start") - F.unix_micros(F.lag("_end").over(in_time))
    numbered = parts.withColumn("_opens", (F.coalesce(idle, F.lit(0)) > gap).cast("int")).withColumn(
        "_session", F.sum("_opens").over(in_time))
    return numbered.groupBy(key, "_session").agg(
        F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
        F.sum("_clicks").alias("clicks"), F.sum("_data").alias("total_data")).drop("_session")


def delay_profile(clicks: DataFrame, block_rows: int = SEQ_BLOCK) -> DataFrame:
    """How many clicks arrive how many seconds (rounded up) behind the latest event time before
    them, and the share of clicks that waiting so long would cover."""
    scanned = running_aggregates(
        clicks.select("seq", "event_time"), [], ["seq"], order_block(F.col("seq"), block_rows),
        {"_latest": ("max", F.col("event_time"))}, frame_end=-1)
    behind = F.coalesce(F.unix_micros("_latest") - F.unix_micros("event_time"), F.lit(0))
    delay = F.ceil(F.greatest(behind, F.lit(0)) / 1_000_000).cast("long")
    profile = scanned.groupBy(delay.alias("delay_s")).agg(F.count(F.lit(1)).alias("clicks"))
    summed = running_aggregates(profile, [], ["delay_s"], order_block(F.col("delay_s"), block_rows),
                                {"_covered": ("sum", F.col("clicks"))})
    total = clicks.select(F.count(F.lit(1))).scalar()
    return summed.select("delay_s", "clicks", (F.col("_covered") / total).alias("covered"))


def threshold_split(clicks: DataFrame, threshold: int = 2) -> DataFrame:
    """Tag each click 'main' when ``data <= threshold`` and 'side' otherwise."""
    branch = F.when(F.col("data") <= threshold, F.lit("main")).otherwise(F.lit("side"))
    return clicks.select("seq", "name", "data", branch.alias("branch"))


def write_branches(tagged: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write each branch as its own output folder (``branch=main``, ``branch=side``) in one pass."""
    tagged.write.mode(mode).partitionBy("branch").parquet(path)


def partition_by_rule(clicks: DataFrame, partitions: int, rule: Column | None = None) -> DataFrame:
    """Place each click in the partition named by ``rule`` (default ``(data mod 2) mod n``).

    ``repartitionById`` routes a row to exactly the partition number its expression gives,
    so the physical placement matches the reported ``partition_id``.
    """
    if rule is None:
        rule = F.pmod(F.pmod(F.col("data"), F.lit(2)), F.lit(partitions))
    routed = clicks.select("seq", "data", rule.cast("int").alias("partition_id"))
    return routed.repartitionById(partitions, F.col("partition_id"))


def iterate_below(clicks: DataFrame, limit: int = 100, chunk: int = 4096) -> DataFrame:
    """Feedback loop with a constant step: each seed ``s`` emits s, s+1, ..., up to limit - 1;
    a seed at or above the limit emits only itself.

    A fixed +1 step has a closed form, so the loop becomes generated ranges and ``explode``;
    rows are produced inside each task, never collected. Steps are generated in chunks of
    ``chunk`` so that no single array grows with the seed's distance from the limit. Seeds are spread
    over more tasks than they were read by, as each of them may emit many rows.
    """
    clicks = clicks.select("seq", "data")
    clicks = clicks.repartition(SPREAD * clicks.rdd.getNumPartitions(), "seq")
    data = F.col("data").cast("long")
    last_step = F.greatest(F.lit(limit - 1) - data, F.lit(0))
    chunks = clicks.select(
        "seq", "data", last_step.alias("_last"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor(last_step / chunk).cast("long"))).alias("_chunk"),
    )
    start = F.col("_chunk") * chunk
    stop = F.least(start + (chunk - 1), F.col("_last"))
    steps = chunks.select("seq", "data", F.explode(F.sequence(start, stop)).alias("step"))
    return steps.select("seq", F.col("step").cast("int").alias("step"),
                        (F.col("data").cast("long") + F.col("step")).cast("int").alias("value"))
