"""Rising-value alarms per key.

Rule, per key with rows in ``(event_time, seq)`` order and a previous value that starts at 0:
a *fall* (value below the previous one) starts a new run and cancels a pending alarm; the
first *rise* of a run (value above the previous one) sets a deadline ``delay`` after its
event time; equal values change nothing. A run's deadline becomes an alarm unless the next
run starts at or before it. At most one alarm per run; deadlines pending at the end fire.

Batch plan, without a per-key sequential loop:

1. previous value: a lag inside each (key, block), with the last value of the key's earlier
   blocks as the carry for a block's first row; blocks are balanced ranges of the
   ``(event_time, seq)`` order;
2. run id: the running count of falls, again block-local plus a carried count;
3. per (key, run): the first rise, and the fall that ends the run, by one aggregation.

Every shuffle is keyed by (key, block) or (key, run), so a key with a large share of the rows
is spread over many tasks. Aggregates only hold numbers, so tasks need not sort rows for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.scan import BLOCK, KEY, range_blocks, row_parts, with_scan_columns

_NO_TIME = -(1 << 63)


def rising_value_alarms(rows: DataFrame, key: str = "name", value: str = "data", time_col: str = "event_time",
                        order: str = "seq", delay_seconds: float = 1.0, blocks: int | None = None) -> DataFrame:
    """One row per alarm: ``key`` and ``alarm_time`` (the deadline).

    ``blocks`` is the number of ranges the ``(time_col, order)`` order is cut into; by default it grows
    with the rows, as does the number of tasks, so that neither a block nor a task does.
    """
    spark, count = rows.sparkSession, rows.count()
    blocks = blocks or row_parts(count, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = range_blocks(rows.select(key, value, time_col, order), [time_col, order], blocks)
    scanned = with_scan_columns(ranged, [key], F.col(BLOCK)).repartition(
        row_parts(count, spark.sparkContext.defaultParallelism), KEY, BLOCK)
    w = Window.partitionBy(KEY, BLOCK).orderBy(time_col, order)
    local = scanned.withColumn("_prev_local", F.lag(value).over(w)).withColumn("_place", F.row_number().over(w))
    is_first = F.col("_place") == 1

    # Per-block summary: first and last values, and falls among rows after the first. A
    # block's first row compares with the key's last value in the block before, which is
    # resolved on this small table.
    inner_fall = F.when(~is_first & (F.col(value) < F.col("_prev_local")), 1).otherwise(0)
    summary = local.groupBy(KEY, BLOCK).agg(
        F.min_by(value, "_place").alias("_first_v"),
        F.max_by(value, "_place").alias("_last_v"),
        F.sum(inner_fall).alias("_inner_falls"),
    )
    earlier = Window.partitionBy(KEY).orderBy(BLOCK)
    summary = summary.withColumn("_carry_prev", F.coalesce(F.lag("_last_v").over(earlier), F.lit(0)))
    block_falls = F.col("_inner_falls") + F.when(F.col("_first_v") < F.col("_carry_prev"), 1).otherwise(0)
    summary = summary.withColumn(
        "_falls_before",
        F.coalesce(F.sum(block_falls).over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select(KEY, BLOCK, "_carry_prev", "_falls_before")

    joined = local.join(summary, [KEY, BLOCK], "left")
    prev = F.when(is_first, F.col("_carry_prev")).otherwise(F.col("_prev_local"))
    joined = joined.withColumn("_prev", prev)
    fall = F.when(F.col(value) < F.col("_prev"), 1).otherwise(0)
    joined = joined.withColumn("_fall", fall).withColumn("_rise", F.col(value) > F.col("_prev"))
    run = F.col("_falls_before") + F.sum("_fall").over(w.rowsBetween(Window.unboundedPreceding, 0))

    # A fall opens a run, and so ends the one before. Rows without a time come before all others.
    moment = F.coalesce(F.unix_micros(time_col), F.lit(_NO_TIME))
    turns = joined.withColumn("_run", run - F.col("_fall")).where(F.col("_rise") | (F.col("_fall") == 1))
    runs = turns.groupBy(KEY, "_run").agg(
        F.min(F.when(F.col("_rise"), moment)).alias("_rise_time"),
        F.min(F.when(F.col("_fall") == 1, moment)).alias("_end_time"),
    )
    deadline = F.timestamp_micros("_rise_time") + F.expr(f"make_dt_interval(0, 0, 0, {float(delay_seconds)})")
    fired = runs.where(F.col("_rise_time") > _NO_TIME).withColumn("alarm_time", deadline).where(
        F.col("_end_time").isNull() | (F.col("_end_time") == _NO_TIME) | (F.timestamp_micros("_end_time") > F.col("alarm_time")))
    return fired.select(F.col(KEY)[key].alias(key), "alarm_time")
