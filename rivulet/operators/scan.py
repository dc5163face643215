"""Per-key ordered scans that stay balanced when one key holds a large share of the rows.

A running computation "per key, in order" is usually written as a window partitioned by the
key. That sends every row of a key to one task, so a key holding a third of the data holds a
third of the work. Here the order is cut into blocks (for example ``seq div 1_000_000``) and
each scan is computed in two parts:

1. inside a block, with a window partitioned by ``(key, block)``: bounded by the block size;
2. across blocks, from a small per-``(key, block)`` summary table: each block receives a
   *carry* computed from the summaries of the key's earlier blocks.

The rows are shuffled once, by ``(key, block)``; the carry table is joined on the same
columns, so the join reuses that partitioning. Keys are wrapped in one struct column, which
makes null keys a group of their own and keeps the join null-safe without extra exchanges.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rivulet.session import cut_lineage

KEY = "_scan_key"
BLOCK = "_scan_block"

DEFAULT_BLOCK_ROWS = 1 << 20


def order_block(order: Column, width: int = DEFAULT_BLOCK_ROWS) -> Column:
    """Block of a numeric order column: consecutive ranges of ``width`` values."""
    return F.floor(order / F.lit(width)).cast("long")


def row_parts(rows: int, least: int) -> int:
    """How many parts keep each within the rows of a block, however many rows there are; ``least`` or more."""
    return max(least, -(-rows // DEFAULT_BLOCK_ROWS))


def range_blocks(df: DataFrame, order: Sequence[str | Column], blocks: int | None = None) -> DataFrame:
    """Add the block column: the index of the range of ``order`` a row falls in.

    Spark's range partitioning samples the input and cuts the full order into ``blocks``
    ranges of about equal row counts (default: the session's shuffle partitions), so the
    blocks stay balanced when the order values are bursty, even when many rows share one
    instant (later ``order`` columns break the tie).

    Each plan of a range exchange samples its own ranges, so the assignment is computed once
    and checkpointed: every later use (the in-block scan, the block summaries) and every
    recovered task sees the same blocks.
    """
    n = blocks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut_lineage(df.repartitionByRange(n, *order).withColumn(BLOCK, F.spark_partition_id().cast("long")))


@dataclass(frozen=True)
class Carry:
    """A value handed to each block from the key's earlier blocks.

    ``summary`` aggregates the rows of one block; ``combine`` folds the summaries of the
    earlier blocks given a window over the summary table ordered by block and framed to the
    preceding blocks. The result is null for a key's first block.
    """

    name: str
    summary: Column
    combine: Callable[[Column, WindowSpec], Column]


def with_scan_columns(df: DataFrame, keys: Sequence[str], block: Column) -> DataFrame:
    """Add the struct key and the block column used by the scan helpers."""
    key = F.struct(*[F.col(k) for k in keys]) if keys else F.struct(F.lit(0).alias("all"))
    return df.withColumn(KEY, key).withColumn(BLOCK, block)


def within_block(order: Sequence[Column | str], frame_end: int = 0) -> WindowSpec:
    """Window over the rows of one key and block, in order, up to ``frame_end`` rows ahead."""
    return (
        Window.partitionBy(KEY, BLOCK)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def attach_carries(df: DataFrame, carries: Sequence[Carry], summary_source: DataFrame | None = None) -> DataFrame:
    """Join each row of ``df`` (with scan columns) to the carries of its key and block."""
    source = summary_source if summary_source is not None else df
    summary = source.groupBy(KEY, BLOCK).agg(*[c.summary.alias(c.name) for c in carries])
    earlier = Window.partitionBy(KEY).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(KEY, BLOCK, *[c.combine(F.col(c.name), earlier).alias(c.name) for c in carries])
    return df.join(carried, [KEY, BLOCK], "left")


def _sum_over(c: Column, w: WindowSpec) -> Column:
    return F.sum(c).over(w)


def _min_over(c: Column, w: WindowSpec) -> Column:
    return F.min(c).over(w)


def _max_over(c: Column, w: WindowSpec) -> Column:
    return F.max(c).over(w)


def _last_over(c: Column, w: WindowSpec) -> Column:
    return F.last(c, ignorenulls=True).over(w)


def sum_carry(name: str, value: Column) -> Carry:
    return Carry(name, F.sum(value), _sum_over)


def count_carry(name: str, value: Column | None = None) -> Carry:
    return Carry(name, F.count(value if value is not None else F.lit(1)), _sum_over)


def min_carry(name: str, value: Column) -> Carry:
    return Carry(name, F.min(value), _min_over)


def max_carry(name: str, value: Column) -> Carry:
    return Carry(name, F.max(value), _max_over)


def last_carry(name: str, value: Column, order: Column) -> Carry:
    """The value of the greatest ``order`` among earlier blocks' rows with a non-null value."""
    return Carry(name, F.max_by(value, F.when(value.isNotNull(), order)), _last_over)


RUNNING_KINDS = ("sum", "count", "min", "max")


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    aggregates: dict[str, tuple[str, Column]],
    frame_end: int = 0,
) -> DataFrame:
    """Add running aggregates per key, over rows at or before each row in ``order``.

    ``aggregates`` maps an output name to ``(kind, value)`` with kind one of sum, count, min
    and max. ``order`` must be unique within a key and ``block`` non-decreasing in it.
    ``frame_end=-1`` excludes the current row (aggregates over strictly earlier rows).
    """
    scanned = with_scan_columns(df, keys, block)
    w = within_block([F.col(o) for o in order], frame_end)
    carries = []
    for name, (kind, value) in aggregates.items():
        if kind not in RUNNING_KINDS:
            raise ValueError(f"unsupported running aggregate {kind!r}")
        local = {
            "sum": F.sum(value),
            "count": F.count(value),
            "min": F.min(value),
            "max": F.max(value),
        }[kind].over(w)
        scanned = scanned.withColumn(f"_local_{name}", local)
        carries.append({
            "sum": sum_carry, "count": count_carry, "min": min_carry, "max": max_carry,
        }[kind](f"_carry_{name}", value))
    joined = attach_carries(scanned, carries)
    for name, (kind, _) in aggregates.items():
        local, carry = F.col(f"_local_{name}"), F.col(f"_carry_{name}")
        if kind in ("sum", "count"):
            combined = F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))
        elif kind == "min":
            combined = F.least(local, carry)
        else:
            combined = F.greatest(local, carry)
        joined = joined.withColumn(name, combined)
    helper = [KEY, BLOCK] + [f"_local_{n}" for n in aggregates] + [f"_carry_{n}" for n in aggregates]
    return joined.drop(*helper)
