"""Reducing and aggregating each key's values with functions that the caller passes in.

Python functions say nothing about regrouping, so values reach them in order: each task sorts its
keys and goes through them batch by batch, keeping only the result so far. A key of any size
fits in memory. An aggregate that can merge partial results is computed per block of a key first,
which spreads a key with a large share of the rows over many tasks.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rivulet.operators.scan import BLOCK, DEFAULT_BLOCK_ROWS, order_block
from rivulet.session import ship_package


class Aggregate(NamedTuple):
    """A caller's aggregate: ``create()`` gives an accumulator, ``add(accumulator, value)`` and
    ``merge(earlier, later)`` give a new one, and ``result(accumulator)`` the outcome. Accumulators
    are any picklable values."""

    create: Callable[[], Any]
    add: Callable[[Any, Any], Any]
    result: Callable[[Any], Any]
    merge: Callable[[Any, Any], Any]


def reduce_values(df: DataFrame, key: str, value: str, order: str, function: Callable[[Any, Any], Any],
                  output: str = "reduced BIGINT") -> DataFrame:
    """Per ``key``, ``function(so far, next)`` over its values in ``order``; the first value is the
    first result. ``output`` names the result and its type."""
    reducer = Aggregate(tuple, lambda seen, v: (function(seen[0], v),) if seen else (v,), lambda seen: seen[0], None)
    return _fold(df, [key], value, order, reducer, output)


def aggregate_values(df: DataFrame, key: str, value: str, order: str, aggregate: Aggregate,
                     output: str = "aggregated BIGINT", block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per ``key``, the result of ``aggregate`` over its values in ``order``.

    Blocks of ``order`` are aggregated on their own and merged in order.
    """
    partial = aggregate._replace(result=pickle.dumps)
    blocks = _fold(df.withColumn(BLOCK, order_block(F.col(order), block_rows)), [key, BLOCK], value, order, partial, "_partial BINARY")
    merging = Aggregate(tuple, lambda seen, p: (aggregate.merge(seen[0], pickle.loads(p)) if seen else pickle.loads(p),),
                        lambda seen: aggregate.result(seen[0]), None)
    return _fold(blocks, [key], "_partial", BLOCK, merging, output)


def running_aggregate(df: DataFrame, key: str, value: str, order: str, aggregate: Aggregate, output: str = "running BIGINT",
                      block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """After each row, the result of ``aggregate`` over its key's values up to that row: ``order``,
    ``key`` and the result.

    Each block starts from the accumulator of the blocks before it, which comes first in its rows.
    """
    blocked = df.select(key, value, order, order_block(F.col(order), block_rows).alias(BLOCK))
    partial = _fold(blocked, [key, BLOCK], value, order, aggregate._replace(result=pickle.dumps), "_partial BINARY")
    # An accumulator of all blocks up to one is where the next block of the key starts.
    merging = Aggregate(tuple, lambda seen, p: (aggregate.merge(seen[0], pickle.loads(p)) if seen else pickle.loads(p),),
                        lambda seen: pickle.dumps(seen[0]), None)
    upto = _fold(partial, [key], "_partial", BLOCK, merging, "_start BINARY", each=True)
    following = F.lead(BLOCK).over(Window.partitionBy(key).orderBy(BLOCK))
    starts = upto.withColumn(BLOCK, following).where(F.col(BLOCK).isNotNull())
    rows = blocked.withColumn("_start", F.lit(None).cast("binary")).unionByName(starts, allowMissingColumns=True)

    def add(state, row):
        return pickle.loads(row["_start"]) if row["_start"] is not None else aggregate.add(state, row[value])

    scanned = _fold(rows.withColumn("_row", F.struct(value, "_start")), [key, BLOCK], "_row", order,
                    aggregate._replace(add=add), output, each=True)
    return scanned.where(F.col(order).isNotNull()).drop(BLOCK)


def _fold(df: DataFrame, group: Sequence[str], value: str, order: str, aggregate: Aggregate, output: str,
          each: bool = False) -> DataFrame:
    """One row per ``group``: the aggregate of its values in ``order``. With ``each``, one row per
    value, led by its ``order``: the aggregate up to there."""
    ship_package(df.sparkSession)
    names = [order, *group] if each else [*group]
    schema = StructType([df.schema[c] for c in names] + StructType.fromDDL(output).fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            rows = zip(*[column.to_pylist() for column in batch.columns])
            for found, members in groupby(rows, key=lambda row: row[:-2]):
                if found != current:
                    if current is not None and not each:
                        done.append((*current, aggregate.result(state)))
                    current, state = found, aggregate.create()
                for *_, place, item in members:
                    state = aggregate.add(state, item)
                    if each:
                        done.append((place, *current, aggregate.result(state)))
            if done:
                yield _batch(done, arrow)
        if current is not None and not each:
            yield _batch([(*current, aggregate.result(state))], arrow)

    ordered = df.select(*group, order, value).repartition(*group).sortWithinPartitions(*group, order)
    return ordered.mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
