"""Map, flat map and filter functions that the caller passes in, run over the values of a column."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType

from rivulet.session import ship_package

OUTPUT_ROWS = 10_000  # rows handed back to Spark at once, however many one value gives


def call_on_values(df: DataFrame, value: str, output: str, mapper: Callable[[Any], Any] | None = None,
                   flat_mapper: Callable[[Any], Iterable[Any]] | None = None, keep: Callable[[Any], bool] | None = None,
                   carry: Sequence[str] = ()) -> DataFrame:
    """Each ``value`` mapped, then turned into any number of results, of which those that ``keep`` accepts stay.

    A function that isn't given changes nothing. ``output`` names the result and its type. Every result
    comes with the ``carry`` columns of its row and its ``position`` among the row's results, counted
    from 0 before filtering. ``flat_mapper`` may be a generator; its results are never all held at once.
    The functions don't see nulls: a null value, or one mapped to null, gives no row.
    """
    ship_package(df.sparkSession)
    schema = StructType([*(df.schema[c] for c in carry), StructField("position", IntegerType()), *StructType.fromDDL(output)])
    arrow = to_arrow_schema(schema)

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for *carried, item in zip(*[column.to_pylist() for column in batch.columns]):
                if item is not None and mapper:
                    item = mapper(item)
                if item is None:
                    continue
                for position, result in enumerate(flat_mapper(item) if flat_mapper else (item,)):
                    if keep is None or keep(result):
                        yield *carried, position, result

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = results(batches)
        while rows := list(islice(found, OUTPUT_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    return df.select(*carry, value).mapInArrow(run, schema)
