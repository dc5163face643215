"""A table that keeps growing, polled as a stream source.

The table is a folder of Parquet files (or one file) whose rows come in the order of a whole-number key, as
with an auto-increment id. A poll takes the rows past the last key that was read, so the position of the
stream is one number. File statistics tell which parts of which files hold new rows; each part is read by a
task of its own.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

BEFORE_ALL = -(1 << 63)


@dataclass
class Part(InputPartition):
    """The rows of one row group whose key is over ``low`` and at most ``high``."""

    path: str
    group: int
    low: int
    high: int


class _Reader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str], columns: list[str]):
        self.table, self.key, self.columns = options["path"], options["key"], columns
        self.start = int(options.get("after", BEFORE_ALL))
        self.known: dict[str, list[tuple[int, int]]] = {}  # first and last key of each row group, as files don't change

    def _ranges(self) -> dict[str, list[tuple[int, int]]]:
        fs, inner = pafs.FileSystem.from_uri(self.table)
        found = fs.get_file_info(inner)
        files = [found] if found.is_file else fs.get_file_info(pafs.FileSelector(inner, recursive=True, allow_not_found=True))
        for file in files:
            if file.is_file and file.path not in self.known and file.base_name.endswith(".parquet") and file.base_name[0] not in "._":
                with fs.open_input_file(file.path) as source:
                    facts = pq.ParquetFile(source).metadata
                    column = facts.schema.names.index(self.key)
                    stats = [facts.row_group(i).column(column).statistics for i in range(facts.num_row_groups)]
                    self.known[file.path] = [(s.min, s.max) if s is not None and s.has_min_max else (BEFORE_ALL, BEFORE_ALL) for s in stats]
        return self.known

    def initialOffset(self) -> dict:
        return {"after": self.start}

    def latestOffset(self) -> dict:
        return {"after": max([self.start, *(last for groups in self._ranges().values() for _, last in groups)])}

    def partitions(self, start: dict, end: dict) -> list[Part]:
        low, high = start["after"], end["after"]
        return [Part(path, i, low, high) for path, groups in self._ranges().items()
                for i, (first, last) in enumerate(groups) if last > low and first <= high]

    def read(self, partition: Part) -> Iterator[pa.RecordBatch]:
        fs, _ = pafs.FileSystem.from_uri(self.table)
        with fs.open_input_file(partition.path) as source:
            for batch in pq.ParquetFile(source).iter_batches(row_groups=[partition.group], columns=self.columns):
                key = batch.column(self.key)
                yield batch.filter(pc.and_(pc.greater(key, partition.low), pc.less_equal(key, partition.high))).select(self.columns)


class PolledTable(DataSource):
    """Options: ``path``, ``key``, and ``after``, the last key that is not to be read."""

    @classmethod
    def name(cls) -> str:
        return "polled_table"

    def streamReader(self, schema) -> _Reader:
        return _Reader(dict(self.options), schema.names)


def polled_stream(spark: SparkSession, path: str, schema: str, key: str, after: int | None = None) -> DataFrame:
    """The rows of a growing table as a stream; each micro-batch is one poll."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # Spark also loads the source on the driver, in a worker of its own
    spark.dataSource.register(PolledTable)
    reader = spark.readStream.format("polled_table").schema(schema).option("path", path).option("key", key)
    return (reader if after is None else reader.option("after", after)).load()
