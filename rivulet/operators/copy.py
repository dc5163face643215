"""Incremental, cursor-driven copies of a log table into an append-only replica.

A poll reads the source rows whose commit time is past the cursor (optionally re-reading a
look-back period before it), appends the ids the replica lacks, and only then records the
next cursor. The replica is stored as one folder per committed batch; a batch is written
with overwrite, so a rerun after a failure between the write and the cursor save rewrites
the same batch instead of duplicating rows.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CURSOR_SCHEMA = "batch_id BIGINT, cursor BIGINT"


def poll(source: DataFrame, cursor: int, lookback: int = 0, ts: str = "create_timestamp") -> DataFrame:
    """Rows committed strictly after ``cursor - lookback``; the filter reaches the scan."""
    return source.where(F.col(ts) > F.lit(cursor - lookback))


def poll_with_next_cursor(source: DataFrame, cursor: int, key: str = "id", ts: str = "create_timestamp") -> DataFrame:
    """One poll in key order, each row carrying the cursor for the next poll (the greatest
    polled commit time, computed once as a scalar subquery)."""
    polled = poll(source, cursor, 0, ts)
    next_cursor = polled.select(F.max(ts)).scalar()
    return polled.withColumn("next_cursor", next_cursor).orderBy(key)


def missing_rows(polled: DataFrame, target: DataFrame, key: str = "id") -> DataFrame:
    """Polled rows whose key the target lacks (each key once).

    The target is read only within the polled keys' range (two scalars), a filter that
    reaches the Parquet scan: for a log whose keys grow with time, statistics skip the files
    and row groups of earlier copies instead of shuffling the whole replica on every poll.
    """
    lo, hi = polled.agg(F.min(key), F.max(key)).first()
    if lo is not None:
        target = target.where(F.col(key).between(lo, hi))
    return polled.join(target.select(key), key, "left_anti").dropDuplicates([key])


def audit(source: DataFrame, replica: DataFrame, key: str = "id",
          fields: Sequence[str] = ("loginfo", "create_timestamp")) -> DataFrame:
    """Rows in which a replica differs from its source, with the values of both sides.

    ``status`` is ``missing`` (only the source has the key), ``extra`` (only the replica has it) or
    ``different``. Values compare exactly, and null equals null.
    """
    ours = source.select(key, F.struct(*fields).alias("_source"))
    theirs = replica.select(key, F.struct(*fields).alias("_replica"))
    status = (F.when(F.col("_replica").isNull(), "missing").when(F.col("_source").isNull(), "extra")
              .when(~F.col("_source").eqNullSafe(F.col("_replica")), "different"))
    both = ours.join(theirs, key, "full").withColumn("status", status).where(F.col("status").isNotNull())
    return both.select(key, "status", *[F.col(f"_{side}")[f].alias(f"{side}_{f}") for side in ("source", "replica") for f in fields])


@dataclass
class PolledCopy:
    """A replica kept current by repeated polls of a source table.

    ``target_path`` holds one folder per committed batch (``batch_id=N``); ``base`` is an
    optional read-only table that already holds earlier copies. ``state_path`` holds the
    cursor of each committed batch; the newest one is where the next poll starts.
    """

    spark: SparkSession
    target_path: str
    state_path: str
    initial_cursor: int
    key: str = "id"
    ts: str = "create_timestamp"
    lookback: int = 0
    base: DataFrame | None = None
    columns: tuple[str, ...] = ("id", "loginfo", "create_timestamp")

    def __post_init__(self) -> None:
        self._last: tuple[int, int] | None = None

    def _committed(self) -> tuple[int, int]:
        """The newest committed (batch id, cursor), or (-1, initial cursor) before any.

        Read from storage once (a restarted job resumes there); afterwards this copy's own
        commits keep it current.
        """
        if self._last is None:
            self._last = self._read_committed()
        return self._last

    def _read_committed(self) -> tuple[int, int]:
        try:
            latest = self.spark.read.schema(CURSOR_SCHEMA).json(self.state_path).orderBy(
                F.col("batch_id").desc()).first()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            latest = None
        if latest is None:
            return -1, self.initial_cursor
        return int(latest["batch_id"]), int(latest["cursor"])

    def _save(self, batch_id: int, cursor: int) -> None:
        """Record the cursor of a committed batch (one small file per batch, rewritten on rerun)."""
        row = self.spark.createDataFrame([(batch_id, cursor)], CURSOR_SCHEMA).coalesce(1)
        row.write.mode("overwrite").json(f"{self.state_path}/batch={batch_id}")
        self._last = (batch_id, cursor)

    def _batches(self) -> DataFrame | None:
        try:
            return self.spark.read.option("basePath", self.target_path).parquet(self.target_path)
        except AnalysisException:
            return None

    def target(self, up_to_batch: int | None = None) -> DataFrame:
        """The replica: base rows plus committed batches (optionally only up to a batch)."""
        last, _ = self._committed()
        limit = last if up_to_batch is None else up_to_batch
        parts = []
        if self.base is not None:
            parts.append(self.base.select(*self.columns))
        batches = self._batches() if limit >= 0 else None
        if batches is not None:
            parts.append(batches.where(F.col("batch_id") <= limit).select(*self.columns))
        if not parts:
            schema = ", ".join(f"{c} {t}" for c, t in (("id", "BIGINT"), ("loginfo", "STRING"),
                                                          ("create_timestamp", "BIGINT")) if c in self.columns)
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def poll_once(self, source: DataFrame) -> int:
        """Append the new rows of one poll, then commit the cursor. Returns the new cursor.

        The newest commit time is read first and bounds everything after it. Rows that arrive
        during the poll are later than that and wait for the next one; the rest of a second that
        was still being written is found by a ``lookback``. A poll without news writes nothing.
        """
        last, cursor = self._committed()
        batch_id = last + 1
        upper = source.where(F.col(self.ts) > F.lit(cursor)).agg(F.max(self.ts)).first()[0]
        if upper is None and not self.lookback:
            return cursor
        upper = cursor if upper is None else int(upper)
        polled = poll(source, cursor, self.lookback, self.ts).where(F.col(self.ts) <= F.lit(upper)).select(*self.columns)
        new = missing_rows(polled, self.target(up_to_batch=last), self.key)
        if upper == cursor and new.isEmpty():
            return cursor
        new.write.mode("overwrite").parquet(f"{self.target_path}/batch_id={batch_id}")
        # Only ids the target lacked were written; the cursor moves after the write commits.
        self._save(batch_id, upper)
        return upper

    def run(self, source: Callable[[], DataFrame], interval_seconds: float = 10.0,
            should_stop: Callable[[], bool] = lambda: False) -> None:
        """Poll every ``interval_seconds`` (after the previous write finished) until stopped."""
        while not should_stop():
            self.poll_once(source())
            deadline = time.monotonic() + interval_seconds
            while time.monotonic() < deadline and not should_stop():
                time.sleep(0.1)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 1000) -> None:
    """Append rows to a database table with batched inserts from every task."""
    df.write.mode("append").option("batchsize", batch_size).jdbc(url, table, properties=properties)


def read_jdbc_polled(spark: SparkSession, url: str, table: str, properties: dict[str, str], cursor: int,
                     ts: str = "create_timestamp", key: str = "id", partitions: int = 16) -> DataFrame:
    """Read a database table past the cursor, split into ``partitions`` ranges of the key.

    The ranges span the keys of the rows past the cursor, which the database looks up first.
    The cursor condition is a filter on the DataFrame, which Spark pushes into the query.
    """
    span = f"(SELECT MIN({key}) AS low, MAX({key}) AS high FROM {table} WHERE {ts} > {int(cursor)}) AS span"
    low, high = spark.read.jdbc(url, span, properties=properties).first()
    df = spark.read.jdbc(url, table, column=key, lowerBound=low or 0, upperBound=(high or 0) + 1,
                         numPartitions=partitions, properties=properties)
    return poll(df, cursor, 0, ts)
