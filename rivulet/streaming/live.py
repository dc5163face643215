"""Aggregates over a changing table that stay current while its changes stream in.

When a group's result changes, the old result is taken back and the new one is added. A reader that adds
up all messages therefore holds the result of the query at any time.

An aggregate such as a greatest value can't be taken back from its result alone. So the distinct rows that
the query sees are kept with their numbers, and only groups that a batch touches are read and aggregated again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import cdc
from rivulet.session import ensure_utc
from rivulet.sources.changes import decode_changes
from rivulet.sources.tables import SCHEMAS
from rivulet.streaming.core import read_batches, read_stream, run_until_caught_up
from rivulet.streaming.merged import MergedTable

_ROWS = "id BIGINT, seq BIGINT, gone BOOLEAN, img STRUCT<loginfo: STRING, create_timestamp: BIGINT>"


class LiveQuery(NamedTuple):
    """A grouped query over the rows of a table (``id``, ``loginfo``, ``create_timestamp``).

    ``facts`` selects what the query needs of each row: the ``group`` columns and values, with the types in
    ``schema``. ``result`` aggregates distinct facts that come with their number ``n``, giving one row per group.
    """

    schema: str
    group: Sequence[str]
    facts: Callable[[DataFrame], DataFrame]
    result: Callable[[DataFrame], DataFrame]


def _hours(rows: DataFrame) -> DataFrame:
    return rows.withColumn("create_hour", F.date_trunc("hour", F.timestamp_seconds("create_timestamp")))


HOURLY_ROWS = LiveQuery(
    "create_hour TIMESTAMP, create_timestamp BIGINT", ["create_hour"], _hours,
    lambda facts: facts.groupBy("create_hour").agg(F.sum("n").alias("row_count"), F.max("create_timestamp").alias("last_timestamp")))


def _latest(states: DataFrame) -> DataFrame:
    """The last known state of each row, gone ones included, so that an earlier change can't bring them back."""
    last = states.groupBy("id").agg(F.max_by(F.struct("seq", "gone", "img"), "seq").alias("last"))
    return last.select("id", "last.*")


class LiveResult:
    """The result of ``query`` below folder ``path``, brought up to date batch by batch.

    A batch writes its messages first, then the numbers of facts, then the rows, each with the batch's
    number. A batch that is repeated after a failure goes on where it stopped, so nothing counts twice.
    """

    def __init__(self, spark: SparkSession, path: str, query: LiveQuery):
        self.spark, self.query, self.messages_path = spark, query, f"{path}/messages"
        self.columns = [part.split()[0] for part in query.schema.split(",")]
        self.table = MergedTable(spark, f"{path}/rows", _ROWS, ["id"], _latest)
        self.facts = MergedTable(spark, f"{path}/facts", f"{query.schema}, n BIGINT", query.group, self._summed)

    def _summed(self, facts: DataFrame) -> DataFrame:
        return facts.groupBy(*self.columns).agg(F.sum("n").alias("n")).where("n <> 0")

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Take up decoded changes (``changes.decode_changes``), in any order and possibly repeated."""
        if self.table.start is not None and self.table.start >= batch_id:
            return
        states = _latest(cdc.row_states(changes)).persist()
        if self.facts.start is None or self.facts.start < batch_id:
            self._count(states, batch_id)
        self.table.add(states, start=batch_id)
        states.unpersist()

    def _count(self, states: DataFrame, batch_id: int) -> None:
        known = self.table.rows_like(states).select("id", F.struct("seq", "gone", "img").alias("old"))
        newer = states.join(known, "id", "left").where("old IS NULL OR seq > old.seq")
        one = lambda n, img: F.struct(F.lit(n).cast("long").alias("n"), img.alias("img"))
        moves = F.array_compact(F.array(F.when(F.col("old.gone") == F.lit(False), one(-1, F.col("old.img"))),
                                        F.when(~F.col("gone"), one(1, F.col("img")))))
        rows = newer.select("id", F.explode(moves).alias("move")).select("id", "move.img.*", "move.n")
        delta = self._summed(self.query.facts(rows)).persist()
        before = self.facts.rows_like(delta)
        old, new = (self.query.result(facts) for facts in (before, self._summed(before.unionByName(delta))))
        messages = old.exceptAll(new).withColumn("is_add", F.lit(False)).unionByName(new.exceptAll(old).withColumn("is_add", F.lit(True)))
        messages.write.mode("overwrite").parquet(f"{self.messages_path}/batch_id={batch_id}")
        self.facts.add(delta, start=batch_id)
        delta.unpersist()

    def rows(self) -> DataFrame:
        """The result now."""
        return self.query.result(self.facts.rows())

    def messages(self) -> DataFrame:
        """All additions (``is_add``) and retractions so far, with the ``batch_id`` that brought them."""
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.rows().schema)
        return read_batches(self.spark, self.messages_path, f"{columns}, is_add BOOLEAN")


def run_live_query(spark: SparkSession, source: str, folder: str, database: str, table: str, server: str | None = None,
                   query: LiveQuery = HOURLY_ROWS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stream of change messages until it has caught up; return the query's result over the table.

    ``folder`` holds the result, its messages and the checkpoint together; a new folder starts from the first change.
    """
    ensure_utc(spark)
    live = LiveResult(spark, folder, query)
    raw = read_stream(spark, source, SCHEMAS["log_changes"], max_files_per_trigger=max_files_per_trigger)
    run_until_caught_up(raw.writeStream.foreachBatch(
        lambda batch, batch_id: live.apply(decode_changes(batch, database, table, server), batch_id)), f"{folder}/checkpoint")
    return live.rows()
