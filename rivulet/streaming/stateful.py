"""Per-key stateful stream processing: rising-value alarms with event-time timers, and enrichment
from a changing dimension.

Alarms and as-of lookups depend on the order of a key's rows, which a stream doesn't keep. Their
rows wait in the state store until the watermark has passed them, and are then applied in order
(``InOrder``). The other operators take a key's rows of one micro-batch sorted by the order
column; across micro-batches they rely on the order in which the source reads its files.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.streaming.stateful_processor import StatefulProcessor
from pyspark.sql.types import StructType

from rivulet.session import ship_package

CHUNK = 1 << 16  # rows of a key that are packed together


class InOrder(StatefulProcessor):
    """Applies each key's rows in order, however they arrive, once the watermark has passed them.

    Rows are packed as arrays of the types in ``columns``. The first column is their place in time, in units
    of ``1 / per_ms`` milliseconds, and the second one orders rows of one place. What is remembered
    between rows is one small ``memory`` value per key. The rows that still wait are packed beside it,
    with the key's only timer, so a micro-batch takes a few calls of the state store for each of its
    keys, however many rows they have.
    """

    columns: dict[str, type]
    memory: str
    output: str
    per_ms: int = 1
    row: Row

    def init(self, handle) -> None:
        self.handle = handle
        self.kept = handle.getValueState("kept", f"{self.memory}, wake BIGINT, waiting BINARY")

    def apply(self, key: Any, rows: list[np.ndarray], memory: tuple | None, watermark: int) -> tuple[Iterable[tuple], tuple]:
        """Outputs of the next ``rows`` of a key, in order and by column, and what to remember of them."""
        raise NotImplementedError

    def wake_at(self, memory: tuple) -> int | None:
        """When to look at the key again even without rows."""
        return None

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        parts = []
        while chunk := list(islice(rows, CHUNK)):
            fields = chunk[0].__fields__
            first = fields.index(next(iter(self.columns)))
            if chunk := [row for row in chunk if row[first] is not None]:
                values = [*zip(*chunk, strict=True)]
                parts.append([np.array(values[fields.index(name)], dtype=kind) for name, kind in self.columns.items()])
        yield from self._advance(key, parts, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield from self._advance(key, [], timerValues, expiredTimerInfo.getExpiryTimeInMs())

    def _advance(self, key: Any, parts: list[list[np.ndarray]], timer_values, expired: int | None = None) -> Iterator[Row]:
        watermark = timer_values.getCurrentWatermarkInMs() * self.per_ms
        *memory, wake, waiting = self.kept.get() or (None, None)
        if waiting is not None:
            parts = [pickle.loads(waiting), *parts]
        if not parts and not memory:
            return
        following = []
        if parts:
            rows = [np.concatenate(column) for column in zip(*parts, strict=True)]
            order = np.lexsort((rows[1], rows[0]))
            rows = [column[order] for column in rows]
            settled = int(np.searchsorted(rows[0], watermark, side="right"))
            later = [column[settled:] for column in rows]
            rows = [column[:settled] for column in rows]
            waiting = pickle.dumps(later) if len(later[0]) else None
            following = [int(place) for place in later[0][:1]]
        else:
            rows = [np.empty(0, kind) for kind in self.columns.values()]
        found, remembered = self.apply(key, rows, tuple(memory) or None, watermark)
        moments = [*following, *(m for m in [self.wake_at(remembered)] if m is not None)]
        # Rounded up: a timer must lie after the watermark.
        due = -(-min(moments) // self.per_ms) if moments else None
        if due != wake:
            if wake is not None and wake != expired:  # one that has run out is deleted by Spark
                self.handle.deleteTimer(wake)
            if due is not None:
                self.handle.registerTimer(due)
        self.kept.update((*remembered, due, waiting))
        for output in found:
            yield self.row(*output)


def _in_order(rows: DataFrame, key: str, processor: InOrder) -> DataFrame:
    ship_package(rows.sparkSession)
    processor.row = Row(*StructType.fromDDL(processor.output).names)
    return rows.groupBy(key).transformWithState(processor, processor.output, "Append", "EventTime")


ALARM_OUTPUT = "name STRING, alarm_time TIMESTAMP"


class RisingAlarms(InOrder):
    """An alarm ``delay_us`` after values start rising, unless a fall comes first."""

    columns = {"t": np.int64, "seq": np.int64, "v": np.int64}
    memory = "prev BIGINT, rising BOOLEAN, pending BIGINT"
    output = "name STRING, moment BIGINT"
    per_ms = 1000

    def __init__(self, delay_us: int):
        self.delay_us = delay_us

    def apply(self, key, rows, memory, watermark):
        t, _, v = rows
        prev, rising, pending = memory or (0, False, None)
        before = np.append(prev, v)[:-1]
        fall = v < before
        up = np.flatnonzero(v > before)
        # Each fall starts a new run; run 0 is the one that was still open.
        runs, first = np.unique(np.cumsum(fall)[up], return_index=True)
        due = t[up[first]] + self.delay_us
        if rising:
            runs, due = runs[runs > 0], due[runs > 0]
            if pending is not None:
                runs, due = np.append(0, runs), np.append(pending, due)
        ends = np.append(t[fall], watermark + 1)
        fired = due[due < ends[runs]]
        last = len(ends) - 1
        risen = bool(len(runs) and runs[-1] == last)
        pending = int(due[-1]) if risen and due[-1] > watermark else None
        return ((key[0], moment) for moment in fired.tolist()), (int(v[-1]) if len(v) else prev, risen or (rising and last == 0), pending)

    def wake_at(self, memory):
        return memory[2]


def rising_alarm_stream(clicks: DataFrame, delay_seconds: float = 1.0, max_lateness: str = "2 hours") -> DataFrame:
    """Alarms per name on a click stream (rule of ``operators.alarms``), emitted as deadlines pass.

    ``max_lateness`` is the watermark delay: rows are applied in (event time, seq) order once
    the watermark passes them, so rows up to that late are still placed correctly. Rows
    without a ``seq`` only advance event time (an end-of-input marker).
    """
    prepared = clicks.withWatermark("event_time", max_lateness).select(
        "name", "event_time", F.when(F.col("seq").isNotNull(), F.unix_micros("event_time")).alias("t"), "seq",
        F.col("data").cast("long").alias("v"))
    alarms = _in_order(prepared, "name", RisingAlarms(int(delay_seconds * 1_000_000)))
    return alarms.select("name", F.timestamp_micros("moment").alias("alarm_time"))


ENRICH_STATE = "seq BIGINT, age STRING, city STRING"
ENRICH_OUTPUT = "seq BIGINT, id STRING, name STRING, age STRING, city STRING"


class AsofEnrichment(InOrder):
    """Gives each main line the latest dimension line before it.

    A line that arrives behind the watermark can't be placed any more. It is put out as it is, with
    its channel as ``late``.
    """

    columns = {"seq": np.int64, "main": bool, "name": object, "age": object, "city": object}
    memory = "age STRING, city STRING"
    output = ENRICH_OUTPUT + ", late STRING"

    def handleInputRows(self, key, rows, timerValues):
        watermark, late = timerValues.getCurrentWatermarkInMs(), []

        def timely() -> Iterator[Row]:
            for row in rows:
                if 0 < watermark >= row.seq:  # 0: nothing has been read before
                    late.append(row)
                else:
                    yield row

        yield from super().handleInputRows(key, timely(), timerValues)
        for row in late:
            yield self.row(row.seq, key[0], row.name, row.age, row.city, row.channel)

    def apply(self, key, rows, memory, watermark):
        seq, main, name, *known = rows
        memory = memory or (None, None)
        # The place of the latest dimension line so far; 0 is the remembered one.
        latest = np.maximum.accumulate(np.append(0, np.where(main, 0, np.arange(len(seq)) + 1)))
        age, city = (np.append(np.array([old], dtype=object), column)[latest] for old, column in zip(memory, known, strict=True))
        lines = zip(seq[main].tolist(), name[main], age[1:][main], city[1:][main], strict=True)
        return ((at, key[0], *line, None) for at, *line in lines), (age[-1], city[-1])


def with_position_clock(lines: DataFrame, disorder: int = 0) -> DataFrame:
    """Lines with their position as event time ``position`` (one millisecond each), so that the
    watermark tells how far a stream has been read. It stays ``disorder`` positions behind the furthest line."""
    return lines.withColumn("position", F.timestamp_millis("seq")).withWatermark("position", f"{disorder} milliseconds")


def asof_enrich_stream(parsed_lines: DataFrame) -> DataFrame:
    """As-of enrichment on streams of parsed valid lines with position clocks: each main line takes
    the latest dimension line of its id before it by ``seq``; earlier outputs are never revised.

    The watermark follows the stream that is behind, so a main line waits until the dimension has
    been read up to its position, and a dimension that is ahead changes nothing. Lines of either
    channel that arrive behind the watermark come out with their channel as ``late``.
    """
    # Without the clock's column, as Spark would silently drop late rows by it.
    lines = parsed_lines.select("seq", "channel", (~F.col("channel").eqNullSafe("dim")).alias("main"), "id", "name", "age", "city")
    return _in_order(lines, "id", AsofEnrichment())


CURRENT_OUTPUT = "seq BIGINT, id STRING, name STRING, age STRING, city STRING"


def _current_step(k: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    frames = [b for b in batches if len(b)]
    if not frames:
        return
    rows = pd.concat(frames, ignore_index=True)
    current: Any = state.get if state.exists else None
    dims = rows[rows["channel"] == "dim"]
    if len(dims):
        latest = dims.loc[dims["seq"].idxmax()]
        if current is None or latest["seq"] > current[0]:
            current = (int(latest["seq"]), latest["age"], latest["city"])
        state.update(current)
    mains = rows[rows["channel"] == "main"]
    if len(mains):
        yield pd.DataFrame({
            "seq": mains["seq"].astype("int64"), "id": k[0], "name": mains["name"],
            "age": None if current is None else current[1], "city": None if current is None else current[2],
        })


def current_enrich_stream(parsed_lines: DataFrame) -> DataFrame:
    """Current-value enrichment on a stream of parsed valid lines.

    Per id and micro-batch, the batch's dimension lines first update the id's stored current
    value (latest by ``seq``); then the batch's main lines of that id take it. The dimension
    lives in the query's state store, so a batch touches only the ids it carries.
    """
    lines = parsed_lines.select("seq", "channel", "id", "name", "age", "city")
    ship_package(parsed_lines.sparkSession)
    return lines.groupBy("id").applyInPandasWithState(
        _current_step, CURRENT_OUTPUT, ENRICH_STATE, "append", GroupStateTimeout.NoTimeout)
