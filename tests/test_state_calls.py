"""Streams ask the state store a few times for each key of a micro-batch, not for each of its rows. All rows are made up."""

import random
from types import SimpleNamespace

from pyspark.sql import Row

from rivulet.streaming import stateful


class Store:
    """Keeps one key's values and timers in memory, and counts the calls."""

    def __init__(self):
        self.calls, self.values, self.timers = 0, {}, set()

    def getValueState(self, name, schema):
        def get():
            self.calls += 1
            return self.values.get(name)

        def update(value):
            self.calls += 1
            self.values[name] = value
        return SimpleNamespace(get=get, update=update, exists=lambda: get() is not None, clear=lambda: update(None))

    def registerTimer(self, moment):
        self.calls += 1
        self.timers.add(moment)

    def deleteTimer(self, moment):
        self.calls += 1
        self.timers.discard(moment)


def at(watermark):
    return SimpleNamespace(getCurrentWatermarkInMs=lambda: watermark, getCurrentProcessingTimeInMs=lambda: watermark)


def opened(processor, row):
    store = Store()
    processor.row = row
    processor.init(store)
    return store


def test_alarms_in_event_time():
    alarms = stateful.RisingAlarms(1_000_000)
    store = opened(alarms, Row("name", "moment"))
    # One rise in each minute, and a fall half a minute later.
    clicks = [Row(name="a", t=i * 30_000_000, seq=i, v=1 - i % 2) for i in range(2000)]
    random.Random(1).shuffle(clicks)
    found = [*alarms.handleInputRows(("a",), iter(clicks[:1000]), at(0)), *alarms.handleInputRows(("a",), iter(clicks[1000:]), at(30_000_000))]
    found += alarms.handleExpiredTimer(("a",), at(10**9), SimpleNamespace(getExpiryTimeInMs=lambda: min(store.timers)))
    assert [r.moment for r in found] == [i * 60_000_000 + 1_000_000 for i in range(1000)]
    assert store.calls < 20


def test_lookups():
    lookup = stateful.AsofEnrichment()
    store = opened(lookup, Row("seq", "id", "name", "age", "city", "late"))
    lines = [Row(seq=i, channel="main" if i % 2 else "dim", main=bool(i % 2), id="1", name="ann", age=str(i), city="oslo") for i in range(20_000)]
    assert not list(lookup.handleInputRows(("1",), iter(lines), at(0)))[1:]
    found = list(lookup.handleExpiredTimer(("1",), at(10**6), SimpleNamespace(getExpiryTimeInMs=lambda: min(store.timers))))
    assert [(r.seq, r.age) for r in found] == [(i, str(i - 1)) for i in range(1, 20_000, 2)]
    assert store.calls < 12
