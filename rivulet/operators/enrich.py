"""Enrichment and join-like operators: as-of dimension lookups, broadcast control values,
tagged unions and lookups by example.

As-of lookups ("the latest dimension row before this main row") are computed by interleaving
both inputs in order and carrying the last dimension value forward with the blocked scan of
``operators.scan``: no per-key window over the whole history, no pairwise comparison.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.text import comma_items, join_rendered
from rivulet.operators.scan import (
    BLOCK,
    KEY,
    attach_carries,
    last_carry,
    order_block,
    range_blocks,
    with_scan_columns,
)

SEQ_BLOCK = 1 << 20


def parse_delimited_lines(lines: DataFrame, channel: str = "channel", text: str = "value",
                          keep: Sequence[str] = ()) -> DataFrame:
    """Parse 'main' lines ``id,name`` and 'dim' lines ``id,age,city`` into text fields.

    Fields keep their blanks; extra fields are ignored. A line with too few fields (or an
    unknown channel) is invalid and has all fields null. ``keep`` names columns passed on as they are.
    """
    fields = comma_items(F.col(text))
    n = F.size(fields)
    is_main = F.col(channel) == "main"
    is_dim = F.col(channel) == "dim"
    valid = F.coalesce((is_main & (n >= 2)) | (is_dim & (n >= 3)), F.lit(False))

    def field(i: int) -> Column:
        return F.when(valid, F.get(fields, i))

    return lines.select(
        "seq", F.col(channel).alias("channel"),
        field(0).alias("id"),
        F.when(is_main, field(1)).alias("name"),
        F.when(is_dim, field(1)).alias("age"),
        F.when(is_dim, field(2)).alias("city"),
        valid.alias("valid"),
        *keep,
    )


def asof_enrich(parsed: DataFrame, block_rows: int = SEQ_BLOCK) -> DataFrame:
    """Each valid main line gets age and city of the latest earlier valid dim line of its id.

    Earlier output is never revised: a dim line only affects main lines after it in ``seq``.
    """
    valid = parsed.where("valid")
    dim_value = F.when(F.col("channel") == "dim", F.struct("age", "city"))
    events = valid.select("seq", "id", "channel", "name", dim_value.alias("_dim"))
    scanned = with_scan_columns(events, ["id"], order_block(F.col("seq"), block_rows))
    w = Window.partitionBy(KEY, BLOCK).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    scanned = scanned.withColumn("_dim_local", F.last("_dim", ignorenulls=True).over(w))
    joined = attach_carries(scanned, [last_carry("_dim_carry", F.col("_dim"), F.col("seq"))])
    dim = F.coalesce(F.col("_dim_local"), F.col("_dim_carry"))
    mains = joined.where(F.col("channel") == "main").select(
        "seq", "id", "name", dim["age"].alias("age"), dim["city"].alias("city"))
    return mains.withColumn("line", join_rendered(",", F.col("id"), F.col("name"), F.col("age"), F.col("city")))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Lines with too few fields, with their position and channel."""
    return parsed.where(~F.col("valid")).select("seq", "channel")


def attach_filtered_rule(clicks: DataFrame, rules: DataFrame, accept: Column) -> DataFrame:
    """Attach a broadcast rule value that is stored only when ``accept`` holds.

    The slot keeps the accepted value once the first accepted rule has come (rules at the same
    instant come first), so a click sees it when its event time is at or after the earliest
    accepted rule time. That instant is one scalar, evaluated once as a scalar subquery.
    """
    first = rules.where(accept).select(
        F.min_by(F.struct(F.col("rule_time").alias("t"), F.col("value").alias("v")),
                 F.struct("rule_time", "rule_id")).alias("first")).scalar()
    value = F.when(F.col("event_time") >= first["t"], first["v"]).cast("int")
    return clicks.select("seq", "name", "data", value.alias("rule_value"))


FEW_RULES = 100_000
# Length of the pieces of time by which clicks and rules meet.
SLOT_SECONDS = 3600


def time_slot(time: Column, seconds: int = SLOT_SECONDS) -> Column:
    """The piece of time in which an instant lies."""
    return F.floor(F.unix_micros(time) / F.lit(seconds * 1_000_000)).cast("long")


def event_span(clicks: DataFrame) -> tuple[int | None, int | None]:
    """The least and the greatest event time, in microseconds."""
    return tuple(clicks.agg(F.min(F.unix_micros("event_time")), F.max(F.unix_micros("event_time"))).first())


def during(clicks: DataFrame, periods: DataFrame, span: tuple[int | None, int | None], few: bool = False) -> DataFrame:
    """Each click with the columns of the period in which its event time lies, or nulls.

    ``periods`` begin at ``rule_time`` and end before ``until`` (null: never), and ``span`` holds the clicks' event
    times. Periods are cut at the ends of time slots and meet the clicks of their slots. So clicks need no
    order. If there are only a ``few`` periods, every task gets all of them and the clicks stay where they
    are; else a slot with many clicks can be split like any skewed join.
    """
    low, high = (F.timestamp_micros(F.lit(t).cast("long")) for t in span)
    first, last = F.greatest("rule_time", low), F.least(F.coalesce("until", high), high)
    cut = periods.where((F.col("rule_time") <= high) & (first <= last)).withColumn(
        "_slot", F.explode(F.sequence(time_slot(first), time_slot(last)))).withColumnRenamed("rule_time", "_from").withColumnRenamed("until", "_until")
    if few and (span[0] is None or (span[1] - span[0]) // (SLOT_SECONDS * 1_000_000) <= FEW_RULES):
        cut = F.broadcast(cut)
    inside = (F.col("event_time") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("event_time") < F.col("_until")))
    met = clicks.withColumn("_at", time_slot(F.col("event_time"))).join(cut, (F.col("_at") == F.col("_slot")) & inside, "left")
    return met.drop("_at", "_slot", "_from", "_until")


RULE = ("rule_id", "rule_time", "value")


def governed(clicks: DataFrame, rules: DataFrame, few: bool = False) -> DataFrame:
    """Each click with the ``rule`` in force at its event time, as a struct (null before the first).

    A rule holds from its time to the next one's; of rules at one instant, the greatest ``rule_id`` counts.
    """
    periods = rules.groupBy("rule_time").agg(F.max_by(F.struct(*RULE), "rule_id").alias("rule")).withColumn(
        "until", F.lead("rule_time").over(Window.orderBy("rule_time")))  # a control stream is small
    return during(clicks, periods, event_span(clicks), few)


def attach_latest_rule(clicks: DataFrame, rules: DataFrame, blocks: int | None = None) -> DataFrame:
    """Attach the whole latest rule record seen so far (one global slot) to every click.

    A rule counts from its own instant on, and of rules at one instant the greater ``rule_id`` is later.
    Up to ``FEW_RULES`` rules are turned into periods (``governed``). With more of them, or with ``blocks``,
    rules and clicks are interleaved by time. The interleaved stream is cut into ``blocks`` balanced
    ranges of that order and the slot is carried across them, so no task holds more than one
    range, however bursty the times.
    """
    if blocks is None and rules.limit(FEW_RULES + 1).count() <= FEW_RULES:
        return governed(clicks.select("seq", "name", "data", "event_time"), rules, few=True).select(
            "seq", "name", "data", "rule.rule_id", "rule.rule_time", "rule.value")
    rule_rec = F.struct(F.col("rule_id"), F.col("rule_time"), F.col("value"))
    rule_rows = rules.select(
        F.col("rule_time").alias("_t"), F.lit(0).alias("_kind"), F.col("rule_id").alias("_pos"),
        rule_rec.alias("_rule"),
        F.lit(None).cast("long").alias("seq"), F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("int").alias("data"))
    click_rows = clicks.select(
        F.col("event_time").alias("_t"), F.lit(1).alias("_kind"), F.col("seq").alias("_pos"),
        F.lit(None).cast(rule_rows.schema["_rule"].dataType).alias("_rule"), "seq", "name", "data")
    events = rule_rows.unionByName(click_rows)
    scanned = with_scan_columns(range_blocks(events, ["_t", "_kind", "_pos"], blocks), [], F.col(BLOCK))
    w = Window.partitionBy(KEY, BLOCK).orderBy("_t", "_kind", "_pos").rowsBetween(Window.unboundedPreceding, 0)
    scanned = scanned.withColumn("_rule_local", F.last("_rule", ignorenulls=True).over(w))
    order = F.struct(F.col("_t"), F.col("_pos"))
    joined = attach_carries(scanned, [last_carry("_rule_carry", F.col("_rule"), order)])
    slot = F.coalesce(F.col("_rule_local"), F.col("_rule_carry"))
    return joined.where(F.col("_kind") == 1).select(
        "seq", "name", "data", slot["rule_id"].alias("rule_id"), slot["rule_time"].alias("rule_time"),
        slot["value"].alias("value"))


def tagged_union(clicks: DataFrame, rules: DataFrame) -> DataFrame:
    """Every record of both inputs, duplicates kept, tagged with its source."""
    c = clicks.select(F.lit("click").alias("source"), F.col("seq").alias("position"), "name", "data", "event_time")
    r = rules.select(F.lit("rule").alias("source"), F.col("rule_id").alias("position"), "rule_time", "value")
    return c.unionByName(r, allowMissingColumns=True).select(
        "source", "position", "name", "data", "event_time", "rule_time", "value")


def lookup_by_example(candidates: DataFrame, probes: DataFrame, key: str = "id",
                      fields: Sequence[str] = ("loginfo", "create_timestamp")) -> DataFrame:
    """Candidate rows matched by at least one probe, each once and unchanged.

    A probe with a key matches on the key; a probe without one matches on its first field
    (in ``fields`` order) that is neither null nor empty. Each match kind is a join against
    the distinct probe values, adding a flag, so a candidate never repeats.
    """
    out = candidates
    flags = []
    keyed = probes.where(F.col(key).isNotNull()).select(F.col(key)).distinct().withColumn("_m_key", F.lit(True))
    out = out.join(keyed, key, "left")
    flags.append("_m_key")
    unkeyed = probes.where(F.col(key).isNull())
    chosen = F.lit(None).cast("string")
    for name in reversed(fields):
        present = F.col(name).isNotNull() & (F.col(name).cast("string") != "")
        chosen = F.when(present, F.lit(name)).otherwise(chosen)
    unkeyed = unkeyed.withColumn("_field", chosen)
    for name in fields:
        # Candidates without a value match nothing; their keys spread them over the tasks of the join.
        values = unkeyed.where(F.col("_field") == name).select(
            F.struct(F.col(name).alias("value"), F.lit(None).cast(candidates.schema[key].dataType).alias("spread")).alias("_at")).distinct()
        at = F.struct(F.col(name).alias("value"), F.when(F.col(name).isNull(), F.col(key)).alias("spread"))
        flag = f"_m_{name}"
        out = out.withColumn("_at", at).join(values.withColumn(flag, F.lit(True)), "_at", "left").drop("_at")
        flags.append(flag)
    matched = F.lit(False)
    for flag in flags:
        matched = matched | F.coalesce(F.col(flag), F.lit(False))
    return out.where(matched).select(*candidates.columns)
