"""A running stream steered by a control stream: how many clicks, and what total, each rule governs.

Both streams are read by one query. Rules are taken up as they come, and a micro-batch only counts its own
clicks. A rule that comes late takes clicks from an earlier one. Clicks are therefore kept, and those in the
time that a new rule takes over are read again, to move them from the old rule to the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.enrich import FEW_RULES, RULE, during, event_span
from rivulet.sources.tables import SCHEMAS
from rivulet.streaming.core import read_stream, run_until_caught_up
from rivulet.streaming.merged import MergedTable, latest_table, update_writer

_CLICKS = "event_time TIMESTAMP, data INT, batch_id BIGINT"
_PARTS = "rule_id BIGINT, part BIGINT, clicks BIGINT, total_data BIGINT"


def _periods(before: DataFrame, rules: DataFrame) -> DataFrame:
    """The periods between rule times, with the rule that governed them ``before`` (``old``) and does now (``new``)."""
    known = before.select(*RULE, F.lit(True).alias("known")).union(rules.select(*RULE, F.lit(False)))
    record, in_time = F.struct(*RULE), Window.orderBy("rule_time")  # a control stream is small
    times = known.groupBy("rule_time").agg(
        F.max_by(record, "rule_id").alias("new"), F.max_by(record, F.when(F.col("known"), F.col("rule_id"))).alias("old"))
    return times.select("rule_time", F.lead("rule_time").over(in_time).alias("until"), "new", F.last("old", ignorenulls=True).over(in_time).alias("old"))


class RuleEffect:
    """The totals per rule below folder ``path``, brought up to date batch by batch.

    Everything is written with its batch number, and a batch only builds on earlier ones. So one that is
    repeated after a failure writes the same again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.rules = latest_table(spark, f"{path}/rules", SCHEMAS["rule_updates"], ["rule_id"])
        # Clicks are kept as they come and read by their times, so they need neither merging nor buckets.
        self.clicks = MergedTable(spark, f"{path}/clicks", _CLICKS, ["event_time"], lambda rows: rows, buckets=1)
        self.parts = latest_table(spark, f"{path}/totals", _PARTS, ["rule_id", "part"])
        self.last = event_span(self.clicks.rows())[1]

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        clicks = batch.where("seq IS NOT NULL").select("event_time", "data")
        rules = batch.where("rule_id IS NOT NULL").select(*RULE)
        periods = _periods(self.rules.rows().where(F.col("batch_id") < batch_id), rules).persist()
        taken = periods.where(~F.col("old.rule_id").eqNullSafe(F.col("new.rule_id")))
        few = periods.count() <= FEW_RULES
        n_clicks, n_rules = batch.agg(F.count("seq"), F.count("rule_id")).first()
        span = event_span(clicks)
        counted = during(clicks, periods, span, few).select("new.rule_id", F.lit(1).alias("n"), "data")
        if n_rules:
            counted = counted.union(self._moved(taken, batch_id, few))
            update_writer(self.rules)(rules, batch_id)
        totals = counted.groupBy("rule_id").agg(
            F.sum("n").alias("clicks"), F.coalesce(F.sum(F.col("data").cast("long") * F.col("n")), F.lit(0)).alias("total_data"))
        update_writer(self.parts)(totals.select("rule_id", F.lit(batch_id).cast("long").alias("part"), "clicks", "total_data"), batch_id)
        if n_clicks and (self.clicks.start is None or self.clicks.start < batch_id):
            self.clicks.add(clicks.withColumn("batch_id", F.lit(batch_id).cast("long")), start=batch_id)
            self.last = max((t for t in (self.last, span[1]) if t is not None), default=None)
        periods.unpersist()
        batch.unpersist()

    def _moved(self, taken: DataFrame, batch_id: int, few: bool) -> DataFrame:
        """What earlier clicks take from their old rule and add to the new one, in the periods that were ``taken`` over."""
        first, until = taken.agg(F.min(F.unix_micros("rule_time")), F.max(F.coalesce(F.unix_micros("until"), F.lit(self.last)))).first()
        if first is None or until is None:
            first, until = 0, -1
        inside = F.col("event_time").between(*(F.timestamp_micros(F.lit(t)) for t in (first, until)))
        clicks = self.clicks.rows().where(inside & (F.col("batch_id") < batch_id))
        moves = F.array(*[F.struct(F.col(f"{rule}.rule_id").alias("rule_id"), F.lit(n).alias("n")) for rule, n in (("old", -1), ("new", 1))])
        return during(clicks, taken, (first, until), few).where("new IS NOT NULL").select(F.explode(moves).alias("move"), "data").select(
            "move.rule_id", "move.n", "data")

    def totals(self) -> DataFrame:
        """One row per rule that governs a click: ``rule_id, value, clicks, total_data``."""
        sums = self.parts.rows().groupBy("rule_id").agg(F.sum("clicks").alias("clicks"), F.sum("total_data").alias("total_data"))
        return sums.where("clicks > 0").join(self.rules.rows().select("rule_id", "value"), "rule_id", "left").select(
            "rule_id", "value", "clicks", "total_data")


def run_rule_effect(spark: SparkSession, clicks: str, rules: str, out: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a click stream and a stream of rules until both have caught up; return the totals per rule.

    A click counts for the last rule at or before its event time, whichever of them is read first.
    """
    effect = RuleEffect(spark, out)
    both = [read_stream(spark, source, SCHEMAS[table], max_files_per_trigger=max_files_per_trigger)
            for source, table in ((clicks, "click_events"), (rules, "rule_updates"))]
    run_until_caught_up(both[0].unionByName(both[1], allowMissingColumns=True).writeStream.foreachBatch(effect.apply), checkpoint)
    return effect.totals()
