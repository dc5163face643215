"""Enrichment, broadcast-rule and lookup jobs over the line, click, rule and log tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import enrich
from rivulet.session import ensure_utc
from rivulet.sources.tables import read_table


def parse_socket_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Both delimited line formats parsed into text fields, short lines marked invalid."""
    return enrich.parse_delimited_lines(read_table(spark, folder, "socket_lines"))


def dimension_enrichment_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Each main line enriched with the latest earlier dimension line of its id."""
    return enrich.asof_enrich(parse_socket_lines(spark, folder))


def broadcast_rule_attach(spark: SparkSession, folder: str) -> DataFrame:
    """Every click with the broadcast rule value, stored only from rule updates equal to 1."""
    ensure_utc(spark)
    rules = read_table(spark, folder, "rule_updates")
    return enrich.attach_filtered_rule(read_table(spark, folder, "click_events"), rules, F.col("value") == 1)


def latest_rule_broadcast(spark: SparkSession, folder: str) -> DataFrame:
    """Every click with the whole latest rule record seen so far."""
    ensure_utc(spark)
    return enrich.attach_latest_rule(read_table(spark, folder, "click_events"), read_table(spark, folder, "rule_updates"))


def mixed_union(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks and rule updates as one tagged stream of records."""
    return enrich.tagged_union(read_table(spark, folder, "click_events"), read_table(spark, folder, "rule_updates"))


def lookup_by_example(spark: SparkSession, folder: str) -> DataFrame:
    """Source log rows matched by any replica row used as a probe."""
    return enrich.lookup_by_example(read_table(spark, folder, "log_info"), read_table(spark, folder, "loginfo_replica"))
