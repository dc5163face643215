"""Replicating all captured tables of a database from one change log, whatever their columns.

A row is known by its table and id, and its fields are a map from name to text, so a new table or
column needs no declaration. The replay rules are those of ``operators.cdc``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators import cdc

ROW, FIELDS = "row", "fields"


def replay_tables(changes: DataFrame, key: str = "id") -> DataFrame:
    """The rows of every table after all changes: ``table_name``, the key and ``fields``.

    ``changes`` come from ``sources.changes.classify_tables``. The insert that a row stands on comes
    from the facts per row; updates are combined per field, each field keeping its last usable value.
    """
    events = cdc.change_events(changes, ROW, [FIELDS])
    rows = cdc.key_facts(events.where(F.col("kind") != "U"), ROW, [FIELDS]).where(F.col("anchor_seq").isNotNull())
    values = events.where(F.col("kind") == "U").select(ROW, "seq", F.explode(FIELDS).alias("field", "value"))
    usable = values.where(F.col("value").isNotNull() & (F.col("value") != "") & (F.col("field") != key))
    latest = usable.groupBy(ROW, "field").agg(F.max(F.struct("seq", "value")).alias("last"))
    patches = latest.groupBy(ROW).agg(F.map_from_entries(F.collect_list(F.struct("field", "last"))).alias("patches"))
    joined = rows.select(ROW, "anchor_seq", F.col("anchor")[FIELDS].alias("inserted")).join(patches, ROW, "left")
    later = F.map_filter("patches", lambda _, last: last["seq"] > F.col("anchor_seq"))
    patched = F.map_zip_with("inserted", later, lambda _, old, last: F.coalesce(last["value"], old))
    return joined.select(f"{ROW}.table_name", F.col(ROW)[key].alias(key), F.coalesce(patched, "inserted").alias(FIELDS))


def rejected_changes(classified: DataFrame) -> DataFrame:
    """Messages of any table that can't be applied, with the reason."""
    return cdc.rejects(classified, ROW, [FIELDS], keyless=True)


def write_tables(rows: DataFrame, path: str) -> None:
    """Write each table's rows to a folder of its own (``table_name=...``)."""
    rows.write.mode("overwrite").partitionBy("table_name").parquet(path)
