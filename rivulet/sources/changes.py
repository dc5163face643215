"""Change messages of captured tables: envelope normalization and typed decoding.

A raw message is ``(topic, value, seq)``: the topic is ``server.database.table`` and the value
a JSON envelope with ``before`` and ``after`` images, ``op`` and ``ts_ms``. Redelivered copies
share ``seq`` and are collapsed; values that are not JSON objects are malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.filters import keep_rows

# Operation codes of the change format and their names.
OPERATIONS = {"r": "read", "c": "insert", "u": "update", "d": "delete"}
KNOWN_TYPES = tuple(OPERATIONS.values())

MAP_ENVELOPE = "before MAP<STRING, STRING>, after MAP<STRING, STRING>, op STRING, ts_ms STRING"
# A field name and its number. Inside a JSON string no quote follows a comma or brace unescaped.
NUMBER_FIELD = r'([{,]\s*"[^"\\]*+"\s*:\s*)(-?[0-9][0-9.eE+-]*)'
LOG_IMAGE = "id BIGINT, loginfo STRING, create_timestamp BIGINT"


def image_envelope(image_ddl: str) -> str:
    return f"before STRUCT<{image_ddl}>, after STRUCT<{image_ddl}>, op STRING, ts_ms BIGINT"


def known_operation(op: Column) -> Column:
    """The name of one of the four operation codes; null for any other text."""
    named = F.lit(None).cast("string")
    for code, name in reversed(OPERATIONS.items()):
        named = F.when(F.lower(op) == code, F.lit(name)).otherwise(named)
    return named


def operation_type(op: Column) -> Column:
    """Lower-cased operation, with the four known codes spelled out."""
    return F.coalesce(known_operation(op), F.lower(op))


def distinct_messages(raw: DataFrame) -> DataFrame:
    """One message per ``seq``: redelivered copies are identical, so any one stands for all."""
    return raw.dropDuplicates(["seq"])


def with_topic_parts(raw: DataFrame) -> DataFrame:
    parts = F.split(F.col("topic"), r"\.", -1)
    return raw.withColumn("server", F.get(parts, 0)).withColumn("database", F.get(parts, 1)).withColumn(
        "table_name", F.get(parts, 2))


def is_json_object(value: Column) -> Column:
    """True when the whole text is one JSON object."""
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(value).isNotNull() & alone & F.rtrim(value, F.lit(" \t\n\r")).endswith("}"), F.lit(False))


def normalize_envelopes(raw: DataFrame) -> DataFrame:
    """All captured tables in one envelope: images as field-name to JSON-text maps.

    Numbers are put in quotes before parsing, so they keep the digits they were written with.
    """
    msgs = with_topic_parts(distinct_messages(raw))
    env = F.from_json(F.regexp_replace("value", NUMBER_FIELD, '$1"$2"'), MAP_ENVELOPE)
    parsed = msgs.select("seq", "database", "table_name", is_json_object(F.col("value")).alias("is_object"), env.alias("env"))
    return keep_rows(parsed, F.col("is_object")).select(
        "seq", "database", "table_name", operation_type(F.col("env.op")).alias("type"),
        F.col("env.ts_ms").try_cast("bigint").alias("ts_ms"), "env.before", "env.after",
    )


def captured(raw: DataFrame, database: str, table: str, server: str | None = None) -> DataFrame:
    """Distinct messages of one captured table, with topic parts, before any parsing.

    Copies of a message share its topic, so other tables' messages are left out before copies
    are looked for.
    """
    msgs = with_topic_parts(raw)
    cond = (F.col("database") == database) & (F.col("table_name") == table)
    if server is not None:
        cond = cond & (F.col("server") == server)
    return distinct_messages(msgs.where(cond))


def classify(msgs: DataFrame, image_ddl: str = LOG_IMAGE) -> DataFrame:
    """Parse captured messages: ``is_object`` (one whole JSON object), ``type`` (null unless one of
    the known operations) and typed images."""
    parsed = msgs.select("seq", "value", is_json_object(F.col("value")).alias("is_object"),
                         F.from_json(F.col("value"), image_envelope(image_ddl)).alias("env"))
    return parsed.select("seq", "value", "is_object", known_operation(F.col("env.op")).alias("type"),
                         "env.ts_ms", "env.before", "env.after")


def classify_tables(raw: DataFrame, database: str, server: str, key: str = "id") -> DataFrame:
    """Messages of all tables of a database, parsed like ``classify`` does but without a declared
    schema: an image is ``row`` (table name and integer key) and ``fields`` (name to text, numbers
    as written). An image without a usable key is null."""
    parts = with_topic_parts(raw)
    msgs = distinct_messages(parts.where((F.col("server") == server) & (F.col("database") == database)))
    parsed = msgs.select(
        "seq", "value", "table_name", is_json_object(F.col("value")).alias("is_object"),
        F.from_json("value", image_envelope(f"{key} BIGINT")).alias("keys"),
        F.from_json(F.regexp_replace("value", NUMBER_FIELD, '$1"$2"'), MAP_ENVELOPE).alias("texts"))

    def image(side: str) -> Column:
        found = F.col(f"keys.{side}.{key}")
        return F.when(found.isNotNull(), F.struct(
            F.struct("table_name", found.alias(key)).alias("row"), F.col(f"texts.{side}").alias("fields"))).alias(side)

    return parsed.select("seq", "value", "is_object", known_operation(F.col("keys.op")).alias("type"),
                         F.col("keys.ts_ms").alias("ts_ms"), image("before"), image("after"))


def decode_changes(raw: DataFrame, database: str, table: str, server: str | None = None,
                   image_ddl: str = LOG_IMAGE) -> DataFrame:
    """Changes of one captured table with a known operation, images typed by ``image_ddl``."""
    parsed = classify(captured(raw, database, table, server), image_ddl)
    return keep_rows(parsed, F.col("is_object") & F.col("type").isNotNull()).select(
        "seq", "type", "ts_ms", "before", "after")


def route(changes: DataFrame) -> dict[str, DataFrame]:
    """Split decoded changes by operation type, one DataFrame per apply step."""
    return {t: changes.where(F.col("type") == t) for t in KNOWN_TYPES}


# Where capture starts: the whole snapshot and log, the whole log without the snapshot, only changes
# from a log position or change time on, or only changes after the newest position present when
# capture first starts.
START_MODES = ("initial", "earliest", "offset", "timestamp", "latest")


def from_start_position(changes: DataFrame, mode: str = "initial", offset: int | None = None,
                        timestamp_ms: int | None = None, pinned_seq: int | None = None) -> DataFrame:
    """Decoded changes (``seq, type, ts_ms, ...``) from a start position on.

    ``initial`` keeps the snapshot reads and every change. The other modes skip the snapshot:
    ``earliest`` keeps all others, ``offset`` keeps changes with ``seq >= offset``, ``timestamp`` those with
    ``ts_ms >= timestamp_ms``, and ``latest`` those after ``pinned_seq``, the newest position
    seen when capture first started (see ``latest_position``); a restarted job passes the same
    pinned value so it does not skip what arrived in between.
    """
    if mode not in START_MODES:
        raise ValueError(f"unknown start mode {mode!r}; expected one of {START_MODES}")
    if mode == "initial":
        return changes
    live = changes.where(F.col("type") != "read")
    if mode == "earliest":
        return live
    if mode == "offset":
        return live.where(F.col("seq") >= F.lit(offset))
    if mode == "timestamp":
        return live.where(F.col("ts_ms") >= F.lit(timestamp_ms))
    if pinned_seq is None:
        return live.where(F.lit(False))
    return live.where(F.col("seq") > F.lit(pinned_seq))


def latest_position(changes: DataFrame) -> int | None:
    """The newest log position present now: one scalar, to pin a ``latest`` start."""
    return changes.agg(F.max("seq")).first()[0]
