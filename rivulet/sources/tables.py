"""Explicit schemas and readers for the tables the jobs consume.

Every read names its schema, so a changed file is caught at the boundary instead of being
silently re-inferred, and Parquet scans only decode the columns a job selects.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    # Click stream in arrival order: seq is the arrival position, unique per row.
    "click_events": "seq BIGINT, name STRING, data INT, timestamp BIGINT, event_time TIMESTAMP",
    # Lines of a text file with their reading position and arrival clock.
    "text_lines": "line_id BIGINT, value STRING, arrival_time TIMESTAMP",
    # Two delimited line streams ('main' id,name and 'dim' id,age,city), interleaved.
    "socket_lines": "seq BIGINT, channel STRING, value STRING, received_at TIMESTAMP",
    # Source and replica of the polled log copy.
    "log_info": "id BIGINT, loginfo STRING, create_timestamp BIGINT",
    "loginfo_replica": "id BIGINT, loginfo STRING, create_timestamp BIGINT",
    # Raw change messages: topic server.database.table, JSON envelope, log position.
    "log_changes": "topic STRING, value STRING, seq BIGINT",
    # API request log as schemaless JSON documents.
    "api_log_docs": "doc_id BIGINT, body STRING",
    # Labelled and unlabelled 2-D points.
    "knn_points": "point_id BIGINT, features ARRAY<DOUBLE>, label DOUBLE",
    # Vectors of any length, some labelled.
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    # Control stream of rule values.
    "rule_updates": "rule_id BIGINT, rule_time TIMESTAMP, value INT",
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder`` (one Parquet file or folder per table)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
