"""Readers and parsers that turn stored tables, lines and JSON into typed DataFrames."""

from rivulet.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
