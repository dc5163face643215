"""Row-wise line transformations: case mapping, list explosion, file-name routing, redistribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import comma_items


def uppercase_lines(lines: DataFrame, text: str = "value") -> DataFrame:
    """Upper-case each line with full Unicode case mapping ('ß' becomes 'SS')."""
    return lines.withColumn(text, F.upper(F.col(text)))


def comma_explode(lines: DataFrame, text: str = "value", line_id: str = "line_id") -> DataFrame:
    """One row per comma-separated item: ``line_id``, 0-based ``position``, ``item``."""
    return lines.select(
        F.col(line_id).alias("line_id"),
        F.posexplode(comma_items(F.col(text))).alias("position", "item"),
    )


def route_tokens(lines: DataFrame, prefix: str = "demo", suffix: str = ".txt", text: str = "value",
                 line_id: str = "line_id") -> DataFrame:
    """File-name routing: prefix the line, split at commas, append ``suffix:<digit>``, keep
    the text before the first colon, and keep results of even length in code points.

    Only the first item carries the prefix. The digit is a stable hash of the item's place,
    and never survives the cut at the first colon.
    """
    items = lines.select(
        F.col(line_id).alias("line_id"),
        F.posexplode(comma_items(F.concat(F.lit(prefix), F.col(text)))).alias("position", "item"),
    )
    digit = F.pmod(F.xxhash64("line_id", "position"), F.lit(10)).cast("string")
    named = items.select(
        "line_id", "position",
        F.substring_index(F.concat(F.col("item"), F.lit(suffix + ":"), digit), ":", 1).alias("token"),
    )
    return named.where(F.length("token") % 2 == 0)


def redistribute(df: DataFrame, partitions: int) -> DataFrame:
    """Round-robin the rows into exactly ``partitions`` evenly filled partitions, unchanged."""
    return df.repartition(partitions)
