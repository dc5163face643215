"""Tokenizing and string expressions.

The splitting functions follow the classic "split on a delimiter pattern, keep leading and
inner empty items, drop trailing empty items" rule: an empty string gives one empty item, and
a non-empty string made only of delimiters gives none. Spark's own ``split`` keeps trailing
empty items, so the trailing delimiters are stripped first, as characters: a pattern for them
would be tried from every place of a long run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java-regex whitespace class: space, tab, newline, vertical tab, form feed, carriage return.
# No-break spaces and other Unicode spaces are not separators.
WHITESPACE_RUN = r"\s+"
WHITESPACE = " \t\n\x0b\f\r"


def split_dropping_trailing(col: Column, delimiter: str, characters: str) -> Column:
    """Split ``col`` at matches of ``delimiter``; leading and inner empties kept, trailing dropped.

    ``characters`` are those that delimiters consist of.
    """
    stripped = F.rtrim(col, F.lit(characters))
    empty = F.array().cast("array<string>")
    return (
        F.when(col.isNull(), F.lit(None).cast("array<string>"))
        .when(col == "", F.array(F.lit("")))
        .when(stripped == "", empty)
        .otherwise(F.split(stripped, delimiter, -1))
    )


def whitespace_tokens(col: Column) -> Column:
    """Words of a line: split at runs of ASCII whitespace (see module doc for the edge rules)."""
    return split_dropping_trailing(col, WHITESPACE_RUN, WHITESPACE)


def comma_items(col: Column) -> Column:
    """Items of a comma-separated line (each comma separates; trailing empty items dropped)."""
    return split_dropping_trailing(col, ",", ",")


def render(col: Column) -> Column:
    """Text of a value as string concatenation writes it: null becomes ``'null'``."""
    return F.coalesce(col.cast("string"), F.lit("null"))


def join_rendered(sep: str, *cols: Column) -> Column:
    """Concatenate values with ``sep``, writing nulls as ``'null'`` rather than skipping them."""
    return F.concat_ws(sep, *[render(c) for c in cols])
