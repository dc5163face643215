"""Row filters that keep expensive derived columns computed once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, evaluated on ``df``'s already computed columns.

    A plain ``where`` on columns derived from a parsed document is pushed below the parse
    with the parse substituted into the predicate, so every reference re-parses the text, and
    that parse has no generated code. A row kept through a one-element (or empty) array is
    not a predicate the optimizer moves, so each document is parsed once.
    """
    keep = F.when(condition, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>"))
    return df.select("*", F.explode(keep).alias("_keep")).drop("_keep")
