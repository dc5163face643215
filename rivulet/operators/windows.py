"""Event-time and processing-time windows.

Window starts are aligned to the epoch (a 5 s window sliding by 2 s starts at every even
second). Aggregates are partial-aggregation friendly, so each task combines its rows per
(key, window) before the shuffle.

A row belongs to several windows, so what a task holds is a multiple of what it reads. Clicks are
therefore dealt out in even parts first, however large the files are that they come from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.words import weighted_fold


def window_click_sums(clicks: DataFrame, size: str = "5 seconds", slide: str | None = "2 seconds",
                      time_col: str = "event_time", key: str = "name") -> DataFrame:
    """Per key and window: BIGINT sum of ``data`` and the timestamp of the last-arrived row.

    ``slide=None`` gives tumbling windows.
    """
    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    # Clicks of one minute share their windows, so they stay together as far as the parts allow.
    dealt = clicks.select(key, "data", "timestamp", "seq", time_col, F.date_trunc("minute", time_col).alias("_minute")).hint(
        "rebalance", F.col("_minute"))
    agg = dealt.groupBy(key, win.alias("w")).agg(
        F.sum(F.col("data").cast("long")).alias("total_data"),
        F.max_by("timestamp", "seq").alias("last_timestamp"),
    )
    return agg.select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "total_data", "last_timestamp")


def window_word_fold(words: DataFrame, size: str = "5 seconds", slide: str = "2 seconds",
                     time_col: str = "arrival_time") -> DataFrame:
    """Per word and sliding window of ``time_col``: the weighted fold of its occurrences."""
    agg = words.groupBy(F.window(time_col, size, slide).alias("w"), "word").agg(F.count(F.lit(1)).alias("n"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word",
                      weighted_fold(F.col("n")).alias("fold"))


def stamp_processing_time(df: DataFrame, column: str = "arrival_time") -> DataFrame:
    """Stamp each row with the wall clock of the micro-batch that processes it."""
    return df.withColumn(column, F.current_timestamp())
