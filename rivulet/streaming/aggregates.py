"""Streaming aggregations: running word counts, per-name click totals and late-tolerant windows.

State lives in Spark's checkpointed state store, so a restarted query resumes its totals
without reading its input again. Results are emitted in update mode: each micro-batch writes
the rows whose value changed, and the table below ``out`` keeps each key's latest row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import whitespace_tokens
from rivulet.operators.windows import stamp_processing_time, window_click_sums, window_word_fold
from rivulet.operators.words import tokens
from rivulet.sources.tables import SCHEMAS
from rivulet.streaming.core import read_stream, run_until_caught_up
from rivulet.streaming.merged import latest_table, update_writer

WORD_COUNT_SCHEMA = "word STRING, count BIGINT"
CLICK_TOTALS_SCHEMA = "name STRING, total_data BIGINT, last_timestamp BIGINT"
WINDOW_SCHEMA = "name STRING, window_start TIMESTAMP, window_end TIMESTAMP, total_data BIGINT, last_timestamp BIGINT"

LIVE_FOLD_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, word STRING, fold BIGINT"


def word_count_updates(lines: DataFrame) -> DataFrame:
    """Per-word totals over a stream of lines (updated as lines arrive)."""
    words = lines.select(F.explode(whitespace_tokens(F.col("value"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def click_total_updates(clicks: DataFrame) -> DataFrame:
    """Per-name BIGINT totals and the timestamp of the greatest ``seq`` seen so far."""
    return clicks.groupBy("name").agg(
        F.sum(F.col("data").cast("long")).alias("total_data"),
        F.max_by("timestamp", "seq").alias("last_timestamp"),
    )


def late_window_updates(clicks: DataFrame, disorder: str = "1 second", lateness: str = "2 seconds",
                        size: str = "5 seconds", slide: str = "2 seconds") -> DataFrame:
    """Sliding-window sums whose watermark trails the greatest event time by disorder + lateness.

    A window accepts rows until the watermark passes its end; rows arriving after that are
    dropped for that window only.
    """
    delay = f"{_seconds(disorder) + _seconds(lateness)} seconds"
    return window_click_sums(clicks.withWatermark("event_time", delay), size, slide)


def live_word_fold_updates(lines: DataFrame, size: str = "5 seconds", slide: str = "2 seconds") -> DataFrame:
    """Weighted fold per word and sliding window of the wall clock at which lines are processed.

    The clock never runs back, so a window's state is dropped as soon as the clock has passed it.
    """
    stamped = stamp_processing_time(lines).withWatermark("arrival_time", "0 seconds")
    return window_word_fold(tokens(stamped, keep=("arrival_time",)), size, slide)


def _seconds(text: str) -> float:
    amount, unit = text.split()
    return float(amount) * {"second": 1, "seconds": 1, "minute": 60, "minutes": 60}[unit]


def _kept_current(spark: SparkSession, updates: DataFrame, out: str, checkpoint: str, schema: str, keys: list[str]) -> DataFrame:
    """Run a query that emits changed rows, and return each key's latest row."""
    table = latest_table(spark, out, schema, keys)
    run_until_caught_up(updates.writeStream.outputMode("update").foreachBatch(update_writer(table)), checkpoint)
    return table.rows().drop("batch_id")


def run_word_count(spark: SparkSession, source: str, out: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the line table at ``source`` through the word count; return the current counts."""
    lines = read_stream(spark, source, SCHEMAS["text_lines"], max_files_per_trigger=max_files_per_trigger)
    return _kept_current(spark, word_count_updates(lines), out, checkpoint, WORD_COUNT_SCHEMA, ["word"])


def run_click_totals(spark: SparkSession, source: str, out: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the click table at ``source`` through per-name totals; return the current totals."""
    clicks = read_stream(spark, source, SCHEMAS["click_events"], max_files_per_trigger=max_files_per_trigger)
    return _kept_current(spark, click_total_updates(clicks), out, checkpoint, CLICK_TOTALS_SCHEMA, ["name"])


def run_late_windows(spark: SparkSession, source: str, out: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream clicks through the late-tolerant sliding windows; return the current window values."""
    clicks = read_stream(spark, source, SCHEMAS["click_events"], max_files_per_trigger=max_files_per_trigger)
    return _kept_current(spark, late_window_updates(clicks), out, checkpoint, WINDOW_SCHEMA, ["name", "window_start"])


def run_live_word_fold(spark: SparkSession, source: str, out: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream lines through the wall-clock windows; return every window's current folds."""
    lines = read_stream(spark, source, SCHEMAS["text_lines"], max_files_per_trigger=max_files_per_trigger)
    return _kept_current(spark, live_word_fold_updates(lines), out, checkpoint, LIVE_FOLD_SCHEMA, ["window_start", "word"])
