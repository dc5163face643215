"""Word-count and line jobs over the ``text_lines`` table of a folder."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import whitespace_tokens
from rivulet.operators import lines, windows, words
from rivulet.operators.callers import call_on_values
from rivulet.session import ensure_utc
from rivulet.sources.tables import read_table, table_path

# One-column schema of a plain text file read line by line.
TEXT_SCHEMA = "value STRING"


def read_text_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Lines of a text source with an explicit one-column schema (``value``).

    ``fmt='text'`` reads plain files, one row per line; ``parquet`` reads a stored line table
    and decodes only its ``value`` column.
    """
    reader = spark.read.schema(TEXT_SCHEMA)
    return reader.text(path) if fmt == "text" else reader.parquet(path)


def count_words(text: DataFrame) -> DataFrame:
    """Word counts and weighted folds of a one-column line table."""
    occurrences = text.select(F.explode(whitespace_tokens(F.col("value"))).alias("word"))
    return words.word_counts(occurrences)


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct word's count and weighted fold over all lines."""
    return count_words(read_text_lines(spark, table_path(folder, "text_lines")))


def write_word_count(spark: SparkSession, source: str, out: str, fmt: str = "parquet") -> None:
    """The word-count job: read lines, count, and replace the output table at ``out``."""
    count_words(read_text_lines(spark, source, fmt)).write.mode("overwrite").parquet(out)


def _tokens(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return words.tokens(read_table(spark, folder, "text_lines"), keep=keep)


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """After each token in reading order, that word's count so far."""
    return words.running_word_count(_tokens(spark, folder))


def uppercase_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line upper-cased."""
    return lines.uppercase_lines(read_table(spark, folder, "text_lines")).select("line_id", "value")


def processing_time_word_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Per word and sliding 5 s window of arrival time, the weighted fold of its occurrences."""
    ensure_utc(spark)
    return windows.window_word_fold(_tokens(spark, folder, keep=("arrival_time",)))


def comma_token_explode(spark: SparkSession, folder: str) -> DataFrame:
    """One row per comma-separated item of each line."""
    return lines.comma_explode(read_table(spark, folder, "text_lines"))


def token_route_even_length(spark: SparkSession, folder: str) -> DataFrame:
    """File names routed from each line's comma items, kept when of even length."""
    return lines.route_tokens(read_table(spark, folder, "text_lines"))


def caller_line_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Words of even length of the prefixed lines, by a map, a flat map and a filter in plain Python."""
    return call_on_values(
        read_table(spark, folder, "text_lines"), "value", "word STRING", mapper=lambda line: "demo" + line,
        flat_mapper=lambda line: (found[0] for found in re.finditer(r"[^ \t\n\v\f\r]+", line)),
        keep=lambda word: len(word) % 2 == 0, carry=["line_id"])


def salted_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts through ten salted partial counts per word."""
    return words.salted_word_count(_tokens(spark, folder))


def line_redistribute(spark: SparkSession, folder: str, partitions: int = 16) -> DataFrame:
    """All lines moved into 16 evenly filled partitions, unchanged."""
    return lines.redistribute(read_table(spark, folder, "text_lines"), partitions)


def write_line_redistribute(spark: SparkSession, folder: str, out: str, partitions: int = 16) -> None:
    """Write the redistributed lines as exactly ``partitions`` files."""
    line_redistribute(spark, folder, partitions).write.mode("overwrite").parquet(out)


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent words."""
    return words.top_words(word_count(spark, folder).select("word", "count"), 10)


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct words."""
    text = read_text_lines(spark, table_path(folder, "text_lines"))
    return words.approx_distinct_words(text.select(F.explode(whitespace_tokens(F.col("value"))).alias("word")))
