"""Word counting over text lines.

Tokens are the whitespace-separated words of each line (see ``functions.text``); every
operator here starts from ``tokens``, which keeps each occurrence's line and position so
that order-sensitive results (running counts, folds) are defined by reading order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import whitespace_tokens
from rivulet.operators.scan import order_block, running_aggregates

# The weighted fold of the classic word-count job combines occurrences as first + 10 x each
# later one; with every occurrence valued 1 it equals 10 * n - 9.
FOLD_WEIGHT = 10

# Line ranges per scan block for running counts: bounds one (word, block) group even for a
# word that makes up a large share of all tokens.
LINE_BLOCK = 1 << 18


def tokens(lines: DataFrame, text: str = "value", line_id: str = "line_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence: ``line_id``, 0-based ``position`` and ``word``."""
    return lines.select(
        F.col(line_id).alias("line_id"),
        *[F.col(c) for c in keep],
        F.posexplode(whitespace_tokens(F.col(text))).alias("position", "word"),
    )


def weighted_fold(count: F.Column) -> F.Column:
    """Fold of ``count`` occurrences valued 1 as first + 10 x each later one."""
    return F.lit(FOLD_WEIGHT) * count - F.lit(FOLD_WEIGHT - 1)


def word_counts(words: DataFrame) -> DataFrame:
    """Per distinct word: ``count`` and ``weighted_fold`` (one aggregation, two results)."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count")).select(
        "word", "count", weighted_fold(F.col("count")).alias("weighted_fold")
    )


def running_word_count(words: DataFrame, block_lines: int = LINE_BLOCK) -> DataFrame:
    """After each occurrence in reading order, the number of occurrences of that word so far."""
    scanned = running_aggregates(
        words,
        keys=["word"],
        order=["line_id", "position"],
        block=order_block(F.col("line_id"), block_lines),
        aggregates={"running_count": ("count", F.lit(1))},
    )
    return scanned.select("line_id", "position", "word", "running_count")


def salted_word_count(words: DataFrame, salts: int = 10) -> DataFrame:
    """Word count in two stages: partial counts per (word, salt), then per word.

    The salt hashes the occurrence's line and position, so it is stable when a task is
    retried and spreads a very frequent word over ``salts`` reducers in the first stage.
    """
    salted = words.withColumn("salt", F.pmod(F.xxhash64("line_id", "position"), F.lit(salts)).cast("int"))
    partial = salted.groupBy("word", "salt").agg(F.count(F.lit(1)).alias("partial"))
    return partial.groupBy("word").agg(F.sum("partial").alias("count"))


def top_words(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words, ties broken by word in code point order, ranked from 1.

    ``orderBy(...).limit(n)`` plans a per-partition top-n followed by a merge of n rows per
    partition, so no task sees more than its own partition plus the candidates.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
    ranked = top.agg(F.sort_array(F.collect_list(F.struct((-F.col("count")).alias("neg"), "word"))).alias("top"))
    return ranked.select(F.posexplode("top").alias("pos", "entry")).select(
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("entry.word").alias("word"),
        (-F.col("entry.neg")).alias("count"),
    )


def approx_distinct_words(words: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words (one mergeable sketch per task)."""
    return words.agg(F.approx_count_distinct("word", rsd=relative_error).cast("long").alias("distinct_words"))
