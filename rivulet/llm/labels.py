"""Bounded samples of documents for training, chosen alike in every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.rows import from_files, store, with_address

_SLOTS = 1 << 40


def fold(folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds`` (null without id)."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def training_texts(docs: DataFrame, labels: DataFrame, column: str, learn: Column, most: int,
                   unlabelled: int = 0) -> DataFrame:
    """Documents to learn from: ``doc_id``, ``text``, ``label``.

    At most ``most`` labels of ``column`` are used, from rows where ``learn`` holds; labels other
    than 0 and 1 don't count, and of several labels for one id the larger does. About
    ``unlabelled`` documents drawn from all come with a null label. Only the bounded table of
    labelled ids is sent to all tasks; the documents are read once and not shuffled.
    """
    chosen = store(labels.where(learn & F.col(column).isin(0, 1)).groupBy("doc_id").agg(F.max(column).cast("double").alias("label"))
                   .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most), "labels")
    known = docs.select("doc_id", "text")
    if unlabelled:  # rows with one id are drawn apart
        known = with_address(from_files(docs).select("doc_id", "text"))
    known = known.join(F.broadcast(chosen), "doc_id", "left" if unlabelled else "inner")
    if unlabelled:
        share = int(_SLOTS * min(1.0, unlabelled / max(docs.count(), 1)))
        drawn = F.pmod(F.xxhash64("doc_id", "_row.index"), F.lit(_SLOTS)) < share
        both = F.array_compact(F.array(F.when(F.col("label").isNotNull(), F.struct("label")),
                                       F.when(drawn, F.struct(F.lit(None).cast("double").alias("label")))))
        known = known.select("doc_id", "text", F.explode(both).alias("as")).select("doc_id", "text", "as.label")
    return store(known, "training")
