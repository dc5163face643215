"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new batch is reduced to one row per
digest, compared with the index by a sort-merge anti-join on the buckets, and what is new is
appended. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.rows import dealt, from_files, keep_rows, store, text_or_empty, with_address


_FACTS = ["digest", "keep_id", "group_size", "keep_row", "batch"]


class DigestIndex:
    """A catalog table with one row per distinct text seen so far.

    Columns: ``digest`` (SHA-256), ``keep_id`` (id of the document that stands for the text),
    ``group_size`` (its copies in the batch that brought it), ``keep_row`` (place of that document in its
    files) and ``batch`` (a name for the batch). ``buckets`` is fixed when the table is made; Spark refuses
    an append with another number.
    """

    def __init__(self, spark: SparkSession, table: str, buckets: int = 64):
        self.spark, self.table, self.buckets = spark, table, buckets

    def create(self, groups: DataFrame) -> None:
        """Make an empty table for rows like ``groups``, unless there is one."""
        if not self.spark.catalog.tableExists(self.table):
            self.append(self.spark.createDataFrame([], groups.select(_FACTS).schema))

    def unseen(self, groups: DataFrame) -> DataFrame:
        """The rows of ``groups`` (one per digest) whose digest the index lacks."""
        return groups.join(self.spark.table(self.table).hint("merge"), "digest", "left_anti")

    def facts(self, groups: DataFrame) -> DataFrame:
        """What the index holds about the digests of ``groups``."""
        return self.spark.table(self.table).join(groups.select("digest").hint("merge"), "digest", "left_semi")

    def append(self, groups: DataFrame) -> None:
        (groups.select(_FACTS).repartition(self.buckets, "digest")
         .write.format("parquet").mode("append").bucketBy(self.buckets, "digest").sortBy("digest")
         .saveAsTable(self.table))


def dedup(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """One row per row of ``docs``: its digest, the document it gives way to and whether it stays.

    Texts are equal when identical; null counts as empty. Of equal texts in the batch, the row
    with the largest ``doc_id`` stays (null ids last, repeated ids by place in the file), unless
    an earlier batch already brought the text: then none stays and ``keep_id`` names the earlier
    document. ``group_size`` counts the copies in the batch that brought the text. An empty
    table gives an empty result. Other columns are ignored.

    Result: ``_row``, ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``.
    """
    digests = store(
        with_address(from_files(docs).select("doc_id", "text")).select(
            "_row", "doc_id", F.unhex(F.sha2(text_or_empty().cast("binary"), 256)).alias("digest")),
        "digests")
    groups = digests.groupBy("digest").agg(
        F.max(F.struct("doc_id", "_row")).alias("last"), F.count("*").alias("group_size"))
    batch = uuid.uuid4().hex
    groups = store(groups.select("digest", F.col("last.doc_id").alias("keep_id"), "group_size",
                                 F.col("last._row").alias("keep_row"), F.lit(batch).alias("batch")), "groups")
    index.create(groups)
    index.append(index.unseen(groups))
    facts = dealt(index.facts(groups))
    return digests.join(facts.hint("merge"), "digest").select(
        "_row", "doc_id", "keep_id", "group_size",
        ((F.col("batch") == batch) & (F.col("_row") == F.col("keep_row"))).alias("kept"), "digest")


def new_index(spark: SparkSession) -> DigestIndex:
    """An index without any text, under a name of its own."""
    return DigestIndex(spark, f"text_digests_{uuid.uuid4().hex}",
                       int(spark.conf.get("spark.sql.shuffle.partitions")))


def deduplicated(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """``docs`` without the rows that ``dedup`` drops, with the same columns."""
    docs = from_files(docs)
    return keep_rows(docs, dedup(docs, index).where("kept"))
