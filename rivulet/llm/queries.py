"""The operators applied to the tables of a folder, each with a result row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import (
    bpe, embeddings, exact_dedup, languages, licenses, mixing, near_dedup, phrases, quality, resampling, sharding, toxicity, warc,
)
from rivulet.llm.rows import read_table
from rivulet.session import run_folder


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the equal document that stays (largest id) and the digest of its text."""
    found = exact_dedup.dedup(read_table(spark, folder, "documents"), exact_dedup.new_index(spark))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the first document of its group of near-duplicates."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents")).drop("_row")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its record reads after a round trip through web archives."""
    return warc.archived_pages(read_table(spark, folder, "pages"), run_folder(spark, "warc"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words that the mix takes from it."""
    mix = mixing.mix(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its probability of being toxic."""
    return toxicity.toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its probability of being good text."""
    return quality.quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its shard and slot, shards having nearly equal bytes."""
    dealt = sharding.shard(read_table(spark, folder, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def license_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the licences its text names."""
    return licenses.scan(read_table(spark, folder, "documents")).drop("_row")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its near-duplicates of the same label."""
    return embeddings.near_vectors(read_table(spark, folder, "embeddings"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to tokens and decoded again."""
    return bpe.encode(read_table(spark, folder, "documents"), bpe.read_ranks()).drop("_row")


def strongest_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together most strongly."""
    return phrases.collocations(read_table(spark, folder, "documents"))


def benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its worth for a corpus like the benchmark, and the rank of those drawn."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the language that most of its text is in."""
    return languages.languages(read_table(spark, folder, "documents"))
