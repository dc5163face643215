"""Row identity and intermediate tables shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import run_folder


def store(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet below the shared folder, and read back.

    Later steps start from the files, so a lost executor costs no recomputation, and values
    that differ between evaluations (generated ids) are fixed.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder`` with the columns it has."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def from_files(df: DataFrame) -> DataFrame:
    """``df`` itself if it is read straight from files, else a stored copy that is."""
    try:
        df.select(df.metadataColumn("_metadata")["row_index"])
        return df
    except AnalysisException:
        return store(df, "rows")


def with_address(df: DataFrame, column: str = "_row") -> DataFrame:
    """``df``, read from files, with the place of each row in them as ``column``.

    The place tells even equal rows apart and is the same in every scan of the files, whatever
    executors run it.
    """
    place = df.metadataColumn("_metadata")
    return df.withColumn(column, F.struct(F.xxhash64(place["file_path"]).alias("file"),
                                          place["row_index"].alias("index")))


def dealt(df: DataFrame) -> DataFrame:
    """``df`` spread evenly, without a partitioning that a join could reuse.

    A join of an aggregate on its own key would keep the aggregate's partitions. Spark splits
    the partitions of hot keys only where the join itself shuffles both sides.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` (read from files) whose address is in column ``_row`` of ``kept``."""
    row = free_name(docs, "_row")
    kept = kept.select(F.col("_row").alias(row)).hint("shuffle_hash")
    return with_address(docs, row).join(kept, row, "left_semi").drop(row)


def text_or_empty(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))
