"""Stream sources, idempotent per-batch sinks and a runner for bounded replays.

Sinks write each micro-batch into its own ``batch_id=N`` folder with overwrite. When a query
restarts from its checkpoint, Spark re-runs the unfinished batch with the same id and the same
input, so the rewrite replaces the earlier attempt instead of adding to it: output is exactly
once per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rivulet.streaming.merged import missing_path


BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, path: str, schema: str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A file stream with an explicit schema; new files become new micro-batches.

    The two caps bound a micro-batch (by file count, or size in bytes), which
    bounds the rows a state function receives for one key in one call. Without either, a
    micro-batch takes ``BATCH_BYTES``, so a first run over a backlog is cut up as well.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger or not max_files_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger or BATCH_BYTES)
    return reader.load(path)


PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB, which timers and map state need."""
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before)


def batch_writer(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=N`` (rewritten on rerun)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")
    return write


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by a batch sink, with their ``batch_id``."""
    try:
        return spark.read.schema(f"{schema}, batch_id BIGINT").option("basePath", path).parquet(path)
    except AnalysisException as error:
        if not missing_path(error):
            raise
        return spark.createDataFrame([], f"{schema}, batch_id BIGINT")


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now (in as many micro-batches as the source allows), then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
