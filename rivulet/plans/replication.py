"""Change-capture replication and polled-copy jobs over the change log and log tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import cdc, copy, database
from rivulet.session import run_folder
from rivulet.sources import changes as chg
from rivulet.sources.tables import read_table

# The captured log table: server, database and table of its topic.
SERVER, DATABASE, TABLE = "srv1", "appdb", "test_loginfo_new"
# Change time (epoch ms) where capture starts, skipping the snapshot and earlier changes.
START_MS = 1741046400000
# Change time (epoch ms) of the reconstructed snapshot.
AS_OF_MS = 1741132800000
# Initial cursor (epoch s) of the polled copy.
INITIAL_CURSOR = 1699374727
# Cursor (epoch s) of the single poll and the look-back copy, and the look-back (s).
POLL_CURSOR = 1741132800
LOOKBACK_SECONDS = 3600


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_changes")


def decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of the captured table, typed (``seq, type, ts_ms, before, after``)."""
    return chg.decode_changes(_raw(spark, folder), DATABASE, TABLE, SERVER)


def cdc_normalize_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """All captured tables' messages in one normalized envelope."""
    return chg.normalize_envelopes(_raw(spark, folder))


def cdc_decode_route(spark: SparkSession, folder: str) -> DataFrame:
    """The captured table's changes with typed images."""
    return chg.decode_changes(_raw(spark, folder), DATABASE, TABLE)


def cdc_replicate(spark: SparkSession, folder: str) -> DataFrame:
    """The replicated table after applying the snapshot and every change in log order."""
    return cdc.replay(cdc.change_events(decoded(spark, folder)))


def cdc_replay_replace_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Replication where updates replace whole rows."""
    return cdc.replay(cdc.change_events(decoded(spark, folder)), mode="replace")


def cdc_compact_net_changes(spark: SparkSession, folder: str) -> DataFrame:
    """One net upsert or delete per touched key."""
    return cdc.net_changes(cdc.change_events(decoded(spark, folder)))


def cdc_apply_to_replica(spark: SparkSession, folder: str) -> DataFrame:
    """The existing replica after merging all captured changes into it."""
    return cdc.merge_into(read_table(spark, folder, "loginfo_replica"), cdc.change_events(decoded(spark, folder)))


def cdc_snapshot_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The replicated table as it stood at change time ``AS_OF_MS``."""
    return cdc.replay(cdc.change_events(decoded(spark, folder).where(F.col("ts_ms") <= AS_OF_MS)))


def cdc_current_view(spark: SparkSession, folder: str, view: str = "loginfo_current") -> DataFrame:
    """Current rows per key registered as a SQL view, then selected through SQL."""
    cdc.current_view(decoded(spark, folder)).createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view}")


def cdc_retract_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Add and retract messages of every change."""
    return cdc.retractions(decoded(spark, folder))


def cdc_start_position(spark: SparkSession, folder: str) -> DataFrame:
    """Changes from ``START_MS`` on, without the snapshot reads."""
    return chg.from_start_position(decoded(spark, folder), "timestamp", timestamp_ms=START_MS)


def cdc_reject_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of the captured table that replication cannot apply, with a reason."""
    return cdc.rejects(chg.classify(chg.captured(_raw(spark, folder), DATABASE, TABLE, SERVER)))


def cdc_row_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state that each row of the captured table had, and when it held."""
    return cdc.row_history(decoded(spark, folder))


def cdc_replicate_database(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of every captured table of the database after all changes."""
    classified = chg.classify_tables(_raw(spark, folder), DATABASE, SERVER)
    return database.replay_tables(classified.where(F.col("is_object") & F.col("type").isNotNull()))


def write_database_replicas(spark: SparkSession, folder: str, out: str, rejects: str) -> None:
    """Write each table's replica to a folder of its own, and what can't be applied to ``rejects``."""
    database.write_tables(cdc_replicate_database(spark, folder), out)
    classified = chg.classify_tables(_raw(spark, folder), DATABASE, SERVER)
    database.rejected_changes(classified).write.mode("overwrite").parquet(rejects)


def replica_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the log table that its replica lacks, holds differently or has in excess."""
    return copy.audit(read_table(spark, folder, "log_info"), read_table(spark, folder, "loginfo_replica"))


def log_poll_once(spark: SparkSession, folder: str) -> DataFrame:
    """One poll of the log table past ``POLL_CURSOR`` with the next cursor."""
    return copy.poll_with_next_cursor(read_table(spark, folder, "log_info"), POLL_CURSOR)


def incremental_log_copy(spark: SparkSession, folder: str) -> DataFrame:
    """The replica after one poll from the initial cursor (a fresh copy job per call)."""
    base = run_folder(spark, "incremental_log_copy")
    job = copy.PolledCopy(spark, f"{base}/target", f"{base}/cursor", INITIAL_CURSOR,
                          base=read_table(spark, folder, "loginfo_replica"))
    job.poll_once(read_table(spark, folder, "log_info"))
    return job.target()


def log_copy_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """The replica after a poll that re-reads an hour before the cursor."""
    base = run_folder(spark, "log_copy_lookback")
    job = copy.PolledCopy(spark, f"{base}/target", f"{base}/cursor", POLL_CURSOR, lookback=LOOKBACK_SECONDS,
                          base=read_table(spark, folder, "loginfo_replica"))
    job.poll_once(read_table(spark, folder, "log_info"))
    return job.target()
