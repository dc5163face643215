"""Session helpers: building a session and locating the shared working folder."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

from rivulet.files import write_bytes

# Options every job in the library assumes: UTC instants, adaptive execution with skew-join
# splitting, and Arrow for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "rivulet",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All instants are compared and formatted in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Job outputs, stream checkpoints and lineage cuts live below it, so every executor and a
    restarted driver see the same files. A local session without the setting gets a fresh
    folder of its own; a cluster session without it is an error, because a machine-local
    folder would not survive the loss of that machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="rivulet-")
        spark.conf.set("spark.checkpoint.dir", folder)
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and written below the shared folder (a reliable checkpoint).

    Later stages read the written rows, so their plans do not repeat the steps before, and a
    lost executor is recovered from the shared files instead of by recomputation.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(shared_root(spark), "rivulet", "checkpoints"))
    return df.checkpoint()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder under the shared root for one run of ``job``."""
    return os.path.join(shared_root(spark), "rivulet", job, uuid.uuid4().hex)


_SHIPPED_FLAG = "spark.rivulet.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per session).

    Steps that run Python on executors (pandas state functions) refer to functions of this
    package. Where it is not installed on the executors, the package is zipped in memory,
    written to the shared folder and added to the session's Python path, as ``--py-files``
    would.
    """
    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    archive = os.path.join(shared_root(spark), "rivulet", "package", uuid.uuid4().hex, "rivulet.zip")
    write_bytes(archive, _package_zip())
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_FLAG, "true")


def _package_zip() -> bytes:
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, parent))
    return buffer.getvalue()
