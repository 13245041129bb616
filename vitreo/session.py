"""Session helpers: a tuned local session for development, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "vitreo", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution is on so that shuffle partition counts follow the data and skewed
    join partitions are split at run time. Streaming state lives in RocksDB, off the JVM
    heap, because exact stream deduplication keeps one key per distinct row. The web UI is
    off: jobs are batch and headless.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is the session's ``spark.checkpoint.dir``. Only a local session without that
    setting gets a fresh folder of its own; a cluster session must name one, since a
    machine-local folder is not visible to executors on other hosts.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    local = tempfile.mkdtemp(prefix="vitreo-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Operators that run Python code in tasks (pandas UDFs, ``mapInPandas``) call this; it
    zips the package and hands it to ``SparkContext.addPyFile``, which distributes it to
    every executor. Nothing happens when no session is active.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="vitreo-py-"), "vitreo"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="vitreo")
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
