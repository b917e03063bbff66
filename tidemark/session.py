"""Session defaults and the shared folder that staged tables and checkpoints live in."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, ANSI semantics, adaptive execution with skew splitting.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.bucketing.enabled": "true",
}

# Landing folders hold very many small files. By default a task takes 32 of them at most, and
# listing them takes up to 10,000 tasks; starting and reporting those costs more than the files.
# Small files gain little from being read where they lie, and listings are shorter without their places.
SMALL_FILE_CONF: dict[str, str] = {
    "spark.sql.files.openCostInBytes": "65536",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.sources.ignoreDataLocality": "true",
}


def expect_small_files(spark: SparkSession) -> None:
    """List and scan small files in few tasks in this session, where it has no settings of its own for that.

    The settings stay, since Spark forms the tasks of a scan only when its rows are asked for.
    """
    given = spark.conf.getAll
    for key, value in SMALL_FILE_CONF.items():
        if key not in given:
            spark.conf.set(key, value)


def build_session(
    master: str = "local[*]", app_name: str = "tidemark", driver_memory: str = "8g", **conf: str
) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` entries override them.

    ``driver_memory`` only applies when this call launches the JVM (in local mode the
    driver's heap is the executors' heap).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
    )
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints (``spark.checkpoint.dir``).

    On a cluster it must be set, because a machine-local folder would not survive
    executor loss. In local mode, where every task runs on this machine, an unset
    setting is filled with a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="tidemark-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def new_database(spark: SparkSession, label: str) -> str:
    """Create a uniquely named database located in a fresh run folder; returns its name."""
    location = new_run_dir(spark, label)
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}/warehouse'")
    return name
