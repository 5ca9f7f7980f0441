"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(
    cores: str = "*", shuffle_partitions: int = 8, app_name: str = "cloudtrace", driver_memory: str = "8g"
) -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE on, UI off, UTC clock."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context), if any."""
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    return conf_dir or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster the folder must be named by ``spark.checkpoint.dir`` (it has to be visible to every
    executor). Only a local-mode session without one gets a fresh scratch folder of its own.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    base = checkpoint_dir(spark)
    if base:
        spark.sparkContext.setCheckpointDir(base)
        return spark.sparkContext.getCheckpointDir() or base
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cloudtrace-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors "
        "before running jobs that checkpoint or write tables"
    )


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh sub-folder of the shared checkpoint folder for intermediate or published tables."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
