"""Session helpers: a configured local session and the shared folders a job writes to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

STORE_CONF = "relwright.store.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("relwright")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key)
    except Exception:
        return None
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, a folder under the warehouse is chosen and registered,
    so that ``DataFrame.checkpoint()`` works the same way in tests and on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or _conf(spark, "spark.checkpoint.dir")
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    chosen = os.path.join(_warehouse(spark), "_checkpoints")
    sc.setCheckpointDir(chosen)
    return sc.getCheckpointDir() or chosen


def _warehouse(spark: SparkSession) -> str:
    """The warehouse; without one, a folder in the working directory, which only a local master shares with its tasks."""
    sc = spark.sparkContext
    if not sc.getConf().contains("spark.sql.warehouse.dir") and not sc.master.startswith("local"):
        raise ValueError(f"set spark.checkpoint.dir and {STORE_CONF} to shared folders")
    return _conf(spark, "spark.sql.warehouse.dir") or os.path.abspath("spark-warehouse")


def store_dir(spark: SparkSession) -> str:
    """Root folder for the tables that jobs write (``relwright.store.dir``, else the warehouse)."""
    return _conf(spark, STORE_CONF) or os.path.join(_warehouse(spark), "relwright")


def job_dir(spark: SparkSession, job: str) -> str:
    """The folder holding one job's output tables, replaced on every run of that job."""
    return os.path.join(store_dir(spark), job)


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the job's folder, for state that must start empty."""
    return os.path.join(store_dir(spark), job, f"run-{uuid.uuid4().hex[:12]}")
