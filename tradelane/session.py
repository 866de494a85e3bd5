"""Spark session settings and the shared working folder.

The engine never hard-codes where data lives: readers take a table root and
writers take a :class:`~tradelane.sources.store.TableStore`.  Jobs that need a
scratch location take it from the cluster's ``spark.checkpoint.dir`` (a shared
file system on a real cluster), so a lost executor can always re-read what a
finished stage wrote.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session of the engine should carry.  AQE re-plans joins and
# partition counts from measured shuffle sizes, splits skewed join partitions
# and aims for shuffle partitions of about 128 MB, which fit executor memory
# without spilling; the session zone is pinned so zone-aware timestamps never
# shift between machines.
ENGINE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "tradelane",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the engine's settings.

    ``shuffle_partitions`` should be sized so one shuffle partition holds roughly
    100-200 MB at the target data volume; AQE coalesces smaller ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(ENGINE_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session (``spark.checkpoint.dir`` or ``setCheckpointDir``).  Only
    a local-mode session without one gets a fresh folder of its own, as in tests;
    a cluster session without a shared folder is an error, because a machine-local
    folder would vanish with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    local = tempfile.mkdtemp(prefix="tradelane-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "runs", f"{label}-{uuid.uuid4().hex}")
