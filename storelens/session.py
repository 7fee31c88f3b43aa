"""Session settings and shared working folders.

All dates and hours in this library are UTC. Jobs call ``prepare`` so that
``to_date`` and ``date_format`` on instants mean UTC days and hours whatever
the cluster default is.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_UTC = "UTC"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on and return the session."""
    spark.conf.set("spark.sql.session.timeZone", _UTC)
    # Change-log images become maps by column name; a repeated name keeps its
    # last value instead of failing the job.
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job-owned tables.

    The cluster names it in ``spark.checkpoint.dir``. When that is unset, a fresh local
    folder is made and registered, but only if all of Spark runs on this machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    current = sc.getCheckpointDir()
    if root:
        if current is None:
            sc.setCheckpointDir(root)
        return root
    if current is not None:
        # Spark adds a per-application folder below the one that was set.
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    root = tempfile.mkdtemp(prefix="storelens-")
    sc.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
