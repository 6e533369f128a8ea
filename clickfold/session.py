"""Session helpers and the shared scratch location.

Jobs that write intermediate or output tables (facts, segment store snapshots,
streaming checkpoints) put them under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``. On a cluster that setting must name shared storage; a
local session without it gets a fresh temporary folder so tests can run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "clickfold", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    AQE stays on so shuffle partitions coalesce and skewed join partitions split at
    run time; the session zone is UTC because all event times are UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only when allowed.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``). Without it, a local-mode session gets a new temporary
    folder; a cluster session raises, since a machine-local folder would not be
    visible to other executors and would not survive their loss.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        try:
            configured = spark.conf.get(CHECKPOINT_KEY)
        except Exception:
            configured = None
    if not configured:
        current = sc.getCheckpointDir()
        if current:
            configured = os.path.dirname(current.rstrip("/"))
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_KEY} to a shared folder before running jobs that write")
    path = tempfile.mkdtemp(prefix="clickfold-")
    sc.setCheckpointDir(path)
    return path


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/clickfold/{purpose}-{uuid.uuid4().hex}"
