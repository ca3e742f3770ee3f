"""Session settings and the shared folder for stored tables and checkpoints.

Stored panels, exports and stream checkpoints live under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.
When a session has none (a laptop or a test), ``shared_dir`` sets a private
one once.  Each job run takes a fresh sub-folder, so a run only ever
replaces what it wrote itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "panelcheck") -> SparkSession:
    """A session with the settings the jobs assume: UTC session time, ANSI on, adaptive execution."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder from ``spark.checkpoint.dir``; sets a private one only when unset."""
    sc = spark.sparkContext
    path = spark.conf.get(_CHECKPOINT_CONF, None) or sc.getConf().get(_CHECKPOINT_CONF, None)
    if not path:
        path = sc.getCheckpointDir()
    if not path:
        path = tempfile.mkdtemp(prefix="panelcheck-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
