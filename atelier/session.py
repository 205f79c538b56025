"""Session helpers: the shared work folder and a configured session for scripts.

Jobs write intermediate and output tables under the folder the cluster names
in ``spark.checkpoint.dir``.  A machine-local folder is only created when the
session runs with a ``local`` master and no checkpoint folder is configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, setting one up in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="atelier-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one job run."""
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    checkpoint_root(spark)
    return f"{base.rstrip('/')}/atelier/{label}-{uuid.uuid4().hex[:12]}"


def build_session(master: str | None = None, app: str = "atelier", shuffle_partitions: int | None = None, catalog: str | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution on.

    ``master`` defaults to whatever ``spark-submit`` or the environment sets.  With ``catalog``, a
    local folder, tables stay known from one session to the next; on a cluster its metastore does that.
    """
    b = SparkSession.builder
    if master:
        b = b.master(master)
    b = (
        b.appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if catalog:
        b = b.config("spark.hadoop.javax.jdo.option.ConnectionURL", f"jdbc:derby:{catalog};create=true").enableHiveSupport()
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()
