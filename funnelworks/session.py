"""Session settings the jobs rely on, and where they may write.

Jobs never read the wall clock: every date parameter is passed in. They set
the session time zone to UTC, because all stored dates and instants are UTC.

Work folders (stored tables, staged merges, stream checkpoints) live below the
shared folder the cluster names in ``spark.checkpoint.dir``. Only a local
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "funnelworks.warehouse"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the UTC session zone; every entry point calls this."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A cluster session must name one in ``spark.checkpoint.dir``; a local session
    without it gets a fresh temporary folder, registered as its checkpoint dir.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints "
            "and stored tables"
        )
    root = tempfile.mkdtemp(prefix="funnelworks-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint root for one run's work."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def warehouse_root(spark: SparkSession) -> str:
    """The stored tables' root: ``funnelworks.warehouse`` if set, else a fresh one."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    return root.rstrip("/") if root else fresh_folder(spark, "warehouse")
