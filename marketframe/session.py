"""Where jobs keep their durable state.

Stored tables, models and lineage checkpoints live below the folder that the
cluster names in ``spark.checkpoint.dir``.  That folder is shared by every
executor, so a lost executor never loses a committed table, and it stays the same
from one session to the next, so tomorrow's run finds today's tables.  Only a
session on a local master may do without the setting; it gets a scratch folder.
"""

from __future__ import annotations

import hashlib
import re
import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "marketframe.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The folder that all machines share, the same in every session that names it."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting one only if none is set.

    Raises ``RuntimeError`` on a cluster that names no shared folder: a folder of
    the driver's own machine would be out of reach for the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="marketframe-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def warehouse_root(spark: SparkSession, warehouse: str | None = None) -> str:
    """Folder holding stored tables and models.

    An explicit argument wins, then the ``marketframe.warehouse.dir`` setting,
    then a ``warehouse`` folder inside the shared folder.
    """
    if warehouse:
        return warehouse.rstrip("/")
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return shared_root(spark) + "/warehouse"


def warehouse_for(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> str:
    """Folder for what is derived from one landing folder.

    Without an explicit argument or setting, each landing folder has its own below the
    shared folder, so that jobs over different data never merge into each other's tables.
    Pass ``warehouse`` to let landing folders of successive days share their tables.
    """
    if warehouse or spark.conf.get(WAREHOUSE_CONF, None):
        return warehouse_root(spark, warehouse)
    own = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{warehouse_root(spark)}/{own}"


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job wrote itself and that nothing reads any more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
