"""Session-level settings the library reads but never owns.

The caller creates and stops the SparkSession.  The library only looks up where
it may write intermediate results (``spark.checkpoint.dir``) and where managed
tables live (``spark.sql.warehouse.dir``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for tables this library creates, from the session warehouse."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for cutting lineage, as the cluster names it.

    Uses ``spark.checkpoint.dir`` when the session sets it; otherwise a folder
    inside the warehouse, which is shared storage on a cluster.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    return warehouse_root(spark) + "/_checkpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext at the shared checkpoint folder if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    sc.setCheckpointDir(root)
    return root


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in shared storage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_id() -> str:
    """Short unique id used to keep the tables of one job run apart."""
    return uuid.uuid4().hex[:12]
