"""Where jobs may write: the shared folder a cluster names for checkpoints."""

from __future__ import annotations

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for job output and lineage cuts.

    That is the session setting ``spark.checkpoint.dir``, or else the SparkContext's
    checkpoint folder. A session on one machine may set neither and then uses
    the SQL warehouse folder; on a cluster that could be a folder of one machine
    only, so a ValueError asks for the setting.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that all executors share.")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A stable path under :func:`shared_root`, e.g. for a named output table."""
    return "/".join([shared_root(spark), "beatline", *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.setCheckpointDir`` at the shared root if unset."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_path(spark, "checkpoints"))
    return sc.getCheckpointDir()
