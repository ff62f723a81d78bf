"""Session helpers: time zone, checkpoint folder and scratch folders for job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; every timestamp in the CRM data is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session without that
    setting gets a private folder of its own; a cluster session without it is an error,
    because a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="fieldops-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return os.path.join(checkpoint_root(spark), "fieldops", job, uuid.uuid4().hex)


def stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Used where one validated batch feeds several outputs (outcomes, appended tables,
    rejects): each output then reads the stored rows instead of repeating the joins, and a
    lost executor does not send the job back to the source tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a table in the scratch folder.

    Costs one pass over ``df``, where :func:`stage` takes two, so it suits results that are expensive
    to compute; partitioning and order are not kept.
    """
    path = scratch_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
