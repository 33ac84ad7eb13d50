"""Working folders on the cluster's shared storage.

Intermediate tables and checkpoints go under the location the cluster names
in ``spark.checkpoint.dir``, which every executor can read, so a lost
executor loses nothing.  Where that setting is absent they go under the
warehouse, which executors share as well; on a cluster a warehouse on the
machine's own disk is refused.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint location; a folder under the warehouse if none is set."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        if root.startswith("file:") and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job, under the shared location."""
    return shared_root(spark).rstrip("/") + f"/starwright-work/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    shared_root(spark)


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet in a fresh shared folder and read it back.

    This cuts the lineage like a checkpoint, in one job: later stages and any
    retried task read the stored rows, never a recomputation.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
