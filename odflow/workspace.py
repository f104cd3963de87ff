"""Folders for job output, streaming checkpoints and streaming result tables.

They live under the shared folder the cluster names in ``spark.checkpoint.dir``
so that every executor and a restarted driver see them. Only a local session
(``local[...]`` master) without that setting gets a folder in the system
temporary directory; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (set from ``spark.checkpoint.dir`` if needed)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="odflow-checkpoints-"))
    else:
        raise ValueError("set spark.checkpoint.dir to a folder every executor and the driver can reach")
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder path under the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/odflow/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh work folder and read back, so that it is computed once and outlives lost executors."""
    folder = new_work_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
