"""Cutting lineage between stages of a run."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate data: the one the session names, else a new one for this machine.

    On a cluster, spark.checkpoint.dir must name a folder that every executor sees; without
    it this is an error. A local session gets a temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="hourglass-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame, options: dict[str, str] | None = None) -> DataFrame:
    """Compute ``df`` once into a parquet table in the session's checkpoint folder and read it back.

    Stages that feed several branches (a window's base rows, its ledger) are
    otherwise recomputed per branch, each time rescanning the billing history.
    Writing a table computes the plan once, survives lost executors because the files
    sit in shared storage, and lets later readers prune columns. ``options`` are those
    of Spark's parquet writer.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/hourglass-stages/{uuid.uuid4().hex}"
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
