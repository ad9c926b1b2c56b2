"""Spark settings the jobs are written for, and a session builder for scripts."""

from __future__ import annotations

from pyspark.sql import SparkSession


def cluster_settings(total_cores: int = 8, partition_mb: int = 256) -> dict[str, str]:
    """Settings for a run over a large billing history.

    Adaptive execution re-plans joins with runtime sizes (broadcasting only
    sides that turn out small), coalesces small shuffle partitions and splits
    skewed ones, so a client or provider holding a large share of the rows does
    not stall one task. Scan splits and shuffle partitions aim at
    ``partition_mb`` each; the shuffle partition count starts at three waves of
    the cluster's cores and AQE shrinks it when the data is smaller.
    """
    size = f"{partition_mb}m"
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": size,
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.shuffle.partitions": str(max(16, total_cores * 3)),
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
        "spark.sql.parquet.filterPushdown": "true",
    }


def build_session(master: str | None = None, app_name: str = "hourglass", total_cores: int = 8, **extra: str) -> SparkSession:
    """A session with :func:`cluster_settings`; ``extra`` settings win."""
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    settings = cluster_settings(total_cores)
    settings.update(extra)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
