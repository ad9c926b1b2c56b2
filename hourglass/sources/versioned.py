"""Folders that are replaced whole, while readers see either the old rows or the new ones.

Nothing is overwritten or deleted. A write adds the next numbered version beside the
earlier ones, and Spark marks it complete once its last file is in place. Readers take the
newest complete version, so a stopped write changes nothing. Superseded versions are not
read again; how long they stay is up to whoever keeps the folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern with ``*``, in any file system that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(str(status.getPath()) for status in found or [])


def next_version(spark: SparkSession, folder: str) -> str:
    """Where the next version goes. Two writers that pick the same place do not mix: the second one fails."""
    begun = (int(path.rsplit("=", 1)[1]) for path in folders(spark, f"{folder}/output_version=*"))
    return f"{folder}/output_version={max(begun, default=0) + 1:09d}"


def complete_versions(spark: SparkSession, folder: str) -> list[str]:
    """Complete versions, oldest first, of each folder that matches."""
    return [path.removesuffix("/_SUCCESS") for path in folders(spark, f"{folder}/output_version=*/_SUCCESS")]
