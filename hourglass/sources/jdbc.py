"""Partitioned reads of warehouse tables over JDBC, limited to a reporting window."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hourglass.functions.timecalc import to_ntz


def warehouse_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    end_column: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Read ``table`` over JDBC, split into ``num_partitions`` ranges of ``partition_column``.

    When ``end_column`` and ``start``/``end`` are given, only rows whose end
    time lies in ``[start, end)`` are kept; Spark pushes the comparison into
    each partition's ``WHERE`` clause, so the database returns only the window.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    if end_column is not None and start is not None:
        df = df.where(df[end_column] >= to_ntz(start))
    if end_column is not None and end is not None:
        df = df.where(df[end_column] < to_ntz(end))
    return df
