"""Global row positions without funnelling a table through one task.

The table is range-partitioned on the sort order and sorted within each
range, each row is numbered within its range, and every range's offset is the
count of all earlier ranges. Only one count per range is ever combined, so the
work stays spread over all tasks however large the table is. The ranges are
written with their numbers before they are counted: planned twice, they could be
cut at other places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.plans.materialize import materialize


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based place of each row in ``order``; rows tied on every key take adjacent places."""
    ranged = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    )
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range: the window below sees at most spark.sql.shuffle.partitions rows.
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_range", "_local", "_offset")
    )
