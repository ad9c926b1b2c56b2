"""Dated outputs of the daily run, their history and the resume point.

Every output has a folder for each ``run_date``, which is replaced whole (see
:mod:`hourglass.sources.versioned`): a same-day rerun replaces that date, also when it has
no rows, other dates stay untouched, and a failed run leaves the previous rows in place.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourglass.sources.versioned import complete_versions, next_version

# Header row, comma separators, double-quote quoting, an empty field meaning null; values keep
# their outer spaces and may span lines.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


def _date_folder(root: str, run_date: date) -> str:
    return f"{root.rstrip('/')}/run_date={run_date.isoformat()}"


def newest_by_date(spark: SparkSession, root: str) -> dict[date, str]:
    """The folder with the valid rows of each published run date."""
    found = complete_versions(spark, f"{root.rstrip('/')}/run_date=*")
    return {date.fromisoformat(path.rsplit("/", 2)[1].removeprefix("run_date=")): path for path in found}


def write_dated(df: DataFrame, root: str, run_date: date) -> None:
    """Make ``df`` the rows of ``run_date`` under ``root``, replacing only that date."""
    df.drop("run_date").write.parquet(next_version(df.sparkSession, _date_folder(root, run_date)))


def read_dated(spark: SparkSession, root: str, run_date: date | None = None) -> DataFrame:
    """The rows of one run date, or of all of them, with ``run_date`` first; an unpublished date is an error."""
    newest = newest_by_date(spark, root)
    paths = list(newest.values()) if run_date is None else [newest[d] for d in newest if d == run_date]
    if not paths:
        raise FileNotFoundError(f"nothing is published under {root} for {run_date or 'any date'}")
    rows = spark.read.option("basePath", root).parquet(*paths).drop("output_version")
    return rows.select("run_date", *(c for c in rows.columns if c != "run_date"))


def write_csv_snapshot(tables: dict[str, DataFrame], root: str, run_date: date) -> None:
    """Make the named tables the CSV snapshot of ``run_date``: all of them, or nothing.

    They are written into one version of the date's folder, which their row counts complete.
    A write that stops before leaves the date as it was. An empty field means null. The files
    are compressed, as a ledger repeats the same names on many rows.
    """
    spark = next(iter(tables.values())).sparkSession
    version = next_version(spark, _date_folder(root, run_date))
    counts = spark.createDataFrame([], "table string, snapshot string, rows long")
    for name, rows in tables.items():
        rows.write.options(**CSV_OPTIONS).csv(f"{version}/table={name}", compression="gzip")
        counts = counts.unionByName(rows.agg(F.lit("row_counts").alias("table"), F.lit(name).alias("snapshot"), F.count(F.lit(1)).alias("rows")))
    counts.write.mode("append").partitionBy("table").options(**CSV_OPTIONS).csv(version)


def read_csv_snapshot(spark: SparkSession, root: str, run_date: date, table: str, schema: StructType) -> DataFrame:
    """Read one table of a dated CSV snapshot with its declared schema; a missing snapshot raises an error."""
    path = newest_by_date(spark, root).get(run_date)
    if path is None:
        raise FileNotFoundError(f"no snapshot of {run_date} under {root}")
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(f"{path}/table={table}")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """Every published date of a dated output, with ``is_current`` on the greatest run date.

    The greatest date is a one-row aggregate joined back on ``run_date``, so no
    single task ever holds the whole history.
    """
    history = read_dated(spark, root)
    latest = history.agg(F.max("run_date").alias("_latest"))
    return history.join(F.broadcast(latest), history["run_date"] == latest["_latest"], "left").select(
        "run_date", *(c for c in history.columns if c != "run_date"), F.col("_latest").isNotNull().alias("is_current")
    )


def published_run_dates(spark: SparkSession, root: str) -> DataFrame:
    """The run dates published under ``root``, from the names of their folders; no rows are read."""
    return spark.createDataFrame([(day,) for day in newest_by_date(spark, root)], "run_date date")


def resume_date(run_dates: DataFrame, as_of: date, lookback_days: int = 7) -> date:
    """The latest run date published before ``as_of``, else ``as_of`` minus ``lookback_days``.

    Later dates and ``as_of`` itself are ignored, so a repeated run covers the same days.
    A one-row aggregate; only that single date reaches the driver.
    """
    fallback = as_of - timedelta(days=lookback_days)
    row = run_dates.where(F.col("run_date") < F.lit(as_of)).agg(F.max("run_date").alias("d")).first()
    return row["d"] if row is not None and row["d"] is not None else fallback


def write_clinic_split(daily: DataFrame, root: str, run_date: date, key_of_clinic: DataFrame) -> None:
    """One output per non-null clinic in a folder ``output=<key>-<hash>`` of the run date, in rank order.

    The folder name is the clinic's short key plus a hash of the full clinic,
    so clinics whose keys collide (or an empty clinic name, which a partition
    value cannot hold) still get separate outputs; the rows keep ``clinic``
    and ``clinic_key``. The run date's folder is replaced whole, so clinics
    that no longer have rows lose their outputs. Each clinic is written by one
    task, sorted by rank. The clinics are spread over all cores however few rows they have,
    since most of the time goes into opening files.
    """
    rows = (
        daily.where(F.col("clinic").isNotNull())
        .join(key_of_clinic.select("clinic", "clinic_key"), "clinic")
        .drop("run_date")
        .withColumn("output", F.concat_ws("-", F.col("clinic_key"), F.substring(F.sha2(F.col("clinic"), 256), 1, 12)))
    )
    (
        rows.repartition(daily.sparkSession.sparkContext.defaultParallelism, "output")
        .sortWithinPartitions("output", "rank_in_clinic")
        .write.partitionBy("output")
        .parquet(next_version(daily.sparkSession, _date_folder(root, run_date)))
    )


def clinic_split_counts(spark: SparkSession, root: str, run_date: date) -> DataFrame:
    """Rows per clinic output of a run date, read back from what was written."""
    written = spark.read.schema("clinic string, clinic_key string").parquet(newest_by_date(spark, root)[run_date])
    return written.groupBy("clinic", "clinic_key").agg(F.count(F.lit(1)).alias("row_count"))
