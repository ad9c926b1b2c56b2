"""Streaming jobs over the billing extract: current state, month report, BACB hours and quarantine."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourglass.config import DEFAULT_CONFIG, ReportConfig
from hourglass.functions.timecalc import decimal_hours, minutes_between
from hourglass.operators.extract import service_code_roles
from hourglass.operators.quality import run_cutoff, validate_entries
from hourglass.operators.versions import blank_outside
from hourglass.operators.windows import ReportWindow
from hourglass.plans.daily import WINDOW_ENTRY_COLUMNS, closed_month_report
from hourglass.sources.snapshots import read_dated, write_dated
from hourglass.sources.tables import Tables
from hourglass.streaming.state import (
    CurrentStateTable,
    billing_stream,
    bucket_of,
    marked,
    read_buckets,
    read_unmarked,
    run_to_completion,
    write_buckets,
)


def stream_current_entries(spark: SparkSession, source_dir: str, out_root: str, file_glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Maintain the current-state table from billing versions arriving as files; return it when caught up."""
    state = CurrentStateTable(spark, f"{out_root}/current")

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.upsert(batch, batch_id)

    run_to_completion(billing_stream(spark, source_dir, file_glob, max_files), handle, f"{out_root}/_checkpoint_current")
    return state.read()


def stream_month_report(
    spark: SparkSession,
    tables: Tables,
    month: date,
    source_dir: str,
    out_root: str,
    file_glob: str = "*.parquet",
    max_files: int | None = None,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Keep a month's closed report current as billing versions arrive, late ones included.

    Each batch is merged into the current state, the month is recomputed from
    that state and republished under its last day; no watermark drops late
    rows, so corrections after month end are reflected. The state and the progress
    belong to this month, as entries of other months are kept without their details.
    """
    window = ReportWindow.calendar_month(month)
    own = f"{out_root}/month_{window.start:%Y_%m}"
    state = CurrentStateTable(spark, own)
    last_day = date.fromordinal(window.end.toordinal() - 1)
    reports = f"{out_root}/month_report"

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.upsert(blank_outside(batch, window, WINDOW_ENTRY_COLUMNS), batch_id)
        report = closed_month_report(tables, month, config, current=state.read())
        write_dated(report, reports, last_day)

    run_to_completion(billing_stream(spark, source_dir, file_glob, max_files), handle, f"{own}/_checkpoint")
    return read_dated(spark, reports, last_day)


def bacb_minutes_by_month(current: DataFrame, service_codes: DataFrame, keys: list[str], config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Minutes of client-less supervision meetings per ``keys``, calendar month of the end time and provider."""
    codes = service_code_roles(service_codes, config).where("is_bacb").select("service_code_id")
    rows = current.where(F.col("provider_id").isNotNull() & F.col("end_ts").isNotNull()).join(codes, "service_code_id")
    return rows.groupBy(*keys, F.trunc(F.to_date("end_ts"), "month").alias("month"), "provider_id").agg(
        F.sum(minutes_between("start_ts", "end_ts")).alias("minutes")
    )


def bacb_hours_by_month(current: DataFrame, service_codes: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """BACB hours per calendar month of the end time and provider, over all current entries."""
    return bacb_minutes_by_month(current, service_codes, [], config).select(
        "month", "provider_id", decimal_hours("minutes").alias("bacb_hours")
    )


def stream_bacb_hours(
    spark: SparkSession,
    tables: Tables,
    source_dir: str,
    out_root: str,
    file_glob: str = "*.parquet",
    max_files: int | None = None,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Keep BACB hours per calendar month and provider current as billing versions stream in.

    Minutes are kept per state bucket, month and provider; a batch recomputes
    only the buckets it touches, so a correction that changes an entry's code,
    provider or month moves its minutes and a later version never adds to an
    earlier one. Hours are the rounded sum over buckets.
    """
    state = CurrentStateTable(spark, f"{out_root}/current")
    partial = f"{out_root}/bacb_minutes"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, touched = state.upsert(batch, batch_id)
        if touched:
            minutes = bacb_minutes_by_month(rows, tables.service_codes, ["bucket"], config)
            write_buckets(marked(minutes, touched, spark), partial)

    run_to_completion(billing_stream(spark, source_dir, file_glob, max_files), handle, f"{out_root}/_checkpoint_bacb")
    minutes = read_unmarked(spark, partial, "month date, provider_id bigint, minutes bigint")
    return minutes.groupBy("month", "provider_id").agg(decimal_hours(F.sum("minutes")).alias("bacb_hours"))


def stream_validation_quarantine(
    spark: SparkSession,
    tables: Tables,
    source_dir: str,
    out_root: str,
    file_glob: str = "*.parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Keep the quarantine of unusable current entries (and the accepted ones) current as versions arrive.

    Validation of an entry depends only on its current row, so a batch
    revalidates the state buckets it touches and replaces those buckets of the
    quarantine and accepted tables. An entry whose latest version passes leaves
    the quarantine even if an earlier version failed.
    """
    state = CurrentStateTable(spark, f"{out_root}/current")
    quarantine_path, accepted_path = f"{out_root}/quarantine", f"{out_root}/accepted"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, touched = state.upsert(batch, batch_id)
        if not touched:
            return
        quarantine, accepted = validate_entries(rows, tables.service_codes, tables.client_roster, tables.contacts)
        with_bucket = quarantine.withColumn("bucket", bucket_of("entry_id", state.ids_per_bucket))
        write_buckets(marked(with_bucket, touched, spark), quarantine_path)
        write_buckets(marked(accepted, touched, spark), accepted_path)

    run_to_completion(billing_stream(spark, source_dir, file_glob, max_files), handle, f"{out_root}/_checkpoint_quarantine")
    return read_unmarked(spark, quarantine_path, "entry_id bigint, updated_at timestamp_ntz, reasons string")


def stream_late_entry_alerts(
    spark: SparkSession,
    as_of: date,
    source_dir: str,
    out_root: str,
    file_glob: str = "*.parquet",
    max_files: int | None = None,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Keep the list of entries that a run missed or misstated current as billing versions arrive.

    The stream's state holds each entry's first and latest recording time and its latest end
    time. These do not depend on the order of arrival, and no version is dropped for being
    late. A batch stores the entries it changed, if any of their versions ever lay in the run's
    window; the list is the newest of these rows for each entry.
    """
    window, cutoff = ReportWindow.month_to_date(as_of), F.lit(run_cutoff(as_of, config).isoformat(sep=" ")).cast("timestamp_ntz")
    changes = f"{out_root}/late_entries"
    entries = billing_stream(spark, source_dir, file_glob, max_files).groupBy("entry_id").agg(
        F.max_by("end_ts", "updated_at").alias("end_ts"),
        F.max("updated_at").alias("updated_at"),
        F.min("updated_at").alias("first_recorded"),
        F.max(F.coalesce(window.contains("end_ts"), F.lit(False))).alias("_in_window"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_buckets(batch.where("_in_window").drop("_in_window").withColumn("bucket", F.lit(batch_id).cast("long")), changes)

    run_to_completion(entries, handle, f"{out_root}/_checkpoint_late_entries", "update")
    fields = StructType.fromDDL("entry_id bigint, end_ts timestamp_ntz, updated_at timestamp_ntz, first_recorded timestamp_ntz, bucket bigint")
    newest = read_buckets(spark, changes, fields).groupBy("entry_id").agg(F.max_by(F.struct("end_ts", "updated_at", "first_recorded"), "bucket").alias("e"))
    late = newest.select("entry_id", "e.*").where(window.contains("end_ts") & (F.col("updated_at") > cutoff))
    return late.withColumn("kind", F.when(F.col("first_recorded") > cutoff, F.lit("new")).otherwise(F.lit("corrected")))
