"""Compliance report: BACB hours, total supervision, percent, bands and in-clinic rank."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.config import DEFAULT_CONFIG, ReportConfig
from hourglass.functions.percent import exact_percent, flag_band, occurred_flag, status_band
from hourglass.functions.text import clinic_key
from hourglass.functions.timecalc import decimal_hours, minutes_between
from hourglass.schemas import DAILY_REPORT, REPORT


def bacb_supervision_hours(bacb_entries: DataFrame) -> DataFrame:
    """Per provider: flag true and the rounded hours of client-less supervision meetings.

    No dedup and no positivity filter: a meeting entered twice counts twice
    and the total may be zero or negative.
    """
    return bacb_entries.groupBy("provider_id").agg(
        F.lit(True).alias("bacb_flag"),
        decimal_hours(F.sum(minutes_between("start_ts", "end_ts"))).alias("bacb_hours"),
    )


def compliance_report(summary: DataFrame, bacb: DataFrame) -> DataFrame:
    """Summary rows with BACB presence and hours, total supervision and the supervision percent.

    Providers with only BACB hours are absent, and a provider's full BACB hours
    repeat on each of its summary rows.
    """
    b = bacb.select(
        F.col("provider_id").alias("_bacb_provider"),
        F.col("bacb_flag").alias("_bacb_flag"),
        F.col("bacb_hours").alias("_bacb_hours"),
    )
    joined = summary.join(b, summary["provider_id"] == b["_bacb_provider"], "left")
    bacb_hours = F.coalesce(F.col("_bacb_hours"), F.lit(0).cast("decimal(10,2)")).cast("decimal(10,2)")
    total = (F.coalesce(F.col("supervision_hours"), F.lit(0)) + bacb_hours).cast("decimal(20,2)")
    return joined.select(
        "clinic",
        "provider_id",
        "provider_name",
        "direct_hours",
        "supervision_hours",
        occurred_flag(F.col("_bacb_provider").isNotNull()).alias("bacb_occurred"),
        bacb_hours.alias("bacb_hours"),
        total.alias("total_supervision_hours"),
    ).withColumn("supervision_percent", exact_percent("total_supervision_hours", "direct_hours")).select(
        *REPORT.fieldNames()
    )


def rank_in_clinic(report: DataFrame) -> DataFrame:
    """Add the 1-based place of each row in its clinic, least supervised first.

    Ordered by percent ascending with nulls last, then provider id and direct
    hours. The report has one row per provider and office, so a clinic's rows
    are few even when billing volume is large.
    """
    w = Window.partitionBy("clinic").orderBy(
        F.col("supervision_percent").asc_nulls_last(),
        F.col("provider_id").asc_nulls_last(),
        F.col("direct_hours").asc_nulls_last(),
    )
    return report.withColumn("rank_in_clinic", F.row_number().over(w).cast("int"))


def supervision_bands(report: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Status band of the rounded percent and the BACB band of the flag."""
    return report.withColumn("status_band", status_band("supervision_percent", config)).withColumn(
        "bacb_band", flag_band("bacb_occurred")
    )


def daily_report_rows(report: DataFrame, run_date: date, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The published daily report: run date, report columns, status band and rank."""
    out = rank_in_clinic(report.withColumn("status_band", status_band("supervision_percent", config)))
    return out.withColumn("run_date", F.lit(run_date).cast("date")).select(*DAILY_REPORT.fieldNames())


def clinic_sheet_keys(report: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct non-null clinics with their short output key and whether another clinic shares it."""
    clinics = report.where(F.col("clinic").isNotNull()).select("clinic").distinct()
    keyed = clinics.withColumn("clinic_key", clinic_key("clinic", config))
    shared = keyed.groupBy("clinic_key").agg(F.count(F.lit(1)).alias("_n"))
    return keyed.join(shared, "clinic_key").select(
        "clinic", "clinic_key", (F.col("_n") > 1).alias("collides")
    )
