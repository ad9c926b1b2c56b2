"""The daily job with its outputs: snapshots, report history and per-clinic reports."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.config import DEFAULT_CONFIG, ReportConfig
from hourglass.operators.report import clinic_sheet_keys, compliance_report, daily_report_rows
from hourglass.operators.summary import high_direct_hours_outliers
from hourglass.operators.windows import ReportWindow
from hourglass.plans.audit import stage_audit_metrics
from hourglass.plans.daily import ReportRun, build_run, report_from_snapshots
from hourglass.plans.materialize import materialize
from hourglass.schemas import BACB_HOURS, LEDGER
from hourglass.sources.snapshots import (
    read_csv_snapshot,
    read_history,
    write_clinic_split,
    write_csv_snapshot,
    write_dated,
)
from hourglass.sources.tables import Tables


@dataclass(frozen=True)
class OutputLayout:
    """Folders of the daily job's outputs under one root."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def extract(self) -> str:
        return self.path("extract")

    @property
    def bacb_hours(self) -> str:
        return self.path("bacb_hours")

    @property
    def summary(self) -> str:
        return self.path("summary")

    @property
    def outliers(self) -> str:
        return self.path("outliers")

    @property
    def report(self) -> str:
        return self.path("report")

    @property
    def audit(self) -> str:
        return self.path("audit")

    @property
    def compliance_report(self) -> str:
        return self.path("compliance_report")

    @property
    def clinic_reports(self) -> str:
        return self.path("clinic_reports")


def write_ledger_snapshots(run: ReportRun, layout: OutputLayout, run_date: date) -> None:
    """Write the ledger and the BACB hours with their row counts as one dated CSV snapshot.

    A run that stops on the way leaves no snapshot of its date, so it is repeated whole.
    """
    write_csv_snapshot({"ledger": run.ledger.ledger, "bacb_hours": materialize(run.bacb)}, layout.extract, run_date)


def publish_report(
    run: ReportRun, layout: OutputLayout, run_date: date, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Write summary, outliers, report, stage metrics and per-clinic reports of a run; return the daily rows.

    The summary is computed once and read back by the report, the outliers and
    the metrics; the report history is written last.
    """
    summary = materialize(run.summary.summary)
    write_dated(summary, layout.summary, run_date)
    write_dated(high_direct_hours_outliers(summary, config.outlier_direct_hours), layout.outliers, run_date)
    daily = materialize(daily_report_rows(compliance_report(summary, run.bacb), run_date, config))
    metrics = stage_audit_metrics(run, config.outlier_direct_hours, summary_rows=summary, report_rows=daily)
    write_dated(metrics, layout.audit, run_date)
    write_clinic_split(daily, layout.clinic_reports, run_date, clinic_sheet_keys(daily, config))
    write_dated(daily, layout.report, run_date)
    return daily


def run_daily_job(
    tables: Tables,
    as_of: date,
    layout: OutputLayout,
    start: date | None = None,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The daily month-to-date run with every output written under ``run_date = as_of``.

    A rerun of the same date replaces that date's outputs only; the report
    history is replaced last, so a failed run leaves the previous current
    report in place. Returns the report history with ``is_current``.
    """
    run = build_run(tables, ReportWindow.month_to_date(as_of, start), config)
    write_ledger_snapshots(run, layout, as_of)
    publish_report(run, layout, as_of, config)
    return read_history(tables.billing_entries.sparkSession, layout.report)


def reprocess_snapshots(
    spark: SparkSession, layout: OutputLayout, run_date: date, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rebuild summary and report from a run date's ledger and BACB snapshots, then write them.

    The snapshots are read with declared schemas and never modified; a missing
    snapshot raises before anything is written.
    """
    ledger = read_csv_snapshot(spark, layout.extract, run_date, "ledger", LEDGER)
    bacb = read_csv_snapshot(spark, layout.extract, run_date, "bacb_hours", BACB_HOURS)
    summary, report = report_from_snapshots(materialize(ledger), bacb, config)
    write_dated(summary.summary, layout.summary, run_date)
    report = materialize(report)
    write_dated(report, layout.compliance_report, run_date)
    return report
