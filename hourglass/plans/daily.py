"""One reporting window from warehouse tables to the compliance report, as a single lazy plan."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from hourglass.config import DEFAULT_CONFIG, ReportConfig
from hourglass.operators.extract import bacb_rows, bacb_rows_of, base_rows_of, window_sessions
from hourglass.operators.ledger import LedgerBuild, build_ledger
from hourglass.operators.report import bacb_supervision_hours, compliance_report, daily_report_rows
from hourglass.operators.summary import SummaryBuild, build_summary
from hourglass.operators.versions import current_in_window
from hourglass.operators.windows import ReportWindow, window_filter
from hourglass.plans.materialize import materialize

# Columns of the current entries that a window's run reads.
WINDOW_ENTRY_COLUMNS = [
    "entry_id",
    "client_id",
    "provider_id",
    "service_code_id",
    "start_ts",
    "end_ts",
    "location",
    "updated_at",
]
from hourglass.sources.tables import Tables


@dataclass(frozen=True)
class ReportRun:
    """All stages of one window's run. Those after the ledger are built when they are first asked for."""

    window: ReportWindow
    ledger: LedgerBuild
    bacb: DataFrame
    config: ReportConfig
    store: Callable[[DataFrame], DataFrame]

    @cached_property
    def summary(self) -> SummaryBuild:
        return build_summary(self.ledger.ledger, self.config, self.store)

    @cached_property
    def report(self) -> DataFrame:
        return compliance_report(self.summary.summary, self.bacb)


def build_run(
    tables: Tables,
    window: ReportWindow,
    config: ReportConfig = DEFAULT_CONFIG,
    current: DataFrame | None = None,
    materialized: bool = True,
    base: DataFrame | None = None,
) -> ReportRun:
    """Ledger, BACB hours, summary and report of ``window``.

    ``current`` may pass a maintained current-state billing table; by default
    the current versions are derived from the raw extract. ``base`` may pass stored
    base rows of a window that covers this one, for several runs to share. With
    ``materialized`` every table that several later stages read is computed once
    into the shared checkpoint folder: the window's sessions, the overlap hours,
    the ledger and its rows left after both dedups.
    """
    store = materialize if materialized else lambda df: df
    if base is None:
        if current is None:
            current = current_in_window(tables.billing_entries, window, WINDOW_ENTRY_COLUMNS)
        # One stored table gives both the base rows and the BACB rows.
        found = store(window_sessions(tables, window, config, current).drop("service_code_id", "service_code", "updated_at"))
        base, meetings = base_rows_of(found), bacb_rows_of(found)
    else:
        base, meetings = window_filter(base, window), bacb_rows(tables, window, config, current)
    ledger = build_ledger(base, tables.contacts, tables.employees, config, store)
    ledger = replace(ledger, ledger=store(ledger.ledger))
    bacb = bacb_supervision_hours(meetings)
    return ReportRun(window, ledger, bacb, config, store)


def report_from_snapshots(ledger: DataFrame, bacb: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> tuple[SummaryBuild, DataFrame]:
    """Summary and report rebuilt from a ledger and BACB hours read back from snapshots."""
    summary = build_summary(ledger, config, materialize)
    return summary, compliance_report(summary.summary, bacb)


def daily_supervision_report(
    tables: Tables,
    as_of: date,
    start: date | None = None,
    config: ReportConfig = DEFAULT_CONFIG,
    current: DataFrame | None = None,
) -> DataFrame:
    """The daily month-to-date report for run date ``as_of``.

    The window is ``[first of month, as_of)`` by default (empty on the 1st,
    giving an empty table of the same schema) or ``[start, as_of + 1 day)``.
    The run never reads the clock.
    """
    window = ReportWindow.month_to_date(as_of, start)
    run = build_run(tables, window, config, current)
    return daily_report_rows(run.report, as_of, config)


def closed_month_report(
    tables: Tables, month: date, config: ReportConfig = DEFAULT_CONFIG, current: DataFrame | None = None
) -> DataFrame:
    """The complete report of a finished month, its last day included, dated on that last day."""
    window = ReportWindow.calendar_month(month)
    last_day = date.fromordinal(window.end.toordinal() - 1)
    return daily_supervision_report(tables, last_day, window.start, config, current)
