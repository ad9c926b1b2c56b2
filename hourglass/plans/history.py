"""Jobs across run dates: backfill, closed months, late rows and restarts."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.config import DEFAULT_CONFIG, ReportConfig
from hourglass.operators.analytics import month_over_month_change
from hourglass.operators.extract import window_base_rows
from hourglass.operators.quality import known_at
from hourglass.operators.report import daily_report_rows
from hourglass.operators.versions import current_in_window, current_then_and_now
from hourglass.operators.windows import ReportWindow
from hourglass.plans.daily import WINDOW_ENTRY_COLUMNS, ReportRun, build_run, closed_month_report
from hourglass.plans.materialize import materialize
from hourglass.plans.publish import publish_report, write_ledger_snapshots
from hourglass.schemas import DAILY_REPORT
from hourglass.sources.snapshots import resume_date
from hourglass.sources.tables import Tables


def _dates(first: date, last: date) -> list[date]:
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


def month_to_date_runs(tables: Tables, dates: list[date], config: ReportConfig = DEFAULT_CONFIG) -> Iterator[tuple[date, ReportRun]]:
    """Each run date, in the given order, with its month-to-date run.

    All runs use the entries current now. These and the base rows are computed once, for a span
    that covers every window. A date that comes again gets the same run again.
    """
    if not dates:
        return
    span = ReportWindow(min(d.replace(day=1) for d in dates), max(dates))
    current = materialize(current_in_window(tables.billing_entries, span, WINDOW_ENTRY_COLUMNS))
    base = materialize(window_base_rows(tables, span, config, current))
    runs: dict[date, ReportRun] = {}
    for d in dates:
        if d not in runs:
            runs[d] = build_run(tables, ReportWindow.month_to_date(d), config, current, base=base)
        yield d, runs[d]


def report_history_backfill(
    tables: Tables,
    first: date,
    last: date,
    config: ReportConfig = DEFAULT_CONFIG,
    layout=None,
) -> DataFrame:
    """The daily report for every run date in ``[first, last]``, as if each day's run had happened.

    All runs use the entries current now, which they share with the base rows; each run's
    report is materialized, so the plan does not grow with the number of dates. With an
    output ``layout`` each run date's outputs are written as the daily job writes them, and
    the report history then marks the greatest run date current. Up to two dates are written
    while the next one's ledger is built, as many of these steps are too small to use all cores.
    """
    dates = _dates(first, last)
    spark = tables.billing_entries.sparkSession
    runs = [d for d in dates if d.day != 1]
    if not runs:
        return spark.createDataFrame([], DAILY_REPORT)

    def finished(d: date, run: ReportRun) -> DataFrame:
        if layout is None:
            return materialize(daily_report_rows(run.report, d, config))
        write_ledger_snapshots(run, layout, d)
        return publish_report(run, layout, d, config)

    with ThreadPoolExecutor(max_workers=2) as pool:
        reports = [pool.submit(finished, d, run) for d, run in month_to_date_runs(tables, runs, config)]
    return reduce(DataFrame.unionByName, [report.result() for report in reports])


def late_entry_impact(tables: Tables, as_of: date, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """A run's report as publishable at its cut-off against the same report restated from all rows now."""
    window = ReportWindow.month_to_date(as_of)
    entries = materialize(current_then_and_now(tables.billing_entries, window, known_at(as_of, config), WINDOW_ENTRY_COLUMNS))
    published, restated = (
        daily_report_rows(build_run(tables, window, config, entries.where(when)).report, as_of, config)
        for when in ("current_then", "current_now")
    )

    def per_pair(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("clinic", "provider_id").agg(
            F.sum("direct_hours").cast("decimal(20,2)").alias(f"{prefix}_direct_hours"),
            F.sum("total_supervision_hours").cast("decimal(20,2)").alias(f"{prefix}_total_hours"),
            F.lit(True).alias(f"_{prefix}"),
        )

    p = per_pair(published, "published").withColumnRenamed("clinic", "_pc").withColumnRenamed("provider_id", "_pp")
    r = per_pair(restated, "restated")
    joined = p.join(
        r, F.col("_pc").eqNullSafe(F.col("clinic")) & F.col("_pp").eqNullSafe(F.col("provider_id")), "full_outer"
    )
    same = (
        F.col("_published").isNotNull()
        & F.col("_restated").isNotNull()
        & F.col("published_direct_hours").eqNullSafe(F.col("restated_direct_hours"))
        & F.col("published_total_hours").eqNullSafe(F.col("restated_total_hours"))
    )
    return joined.select(
        F.when(F.col("_published").isNotNull(), F.col("_pc")).otherwise(F.col("clinic")).alias("clinic"),
        F.when(F.col("_published").isNotNull(), F.col("_pp")).otherwise(F.col("provider_id")).alias("provider_id"),
        "published_direct_hours",
        "published_total_hours",
        "restated_direct_hours",
        "restated_total_hours",
        (~same).alias("changed"),
    )


def month_over_month_provider_change(tables: Tables, month: date, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each provider's supervision percent in ``month`` against the calendar month before."""
    first = month.replace(day=1)
    previous = (first - timedelta(days=1)).replace(day=1)
    both = ReportWindow(previous, ReportWindow.calendar_month(first).end)
    current = materialize(current_in_window(tables.billing_entries, both, WINDOW_ENTRY_COLUMNS))
    return month_over_month_change(
        closed_month_report(tables, previous, config, current), closed_month_report(tables, first, config, current)
    )


def resumed_window(as_of: date, run_dates: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> ReportWindow:
    """``[resume date, as_of + 1 day)`` where the resume date is the latest published run date."""
    start = resume_date(run_dates, as_of, config.resume_lookback_days)
    return ReportWindow(start, as_of + timedelta(days=1))


def resumed_ledger_rows(tables: Tables, as_of: date, run_dates: DataFrame, config: ReportConfig = DEFAULT_CONFIG):
    """The ledger of the resumed window with ``run_date`` and ``window_start``, and its BACB hours."""
    window = resumed_window(as_of, run_dates, config)
    run = build_run(tables, window, config)
    ledger = run.ledger.ledger.select(
        F.lit(as_of).cast("date").alias("run_date"),
        F.lit(window.start).cast("date").alias("window_start"),
        *run.ledger.ledger.columns,
    )
    return run, ledger
