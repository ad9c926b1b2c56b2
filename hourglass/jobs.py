"""Job entry points: each takes a Spark session and the folder holding the warehouse tables.

Run parameters come from the session configuration, so a scheduler passes
them with ``--conf``; the defaults below fit the sample extract, whose
services run from late August to early November 2026.

=============================  ==========================================
``hourglass.window.start``      first day of a start/end window (2026-10-01)
``hourglass.window.end``        day after its last day (2026-11-01)
``hourglass.as_of``             run date of daily jobs (2026-10-15)
``hourglass.start``             first day of daily jobs, which then include the
                                run date; by default the month up to the run date
``hourglass.outlier.hours``     direct hours above which a summary row is an
                                outlier (200)
``hourglass.since``             time up to which a stored ledger knows the billing
                                versions (2026-10-15 07:30:00)
``hourglass.max.edits``         edits between a provider's name and an HR record's (2)
``hourglass.target.percent``    supervision percent that technicians should reach (10)
``hourglass.month``             first day of a closed month (2026-10-01)
``hourglass.backfill.first``    first run date of a backfill (2026-10-01)
``hourglass.backfill.last``     last run date of a backfill (2026-10-07)
``hourglass.publish.dates``     run dates published in order (comma list)
``hourglass.output.root``       folder for written outputs; by default a new
                                folder under the session's checkpoint folder
``hourglass.current.table``     the current-state table merged into by
                                ``billing_current_versions``
=============================  ==========================================
"""

from __future__ import annotations

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.config import DEFAULT_CONFIG, ROW_OVERLAP
from hourglass.functions.text import full_name
from hourglass.functions.timecalc import decimal_hours, minutes_between, to_ntz
from hourglass.operators import analytics, cover, names, quality, report, sessions, timeline, trace
from hourglass.operators.extract import WINDOW_BASE_COLUMNS, bacb_rows, service_code_roles, window_base_rows
from hourglass.operators.ledger import PAIR_COLUMNS, LedgerBuild, build_ledger, overlap_pairs
from hourglass.operators.ordering import with_position
from hourglass.operators.report import (
    clinic_sheet_keys,
    daily_report_rows,
    rank_in_clinic,
    supervision_bands,
)
from hourglass.operators.summary import (
    LEDGER_ORDER,
    high_direct_hours_outliers,
    ledger_exact_dedup,
    ledger_keyed_dedup,
    plain_ledger_rollup,
    provider_display_names,
    supervisor_name_exclusion,
)
from hourglass.operators.versions import current_in_window, current_versions, version_history
from hourglass.operators.windows import ReportWindow, month_to_date_entries
from hourglass.plans import history
from hourglass.plans.audit import stage_audit_metrics
from hourglass.plans.daily import WINDOW_ENTRY_COLUMNS, ReportRun, build_run, closed_month_report, daily_supervision_report
from hourglass.plans.incremental import LedgerStore, ledger_changes
from hourglass.plans.publish import OutputLayout, publish_report, run_daily_job, write_ledger_snapshots
from hourglass.plans.materialize import checkpoint_dir, materialize
from hourglass.sources.snapshots import (
    clinic_split_counts,
    published_run_dates,
    read_dated,
    read_history,
    write_clinic_split,
    write_csv_snapshot,
    write_dated,
)
from hourglass.sources.tables import Tables, read_table
from hourglass.streaming import jobs as streaming
from hourglass.streaming.state import CurrentStateTable

LOG = logging.getLogger(__name__)

DEFAULTS = {
    "hourglass.window.start": "2026-10-01",
    "hourglass.window.end": "2026-11-01",
    "hourglass.as_of": "2026-10-15",
    "hourglass.outlier.hours": str(DEFAULT_CONFIG.outlier_direct_hours),
    "hourglass.since": "2026-10-15 07:30:00",
    "hourglass.max.edits": "2",
    "hourglass.target.percent": "10",
    "hourglass.month": "2026-10-01",
    "hourglass.backfill.first": "2026-10-01",
    "hourglass.backfill.last": "2026-10-07",
    "hourglass.publish.dates": "2026-10-13,2026-10-14,2026-10-15,2026-10-14",
}


def _param(spark: SparkSession, key: str) -> str:
    return spark.conf.get(key, DEFAULTS[key])


def _date(spark: SparkSession, key: str) -> date:
    return date.fromisoformat(_param(spark, key))


def window_param(spark: SparkSession) -> ReportWindow:
    return ReportWindow(_date(spark, "hourglass.window.start"), _date(spark, "hourglass.window.end"))


def as_of_param(spark: SparkSession) -> date:
    return _date(spark, "hourglass.as_of")


def start_param(spark: SparkSession) -> date | None:
    start = spark.conf.get("hourglass.start", None)
    return date.fromisoformat(start) if start else None


def window_run_date(spark: SparkSession) -> date:
    """Run date under which a start/end window's outputs are written: the window's last day."""
    return date.fromordinal(window_param(spark).end.toordinal() - 1)


def output_root(spark: SparkSession, name: str) -> str:
    """Folder for a job's written outputs.

    Under the configured root it is the same in every run, so runs share one history
    and streams go on from their last checkpoint. Without a configured root each run
    gets a new folder in the checkpoint folder.
    """
    root = spark.conf.get("hourglass.output.root", None)
    if root:
        return f"{root.rstrip('/')}/{name}"
    return f"{checkpoint_dir(spark).rstrip('/')}/hourglass-output/{name}-{uuid.uuid4().hex}"


def window_run(spark: SparkSession, root: str) -> ReportRun:
    """Every stage of the configured window's run (base rows and ledger written once, the rest lazy)."""
    return build_run(Tables.load(spark, root), window_param(spark))


_run = window_run


# ----------------------------------------------------------------- current state and validation


def current_entries(spark: SparkSession, root: str) -> DataFrame:
    """Latest recorded version of every billing entry, all columns as stored (lazy, nothing written)."""
    return current_versions(read_table(spark, root, "billing_entries"))


def billing_current_versions(spark: SparkSession, root: str) -> DataFrame:
    """Merge the billing extract into the current-state table and return the table.

    The merge keeps the latest ``updated_at`` per entry, so a rerun, or the
    same rows replayed in other batches, leaves the table unchanged.
    """
    state = CurrentStateTable(spark, spark.conf.get("hourglass.current.table", None) or output_root(spark, "current"))
    state.upsert(read_table(spark, root, "billing_entries"), 0)
    return state.read()


def billing_entry_validation(spark: SparkSession, root: str) -> DataFrame:
    """Current entries unusable for hour accounting, with every failed check.

    The unusable entries are written as the run date's quarantine, the others as its accepted entries.
    """
    t = Tables.load(spark, root)
    checked = quality.checked_entries(current_versions(t.billing_entries), t.service_codes, t.client_roster, t.contacts)
    checked, target, run_date = materialize(checked), output_root(spark, "validation"), as_of_param(spark)
    write_dated(checked.where("reasons = ''").drop("reasons"), f"{target}/accepted", run_date)
    write_dated(checked.where("reasons != ''").select(*quality.QUARANTINE_COLUMNS), f"{target}/quarantine", run_date)
    return read_dated(spark, f"{target}/quarantine", run_date).drop("run_date")


def session_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Billed minutes (minute boundaries crossed) and decimal hours of each current entry with both times."""
    cur = current_entries(spark, root).where(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())
    return cur.select(
        "entry_id",
        minutes_between("start_ts", "end_ts").alias("minutes"),
        decimal_hours(minutes_between("start_ts", "end_ts")).alias("hours"),
    )


def month_to_date_entries_job(spark: SparkSession, root: str) -> DataFrame:
    """Current entries of the run date's month-to-date window."""
    window = ReportWindow.month_to_date(as_of_param(spark), start_param(spark))
    entries = current_in_window(read_table(spark, root, "billing_entries"), window, ["entry_id", "end_ts", "updated_at"])
    return month_to_date_entries(entries, window)


def orphan_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Ids used by current entries without a dimension row, with how many entries use each."""
    t = Tables.load(spark, root)
    return quality.orphan_references(current_versions(t.billing_entries), t.client_roster, t.contacts, t.service_codes)


def duplicate_session_report(spark: SparkSession, root: str) -> DataFrame:
    """Sessions billed more than once under different entry ids."""
    return quality.duplicate_sessions(current_entries(spark, root))


def data_freshness_check(spark: SparkSession, root: str) -> DataFrame:
    """Latest service day before the run date and its lag in business days; logs an alert when stale."""
    result = materialize(quality.data_freshness(current_entries(spark, root), as_of_param(spark)))
    row = result.first()
    if row is not None and row["stale"]:
        LOG.warning(
            "billing data is stale for run date %s: latest service day %s, %s business days behind",
            row["as_of"], row["latest_service_date"], row["lag_business_days"],
        )
    return result


def employee_position_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Contacts whose name matches several HR rows or another contact."""
    return quality.employee_position_conflicts(read_table(spark, root, "contacts"), read_table(spark, root, "employees"))


def late_entries_after_publish(spark: SparkSession, root: str) -> DataFrame:
    """Entries of the run's window recorded or corrected after its cut-off."""
    return quality.late_entries_after_publish(read_table(spark, root, "billing_entries"), as_of_param(spark))


def location_mapping_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """The location lookup without repeated rows and rows with a missing value, written to a new folder in each run."""
    cleaned = quality.location_mapping_cleanup(read_table(spark, root, "location_mapping"))
    target = output_root(spark, "location_mapping")
    write_dated(cleaned, target, as_of_param(spark))
    return read_dated(spark, target, as_of_param(spark)).drop("run_date")


def unmatched_provider_candidates(spark: SparkSession, root: str) -> DataFrame:
    """HR records whose name is almost that of a provider without any record."""
    t = Tables.load(spark, root)
    edits = int(_param(spark, "hourglass.max.edits"))
    return names.unmatched_provider_candidates(current_versions(t.billing_entries), t.contacts, t.employees, edits)


def approx_distinct_clients_per_provider(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct clients of each provider over the whole history."""
    return analytics.approx_distinct_clients(current_entries(spark, root))


def daily_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Service days whose entry count departs from the same weekday's recent level."""
    return quality.daily_volume_anomalies(current_entries(spark, root))


def billing_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded version of each entry with its period of validity, written under the run date."""
    target = output_root(spark, "version_history")
    write_dated(version_history(read_table(spark, root, "billing_entries")), target, as_of_param(spark))
    return read_dated(spark, target, as_of_param(spark)).drop("run_date")


def service_day_completeness(spark: SparkSession, root: str) -> DataFrame:
    """How much of each day's billing was recorded in time; logs an alert for each weekday without billing."""
    days = materialize(quality.service_day_completeness(read_table(spark, root, "billing_entries"), window_param(spark)))
    for row in days.where("missing").select("service_date").collect():  # at most one row for each day of the window
        LOG.warning("no billing for %s", row["service_date"])
    return days


def bacb_code_matches(spark: SparkSession, root: str) -> DataFrame:
    """Which service codes are client-less supervision meetings and which play the direct or supervision role."""
    return service_code_roles(read_table(spark, root, "service_codes"))


def clinic_name_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Display clinic name of every distinct office string."""
    return analytics.clinic_names(read_table(spark, root, "client_roster"))


# ----------------------------------------------------------------- window extract and ledger stages


def window_base_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Direct and supervision rows of the window with client name, office and code role."""
    return window_base_rows(Tables.load(spark, root), window_param(spark)).select(*WINDOW_BASE_COLUMNS)


def _base(spark: SparkSession, root: str) -> DataFrame:
    """The window's base rows, written once because the interval jobs read them on both join sides."""
    return materialize(window_base_rows(Tables.load(spark, root), window_param(spark)))


def _ledger(spark: SparkSession, root: str) -> LedgerBuild:
    """Stages of the window's ledger; only the one that a job returns is computed."""
    t = Tables.load(spark, root)
    return build_ledger(_base(spark, root), t.contacts, t.employees)


def direct_supervision_overlap_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each direct session paired with every overlapping supervision session of its client."""
    return overlap_pairs(_base(spark, root)).select(*PAIR_COLUMNS)


def overlap_hours_by_pair(spark: SparkSession, root: str) -> DataFrame:
    """Rounded overlap hours per client, direct provider, supervisor and both locations."""
    return _ledger(spark, root).overlap


def eligible_direct_providers(spark: SparkSession, root: str) -> DataFrame:
    """Direct providers that count, with the weight their HR rows give them."""
    return _ledger(spark, root).eligible


def direct_hours_totals(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded direct minutes and hours per client, eligible provider and location."""
    return _ledger(spark, root).direct_totals


def supervision_hours_totals(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded supervision minutes and hours per client, supervisor and location."""
    return _ledger(spark, root).supervision_totals


def direct_only_hours(spark: SparkSession, root: str) -> DataFrame:
    """Direct hours not covered by supervision."""
    return _ledger(spark, root).direct_only


def supervision_only_hours(spark: SparkSession, root: str) -> DataFrame:
    """Supervision hours overlapping no direct session."""
    return _ledger(spark, root).supervision_only


def supervision_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The window's ledger, written as the dated raw snapshot together with its BACB hours."""
    run = _run(spark, root)
    write_ledger_snapshots(run, OutputLayout(output_root(spark, "daily")), window_run_date(spark))
    return run.ledger.ledger


def bacb_supervision_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours of client-less supervision meetings per provider in the window, written as the dated snapshot."""
    hours = materialize(report.bacb_supervision_hours(bacb_rows(Tables.load(spark, root), window_param(spark))))
    write_csv_snapshot({"bacb_hours": hours}, OutputLayout(output_root(spark, "daily")).bacb_hours, window_run_date(spark))
    return hours


def provider_caseload(spark: SparkSession, root: str) -> DataFrame:
    """Distinct clients, sessions and direct minutes of each direct provider."""
    return analytics.provider_caseload(_base(spark, root))


def supervisor_location_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Supervisors whose overlapped sessions are billed at another place than the direct session."""
    return analytics.supervisor_location_mismatch(overlap_pairs(_base(spark, root)))


def hours_by_service_clinic(spark: SparkSession, root: str) -> DataFrame:
    """Minutes by the client's home clinic and the clinic where the service took place."""
    t = Tables.load(spark, root)
    return analytics.hours_by_service_clinic(window_base_rows(t, window_param(spark)), read_table(spark, root, "location_mapping"))


def supervised_minutes_union(spark: SparkSession, root: str) -> DataFrame:
    """Minutes of each direct session with at least one supervisor present."""
    return analytics.supervised_minutes_union(_base(spark, root))


def provider_double_booking(spark: SparkSession, root: str) -> DataFrame:
    """A provider's overlapping sessions for two different clients."""
    return analytics.provider_double_booking(_base(spark, root))


def unsupervised_session_runs(spark: SparkSession, root: str) -> DataFrame:
    """Each technician's longest series of sessions without supervision, and the one still open."""
    t = Tables.load(spark, root)
    return sessions.unsupervised_session_runs(sessions.eligible_sessions(_base(spark, root), t.contacts, t.employees))


def supervision_gap_plan(spark: SparkSession, root: str) -> DataFrame:
    """The fewest unsupervised sessions that would have lifted each technician to the target percent."""
    t = Tables.load(spark, root)
    found = materialize(sessions.eligible_sessions(_base(spark, root), t.contacts, t.employees))
    hours = report.bacb_supervision_hours(bacb_rows(t, window_param(spark)))
    return sessions.supervision_gap_plan(found, hours, float(_param(spark, "hourglass.target.percent")))


def last_supervised_visit(spark: SparkSession, root: str) -> DataFrame:
    """Each direct session with its client's latest supervision visit up to then, however long ago."""
    t, window = Tables.load(spark, root), window_param(spark)
    begun = current_versions(t.billing_entries).where(F.col("start_ts") < to_ntz(window.end))
    rows = window_base_rows(t, ReportWindow(date(1000, 1, 1), date.max), current=begun).where("start_ts < end_ts")
    rows = materialize(rows.where((F.col("role") == "supervision") | window.contains("end_ts")))
    direct = rows.where((F.col("role") == "direct") & window.contains("end_ts"))
    return timeline.last_supervised_visit(direct, rows.where("role = 'supervision'"))


def supervisor_peak_concurrency(spark: SparkSession, root: str) -> DataFrame:
    """The most direct sessions each supervisor was billed as covering at one moment."""
    return timeline.supervisor_peak_concurrency(timeline.covered_spans(_base(spark, root)))


def supervision_by_weekday_hour(spark: SparkSession, root: str) -> DataFrame:
    """Direct and supervised minutes per clinic, weekday and hour of the day."""
    return cover.supervision_by_weekday_hour(_base(spark, root))


def provider_percent_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each reported provider's supervision percent beside one in which no time counts twice."""
    t, window = Tables.load(spark, root), window_param(spark)
    entries = materialize(current_in_window(t.billing_entries, window, WINDOW_ENTRY_COLUMNS))
    base = materialize(window_base_rows(t, window, current=entries))
    return cover.provider_percent_audit(build_run(t, window, current=entries, base=base).report, sessions.supervised_sessions(base))


def session_report_trace(spark: SparkSession, root: str) -> DataFrame:
    """Every billed session of the window: reported, or left out by which rule."""
    t, window = Tables.load(spark, root), window_param(spark)
    entries = materialize(current_in_window(t.billing_entries, window, WINDOW_ENTRY_COLUMNS))
    run = build_run(t, window, current=entries)
    return trace.session_report_trace(entries, t.service_codes, t.client_roster, t.contacts, run.ledger.eligible, run.summary)


def daily_hours_by_clinic(spark: SparkSession, root: str) -> DataFrame:
    """Direct and supervision minutes per service day and clinic."""
    return analytics.daily_hours_by_clinic(_base(spark, root))


def supervisor_workload(spark: SparkSession, root: str) -> DataFrame:
    """Overlapped and unoverlapped hours per supervisor and clinic."""
    ledger = _ledger(spark, root)
    return analytics.supervisor_workload(ledger.overlap, ledger.supervision_only)


# ----------------------------------------------------------------- ledger to summary


def ledger_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows with their 1-based place in the published ledger order (nulls first)."""
    ledger = _run(spark, root).ledger.ledger
    order = [F.col(c).asc_nulls_first() for c in LEDGER_ORDER]
    return with_position(ledger, order).select("position", *ledger.columns)


def ledger_exact_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ledger rows with their number of copies."""
    return ledger_exact_dedup(_run(spark, root).ledger.ledger)


def ledger_keyed_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows of one provider repeating client, office, hours, kind and location, collapsed."""
    return _run(spark, root).summary.keyed


def supervisor_name_exclusion_job(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows left after removing providers named like any supervisor."""
    return _run(spark, root).summary.kept


def overlap_collapse_job(spark: SparkSession, root: str) -> DataFrame:
    """Overlapped rows per provider, office, client and location: max direct, summed supervision."""
    return _run(spark, root).summary.collapsed


def provider_office_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Hours per provider and office with a representative direct location."""
    return _run(spark, root).summary.rollup


def plain_ledger_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Rollup of the ledger read without its row-kind column."""
    ledger = _run(spark, root).ledger.ledger.drop("row_type")
    exact = ledger_exact_dedup(ledger).drop("copies")
    return plain_ledger_rollup(supervisor_name_exclusion(ledger_keyed_dedup(exact)))


def provider_display_names_job(spark: SparkSession, root: str) -> DataFrame:
    """One display name per provider of the ledger."""
    return provider_display_names(_run(spark, root).ledger.ledger)


def provider_supervision_summary(spark: SparkSession, root: str) -> DataFrame:
    """Hours per provider and clinic, written with its outliers and stage counts under the run date."""
    run = _run(spark, root)
    layout = OutputLayout(output_root(spark, "daily"))
    run_date = window_run_date(spark)
    summary = materialize(run.summary.summary)
    write_dated(summary, layout.summary, run_date)
    write_dated(high_direct_hours_outliers(summary, DEFAULT_CONFIG.outlier_direct_hours), layout.outliers, run_date)
    write_dated(stage_audit_metrics(run, summary_rows=summary), layout.audit, run_date)
    return summary


def high_direct_hours_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    """Summary rows above the plausibility limit of direct hours, written as a warning table."""
    limit = float(_param(spark, "hourglass.outlier.hours"))
    outliers = high_direct_hours_outliers(_run(spark, root).summary.summary, limit)
    layout = OutputLayout(output_root(spark, "daily"))
    write_dated(outliers, layout.outliers, window_run_date(spark))
    return read_dated(spark, layout.outliers, window_run_date(spark)).drop("run_date")


def diagnostics_relabelled_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rollup rows of diagnostics offices and the clinic they are shown under."""
    return analytics.diagnostics_relabelled_rows(_run(spark, root).summary.labelled)


def client_supervision_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per client: hours with and without supervision overlap and the supervised share."""
    return analytics.client_supervision_coverage(_run(spark, root).ledger.ledger)


def stage_audit_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of every stage of the window's run, stored with the run date."""
    layout = OutputLayout(output_root(spark, "daily"))
    write_dated(stage_audit_metrics(_run(spark, root)), layout.audit, window_run_date(spark))
    return read_dated(spark, layout.audit, window_run_date(spark)).drop("run_date")


# ----------------------------------------------------------------- report


def supervision_compliance_report(spark: SparkSession, root: str) -> DataFrame:
    """Summary rows with BACB hours, total supervision and the supervision percent."""
    return _run(spark, root).report


def supervision_percent_bands(spark: SparkSession, root: str) -> DataFrame:
    """Status band of each report row's percent and of its BACB flag."""
    return supervision_bands(_run(spark, root).report).select(
        "clinic", "provider_id", "supervision_percent", "bacb_occurred", "status_band", "bacb_band"
    )


def least_supervised_first(spark: SparkSession, root: str) -> DataFrame:
    """Each report row's rank in its clinic, least supervised first."""
    return rank_in_clinic(_run(spark, root).report).select(
        "clinic", "provider_id", "direct_hours", "supervision_percent", "rank_in_clinic"
    )


def clinic_sheet_key(spark: SparkSession, root: str) -> DataFrame:
    """Short, safe output key of each clinic of the report."""
    return clinic_sheet_keys(_run(spark, root).report)


def bacb_only_providers(spark: SparkSession, root: str) -> DataFrame:
    """Providers with BACB hours who have no report row."""
    t = Tables.load(spark, root)
    run = build_run(t, window_param(spark))
    missing = run.bacb.join(run.report.select("provider_id"), "provider_id", "left_anti")
    names = t.contacts.select(
        F.col("contact_id").alias("provider_id"), full_name("first_name", "last_name").alias("provider_name")
    )
    return missing.join(names, "provider_id", "left").select("provider_id", "provider_name", "bacb_hours")


def ledger_to_report_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each provider's ledger hours against the hours that reach the report."""
    run = _run(spark, root)
    ledger = run.ledger.ledger.where(F.col("provider_id").isNotNull())
    led = ledger.groupBy("provider_id").agg(
        F.sum("direct_hours").cast("decimal(20,2)").alias("ledger_direct_hours"),
        F.coalesce(
            F.sum(F.when(F.col("row_type") == ROW_OVERLAP, F.col("supervision_hours"))), F.lit(0)
        ).cast("decimal(20,2)").alias("ledger_supervision_hours"),
    )
    rep = run.report.groupBy(F.col("provider_id").alias("_rp")).agg(
        F.sum("direct_hours").cast("decimal(20,2)").alias("report_direct_hours"),
        F.sum("supervision_hours").cast("decimal(20,2)").alias("report_supervision_hours"),
    )
    joined = led.join(rep, led["provider_id"] == rep["_rp"], "left")
    status = (
        F.when(F.col("_rp").isNull(), F.lit("absent"))
        .when(
            (F.col("ledger_direct_hours") == F.col("report_direct_hours"))
            & (F.col("ledger_supervision_hours") == F.col("report_supervision_hours")),
            F.lit("match"),
        )
        .otherwise(F.lit("differs"))
    )
    return joined.select(
        "provider_id",
        "ledger_direct_hours",
        "ledger_supervision_hours",
        "report_direct_hours",
        "report_supervision_hours",
        status.alias("status"),
    )


def summary_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Summary rows with their 1-based place ordered by clinic, then provider name."""
    summary = _run(spark, root).summary.summary
    order = [F.col("clinic").asc_nulls_last(), F.col("provider_name").asc_nulls_last()]
    return with_position(summary, order).select("position", *summary.columns)


# ----------------------------------------------------------------- daily runs and history


def daily_supervision_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The daily month-to-date run with all its dated outputs; returns that run's report rows."""
    layout = OutputLayout(output_root(spark, "daily"))
    as_of = as_of_param(spark)
    run_daily_job(Tables.load(spark, root), as_of, layout, start_param(spark))
    return read_dated(spark, layout.report, as_of)


def clinic_compliance_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per clinic of the daily report: rows per status band and the clinic-wide percent."""
    daily = daily_supervision_report(Tables.load(spark, root), as_of_param(spark), start_param(spark))
    return analytics.clinic_compliance_rollup(daily)


def approx_percent_quantiles_by_clinic(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of the supervision percent per clinic."""
    return analytics.approx_percent_quantiles(daily_supervision_report(Tables.load(spark, root), as_of_param(spark)))


def clinic_report_split(spark: SparkSession, root: str) -> DataFrame:
    """One report output per clinic in rank order; returns the rows written per clinic."""
    as_of = as_of_param(spark)
    daily = daily_supervision_report(Tables.load(spark, root), as_of, start_param(spark))
    target = output_root(spark, "clinic_reports")
    write_clinic_split(daily, target, as_of, clinic_sheet_keys(daily))
    return clinic_split_counts(spark, target, as_of)


def report_snapshot_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the configured run dates in order and return the report history with ``is_current``."""
    t = Tables.load(spark, root)
    layout = OutputLayout(output_root(spark, "daily"))
    dates = [date.fromisoformat(d.strip()) for d in _param(spark, "hourglass.publish.dates").split(",") if d.strip()]
    for d, run in history.month_to_date_runs(t, dates):
        publish_report(run, layout, d)
    return read_history(spark, layout.report)


def closed_month_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The complete report of a finished month, written under its last day."""
    rows = materialize(closed_month_report(Tables.load(spark, root), _date(spark, "hourglass.month")))
    layout = OutputLayout(output_root(spark, "closed-month"))
    window = ReportWindow.calendar_month(_date(spark, "hourglass.month"))
    write_dated(rows, layout.report, date.fromordinal(window.end.toordinal() - 1))
    return rows


def report_history_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The daily report of every run date in the backfill range."""
    return history.report_history_backfill(
        Tables.load(spark, root),
        _date(spark, "hourglass.backfill.first"),
        _date(spark, "hourglass.backfill.last"),
        layout=OutputLayout(output_root(spark, "backfill")),
    )


def late_entry_impact(spark: SparkSession, root: str) -> DataFrame:
    """The run's report as publishable at its cut-off against the report restated now."""
    return history.late_entry_impact(Tables.load(spark, root), as_of_param(spark))


def month_over_month_provider_change(spark: SparkSession, root: str) -> DataFrame:
    """Each provider's supervision percent against the month before."""
    return history.month_over_month_provider_change(Tables.load(spark, root), _date(spark, "hourglass.month"))


def incremental_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Bring the window's stored ledger up to date with later billing versions; return the rows that changed.

    The ledger known at ``hourglass.since`` is stored first, if it is not there yet. Repeating
    the job applies the same versions again, which changes nothing.
    """
    t = Tables.load(spark, root)
    since = F.lit(_param(spark, "hourglass.since")).cast("timestamp_ntz")
    target = output_root(spark, "incremental-ledger")
    store = LedgerStore(t, window_param(spark), target)
    try:
        old = read_dated(spark, f"{target}/before", window_run_date(spark))
    except FileNotFoundError:
        store.apply(t.billing_entries.where(F.col("updated_at") <= since))
        write_dated(store.read(), f"{target}/before", window_run_date(spark))
        old = read_dated(spark, f"{target}/before", window_run_date(spark))
    store.apply(t.billing_entries.where(F.col("updated_at") > since))
    return ledger_changes(old, store.read())


def resumed_ledger_extract(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the ledger and BACB hours from the last published run date through the run date."""
    t = Tables.load(spark, root)
    layout = OutputLayout(output_root(spark, "daily"))
    as_of = as_of_param(spark)
    run, ledger = history.resumed_ledger_rows(t, as_of, published_run_dates(spark, layout.extract))
    write_ledger_snapshots(run, layout, as_of)
    return ledger


# ----------------------------------------------------------------- streaming


def _arrivals(root: str) -> str:
    """The billing extract as a pattern: a stream accepts a plain path only for a folder, a pattern also for one file."""
    return f"{root}/{{billing_entries.parquet}}"


def streaming_current_entries(spark: SparkSession, root: str) -> DataFrame:
    """Current-state table maintained from the billing extract read as a stream."""
    return streaming.stream_current_entries(spark, _arrivals(root), output_root(spark, "stream-current"))


def streaming_month_to_date_report(spark: SparkSession, root: str) -> DataFrame:
    """The month's report kept current as billing versions stream in."""
    return streaming.stream_month_report(
        spark, Tables.load(spark, root), _date(spark, "hourglass.month"), _arrivals(root),
        output_root(spark, "stream-month"),
    )


def streaming_bacb_hours(spark: SparkSession, root: str) -> DataFrame:
    """BACB hours per month and provider kept current as billing versions stream in."""
    return streaming.stream_bacb_hours(
        spark, Tables.load(spark, root), _arrivals(root), output_root(spark, "stream-bacb")
    )


def streaming_validation_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of unusable current entries kept current as billing versions stream in."""
    return streaming.stream_validation_quarantine(
        spark, Tables.load(spark, root), _arrivals(root), output_root(spark, "stream-quarantine")
    )


def streaming_late_entry_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The run's late entries, kept current as billing versions stream in."""
    return streaming.stream_late_entry_alerts(spark, as_of_param(spark), _arrivals(root), output_root(spark, "stream-late-entries"))


def daily_report_of(spark: SparkSession, root: str, as_of: date) -> DataFrame:
    """The daily report of any run date, without writing outputs."""
    return daily_report_rows(build_run(Tables.load(spark, root), ReportWindow.month_to_date(as_of)).report, as_of)
