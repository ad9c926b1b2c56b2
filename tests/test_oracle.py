"""Each job against its reference SQL on the sample tables and on the odd-row tables."""

import os

import pytest

from hourglass import jobs
from hourglass.oracle import oracle_queries
from tests.compare import diff, duck, rows_of_duck, rows_of_spark

JOBS = {
    "billing_current_versions": jobs.billing_current_versions,
    "session_minutes": jobs.session_minutes,
    "month_to_date_entries": jobs.month_to_date_entries_job,
    "bacb_code_matches": jobs.bacb_code_matches,
    "window_base_rows": jobs.window_base_rows_job,
    "direct_supervision_overlap_pairs": jobs.direct_supervision_overlap_pairs,
    "overlap_hours_by_pair": jobs.overlap_hours_by_pair,
    "eligible_direct_providers": jobs.eligible_direct_providers,
    "direct_hours_totals": jobs.direct_hours_totals,
    "supervision_hours_totals": jobs.supervision_hours_totals,
    "direct_only_hours": jobs.direct_only_hours,
    "supervision_only_hours": jobs.supervision_only_hours,
    "supervision_ledger": jobs.supervision_ledger,
    "bacb_supervision_hours": jobs.bacb_supervision_hours,
    "ledger_exact_dedup": jobs.ledger_exact_dedup_job,
    "ledger_keyed_dedup": jobs.ledger_keyed_dedup_job,
    "supervisor_name_exclusion": jobs.supervisor_name_exclusion_job,
    "overlap_collapse": jobs.overlap_collapse_job,
    "provider_office_rollup": jobs.provider_office_rollup_job,
    "provider_display_names": jobs.provider_display_names_job,
    "provider_supervision_summary": jobs.provider_supervision_summary,
    "supervision_compliance_report": jobs.supervision_compliance_report,
    "high_direct_hours_outliers": jobs.high_direct_hours_outliers_job,
    "diagnostics_relabelled_rows": jobs.diagnostics_relabelled_rows,
    "supervision_percent_bands": jobs.supervision_percent_bands,
    "clinic_sheet_key": jobs.clinic_sheet_key,
    "bacb_only_providers": jobs.bacb_only_providers,
    "provider_caseload": jobs.provider_caseload,
    "daily_hours_by_clinic": jobs.daily_hours_by_clinic,
    "client_supervision_coverage": jobs.client_supervision_coverage,
    "supervisor_workload": jobs.supervisor_workload,
    "daily_supervision_report": jobs.daily_supervision_report_job,
    "closed_month_report": jobs.closed_month_report_job,
    "location_mapping_cleanup": jobs.location_mapping_cleanup,
    "clinic_name_cleanup": jobs.clinic_name_cleanup,
    "orphan_reference_check": jobs.orphan_reference_check,
    "duplicate_session_report": jobs.duplicate_session_report,
    "billing_entry_validation": jobs.billing_entry_validation,
    "late_entries_after_publish": jobs.late_entries_after_publish,
    "data_freshness_check": jobs.data_freshness_check,
    "employee_position_conflicts": jobs.employee_position_conflicts,
    "streaming_current_entries": jobs.streaming_current_entries,
    "streaming_validation_quarantine": jobs.streaming_validation_quarantine,
    "streaming_bacb_hours": jobs.streaming_bacb_hours,
    "streaming_month_to_date_report": jobs.streaming_month_to_date_report,
    "provider_double_booking": jobs.provider_double_booking,
    "supervised_minutes_union": jobs.supervised_minutes_union,
    "clinic_compliance_rollup": jobs.clinic_compliance_rollup,
    "clinic_report_split": jobs.clinic_report_split,
    "month_over_month_provider_change": jobs.month_over_month_provider_change,
    "late_entry_impact": jobs.late_entry_impact,
    "report_history_backfill": jobs.report_history_backfill,
    "report_snapshot_publish": jobs.report_snapshot_publish,
    "resumed_ledger_extract": jobs.resumed_ledger_extract,
    "plain_ledger_rollup": jobs.plain_ledger_rollup_job,
    "stage_audit_metrics": jobs.stage_audit_metrics_job,
    "least_supervised_first": jobs.least_supervised_first,
    "ledger_to_report_reconciliation": jobs.ledger_to_report_reconciliation,
    "unmatched_provider_candidates": jobs.unmatched_provider_candidates,
    "last_supervised_visit": jobs.last_supervised_visit,
    "session_report_trace": jobs.session_report_trace,
    "streaming_late_entry_alerts": jobs.streaming_late_entry_alerts,
    "supervision_by_weekday_hour": jobs.supervision_by_weekday_hour,
    "provider_percent_audit": jobs.provider_percent_audit,
}
# Checked in the entry-file tests, where the snapshots it reads are first written.
WRITTEN_FIRST = {"ledger_snapshot_reprocess"}

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections(data_dir):
    return {f: duck(os.path.join(data_dir, f)) for f in FOLDERS}


@pytest.fixture(scope="module", autouse=True)
def shared_runs():
    """Build each folder's window run and base rows once for the whole module.

    Their shared stages are written tables, so reusing them across jobs reads
    the same rows each time; the jobs themselves still build everything else.
    """
    run_cache, base_cache = {}, {}
    original_run, original_base = jobs._run, jobs._base

    def cached_run(spark, root):
        if root not in run_cache:
            run_cache[root] = original_run(spark, root)
        return run_cache[root]

    def cached_base(spark, root):
        if root not in base_cache:
            base_cache[root] = original_base(spark, root)
        return base_cache[root]

    jobs._run, jobs._base = cached_run, cached_base
    yield
    jobs._run, jobs._base = original_run, original_base


def test_every_reference_query_has_a_job():
    assert set(oracle_queries()) == set(JOBS)
    assert not WRITTEN_FIRST & set(JOBS)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_dir, connections, folder, name):
    df = JOBS[name](spark, os.path.join(data_dir, folder))
    got = rows_of_spark(df)
    want = rows_of_duck(connections[folder], oracle_queries()[name], df.columns)
    assert got == want, diff(got, want)
