"""How often a query moves its rows between tasks, read from its physical plan."""

import datetime as dt

from pyspark.sql import functions as F

from hourglass.config import DEFAULT_CONFIG
from hourglass.operators.analytics import approx_distinct_clients
from hourglass.operators.intervals import _in_buckets
from hourglass.operators.ledger import build_ledger, direct_hours_totals
from hourglass.operators.names import similar_texts
from hourglass.operators.summary import ledger_exact_dedup, ledger_keyed_dedup
from hourglass.operators.trace import session_report_trace
from hourglass.operators.versions import blank_outside, current_in_window, current_then_and_now
from hourglass.operators.windows import ReportWindow
from hourglass.plans.audit import stage_audit_metrics
from hourglass.plans.daily import build_run
from hourglass.plans.history import month_over_month_provider_change, month_to_date_runs
from hourglass.plans.materialize import materialize
from hourglass.schemas import BILLING_ENTRIES, INPUTS, LEDGER
from hourglass.sources.tables import Tables
from hourglass.streaming.state import CurrentStateTable


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(df):
    return plan(df).count("Exchange hashpartitioning")


def billing(spark, *rows):
    """Made-up versions (entry, end day, update day); all else is null."""
    day = lambda d: dt.datetime(2026, 10, d)
    return spark.createDataFrame([(e, None, None, None, None, end and day(end), None, day(update), None) for e, end, update in rows], BILLING_ENTRIES)


def test_current_entries_of_a_window_take_one_shuffle(spark):
    versions = billing(spark, (1, 2, 1), (1, 9, 2), (2, 9, 1), (2, 3, 2), (2, 3, 2), (3, 2, 1), (3, None, 2), (4, 4, 5))
    found = current_in_window(versions, ReportWindow(dt.date(2026, 10, 1), dt.date(2026, 10, 5)), ["entry_id", "updated_at"])
    assert shuffles(found) == 1
    assert sorted((r.entry_id, r.updated_at.day) for r in found.collect()) == [(2, 2), (4, 5)]


def test_both_dedups_move_each_row_once(spark):
    ledger = spark.createDataFrame([], LEDGER)
    assert shuffles(ledger_keyed_dedup(ledger_exact_dedup(ledger).drop("copies"))) == 2  # rows with a provider and those without, each once


def test_overlap_hours_and_deduplicated_rows_are_computed_once(spark):
    tables = Tables(*(spark.createDataFrame([], INPUTS[t]) for t in ("billing_entries", "service_codes", "client_roster", "contacts", "employees")))
    run = build_run(tables, ReportWindow(dt.date(2026, 10, 1), dt.date(2026, 10, 5)))
    assert shuffles(run.ledger.overlap) == shuffles(run.summary.keyed) == 0


def test_names_are_looked_up_among_the_few_who_billed(spark):
    session = (1, 5, "Jo", "North", 7, dt.datetime(2026, 10, 2, 9), dt.datetime(2026, 10, 2, 10), "Home", "direct")
    columns = "entry_id long, client_id long, client_name string, office string, provider_id long, start_ts timestamp_ntz, end_ts timestamp_ntz, location string, role string"
    contacts = spark.range(50_000).selectExpr("id AS contact_id", "concat('A', id) AS first_name", "concat('B', id) AS last_name")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        ledger = build_ledger(spark.createDataFrame([session], columns), contacts, spark.createDataFrame([], INPUTS["employees"]), store=materialize).ledger
        assert "hashpartitioning(_pid" not in plan(ledger) and "hashpartitioning(_sid" not in plan(ledger)
        assert [(r.provider_first, r.direct_hours) for r in ledger.collect()] == [("A7", 1)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_supervisors_are_excluded_where_the_rows_lie(spark):
    run = build_run(no_tables(spark), ReportWindow(dt.date(2026, 10, 1), dt.date(2026, 10, 5)))
    assert shuffles(run.summary.kept) == 0


def test_entries_of_other_months_keep_only_their_times(spark):
    window = ReportWindow(dt.date(2026, 10, 1), dt.date(2026, 10, 5))
    versions = billing(spark, (1, 2, 1), (1, 9, 2), (2, 9, 1), (2, 3, 2), (3, 2, 1), (3, None, 2), (4, 4, 5)).withColumn("location", F.lit("Home"))
    blanked = blank_outside(versions, window, ["location", "end_ts"])
    assert blanked.dtypes == versions.dtypes
    assert {(r.entry_id, r.updated_at.day) for r in blanked.where("location IS NULL AND end_ts IS NULL").collect()} == {(1, 2), (2, 1), (3, 2)}
    assert sorted(current_in_window(blanked, window, ["entry_id", "end_ts", "location", "updated_at"]).collect()) == sorted(
        current_in_window(versions, window, ["entry_id", "end_ts", "location", "updated_at"]).collect()
    )


def no_tables(spark):
    return Tables(*(spark.createDataFrame([], INPUTS[t]) for t in ("billing_entries", "service_codes", "client_roster", "contacts", "employees")))


def test_a_day_session_is_joined_in_one_bucket(spark):
    session = spark.createDataFrame([(dt.datetime(2026, 10, 2, 9), dt.datetime(2026, 10, 2, 15))], "s timestamp_ntz, e timestamp_ntz")
    assert _in_buckets(session, ("s", "e"), DEFAULT_CONFIG.overlap_bucket_hours, "b").count() == 1


def test_direct_sessions_are_dealt_once_for_their_totals(spark):
    session = (5, "Jo", "North", 7, dt.datetime(2026, 10, 2, 9), dt.datetime(2026, 10, 2, 10), "Home", "direct")
    base = spark.createDataFrame([session, session], "client_id long, client_name string, office string, provider_id long, start_ts timestamp_ntz, end_ts timestamp_ntz, location string, role string")
    found = direct_hours_totals(base, spark.createDataFrame([(7, 2), (None, 1)], "provider_id long, weight long"))
    assert plan(found).count("Exchange hashpartitioning(client_id") == 1
    assert [(r.provider_id, r.total_minutes) for r in found.collect()] == [(7, 120)]


def test_run_dates_share_their_entries_and_a_repeated_date_its_run(spark):
    days = [dt.date(2026, 10, d) for d in (3, 4, 3)]
    found = list(month_to_date_runs(no_tables(spark), days))
    assert [d for d, _ in found] == days and found[0][1] is found[2][1]
    assert found[0][1].ledger.base.inputFiles() == found[1][1].ledger.base.inputFiles()


def test_two_months_are_compared_after_one_pass_over_the_versions(spark, monkeypatch):
    passes = []
    counted = lambda *args: passes.append(args) or current_in_window(*args)
    monkeypatch.setattr("hourglass.plans.history.current_in_window", counted)
    monkeypatch.setattr("hourglass.plans.daily.current_in_window", counted)
    assert month_over_month_provider_change(no_tables(spark), dt.date(2026, 10, 1)).count() == 0
    assert len(passes) == 1


def test_duplicates_are_counted_in_one_pass(spark):
    run = build_run(no_tables(spark), ReportWindow(dt.date(2026, 10, 1), dt.date(2026, 10, 5)))
    assert plan(stage_audit_metrics(run)).count("REPARTITION_BY_COL") == 1


def test_a_batch_is_merged_into_the_state_after_one_shuffle(spark, scratch, monkeypatch):
    written = []
    monkeypatch.setattr("hourglass.streaming.state.write_buckets", lambda df, *_, **options: written.append((df, options)))
    CurrentStateTable(spark, scratch).upsert(billing(spark, (1, 2, 1), (1, 9, 2)), 0)
    (merged, options), = written
    assert shuffles(merged) == 1 and options == {"dealt": True} and merged.count() == 1


def test_shortened_names_are_not_broadcast(spark):
    names = spark.createDataFrame([("jo marsh",)], "a string")
    assert "SortMergeJoin [_form" in plan(similar_texts(names, names.withColumnRenamed("a", "b"), 2))


def test_client_sketches_are_not_all_held_at_once(spark):
    current = spark.createDataFrame([(1, 5), (1, 5), (1, 6), (2, None), (None, 5)], "provider_id long, client_id long")
    found = approx_distinct_clients(current)
    assert "ObjectHashAggregate" in plan(found)  # goes on by sorting once it has met many keys
    assert sorted(map(tuple, found.collect())) == [(1, 2), (2, 0)]


def test_then_and_now_are_told_apart_in_one_shuffle(spark):
    window, columns = ReportWindow(dt.date(2026, 10, 1), dt.date(2026, 10, 5)), ["entry_id", "end_ts", "updated_at"]
    # Unchanged; moved out late; moved in late; corrected late; recorded late; recorded twice and corrected early.
    versions = billing(spark, (1, 2, 1), (2, 2, 1), (2, 9, 7), (3, 9, 1), (3, 3, 7), (4, 2, 1), (4, 3, 7), (5, 4, 8), (6, 1, 1), (6, 2, 3), (6, 2, 3))
    known = F.col("updated_at") <= F.lit("2026-10-05").cast("timestamp_ntz")
    both = current_then_and_now(versions, window, known, columns)
    assert shuffles(both) == 1
    for flag, rows in (("current_then", versions.where(known)), ("current_now", versions)):
        assert sorted(both.where(flag).select(*columns).collect()) == sorted(current_in_window(rows, window, columns).collect())


def test_sessions_and_meetings_of_a_run_share_one_stored_table(spark):
    run = build_run(no_tables(spark), ReportWindow(dt.date(2026, 10, 1), dt.date(2026, 10, 5)))
    assert set(run.ledger.base.inputFiles()) == set(run.bacb.inputFiles())


def test_sessions_meet_their_provider_once(spark):
    t, window = no_tables(spark), ReportWindow(dt.date(2026, 10, 1), dt.date(2026, 10, 5))
    run = build_run(t, window)
    traced = session_report_trace(t.billing_entries, t.service_codes, t.client_roster, t.contacts, run.ledger.eligible, run.summary)
    # Two joins find the eligible providers; sessions meet their code, their client and their provider.
    assert traced._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") <= 5
