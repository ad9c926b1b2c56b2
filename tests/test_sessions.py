"""Runs, gap plans, visits, peaks, traces and name matches against plain versions and hand-written rows.

All names and sessions are invented for the tests.
"""

import datetime as dt
import os
import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from hourglass import jobs
from hourglass.operators.names import similar_texts, unmatched_provider_candidates
from hourglass.operators.sessions import supervised_sessions, supervision_gap_plan, unsupervised_session_runs
from hourglass.operators.timeline import covered_spans, last_supervised_visit, supervisor_peak_concurrency
from hourglass.plans.daily import build_run
from hourglass.plans.incremental import LedgerStore, ledger_changes
from hourglass.sources.tables import Tables
from tests.compare import rows_of_spark

DAY = dt.datetime(2024, 1, 8)
BASE = "entry_id long, client_id long, provider_id long, role string, start_ts timestamp_ntz, end_ts timestamp_ntz, location string"


def random_base(spark, seed, rows=400):
    """Few clients and whole half hours, so that times often meet, touch and repeat."""
    draw = random.Random(seed)
    found = []
    for i in range(rows):
        start = DAY + dt.timedelta(minutes=30 * draw.randrange(48 * 6))
        length = draw.choice([0, 30, 30, 60, 90, 180, -30, 60 * 24 * 3])
        role = draw.choice(["direct", "direct", "supervision"])
        person = draw.choice([1, 2, 3, None]) if role == "direct" else draw.choice([7, 8, None])
        found.append((i, draw.randrange(4), person, role, start, start + dt.timedelta(minutes=length), draw.choice(["a", "b"])))
    found += [(rows + i, *r[1:]) for i, r in enumerate(draw.sample(found, 40))]
    return found, spark.createDataFrame(found, BASE)


def plain_sessions(rows):
    """Minutes and supervised minutes of each distinct session, minute by minute."""
    out = {}
    for _, client, provider, role, start, end, place in rows:
        if role == "direct" and provider is not None and start < end:
            minutes = [start + dt.timedelta(minutes=m) for m in range(int((end - start).total_seconds() // 60))]
            spans = [(r[4], r[5]) for r in rows if r[3] == "supervision" and r[1] == client]
            out[provider, client, start, end, place] = len(minutes), sum(any(s <= m < e for s, e in spans) for m in minutes)
    return out


def plain_runs(sessions):
    by_provider = defaultdict(list)
    for (provider, client, start, end, place), (minutes, covered) in sessions.items():
        by_provider[provider].append((start, end, client, place, minutes, covered))
    for provider, own in by_provider.items():
        longest = run = open_minutes = 0
        last = None
        for start, _, _, _, minutes, covered in sorted(own):
            run, open_minutes, last = (0, 0, start) if covered else (run + 1, open_minutes + minutes, last)
            longest = max(longest, run)
        yield provider, len(own), longest, last, run, open_minutes


@pytest.mark.parametrize("seed", [1, 2])
def test_runs_equal_walking_through_the_sessions(spark, seed):
    rows, base = random_base(spark, seed)
    wanted = plain_sessions(rows)
    sessions = supervised_sessions(base).persist()
    assert {tuple(r)[:5]: tuple(r)[5:] for r in sessions.collect()} == wanted
    assert sorted(map(tuple, unsupervised_session_runs(sessions).collect())) == sorted(plain_runs(wanted))


def test_runs_of_hand_written_sessions(spark):
    at = lambda day, hour: DAY + dt.timedelta(days=day, hours=hour)
    rows = [(p, 1, at(d, h), at(d, h + 1), "a", 60, s) for p, d, h, s in [
        (1, 0, 8, 0), (1, 0, 9, 30), (1, 0, 10, 0), (1, 1, 8, 0), (1, 2, 8, 0), (1, 3, 8, 60), (1, 3, 9, 0), (1, 4, 9, 0),
        (2, 0, 8, 60), (2, 1, 8, 1),
        (3, 0, 8, 0), (3, 5, 8, 0),
    ]]
    sessions = spark.createDataFrame(rows, "provider_id long, client_id long, start_ts timestamp_ntz, end_ts timestamp_ntz, location string, minutes long, supervised_minutes long")
    found = {r.provider_id: tuple(r)[1:] for r in unsupervised_session_runs(sessions).collect()}
    assert found == {1: (8, 3, at(3, 8), 2, 120), 2: (2, 0, at(1, 8), 0, 0), 3: (2, 2, None, 2, 120)}


def test_gap_plan_takes_the_fewest_sessions(spark):
    rows, base = random_base(spark, 3, rows=90)
    wanted = plain_sessions(rows)
    hours = spark.createDataFrame([(1, 1)], "provider_id long, h int").select("provider_id", F.col("h").cast("decimal(10,2)").alias("bacb_hours"))
    for target in (10, 35, 95):
        plan = defaultdict(list)
        for r in supervision_gap_plan(supervised_sessions(base), hours, target).orderBy("provider_id", "visit").collect():
            plan[r.provider_id].append(r)
        for provider in {k[0] for k in wanted}:
            own = [v for k, v in wanted.items() if k[0] == provider]
            direct, covered = sum(m for m, _ in own), sum(c for _, c in own) + 60 * (provider == 1)
            free = [m for m, c in own if c == 0 and 1 <= m <= 1440]
            enough = [n for n in range(min(len(free), 4) + 1) if any(100 * (covered + sum(x)) >= target * direct for x in combinations(free, n))]
            taken = plan[provider]
            if enough:
                assert len(taken) == enough[0]
            elif 100 * (covered + sum(free)) < target * direct:
                assert len(taken) == len(free)
            assert [r.visit for r in taken] == list(range(1, len(taken) + 1))
            if taken:
                assert taken[-1].percent_after == pytest.approx(100 * (covered + sum(r.minutes for r in taken)) / direct)


def test_latest_visit_equals_comparing_all_visits(spark):
    rows, base = random_base(spark, 4)
    known = base.where("start_ts < end_ts")
    found = {r.entry_id: tuple(r)[4:] for r in last_supervised_visit(known.where("role = 'direct'"), known.where("role = 'supervision'")).collect()}
    visits = [r for r in rows if r[3] == "supervision" and r[4] < r[5]]
    wanted = {}
    for entry, client, _, role, start, end, _ in rows:
        if role == "direct" and start < end:
            best = max(((v[4], v[0], v[2] or 0) for v in visits if v[1] == client and v[4] < end), default=None)
            wanted[entry] = (best[1], best[2] or None, best[0], (end.date() - best[0].date()).days) if best else (None,) * 4
    assert found == wanted


def test_peaks_equal_counting_at_every_moment(spark):
    rows, base = random_base(spark, 5)
    sessions = {r[1:3] + r[4:7] for r in rows if r[3] == "direct" and r[4] < r[5]}
    moments = sorted({t for r in rows for t in r[4:6]})
    wanted = {}
    for supervisor in (7, 8):
        covers = [r for r in rows if r[3] == "supervision" and r[2] == supervisor and r[4] < r[5]]
        levels = []
        for t in moments:
            clients = {r[1] for r in covers if r[4] <= t < r[5]}
            levels.append([s[0] for s in sessions if s[0] in clients and s[2] <= t < s[3]])
        peak = max(map(len, levels))
        first = next(i for i, x in enumerate(levels) if len(x) == peak)
        wanted[supervisor] = peak, moments[first], next(moments[i] for i in range(first, len(moments)) if len(levels[i]) < peak), len(set(levels[first]))
    assert {r.supervisor_id: tuple(r)[1:] for r in supervisor_peak_concurrency(covered_spans(base)).collect()} == wanted


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_similar_texts_equal_comparing_all_pairs(spark):
    draw = random.Random(6)
    texts = ["".join(draw.choices("abé ", k=draw.randint(0, 7))) for _ in range(160)]
    left, right = texts[:80], texts[80:]
    for edits in (0, 1, 2):
        found = similar_texts(spark.createDataFrame([(t,) for t in left], "a string"), spark.createDataFrame([(t,) for t in right], "b string"), edits)
        assert sorted(map(tuple, found.collect())) == sorted({(a, b, edit_distance(a, b)) for a in left for b in right if edit_distance(a, b) <= edits})


def test_candidates_for_misspelt_providers(spark):
    people = [(1, "Jo", "Marsh"), (2, "JO ", "Marsh"), (3, "Jon", "Harsh"), (4, None, "Marsh"), (5, "Jo", "March")]
    contacts = spark.createDataFrame(people, "contact_id long, first_name string, last_name string")
    records = [(10, "Jo", "Marsh ", "RBT"), (11, " jo", "marche", "bcba "), (12, "J", None, "BCBA")]
    employees = spark.createDataFrame(records, "employee_id long, first_name string, last_name string, position string")
    current = spark.createDataFrame([(p,) for p in (1, 2, 3, 3, 4, None)], "provider_id long")
    found = sorted(map(tuple, unmatched_provider_candidates(current, contacts, employees, 2).collect()))
    assert found == [(3, 10, 2, "RBT", False)]
    more = unmatched_provider_candidates(current.union(spark.createDataFrame([(5,)], "provider_id long")), contacts, employees, 2)
    assert sorted(map(tuple, more.collect())) == [(3, 10, 2, "RBT", False), (5, 10, 1, "RBT", False), (5, 11, 1, "bcba ", True)]
    plan = more._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_trace_has_each_entry_of_the_window_once(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    trace = jobs.session_report_trace(spark, root).persist()
    window = jobs.window_param(spark)
    entries = jobs.current_entries(spark, root).where(window.contains("end_ts"))
    assert trace.count() == entries.count() == trace.select("entry_id").distinct().count()
    assert {"reported", "supervision", "other_code", "bacb"} <= {r.outcome for r in trace.select("outcome").distinct().collect()}
    reported = trace.where("outcome = 'reported'").select("provider_id").distinct()
    assert reported.join(jobs.supervision_compliance_report(spark, root), "provider_id", "left_anti").count() == 0


def test_new_jobs_run_on_odd_tables(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    for job in (jobs.unsupervised_session_runs, jobs.supervision_gap_plan, jobs.supervisor_peak_concurrency):
        assert job(spark, root).count() > 0, job.__name__


def test_stored_ledger_equals_a_full_run_after_each_batch(spark, data_dir, scratch):
    tables, window = Tables.load(spark, os.path.join(data_dir, "odd")), jobs.window_param(spark)
    billing = tables.billing_entries
    parts = [billing.where(F.pmod(F.xxhash64("entry_id", "updated_at"), F.lit(3)) == k) for k in range(3)]
    store = LedgerStore(tables, window, scratch, buckets=4)
    for k, part in enumerate([parts[2], parts[0], parts[0], parts[1]]):
        store.apply(part)
        if k in (0, 3):
            seen = parts[2] if k == 0 else billing
            full = build_run(tables.with_billing(seen), window).ledger.ledger
            assert ledger_changes(full, store.read()).count() == 0 < store.read().count()


def test_ledger_changes_are_the_same_when_repeated(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    spark.conf.set("hourglass.output.root", scratch)
    try:
        first, again = (rows_of_spark(jobs.incremental_ledger(spark, root)) for _ in range(2))
    finally:
        spark.conf.unset("hourglass.output.root")
    assert first == again and first


def test_mapping_cleanup_runs_twice_in_one_folder(spark, data_dir, scratch):
    spark.conf.set("hourglass.output.root", scratch)
    try:
        counts = [jobs.location_mapping_cleanup(spark, os.path.join(data_dir, "odd")).count() for _ in range(2)]
    finally:
        spark.conf.unset("hourglass.output.root")
    assert counts[0] == counts[1] > 0
