"""Billing checks against rows worked out by hand. All sessions are invented for the tests."""

import datetime as dt

from hourglass.operators.analytics import provider_double_booking, supervised_minutes_union
from hourglass.operators.quality import duplicate_sessions, late_entries_after_publish, orphan_references
from hourglass.schemas import BILLING_ENTRIES

BASE = "entry_id long, client_id long, provider_id long, role string, start_ts timestamp_ntz, end_ts timestamp_ntz, location string"


def _at(day, hour=0, minute=0, second=0):
    return dt.datetime(2026, 10, day, hour, minute, second)


def _session(entry, client, provider, role, start, end):
    return entry, client, provider, role, _at(5, *start), _at(5, *end), "Home"


def _rows(found, *order):
    return [tuple(r) for r in found.orderBy(*order).collect()]


def test_supervised_minutes_count_concurrent_supervision_once(spark):
    base = [
        _session(1, 1, 10, "direct", (9,), (11,)),
        _session(2, 1, 20, "supervision", (9,), (9, 30)),
        _session(3, 1, 21, "supervision", (9, 15), (9, 45)),
        _session(4, 1, 20, "supervision", (9, 45), (10,)),
        _session(5, 1, None, "supervision", (10, 30), (12,)),
        _session(6, 1, 22, "supervision", (11,), (11, 30)),  # only touches the session
        _session(7, 2, 23, "supervision", (9,), (11,)),  # another client
        _session(8, 3, 10, "direct", (9, 0, 59), (10,)),  # crosses 60 minute boundaries
        _session(9, 1, 10, "direct", (10,), (9,)),  # ends before it starts
    ]
    found = supervised_minutes_union(spark.createDataFrame(base, BASE))
    columns = ["entry_id", "client_id", "provider_id", "session_minutes", "supervised_minutes", "supervisors"]
    assert _rows(found.select(columns), "entry_id") == [(1, 1, 10, 120, 90, 2), (8, 3, 10, 60, 0, 0)]


def test_double_booking_pairs_different_clients_only(spark):
    base = [
        _session(5, 1, 10, "direct", (9,), (10,)),
        _session(3, 2, 10, "direct", (9, 30), (11,)),
        _session(6, 1, 10, "supervision", (9, 45), (10, 15)),
        _session(7, 4, 10, "direct", (11,), (12,)),  # starts as the one before ends
        _session(8, 1, None, "direct", (9,), (10,)),
        _session(9, 2, None, "direct", (9,), (10,)),
        _session(10, 4, 11, "direct", (9,), (10,)),  # another provider
    ]
    found = provider_double_booking(spark.createDataFrame(base, BASE))
    columns = ["provider_id", "first_entry_id", "second_entry_id", "first_client_id", "second_client_id", "overlap_minutes"]
    assert _rows(found.select(columns), "first_entry_id", "second_entry_id") == [(10, 3, 5, 2, 1, 30), (10, 3, 6, 2, 1, 30)]


def test_orphans_are_counted_by_column(spark):
    current = spark.createDataFrame(
        [(1, 1, 10, 100), (2, 9, 10, 100), (3, 9, 19, 100), (4, None, None, None), (5, 1, 9, 109)],
        "entry_id long, client_id long, provider_id long, service_code_id long",
    )
    known = [spark.createDataFrame([(i,)], f"{name} long") for i, name in ((1, "client_id"), (10, "contact_id"), (100, "service_code_id"))]
    found = orphan_references(current, *known).select("id_column", "missing_id", "entries")
    assert _rows(found, "id_column", "missing_id") == [("client_id", 9, 2), ("provider_id", 9, 1), ("provider_id", 19, 1), ("service_code_id", 109, 1)]


def _billing(spark, rows):
    """Rows of (entry_id, provider_id, end_ts, location, updated_at); the other columns are the same."""
    full = [(e, 1, p, 100, _at(1), end, place, updated, None) for e, p, end, place, updated in rows]
    return spark.createDataFrame(full, BILLING_ENTRIES)


def test_duplicate_sessions_match_nulls_and_exact_text(spark):
    end, updated = _at(2), _at(3)
    rows = [(7, 10, end, "Home", updated), (2, 10, end, "Home", updated), (4, 10, end, "Home", updated), (5, 10, end, "home", updated)]
    rows += [(9, None, None, None, updated), (8, None, None, None, _at(4)), (1, 10, _at(2, 1), "Home", updated)]
    found = duplicate_sessions(_billing(spark, rows)).select("provider_id", "end_ts", "location", "entries", "first_entry_id", "entry_ids")
    assert _rows(found, "first_entry_id") == [(10, end, "Home", 3, 2, [2, 4, 7]), (None, None, None, 2, 8, [8, 9])]


def test_late_entries_after_the_cut_off(spark):
    """The run of 15 October starts at 07:30."""
    end = _at(5, 10)
    rows = [
        (1, 10, end, "Home", _at(15, 7, 30)),  # just in time
        (2, 10, end, "Home", _at(10)), (2, 10, end, "School", _at(15, 8)),
        (3, 10, end, "Home", _at(16)),
        (4, 10, end, "Home", _at(10)), (4, 10, dt.datetime(2026, 11, 5), "Home", _at(16)),  # moved out of the window
        (5, 10, dt.datetime(2026, 9, 5), "Home", _at(16)),
        (6, 10, end, "Home", _at(15, 7, 30, 1)), (6, 10, end, "School", _at(17)),
    ]
    found = late_entries_after_publish(_billing(spark, rows), dt.date(2026, 10, 15))
    assert _rows(found.select("entry_id", "end_ts", "updated_at", "first_recorded", "kind"), "entry_id") == [
        (2, end, _at(15, 8), _at(10), "corrected"), (3, end, _at(16), _at(16), "new"), (6, end, _at(17), _at(15, 7, 30, 1), "new"),
    ]
