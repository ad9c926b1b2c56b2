"""Version history, recording times and places of service, on small rows made up for the tests."""

import datetime as dt

from hourglass.operators.analytics import hours_by_service_clinic, supervisor_location_mismatch
from hourglass.operators.quality import service_day_completeness
from hourglass.operators.versions import version_history
from hourglass.operators.windows import ReportWindow
from hourglass.schemas import BILLING_ENTRIES


def _at(day, hour=0, minute=0):
    return dt.datetime(2026, 10, day, hour, minute)


def _billing(spark, rows):
    """Rows of (entry_id, end, updated_at, location)."""
    full = [{"entry_id": e, "client_id": 1, "start_ts": None, "end_ts": end, "updated_at": up, "location": place} for e, end, up, place in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in BILLING_ENTRIES.fields) for r in full], BILLING_ENTRIES)


def test_version_history(spark):
    rows = [
        (1, _at(5, 10), _at(7), None), (1, _at(5, 10), _at(5, 12), "Home"), (1, _at(5, 10), _at(5, 12), "Home"),
        (1, _at(5, 11), _at(6), "Home"), (2, _at(5, 9), _at(5, 10), "Home"), (2, _at(5, 9), _at(5, 11), "Home"),
    ]
    got = version_history(_billing(spark, rows)).orderBy("entry_id", "version").collect()
    assert [(r.entry_id, r.version, r.updated_at, r.valid_to, r.changed_columns) for r in got] == [
        (1, 1, _at(5, 12), _at(6), []), (1, 2, _at(6), _at(7), ["end_ts"]), (1, 3, _at(7), None, ["end_ts", "location"]),
        (2, 1, _at(5, 10), _at(5, 11), []), (2, 2, _at(5, 11), None, []),
    ]


def test_service_day_completeness(spark):
    """2 October 2026 is a Friday: its limit is the end of Tuesday, the 6th."""
    rows = [
        (1, _at(2, 10), _at(3, 7, 30), None), (1, _at(2, 10), _at(20), None), (2, _at(2, 10), _at(3, 7, 31), None),
        (3, _at(2, 10), _at(6, 23, 59), None), (4, _at(2, 10), _at(7), None), (5, None, _at(7), None),
        (6, _at(2, 10), _at(2, 11), None), (6, _at(6, 10), _at(2, 12), None),
    ]
    got = service_day_completeness(_billing(spark, rows), ReportWindow(dt.date(2026, 10, 2), dt.date(2026, 10, 7)))
    assert [tuple(r)[1:] for r in got.orderBy("service_date").collect()] == [
        (4, 1, 3, 25.0, False), (0, 0, 0, None, False), (0, 0, 0, None, False), (0, 0, 0, None, True), (1, 1, 1, 100.0, False),
    ]


def test_supervisor_location_mismatch(spark):
    rows = [
        (9, "North Clin", "ORGANIZATION: West Clinic", "organization_ west Clinic", 30), (9, "North Clin", "Home", "Telehealth", 20),
        (9, "North Clin", "Home", "(Unknown)", 10), (9, "North Clin", "Home", "nan", 10), (9, "North Clin", "Home", "Telehealth", 0),
        (8, "North Clin", "Home", "home", 10), (None, None, "Home", "School", 5),
    ]
    pairs = spark.createDataFrame(rows, "supervisor_id long, office string, direct_location string, supervisor_location string, overlap_minutes long")
    assert {tuple(r) for r in supervisor_location_mismatch(pairs).collect()} == {(9, "North", 4, 1, 20), (None, None, 1, 1, 5)}


def test_hours_by_service_clinic(spark):
    base = spark.createDataFrame(
        [
            ("North Clin", "WEST Clinic", "direct", _at(5, 9), _at(5, 10)), ("North Clin", "ORGANIZATION: West Clinic", "supervision", _at(5, 9), _at(5, 9, 30)),
            ("North Clin", "Home", "direct", None, _at(5, 10)), ("North Clin", "Twice", "direct", _at(5, 9), _at(5, 10)), (None, "", "direct", _at(5, 9), _at(5, 10)),
        ],
        "office string, location string, role string, start_ts timestamp_ntz, end_ts timestamp_ntz",
    )
    mapping = spark.createDataFrame(
        [("West Clinic", "West"), ("West Clinic", "West"), ("West Clinic", None), ("Twice", "A"), ("Twice", "B"), ("", "C"), (None, "D")],
        "location_name string, clinic_name string",
    )
    assert {tuple(r) for r in hours_by_service_clinic(base, mapping).collect()} == {
        ("North", "West", 60, 30, 2), ("North", None, 60, 0, 2), (None, None, 60, 0, 1),
    }
