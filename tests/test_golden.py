"""A hand-built month of sessions with its expected ledger, BACB hours and report.

All names and sessions are invented for the test. Each client exercises one
rule: overlap shapes, touching intervals, rounding residue, duplicate entries,
HR weights, supervisor exclusion, minute boundaries, window edges and bands.
"""

import datetime as dt
from decimal import Decimal

import pytest

from hourglass.config import ROW_DIRECT, ROW_OVERLAP, ROW_SUPERVISION
from hourglass.operators.report import daily_report_rows
from hourglass.operators.windows import ReportWindow
from hourglass.plans.daily import build_run
from hourglass.sources.tables import Tables

DAY = dt.date(2024, 1, 10)

# (client, provider, code, start, end); times are on DAY unless a datetime is given.
SESSIONS = [
    (1, 101, 1, "09:00", "13:00"), (1, 901, 2, "10:00", "11:00"), (1, 101, 5, "14:00", "14:30"),
    (2, 102, 1, "09:00", "10:00"), (2, 901, 2, "08:00", "11:00"), (2, 102, 1, "12:00", "14:00"),
    (2, 901, 3, "13:30", "14:30"), (2, 102, 1, "16:00", "18:00"), (2, 901, 4, "15:30", "16:15"),
    (2, 102, 1, "19:00", "20:00"), (2, 901, 2, "20:00", "21:00"),
    (3, 103, 1, "09:00", "13:00"), (3, 901, 2, "09:00", "10:00"), (3, 902, 2, "11:00", "11:30"),
    (4, 104, 1, "09:00", "09:40"), (4, 901, 2, "09:00", "09:20"), (4, 902, 2, "09:20", "09:40"),
    (5, 105, 1, "09:00", "11:00"), (5, 105, 1, "09:00", "11:00"), (5, 901, 2, "09:00", "09:30"),
    (6, 106, 1, "09:00", "10:00"),
    (7, 901, 1, "09:00", "10:00"),
    (8, 107, 1, "09:00", "10:00"), (8, 107, 2, "14:00", "15:00"),
    (9, 101, 1, "09:00:59", "10:00"),
    (10, 108, 1, "09:00", "10:00"),
    (11, 109, 1, dt.datetime(2023, 12, 31, 23), dt.datetime(2024, 1, 1)),
    (11, 109, 1, dt.datetime(2024, 1, 31, 23), dt.datetime(2024, 2, 1)),
    (11, 109, 5, "12:00", "12:03"),
    (12, 110, 1, "09:00", "19:00"), (12, 110, 6, "19:00", "19:45"),
    (13, 111, 1, "09:00", "19:00"), (13, 111, 5, "19:00", "20:00"), (13, 112, 5, "19:00", "20:00"),
    (13, 111, 7, "20:00", "21:00"),
]

CODES = [
    (1, "97153"), (2, "97155"), (3, "Non-billable: PM Admin"), (4, "PDS | BCBA"),
    (5, "BACB Supervision Meeting (w/out client)"), (6, "VA Medicaid Supervision (w/o Client)"), (7, "97151"),
]


def _ts(v):
    if isinstance(v, dt.datetime):
        return v
    parts = [int(p) for p in v.split(":")]
    return dt.datetime.combine(DAY, dt.time(*parts))


def _office(cid):
    if cid <= 8:
        return "ORGANIZATION: North Clinic"
    return {9: "Diagnostics", 10: None}.get(cid, "South Clin")


@pytest.fixture(scope="module")
def golden(spark):
    billing = spark.createDataFrame(
        [
            (i + 1, c, p, code, _ts(s), _ts(e), "ORGANIZATION: North Clinic", dt.datetime(2024, 2, 1, 6), None)
            for i, (c, p, code, s, e) in enumerate(SESSIONS)
        ],
        "entry_id bigint, client_id bigint, provider_id bigint, service_code_id bigint, start_ts timestamp_ntz, "
        "end_ts timestamp_ntz, location string, updated_at timestamp_ntz, note string",
    )
    codes = spark.createDataFrame([(i, c, None) for i, c in CODES], "service_code_id bigint, service_code string, description string")
    clients = spark.createDataFrame(
        [(c, f"Client {c}", _office(c), None, "Active") for c in range(1, 14)],
        "client_id bigint, client_name string, office string, intake_date date, status string",
    )
    contacts = spark.createDataFrame(
        [(i, "Tech", f"T{i}", "Staff") for i in range(101, 113)] + [(901, "Sam", "Ames", "Staff"), (902, "Tia", "Bell", "Staff")],
        "contact_id bigint, first_name string, last_name string, contact_type string",
    )
    employees = spark.createDataFrame(
        [
            (1, "Tech", "T101", "RBT", None),
            (2, "Tech", "T106", "RBT", None),
            (3, "Tech", "T106", "Trainee", None),
            (4, "Sam", "Ames", "BCBA", None),
            (5, "Tia", "Bell", "Board Certified Behavior Analyst", None),
        ],
        "employee_id bigint, first_name string, last_name string, position string, hire_date date",
    )
    tables = Tables(billing, codes, clients, contacts, employees)
    return build_run(tables, ReportWindow(dt.date(2024, 1, 1), dt.date(2024, 2, 1)), materialized=False)


KIND = {ROW_DIRECT: "direct", ROW_OVERLAP: "overlap", ROW_SUPERVISION: "supervision"}

EXPECTED_LEDGER = [
    (1, "direct", 101, None, "3.00", "0.00"), (1, "overlap", 101, "Ames", "1.00", "1.00"),
    (2, "direct", 102, None, "4.25", "0.00"), (2, "overlap", 102, "Ames", "1.75", "1.75"),
    (2, "supervision", None, "Ames", "0.00", "4.00"),
    (3, "direct", 103, None, "2.50", "0.00"), (3, "overlap", 103, "Ames", "1.00", "1.00"),
    (3, "overlap", 103, "Bell", "0.50", "0.50"),
    (4, "direct", 104, None, "0.01", "0.00"), (4, "overlap", 104, "Ames", "0.33", "0.33"),
    (4, "overlap", 104, "Bell", "0.33", "0.33"),
    (5, "direct", 105, None, "1.00", "0.00"), (5, "overlap", 105, "Ames", "1.00", "1.00"),
    (6, "direct", 106, None, "2.00", "0.00"),
    (8, "direct", 107, None, "1.00", "0.00"), (8, "supervision", None, "T107", "0.00", "1.00"),
    (9, "direct", 101, None, "1.00", "0.00"), (10, "direct", 108, None, "1.00", "0.00"),
    (11, "direct", 109, None, "1.00", "0.00"), (12, "direct", 110, None, "10.00", "0.00"),
    (13, "direct", 111, None, "10.00", "0.00"),
]

# clinic, provider, direct, supervision, occurred, bacb, total, percent, band (in rank order per clinic)
EXPECTED_REPORT = [
    ("North", 106, "2.00", "0.00", "No", "0.00", "0.00", 0.0, "red"),
    ("North", 102, "6.00", "1.75", "No", "0.00", "1.75", 29.17, "green"),
    ("North", 101, "4.00", "1.00", "Yes", "0.50", "1.50", 37.5, "green"),
    ("North", 103, "3.50", "1.50", "No", "0.00", "1.50", 42.86, "green"),
    ("North", 101, "1.00", "0.00", "Yes", "0.50", "0.50", 50.0, "green"),
    ("North", 105, "2.00", "1.00", "No", "0.00", "1.00", 50.0, "green"),
    ("North", 104, "0.34", "0.33", "No", "0.00", "0.33", 97.06, "green"),
    ("South", 109, "1.00", "0.00", "Yes", "0.05", "0.05", 5.0, "red"),
    ("South", 110, "10.00", "0.00", "Yes", "0.75", "0.75", 7.5, "yellow"),
    ("South", 111, "10.00", "0.00", "Yes", "1.00", "1.00", 10.0, "green"),
]


def test_ledger(golden):
    got = sorted(
        (r.client_id, KIND[r.row_type], r.provider_id, r.supervisor_last, str(r.direct_hours), str(r.supervision_hours))
        for r in golden.ledger.ledger.collect()
    )
    want = sorted(EXPECTED_LEDGER, key=lambda r: tuple((x is None, x) for x in r))
    assert sorted(got, key=lambda r: tuple((x is None, x) for x in r)) == want


def test_bacb_hours(golden):
    got = {r.provider_id: str(r.bacb_hours) for r in golden.bacb.collect()}
    assert got == {101: "0.50", 109: "0.05", 110: "0.75", 111: "1.00", 112: "1.00"}


def test_report_in_rank_order(golden):
    daily = daily_report_rows(golden.report, dt.date(2024, 1, 31))
    rows = daily.orderBy("clinic", "rank_in_clinic").collect()
    got = [
        (
            r.clinic, r.provider_id, str(r.direct_hours), str(r.supervision_hours), r.bacb_occurred,
            str(r.bacb_hours), str(r.total_supervision_hours), r.supervision_percent, r.status_band,
        )
        for r in rows
    ]
    assert got == EXPECTED_REPORT
    ranks = [(r.clinic, r.rank_in_clinic) for r in rows]
    assert ranks == [("North", i) for i in range(1, 8)] + [("South", i) for i in range(1, 4)]
    assert all(isinstance(r.direct_hours, Decimal) for r in rows)
