"""Scalar rules: minute boundaries, rounding, clinic names, keys, percents, bands and windows."""

import datetime as dt
from decimal import Decimal


from hourglass.functions.percent import exact_percent, status_band
from hourglass.functions.text import blank_to_null, clean_clinic_name, clinic_key
from hourglass.functions.timecalc import decimal_hours, minutes_between
from hourglass.operators.windows import ReportWindow
from hourglass.sources.snapshots import resume_date


def _one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("x")).first()["x"]


def test_minutes_count_boundaries_and_ignore_zone(spark):
    schema = "s timestamp_ntz, e timestamp_ntz"
    cases = [
        ((dt.datetime(2024, 1, 10, 9, 0, 59), dt.datetime(2024, 1, 10, 10, 0)), 60),
        ((dt.datetime(2024, 1, 10, 9, 0, 0), dt.datetime(2024, 1, 10, 9, 0, 59)), 0),
        ((dt.datetime(2024, 1, 10, 10, 0), dt.datetime(2024, 1, 10, 9, 0)), -60),
        ((dt.datetime(2023, 12, 31, 23, 0), dt.datetime(2024, 1, 1, 0, 0)), 60),
    ]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 01:30 to 02:30 crosses the 2024 spring-forward gap in New York.
        gap = (dt.datetime(2024, 3, 10, 1, 30), dt.datetime(2024, 3, 10, 2, 30))
        assert _one(spark, minutes_between("s", "e"), schema, gap) == 60
        for row, want in cases:
            assert _one(spark, minutes_between("s", "e"), schema, row) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_decimal_hours_round_half_away(spark):
    got = [
        _one(spark, decimal_hours("m"), "m bigint", (m,)) for m in (20, 40, -20, 1, 0)
    ]
    assert got == [Decimal("0.33"), Decimal("0.67"), Decimal("-0.33"), Decimal("0.02"), Decimal("0.00")]


def test_clinic_name_cleanup(spark):
    cases = {
        "organization_ West Clinic": "West",
        "North Clinical": "Northal",
        "West clinic": "West clinic",
        " ORGANIZATION: West": "ORGANIZATION: West",
        "ORGANIZATION: Birchwood Clinic": "Birchwood",
        "ORGANIZATION: Elm Ridge Clin ": "Elm Ridge",
        "": "",
        None: None,
    }
    for raw, want in cases.items():
        assert _one(spark, clean_clinic_name("o"), "o string", (raw,)) == want, raw


def test_blank_locations(spark):
    for raw, want in {"": None, "nan": None, "Home": "Home", None: None}.items():
        assert _one(spark, blank_to_null("o"), "o string", (raw,)) == want


def test_clinic_key(spark):
    assert _one(spark, clinic_key("c"), "c string", ("A/B:C[1]",)) == "A_B_C_1_"
    long_name = "x" * 40
    assert _one(spark, clinic_key("c"), "c string", (long_name,)) == "x" * 31


def test_percent_half_even_and_zero(spark):
    schema = "t decimal(20,2), d decimal(20,2)"
    assert _one(spark, exact_percent("t", "d"), schema, (Decimal("1.00"), Decimal("32.00"))) == 3.12
    assert _one(spark, exact_percent("t", "d"), schema, (Decimal("1.50"), Decimal("4.00"))) == 37.5
    assert _one(spark, exact_percent("t", "d"), schema, (Decimal("1.00"), Decimal("0.00"))) is None
    assert _one(spark, exact_percent("t", "d"), schema, (Decimal("3.00"), Decimal("1.00"))) == 300.0


def test_status_bands(spark):
    want = {5.0: "red", 0.0: "red", 5.01: "yellow", 9.99: "yellow", 10.0: "green", None: None}
    for p, band in want.items():
        assert _one(spark, status_band("p"), "p double", (p,)) == band


def test_month_to_date_windows():
    assert ReportWindow.month_to_date(dt.date(2024, 1, 15)) == ReportWindow(dt.date(2024, 1, 1), dt.date(2024, 1, 15))
    assert ReportWindow.month_to_date(dt.date(2024, 1, 15), dt.date(2024, 1, 10)) == ReportWindow(
        dt.date(2024, 1, 10), dt.date(2024, 1, 16)
    )
    assert ReportWindow.month_to_date(dt.date(2024, 2, 1)).is_empty
    assert ReportWindow.calendar_month(dt.date(2024, 12, 5)) == ReportWindow(dt.date(2024, 12, 1), dt.date(2025, 1, 1))


def test_resume_date(spark):
    none = spark.createDataFrame([], "run_date date")
    assert resume_date(none, dt.date(2024, 1, 15)) == dt.date(2024, 1, 8)
    some = spark.createDataFrame([(dt.date(2024, 1, 11),), (dt.date(2024, 1, 13),)], "run_date date")
    assert resume_date(some, dt.date(2024, 1, 15)) == dt.date(2024, 1, 13)
