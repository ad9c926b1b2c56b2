"""Cover by time of the week and the percent audit, on hand-written sessions invented for the tests."""

import datetime as dt

from hourglass.operators.cover import minutes_by_week_hour, provider_percent_audit, supervision_by_weekday_hour

MONDAY = dt.datetime(2024, 1, 8)
BASE = "entry_id long, client_id long, provider_id long, role string, start_ts timestamp_ntz, end_ts timestamp_ntz, location string, office string"


def at(day, hour, minute=0, second=0):
    return MONDAY + dt.timedelta(days=day, hours=hour, minutes=minute, seconds=second)


def test_minutes_fall_on_their_weekday_and_hour(spark):
    rows = [
        (1, 1, 5, "direct", at(0, 9, 30), at(0, 11, 10), "a", "North Clinic"),
        (2, 1, 5, "direct", at(6, 23, 50), at(7, 0, 20), "a", "North Clinic"),  # from Sunday into Monday
        (3, 1, 5, "direct", at(0, 9, 0), at(0, 9, 0, 40), "a", "South"),  # under a minute
        (4, 2, 5, "direct", at(2, 8), at(2, 9), "a", None),
        (5, 2, 5, "direct", at(2, 9), at(2, 8), "a", None),  # reversed
        (6, 1, 7, "supervision", at(0, 10, 30), at(0, 11, 5), "a", "North Clinic"),
        (7, 1, 8, "supervision", at(0, 10, 45), at(0, 12), "a", "North Clinic"),
    ]
    found = supervision_by_weekday_hour(spark.createDataFrame(rows, BASE))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == {
        ("North", 1, 9): (30, 0), ("North", 1, 10): (60, 30), ("North", 1, 11): (10, 10),
        ("North", 7, 23): (10, 0), ("North", 1, 0): (20, 0), (None, 3, 8): (60, 0),
    }


def test_long_intervals_give_one_row_for_each_hour_of_the_week(spark):
    spans = [(i, at(0, 9, 30), end) for i, end in enumerate([at(7, 9, 29), at(7, 9, 30), at(7, 10), at(21, 10, 1), at(365, 3, 7)])]
    spans.append((9, dt.datetime(1969, 12, 30, 22, 15), dt.datetime(1970, 1, 9, 1, 5)))
    wanted = {}
    for i, start, end in spans:
        for m in range(int((end - start).total_seconds() // 60)):
            t = start + dt.timedelta(minutes=m)
            wanted[i, t.isoweekday(), t.hour] = wanted.get((i, t.isoweekday(), t.hour), 0) + 1
    df = spark.createDataFrame(spans, "i long, s timestamp_ntz, e timestamp_ntz")
    rows = minutes_by_week_hour(df, "s", "e", "m").select("i", "weekday", "hour", "m").collect()
    assert len(rows) == len(wanted)
    assert {tuple(r)[:3]: r.m for r in rows} == wanted


def test_audit_counts_no_time_twice(spark):
    report = spark.createDataFrame(
        [(1, 10, 2, 1), (1, 10, 0, 1), (2, 0, 0, 0), (3, 10, 1, 0), (4, 5, None, 0)], "provider_id long, d int, s int, b int"
    ).selectExpr("provider_id", "cast(d as decimal(20,2)) direct_hours", "cast(s as decimal(20,2)) supervision_hours", "cast(b as decimal(10,2)) bacb_hours")
    sessions = spark.createDataFrame([(1, 600, 0), (1, 600, 30), (3, 600, 20), (9, 60, 60)], "provider_id long, minutes long, supervised_minutes long")
    found = provider_percent_audit(report, sessions)
    assert {r.provider_id: (r.direct_minutes, r.supervised_minutes, *tuple(r)[4:]) for r in found.collect()} == {
        1: (1200, 30, 7.5, 15.0, "yellow", "green", True),
        2: (0, 0, None, None, None, None, False),
        3: (600, 20, 3.33, 10.0, "red", "green", True),
        4: (0, 0, None, 0.0, None, "red", True),
    }
