"""The bucketed interval-overlap join against a brute-force pairing, including odd intervals."""

import contextlib
import datetime as dt
import io
import random


from hourglass.operators.intervals import WIDE, _in_buckets, interval_overlap_join

BASE = dt.datetime(2024, 1, 1)


def _rows(rng, n, prefix):
    rows = []
    for i in range(n):
        key = rng.choice([1, 2, 3, None])
        start = BASE + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 20))
        kind = rng.random()
        if kind < 0.05:
            end = None
        elif kind < 0.1:
            end = start - dt.timedelta(minutes=rng.randrange(1, 600))  # reversed
        elif kind < 0.15:
            end = start + dt.timedelta(days=rng.randrange(40, 400))  # very long
        elif kind < 0.2:
            end = start  # zero length
        else:
            end = start + dt.timedelta(minutes=rng.randrange(1, 60 * 30))
        rows.append((f"{prefix}{i}", key, start if rng.random() > 0.03 else None, end))
    return rows


def _brute(left, right):
    out = set()
    for lid, lk, ls, le in left:
        for rid, rk, rs, re_ in right:
            if None in (lk, rk, ls, le, rs, re_) or lk != rk:
                continue
            if ls < re_ and rs < le:
                out.add((lid, rid))
    return out


def test_bucketed_join_equals_brute_force(spark):
    rng = random.Random(7)
    left, right = _rows(rng, 300, "l"), _rows(rng, 300, "r")
    ldf = spark.createDataFrame(left, "lid string, lk bigint, ls timestamp_ntz, le timestamp_ntz")
    rdf = spark.createDataFrame(right, "rid string, rk bigint, rs timestamp_ntz, re timestamp_ntz")
    for bucket_hours, broadcast_rows in ((4, 100), (4, 0), (1, 0), (24, 0), (168, 100)):
        got = interval_overlap_join(
            ldf,
            rdf,
            [("lk", "rk")],
            ("ls", "le"),
            ("rs", "re"),
            bucket_hours=bucket_hours,
            broadcast_rows=broadcast_rows,
        ).select("lid", "rid")
        rows = [(r.lid, r.rid) for r in got.collect()]
        assert len(rows) == len(set(rows)), "a pair was produced twice"
        assert set(rows) == _brute(left, right)


def test_join_is_symmetric_in_minutes(spark):
    rng = random.Random(11)
    rows = _rows(rng, 120, "x")
    a = spark.createDataFrame(rows, "aid string, ak bigint, as_ timestamp_ntz, ae timestamp_ntz")
    b = spark.createDataFrame(rows, "bid string, bk bigint, bs timestamp_ntz, be timestamp_ntz")
    ab = interval_overlap_join(a, b, [("ak", "bk")], ("as_", "ae"), ("bs", "be")).select("aid", "bid")
    pairs = {(r.aid, r.bid) for r in ab.collect()}
    assert pairs == {(y, x) for x, y in pairs}


def test_plan_has_no_cartesian_product(spark):
    a = spark.createDataFrame([("a", 1, BASE, BASE)], "aid string, ak bigint, as_ timestamp_ntz, ae timestamp_ntz")
    b = spark.createDataFrame([("b", 1, BASE, BASE)], "bid string, bk bigint, bs timestamp_ntz, be timestamp_ntz")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        interval_overlap_join(a, b, [("ak", "bk")], ("as_", "ae"), ("bs", "be")).explain()
    plan = buf.getvalue()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_a_year_long_interval_makes_few_rows(spark):
    year = spark.createDataFrame([(BASE, BASE + dt.timedelta(days=365))], "s timestamp_ntz, e timestamp_ntz")
    assert _in_buckets(year, ("s", "e"), 4 * WIDE, "b").count() <= 12
