"""Jobs whose result is open in part: positions with ties, approximate counts and quantiles."""

import datetime as dt
import math
import os
from collections import Counter

from pyspark.sql import functions as F

from hourglass import jobs
from hourglass.operators import quality
from hourglass.operators.analytics import approx_percent_quantiles
from hourglass.operators.summary import LEDGER_ORDER
from hourglass.plans.daily import daily_supervision_report
from hourglass.sources.tables import Tables
from tests.compare import rows_of_spark


def _key(row, cols, nulls_first):
    return tuple((v is not None, v) if nulls_first else (v is None, v) for v in (row[c] for c in cols))


def test_ledger_positions_follow_ledger_order(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    ordered = jobs.ledger_ordered(spark, root)
    rows = sorted(ordered.collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [_key(r, LEDGER_ORDER, True) for r in rows]
    assert keys == sorted(keys)
    assert rows_of_spark(ordered.drop("position")) == rows_of_spark(jobs.supervision_ledger(spark, root))


def test_summary_positions_follow_clinic_then_name(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = sorted(jobs.summary_ordered(spark, root).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [_key(r, ["clinic", "provider_name"], False) for r in rows]
    assert keys == sorted(keys)


def test_approx_distinct_clients_within_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    approx = {r.provider_id: r.approx_clients for r in jobs.approx_distinct_clients_per_provider(spark, root).collect()}
    exact = {
        r.provider_id: r.n
        for r in jobs.billing_current_versions(spark, root)
        .where(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(F.countDistinct("client_id").alias("n"))
        .collect()
    }
    assert set(approx) == set(exact)
    errors = [abs(approx[p] - exact[p]) / max(exact[p], 1) for p in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_percent_quantiles_are_exact_ranks_for_small_clinics(spark, data_dir):
    tables = Tables.load(spark, os.path.join(data_dir, "sf0.01"))
    import datetime as dt

    daily = daily_supervision_report(tables, dt.date(2026, 10, 15))
    got = {r.clinic: r for r in approx_percent_quantiles(daily).collect()}
    values = {}
    for r in daily.where(F.col("supervision_percent").isNotNull()).collect():
        values.setdefault(r.clinic, []).append(r.supervision_percent)
    assert set(got) == set(values)
    for clinic, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[clinic].n == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            rank = math.ceil(q * n)
            slack = math.ceil(0.01 * n) if n > 100 else 0
            allowed = set(vals[max(rank - slack, 1) - 1 : rank + slack])
            assert getattr(got[clinic], col) in allowed, (clinic, q)


def test_volume_anomalies_cover_every_service_day(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    out = jobs.daily_volume_anomalies(spark, root)
    days = Counter(r.service_date for r in out.collect())
    assert all(v == 1 for v in days.values())
    current = jobs.billing_current_versions(spark, root).where(F.col("end_ts").isNotNull())
    first, last = current.select(F.min(F.to_date("end_ts")), F.max(F.to_date("end_ts"))).first()
    assert set(days) == {first + dt.timedelta(days=i) for i in range((last - first).days + 1)}
    total = out.agg(F.sum("entries")).first()[0]
    assert total == current.count()


def test_a_day_without_billing_is_flagged(spark):
    """Made-up entries: two each day for five weeks, none on one day of the fifth."""
    start = dt.datetime(2026, 9, 7, 9)
    times = [start + dt.timedelta(days=d, hours=h) for d in range(35) if d != 30 for h in (0, 2)]
    entries = spark.createDataFrame([(t, t + dt.timedelta(hours=1)) for t in times], "start_ts timestamp_ntz, end_ts timestamp_ntz")
    flagged = quality.daily_volume_anomalies(entries).where("is_anomaly").collect()
    assert [(r.service_date, r.entries, r.billed_minutes) for r in flagged] == [(dt.date(2026, 10, 7), 0, 0)]
