"""Results do not depend on the session time zone, the partition count or the input row order."""

import datetime as dt
import os

from pyspark.sql import functions as F

from hourglass.operators.windows import ReportWindow
from hourglass.plans.daily import build_run, daily_supervision_report
from hourglass.sources.tables import Tables
from tests.compare import rows_of_spark


def _report(spark, data_dir):
    tables = Tables.load(spark, os.path.join(data_dir, "odd"))
    return rows_of_spark(daily_supervision_report(tables, dt.date(2026, 10, 15)))


def test_same_report_under_other_zone_and_partitions(spark, data_dir):
    want = _report(spark, data_dir)
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert _report(spark, data_dir) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)


def test_same_ledger_when_rows_are_shuffled(spark, data_dir):
    tables = Tables.load(spark, os.path.join(data_dir, "odd"))
    window = ReportWindow(dt.date(2026, 10, 1), dt.date(2026, 11, 1))
    want = rows_of_spark(build_run(tables, window).ledger.ledger)
    shuffled = tables.billing_entries.repartition(7).orderBy(F.rand(5))
    got = rows_of_spark(build_run(tables.with_billing(shuffled), window).ledger.ledger)
    assert got == want
