"""Written outputs: dated snapshots, same-day reruns, reprocessing, history and per-clinic reports."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hourglass import jobs
from hourglass.operators.ordering import with_position
from hourglass.operators.report import clinic_sheet_keys, daily_report_rows
from hourglass.operators.versions import current_versions
from hourglass.operators.windows import ReportWindow
from hourglass.plans.daily import build_run, report_from_snapshots
from hourglass.plans.publish import OutputLayout, publish_report, reprocess_snapshots, run_daily_job, write_ledger_snapshots
from hourglass.sources.snapshots import (
    clinic_split_counts,
    published_run_dates,
    read_csv_snapshot,
    read_dated,
    read_history,
    write_clinic_split,
    write_csv_snapshot,
    write_dated,
)
from hourglass.sources.tables import Tables
from hourglass.sources.versioned import next_version
from hourglass.streaming.state import CurrentStateTable
from tests.compare import rows_of_spark


def _tables(spark, data_dir):
    return Tables.load(spark, os.path.join(data_dir, "sf0.01"))


def test_reprocess_from_snapshots_equals_direct_report(spark, data_dir, scratch):
    tables = _tables(spark, data_dir)
    run = build_run(tables, ReportWindow(dt.date(2026, 10, 1), dt.date(2026, 10, 20)))
    layout = OutputLayout(scratch)
    write_ledger_snapshots(run, layout, dt.date(2026, 10, 20))
    again = reprocess_snapshots(spark, layout, dt.date(2026, 10, 20))
    # A CSV snapshot cannot tell an empty string from null, so both come back as null.
    ledger = run.ledger.ledger
    blanked = ledger.select(
        *[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in ledger.dtypes]
    )
    _, want = report_from_snapshots(blanked, run.bacb)
    assert rows_of_spark(again) == rows_of_spark(want)


def test_missing_snapshot_is_an_error(spark, scratch):
    import pytest

    with pytest.raises(Exception):
        reprocess_snapshots(spark, OutputLayout(scratch), dt.date(2026, 10, 20)).count()


def test_history_keeps_dates_and_marks_latest_current(spark, data_dir, scratch):
    tables = _tables(spark, data_dir)
    layout = OutputLayout(scratch)
    dates = [dt.date(2026, 10, 13), dt.date(2026, 10, 14), dt.date(2026, 10, 13)]
    for d in dates:
        publish_report(build_run(tables, ReportWindow.month_to_date(d)), layout, d)
    hist = read_history(spark, layout.report)
    per_date = {r.run_date: r.n for r in hist.groupBy("run_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    for d in set(dates):
        want = daily_report_rows(build_run(tables, ReportWindow.month_to_date(d)).report, d).count()
        assert per_date[d] == want
    current = {r.run_date for r in hist.where("is_current").select("run_date").distinct().collect()}
    assert current == {dt.date(2026, 10, 14)}


def test_daily_job_writes_every_output(spark, data_dir, scratch):
    tables = _tables(spark, data_dir)
    layout = OutputLayout(scratch)
    as_of = dt.date(2026, 10, 15)
    hist = run_daily_job(tables, as_of, layout)
    assert hist.where("is_current").count() > 0
    for folder in ("extract", "summary", "outliers", "report", "audit", "clinic_reports"):
        assert os.path.isdir(os.path.join(scratch, folder)), folder
    assert {r.run_date for r in published_run_dates(spark, layout.extract).collect()} == {as_of}
    metrics = {r.metric for r in read_dated(spark, layout.audit).collect()}
    assert "ledger_rows" in metrics and "outlier_rows" in metrics


def test_clinic_split_replaces_stale_clinics_and_keeps_rank_order(spark, data_dir, scratch):
    tables = _tables(spark, data_dir)
    as_of = dt.date(2026, 10, 15)
    daily = daily_report_rows(build_run(tables, ReportWindow.month_to_date(as_of)).report, as_of)
    keys = clinic_sheet_keys(daily)
    write_clinic_split(daily, scratch, as_of, keys)
    first = {r.clinic for r in clinic_split_counts(spark, scratch, as_of).collect()}
    kept = sorted(first)[0]
    write_clinic_split(daily.where(F.col("clinic") == kept), scratch, as_of, keys)
    counts = clinic_split_counts(spark, scratch, as_of).collect()
    assert {r.clinic for r in counts} == {kept}
    written = read_dated(spark, scratch, as_of).where(F.col("clinic") == kept)
    ranks = [r.rank_in_clinic for r in written.collect()]
    assert ranks == sorted(ranks) == list(range(1, len(ranks) + 1))


def test_clinics_are_written_by_several_tasks(spark, scratch):
    daily = spark.range(40).selectExpr("DATE'2026-10-02' AS run_date", "concat('Clinic ', id) AS clinic", "1 AS rank_in_clinic")
    write_clinic_split(daily, scratch, dt.date(2026, 10, 2), daily.selectExpr("clinic", "clinic AS clinic_key"))
    files = spark.read.parquet(scratch).inputFiles()
    assert len(files) == 40 and len({f.rsplit("/part-", 1)[1][:5] for f in files}) > 1


def test_current_state_merge_is_idempotent(spark, data_dir, scratch):
    from hourglass import jobs
    from hourglass.operators.versions import current_versions
    from hourglass.sources.tables import read_table

    root = os.path.join(data_dir, "odd")
    spark.conf.set("hourglass.current.table", f"{scratch}/current")
    try:
        first = rows_of_spark(jobs.billing_current_versions(spark, root))
        again = rows_of_spark(jobs.billing_current_versions(spark, root))
    finally:
        spark.conf.unset("hourglass.current.table")
    assert first == again == rows_of_spark(current_versions(read_table(spark, root, "billing_entries")))


def test_stale_data_raises_an_alert(spark, data_dir, caplog):
    import logging

    from hourglass import jobs

    spark.conf.set("hourglass.as_of", "2027-06-01")
    try:
        with caplog.at_level(logging.WARNING, logger="hourglass.jobs"):
            row = jobs.data_freshness_check(spark, os.path.join(data_dir, "sf0.001")).first()
    finally:
        spark.conf.unset("hourglass.as_of")
    assert row.stale
    assert any("stale" in r.getMessage() for r in caplog.records)


def test_positions_are_gapless_with_many_partitions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        rows = spark.range(200_000).select((F.col("id") % 5000).alias("a"), F.sha2(F.col("id").cast("string"), 256).alias("b"), "id")
        placed = with_position(rows, [F.col("a").asc(), F.col("b").asc()])
        low, high, distinct, ids = placed.agg(F.min("position"), F.max("position"), F.count_distinct("position"), F.count_distinct("id")).first()
        assert (low, high, distinct, ids) == (1, 200_000, 200_000, 200_000)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_a_stopped_snapshot_leaves_its_date_as_it_was(spark, scratch):
    names, hours = spark.createDataFrame([("x, y", 1), (None, 2)], "name string, id int"), spark.createDataFrame([(1,)], "n int")
    fails = hours.select(F.raise_error(F.lit("stopped")).cast("int").alias("n"))
    first, second = dt.date(2026, 10, 1), dt.date(2026, 10, 2)
    write_csv_snapshot({"names": names, "hours": hours}, scratch, first)
    for day in (first, second):
        with pytest.raises(Exception, match="stopped"):
            write_csv_snapshot({"names": names.limit(0), "hours": fails}, scratch, day)
    assert [r.run_date for r in published_run_dates(spark, scratch).collect()] == [first]
    assert rows_of_spark(read_csv_snapshot(spark, scratch, first, "names", names.schema)) == rows_of_spark(names)
    written = read_csv_snapshot(spark, scratch, first, "names", names.schema).inputFiles()
    assert written and all(file.endswith(".csv.gz") for file in written)
    counts = read_csv_snapshot(spark, scratch, first, "row_counts", spark.createDataFrame([], "snapshot string, rows long").schema)
    assert {tuple(r) for r in counts.collect()} == {("names", 2), ("hours", 1)}
    write_csv_snapshot({"names": names, "hours": hours}, scratch, second)
    assert published_run_dates(spark, scratch).count() == 2


def test_an_empty_rerun_clears_its_date_only(spark, scratch):
    rows = spark.createDataFrame([("x", 1)], "name string, n int")
    for day in (1, 2):
        write_dated(rows, scratch, dt.date(2026, 10, day))
    write_dated(rows.where("n > 1"), scratch, dt.date(2026, 10, 2))
    assert [r.run_date for r in read_history(spark, scratch).collect()] == [dt.date(2026, 10, 1)]


@pytest.mark.parametrize("job", [jobs.daily_supervision_report_job, jobs.clinic_report_split])
def test_reports_of_the_first_of_a_month_are_empty(spark, data_dir, job):
    spark.conf.set("hourglass.as_of", "2026-10-01")
    try:
        assert job(spark, f"{data_dir}/sf0.001").count() == 0
    finally:
        spark.conf.unset("hourglass.as_of")


def test_current_state_survives_a_stopped_write_and_reads_folders(spark, data_dir, scratch):
    entries = spark.read.parquet(f"{data_dir}/sf0.001/billing_entries.parquet")
    entries.repartition(3).write.parquet(f"{scratch}/billing_entries.parquet")
    expected = current_versions(entries).count()
    spark.conf.set("hourglass.output.root", f"{scratch}/out")
    try:
        assert jobs.streaming_current_entries(spark, scratch).count() == expected
    finally:
        spark.conf.unset("hourglass.output.root")
    state = CurrentStateTable(spark, f"{scratch}/out/stream-current/current", ids_per_bucket=250_000)
    # A write that stops before its end leaves files without the mark of a complete version.
    unfinished = state.read_bucketed().limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    unfinished.partitionBy("bucket").parquet(next_version(spark, state.path))
    assert state.read().count() == expected
    state.upsert(entries.limit(1), 1)
    assert state.read().count() == expected


def test_a_batch_of_recent_entries_rewrites_few_buckets(spark, data_dir, scratch):
    entries = spark.read.parquet(f"{data_dir}/sf0.01/billing_entries.parquet")
    state = CurrentStateTable(spark, scratch, ids_per_bucket=1000)
    _, everything = state.upsert(entries, 0)
    newest = entries.orderBy(F.col("entry_id").desc()).limit(400)
    rows, touched = state.upsert(newest, 1)
    assert len(everything) > 50 and len(touched) <= 3
    assert {r.bucket for r in rows.select("bucket").distinct().collect()} == set(touched)
    assert rows_of_spark(state.read()) == rows_of_spark(current_versions(entries))
