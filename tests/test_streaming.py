"""Streaming jobs against their batch equivalents, with shuffled batches, repeats and a restart."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from hourglass import jobs
from hourglass.operators.quality import validate_entries
from hourglass.operators.versions import current_versions
from hourglass.schemas import BILLING_ENTRIES
from hourglass.sources.tables import Tables, read_table
from hourglass.streaming.jobs import (
    bacb_hours_by_month,
    stream_bacb_hours,
    stream_current_entries,
    stream_late_entry_alerts,
    stream_validation_quarantine,
)
from hourglass.streaming.state import CurrentStateTable, billing_stream, run_to_completion
from tests.compare import rows_of_spark


def _split_source(spark, data_dir, folder):
    """Copy the odd-row billing table into four files of shuffled rows, newest versions first in places."""
    billing = read_table(spark, os.path.join(data_dir, "odd"), "billing_entries")
    shuffled = billing.withColumn("_part", F.pmod(F.xxhash64("entry_id", "updated_at", F.rand(3)), F.lit(4)))
    for part in range(4):
        shuffled.where(F.col("_part") == part).drop("_part").orderBy(F.col("updated_at").desc()).write.parquet(
            f"{folder}/source/part={part}"
        )
    return billing


def _flatten(folder):
    return f"{folder}/source"


def test_stream_current_entries_matches_batch(spark, data_dir, scratch):
    billing = _split_source(spark, data_dir, scratch)
    got = stream_current_entries(spark, _flatten(scratch), f"{scratch}/out", "*.parquet", max_files=1)
    assert rows_of_spark(got) == rows_of_spark(current_versions(billing))


def test_restart_resumes_without_loss_or_repeat(spark, data_dir, scratch):
    billing = _split_source(spark, data_dir, scratch)
    state = CurrentStateTable(spark, f"{scratch}/out/current")
    stream = billing_stream(spark, _flatten(scratch), "*.parquet", max_files=1)
    # First run stops after two batches: the handler refuses later ones.
    seen = []

    def handler(batch, batch_id):
        if batch_id >= 2:
            raise RuntimeError("stopped")
        seen.append(batch_id)
        state.upsert(batch, batch_id)

    try:
        run_to_completion(stream, handler, f"{scratch}/out/_ck")
    except Exception:
        pass
    assert seen == [0, 1]
    run_to_completion(
        billing_stream(spark, _flatten(scratch), "*.parquet", max_files=1),
        lambda b, i: state.upsert(b, i),
        f"{scratch}/out/_ck",
    )
    assert rows_of_spark(state.read()) == rows_of_spark(current_versions(billing))


def test_stream_quarantine_and_bacb(spark, data_dir, scratch):
    billing = _split_source(spark, data_dir, scratch)
    tables = Tables.load(spark, os.path.join(data_dir, "odd"))
    q = stream_validation_quarantine(spark, tables, _flatten(scratch), f"{scratch}/q", "*.parquet", max_files=2)
    want, _ = validate_entries(current_versions(billing), tables.service_codes, tables.client_roster, tables.contacts)
    assert rows_of_spark(q) == rows_of_spark(want)
    b = stream_bacb_hours(spark, tables, _flatten(scratch), f"{scratch}/b", "*.parquet", max_files=2)
    assert rows_of_spark(b) == rows_of_spark(bacb_hours_by_month(current_versions(billing), tables.service_codes))


def test_streams_read_a_table_stored_as_one_file(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    assert os.path.isfile(f"{root}/billing_entries.parquet")
    assert jobs.streaming_current_entries(spark, root).count() == jobs.current_entries(spark, root).count()


def test_late_entry_alerts_follow_any_order_and_a_restart(spark, scratch):
    at = lambda day, hour: dt.datetime(2024, 1, day, hour)
    # (entry, end, recorded); the run of 10 January starts at 7:30.
    versions = [
        (1, at(5, 9), at(10, 9)),  # new
        (2, at(5, 9), at(6, 9)), (2, at(6, 9), at(11, 9)),  # corrected
        (3, at(5, 9), at(11, 9)), (3, at(12, 9), at(12, 9)),  # moved out of the window
        (4, at(12, 9), at(6, 9)), (4, at(5, 9), at(12, 9)),  # moved into it
        (5, at(5, 9), at(6, 9)), (6, None, at(11, 9)), (1, at(5, 9), at(10, 9)),
    ]
    wanted = {1: "new", 2: "corrected", 4: "corrected"}
    fields = {"entry_id": "long", "end_ts": "timestamp_ntz", "updated_at": "timestamp_ntz"}
    for seed in range(2):
        random.Random(seed).shuffle(versions)
        source, out = f"{scratch}/in{seed}", f"{scratch}/out{seed}"
        for n, part in enumerate((versions[:4], versions[4:7], versions[7:])):
            rows = spark.createDataFrame(part, ", ".join(f"{k} {v}" for k, v in fields.items()))
            missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in BILLING_ENTRIES.fields if f.name not in fields]
            rows.select("*", *missing).select(BILLING_ENTRIES.names).coalesce(1).write.parquet(f"{source}/part={n}")
            # Each call goes on from the checkpoint of the one before.
            found = stream_late_entry_alerts(spark, dt.date(2024, 1, 10), f"{source}/part=*", out)
        assert {r.entry_id: r.kind for r in found.collect()} == wanted
