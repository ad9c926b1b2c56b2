"""Questions about moments in time: the latest visit before a session, the most sessions at once.

Both work through a key's events in order. Each day is handled on its own and takes over one
value from the days before, so a key with very many events is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.config import DEFAULT_CONFIG, ReportConfig
from hourglass.operators.intervals import interval_overlap_join
from hourglass.operators.ledger import direct_rows, supervision_rows
from hourglass.plans.materialize import materialize

_BEFORE = (Window.unboundedPreceding, -1)


def last_supervised_visit(sessions: DataFrame, visits: DataFrame) -> DataFrame:
    """Each session with the client's latest visit that began before the session's end.

    ``sessions`` (entry_id, client_id, provider_id, end_ts) and ``visits`` (entry_id, client_id,
    provider_id, start_ts) meet in one ordered series for each client and day; no pairs are
    built. Of visits that began together, the greatest entry_id counts. ``days_since`` is the
    number of calendar days from the visit to the session's end; sessions without an earlier
    visit have nulls.
    """
    visit = F.struct("start_ts", "entry_id", "provider_id")
    seen = visits.select("client_id", F.to_date("start_ts").alias("_day"), F.col("start_ts").alias("_at"), F.lit(1).alias("_kind"), visit.alias("_visit"))
    asked = sessions.select(
        "client_id", F.to_date("end_ts").alias("_day"), F.col("end_ts").alias("_at"), F.lit(0).alias("_kind"), F.struct("entry_id", "provider_id").alias("_session")
    )
    day = ["client_id", "_day"]
    ends = seen.groupBy(*day).agg(F.max("_visit").alias("_end"))
    days = ends.unionByName(asked.select(*day).distinct(), allowMissingColumns=True).groupBy(*day).agg(F.max("_end").alias("_end"))
    earlier = F.max("_end").over(Window.partitionBy("client_id").orderBy("_day").rowsBetween(*_BEFORE))
    carried = days.select(*day, earlier.alias("_earlier"))
    # At equal times the session comes first: a visit must begin before the session's end.
    in_day = Window.partitionBy(*day).orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    found = asked.unionByName(seen, allowMissingColumns=True).withColumn("_today", F.max("_visit").over(in_day)).where("_kind = 0")
    latest = found.join(carried, day, "left").withColumn("_latest", F.coalesce("_today", "_earlier"))
    return latest.select(
        "_session.entry_id",
        "client_id",
        "_session.provider_id",
        F.col("_at").alias("end_ts"),
        F.col("_latest.entry_id").alias("visit_entry_id"),
        F.col("_latest.provider_id").alias("supervisor_id"),
        F.col("_latest.start_ts").alias("visit_start"),
        F.datediff("_day", F.to_date("_latest.start_ts")).alias("days_since"),
    )


def covered_spans(base: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """When each supervisor covered each direct session: disjoint spans, also under several supervision rows.

    A session entered twice is one. Spans that overlap or touch are one span.
    """
    known = base.where(F.col("start_ts") < F.col("end_ts"))
    keys = ["provider_id", "client_id", "start_ts", "end_ts", "location"]
    sessions = direct_rows(known).groupBy(*keys).agg(F.min("entry_id").alias("session")).select("session", "client_id", "start_ts", "end_ts")
    covers = supervision_rows(known).where(F.col("provider_id").isNotNull()).select(
        F.col("provider_id").alias("supervisor_id"), F.col("client_id").alias("_client"), F.col("start_ts").alias("_start"), F.col("end_ts").alias("_end")
    )
    pairs = interval_overlap_join(sessions, covers, [("client_id", "_client")], ("start_ts", "end_ts"), ("_start", "_end"), config.overlap_bucket_hours)
    spans = pairs.select("supervisor_id", "session", "client_id", F.greatest("start_ts", "_start").alias("start"), F.least("end_ts", "_end").alias("end"))
    one = Window.partitionBy("supervisor_id", "session").orderBy("start", "end")
    reach = F.max("end").over(one.rowsBetween(*_BEFORE))
    pieces = spans.withColumn("_new", F.when(reach.isNull() | (F.col("start") > reach), 1).otherwise(0)).withColumn("_piece", F.sum("_new").over(one))
    return pieces.groupBy("supervisor_id", "session", "client_id", "_piece").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("_piece")


def supervisor_peak_concurrency(spans: DataFrame) -> DataFrame:
    """The most sessions each supervisor covered at one moment, the first such moment and the next with fewer."""
    spans = materialize(spans)
    changes = spans.select("supervisor_id", F.col("start").alias("at"), F.lit(1).alias("change")).unionByName(
        spans.select("supervisor_id", F.col("end").alias("at"), F.lit(-1).alias("change"))
    )
    changes = changes.groupBy("supervisor_id", "at").agg(F.sum("change").alias("change")).where("change != 0").withColumn("_day", F.to_date("at"))
    day = ["supervisor_id", "_day"]
    before = F.sum("_sum").over(Window.partitionBy("supervisor_id").orderBy("_day").rowsBetween(*_BEFORE))
    carried = changes.groupBy(*day).agg(F.sum("change").alias("_sum")).select(*day, F.coalesce(before, F.lit(0)).alias("_before"))
    running = F.sum("change").over(Window.partitionBy(*day).orderBy("at"))
    levels = materialize(changes.withColumn("_running", running).join(carried, day).select("supervisor_id", "at", (F.col("_before") + F.col("_running")).alias("covered")))
    most = levels.groupBy("supervisor_id").agg(F.max("covered").alias("peak_sessions"))
    first = levels.join(most, "supervisor_id").where("covered = peak_sessions").groupBy("supervisor_id", "peak_sessions").agg(F.min("at").alias("peak_start"))
    peaks = levels.join(first, "supervisor_id").where("at > peak_start").groupBy("supervisor_id", "peak_sessions", "peak_start").agg(F.min("at").alias("peak_end"))
    there = spans.join(peaks, "supervisor_id").where("start <= peak_start and end > peak_start")
    return there.groupBy("supervisor_id", "peak_sessions", "peak_start", "peak_end").agg(F.countDistinct("client_id").alias("peak_clients"))
