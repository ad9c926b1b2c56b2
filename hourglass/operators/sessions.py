"""Each technician's sessions in order: runs without supervision, and the visits that were missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.config import DEFAULT_CONFIG, ReportConfig
from hourglass.operators.analytics import supervised_minutes_union
from hourglass.operators.ledger import eligible_direct_providers

SESSION_KEYS = ["provider_id", "client_id", "start_ts", "end_ts", "location"]
_IN_ORDER = ["start_ts", "end_ts", "client_id", "location"]


def supervised_sessions(base: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Well-formed direct sessions of known providers with their minutes and supervised minutes.

    A session entered twice is one session; concurrent supervision counts once.
    """
    covered = supervised_minutes_union(base, config).where(F.col("provider_id").isNotNull())
    covered = covered.select("entry_id", "session_minutes", "supervised_minutes")
    return base.select("entry_id", *SESSION_KEYS).join(covered, "entry_id").groupBy(*SESSION_KEYS).agg(
        F.max("session_minutes").alias("minutes"), F.max("supervised_minutes").alias("supervised_minutes")
    )


def eligible_sessions(base: DataFrame, contacts: DataFrame, employees: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """``supervised_sessions`` of the providers that count as direct staff."""
    eligible = eligible_direct_providers(base, contacts, employees, config).select("provider_id")
    return supervised_sessions(base, config).join(eligible, "provider_id", "left_semi")


def unsupervised_session_runs(sessions: DataFrame) -> DataFrame:
    """Each provider's longest series of sessions without supervision, and the one still open.

    Every day is first reduced to one row: its series at the start, at the end and the
    longest between. The days of a provider are then joined in order, so no task ever
    sorts all sessions of a busy provider.
    """
    day = ["provider_id", "_day"]
    in_day = Window.partitionBy(*day).orderBy(*_IN_ORDER)
    supervised = F.col("supervised_minutes") > 0
    placed = sessions.withColumn("_day", F.to_date("start_ts")).withColumn("_n", F.row_number().over(in_day).cast("long"))
    placed = placed.withColumn("_last", F.coalesce(F.max(F.when(supervised, F.col("_n"))).over(in_day), F.lit(0)))
    whole = Window.partitionBy(*day)
    placed = placed.withColumn("_final", F.coalesce(F.max(F.when(supervised, F.col("_n"))).over(whole), F.lit(0)))
    days = placed.groupBy(*day).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.max(F.col("_n") - F.col("_last")).alias("longest"),
        (F.coalesce(F.min(F.when(supervised, F.col("_n"))), F.count(F.lit(1)) + 1) - 1).alias("head"),
        F.count_if(F.col("_n") > F.col("_final")).alias("tail"),
        F.coalesce(F.sum(F.when(F.col("_n") > F.col("_final"), F.col("minutes"))), F.lit(0)).cast("long").alias("tail_minutes"),
        F.max(F.when(supervised, F.col("start_ts"))).alias("last_supervised"),
    )
    state = "named_struct('longest', 0L, 'open', 0L, 'minutes', 0L)"
    joined = (
        "(s, d) -> if(d.last_supervised is null,"
        " named_struct('longest', greatest(s.longest, s.open + d.sessions), 'open', s.open + d.sessions, 'minutes', s.minutes + d.tail_minutes),"
        " named_struct('longest', greatest(s.longest, s.open + d.head, d.longest), 'open', d.tail, 'minutes', d.tail_minutes))"
    )
    parts = F.struct("_day", "sessions", "longest", "head", "tail", "tail_minutes", "last_supervised")
    providers = days.groupBy("provider_id").agg(
        F.sum("sessions").alias("sessions"), F.max("last_supervised").alias("last_supervised"), F.array_sort(F.collect_list(parts)).alias("_days")
    )
    return providers.withColumn("_run", F.expr(f"aggregate(_days, {state}, {joined})")).select(
        "provider_id",
        "sessions",
        F.col("_run.longest").alias("longest_run"),
        "last_supervised",
        F.col("_run.open").alias("open_run"),
        F.col("_run.minutes").alias("open_run_minutes"),
    )


def supervision_gap_plan(sessions: DataFrame, bacb_hours: DataFrame, target: float = 10) -> DataFrame:
    """The fewest unsupervised sessions that would have lifted each provider to the target percent.

    Sessions of 1 to 1440 minutes are taken longest first until the target is reached, or
    all of them if they do not suffice. Providers at the target have no rows.
    """
    totals = sessions.groupBy("provider_id").agg(F.sum("minutes").alias("_direct"), F.sum("supervised_minutes").alias("_supervised"))
    extra = bacb_hours.select("provider_id", (60 * F.col("bacb_hours")).alias("_bacb"))
    covered = F.col("_supervised").cast("decimal(20,2)") + F.coalesce("_bacb", F.lit(0))
    totals = totals.join(extra, "provider_id", "left").select("provider_id", "_direct", covered.alias("_covered"))
    short = totals.where(100 * F.col("_covered") < F.lit(target) * F.col("_direct"))
    longest_first = Window.partitionBy("provider_id").orderBy(F.desc("minutes"), *_IN_ORDER)
    free = sessions.where((F.col("supervised_minutes") == 0) & F.col("minutes").between(1, 1440)).join(short, "provider_id")
    reached = F.col("_covered") + F.sum("minutes").over(longest_first.rowsBetween(Window.unboundedPreceding, 0))
    planned = free.withColumn("_reached", reached).withColumn("visit", F.row_number().over(longest_first).cast("long"))
    return planned.where(100 * (F.col("_reached") - F.col("minutes")) < F.lit(target) * F.col("_direct")).select(
        "provider_id",
        "visit",
        "client_id",
        "start_ts",
        "end_ts",
        "location",
        "minutes",
        ((100 * F.col("_reached")).cast("double") / F.col("_direct")).alias("percent_after"),
    )
