"""How well sessions are covered by supervisors: by time of the week, and by provider against the report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.config import DEFAULT_CONFIG, ReportConfig
from hourglass.functions.percent import exact_percent, status_band
from hourglass.functions.text import clean_clinic_name
from hourglass.functions.timecalc import minutes_between, to_ntz
from hourglass.operators.analytics import supervised_pieces, supervision_spans, well_formed_sessions

HOURS_A_WEEK = 168


def minutes_by_week_hour(df: DataFrame, start: str, end: str, minutes: str) -> DataFrame:
    """Spread each interval over the weekdays (1 is Monday) and hours in which it runs.

    An interval gives at most one row for each hour of the week, however long it lasts: an
    hour of the week that it crosses several times gets the sum. Parts without a minute are
    left out.
    """
    epoch = to_ntz("1970-01-01")  # a Thursday
    from_minute, to_minute = minutes_between(epoch, start), minutes_between(epoch, end)
    hour_of = lambda minute: F.floor(minute / F.lit(60)).cast("bigint")
    timed = df.select("*", from_minute.alias("_from"), to_minute.alias("_to"))
    timed = timed.withColumn("_first", hour_of(F.col("_from"))).withColumn("_hours", hour_of(F.col("_to")) - F.col("_first"))
    steps = F.sequence(F.lit(0).cast("bigint"), F.least(F.col("_hours"), F.lit(HOURS_A_WEEK - 1)))
    parts = timed.withColumn("_step", F.explode(steps))
    later = F.col("_hours") - F.col("_step")
    times = F.floor(later / F.lit(HOURS_A_WEEK)) + 1
    before_start = F.when(F.col("_step") == 0, F.pmod("_from", F.lit(60))).otherwise(0)
    after_end = F.when(later % HOURS_A_WEEK == 0, 60 - F.pmod("_to", F.lit(60))).otherwise(0)
    hour = F.col("_first") + F.col("_step")
    return parts.select(
        *df.columns,
        (F.pmod(F.floor(hour / F.lit(24)) + 3, F.lit(7)) + 1).cast("int").alias("weekday"),
        F.pmod(hour, F.lit(24)).cast("int").alias("hour"),
        (times * 60 - before_start - after_end).cast("bigint").alias(minutes),
    ).where(F.col(minutes) > 0)


def supervision_by_weekday_hour(base: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Direct and supervised minutes per cleaned clinic, weekday and hour of the day.

    Sessions and the pieces of them with a supervisor present are cut at full hours.
    Concurrent supervision counts once; a session entered twice counts twice.
    """
    clinics = well_formed_sessions(base).select("entry_id", clean_clinic_name("office", config).alias("clinic"), "start_ts", "end_ts")
    pieces = supervised_pieces(supervision_spans(base, config)).join(clinics.select("entry_id", "clinic"), "entry_id")
    direct = minutes_by_week_hour(clinics, "start_ts", "end_ts", "direct_minutes")
    supervised = minutes_by_week_hour(pieces, "piece_start", "piece_end", "supervised_minutes")
    slot = ["clinic", "weekday", "hour"]
    both = direct.select(*slot, "direct_minutes").unionByName(supervised.select(*slot, "supervised_minutes"), allowMissingColumns=True)
    total: list[Column] = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("direct_minutes", "supervised_minutes")]
    return both.groupBy(*slot).agg(*total).where("direct_minutes > 0")


def provider_percent_audit(report: DataFrame, sessions: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each reported provider's supervision percent beside one without repeated time.

    ``report`` has the compliance report's rows; a provider's meeting hours stand on each of
    them and count once. ``sessions`` come from ``supervised_sessions``, where repeated
    sessions and concurrent supervision count once. A percent of nothing is null.
    """
    hours = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(20,2)")
    reported = report.groupBy("provider_id").agg(
        hours("direct_hours").alias("_direct"), hours("supervision_hours").alias("_supervision"), F.max("bacb_hours").alias("bacb_hours")
    )
    worked = sessions.groupBy("provider_id").agg(F.sum("minutes").alias("_minutes"), F.sum("supervised_minutes").alias("_supervised"))
    minutes = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    audited = reported.join(worked, "provider_id", "left").select(
        "provider_id",
        minutes("_minutes").alias("direct_minutes"),
        minutes("_supervised").alias("supervised_minutes"),
        "bacb_hours",
        exact_percent(minutes("_supervised") + F.col("bacb_hours") * 60, minutes("_minutes")).alias("audited_percent"),
        exact_percent(F.col("_supervision") + F.col("bacb_hours"), "_direct").alias("reported_percent"),
    )
    banded = audited.withColumn("audited_band", status_band("audited_percent", config)).withColumn("reported_band", status_band("reported_percent", config))
    return banded.withColumn("band_changed", ~F.col("audited_band").eqNullSafe(F.col("reported_band")))
