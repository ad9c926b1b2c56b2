"""Data-quality checks on the billing extract and its dimensions."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.config import DEFAULT_CONFIG, ReportConfig
from hourglass.functions.text import fold
from hourglass.functions.timecalc import minutes_between
from hourglass.operators.ledger import hr_matches_by_name
from hourglass.operators.windows import ReportWindow

# Validation checks in the order their names are listed in ``reasons``.
VALIDATION_CHECKS = (
    "null_start",
    "null_end",
    "end_before_start",
    "zero_length",
    "over_24h",
    "unknown_code",
    "unknown_client",
    "unknown_provider",
)


def _known(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.select(F.col(key).alias(f"_{flag}_key")).distinct().withColumn(flag, F.lit(True))


QUARANTINE_COLUMNS = ("entry_id", "updated_at", "reasons")


def checked_entries(
    current: DataFrame, service_codes: DataFrame, client_roster: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Current entries with ``reasons``: all failed checks joined by ';' in a fixed order, '' if none.

    A null client alone is not a failure; comparisons with a null time fail no other
    time check.
    """
    codes = _known(service_codes, "service_code_id", "_code_ok")
    clients = _known(client_roster, "client_id", "_client_ok")
    people = _known(contacts, "contact_id", "_provider_ok")
    checked = (
        current.join(codes, F.col("service_code_id") == F.col("__code_ok_key"), "left")
        .join(clients, F.col("client_id") == F.col("__client_ok_key"), "left")
        .join(people, F.col("provider_id") == F.col("__provider_ok_key"), "left")
    )
    s, e = F.col("start_ts"), F.col("end_ts")
    failed = {
        "null_start": s.isNull(),
        "null_end": e.isNull(),
        "end_before_start": e < s,
        "zero_length": e == s,
        "over_24h": e > s + F.expr("INTERVAL 24 HOURS"),
        "unknown_code": F.col("service_code_id").isNull() | F.col("_code_ok").isNull(),
        "unknown_client": F.col("client_id").isNotNull() & F.col("_client_ok").isNull(),
        "unknown_provider": F.col("provider_id").isNull() | F.col("_provider_ok").isNull(),
    }
    reasons = F.concat_ws(
        ";", *[F.when(F.coalesce(failed[name], F.lit(False)), F.lit(name)) for name in VALIDATION_CHECKS]
    )
    return checked.select(*current.columns, reasons.alias("reasons"))


def validate_entries(
    current: DataFrame, service_codes: DataFrame, client_roster: DataFrame, contacts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split current entries into ``(quarantine, accepted)``.

    The quarantine holds ``(entry_id, updated_at, reasons)`` for every entry failing a
    check; ``accepted`` holds the other entries with all their columns.
    """
    flagged = checked_entries(current, service_codes, client_roster, contacts)
    quarantine = flagged.where(F.col("reasons") != "").select(*QUARANTINE_COLUMNS)
    accepted = flagged.where(F.col("reasons") == "").select(*current.columns)
    return quarantine, accepted


def orphan_references(
    current: DataFrame, client_roster: DataFrame, contacts: DataFrame, service_codes: DataFrame
) -> DataFrame:
    """Non-null ids used by current entries that have no dimension row, with the entries using each.

    Entries are counted per id in one pass before the anti-join, so only one row per
    distinct id is shuffled against the dimensions.
    """
    dimensions = {
        "client_id": client_roster.select("client_id"),
        "provider_id": contacts.select("contact_id"),
        "service_code_id": service_codes.select("service_code_id"),
    }
    used = (
        current.unpivot([], list(dimensions), "id_column", "missing_id")
        .where(F.col("missing_id").isNotNull())
        .groupBy("id_column", "missing_id")
        .agg(F.count(F.lit(1)).alias("entries"))
    )
    known = reduce(DataFrame.union, (ids.select(F.lit(column), "*") for column, ids in dimensions.items()))
    return used.join(known.toDF("id_column", "missing_id"), ["id_column", "missing_id"], "left_anti")


def duplicate_sessions(current: DataFrame) -> DataFrame:
    """Groups of two or more current entries billing the same session under different entry ids.

    Sessions are counted first, so ids are gathered only for those billed twice or more;
    both steps use one shuffle.
    """
    keys = ["client_id", "provider_id", "service_code_id", "start_ts", "end_ts", "location"]
    return (
        current.select("entry_id", *keys)
        .withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
        .where(F.col("_copies") >= 2)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.min("entry_id").alias("first_entry_id"),
            F.sort_array(F.collect_list("entry_id")).alias("entry_ids"),
        )
    )


def data_freshness(current: DataFrame, as_of: date, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row: latest service day before ``as_of``, its lag in business days and whether it is stale."""
    as_of_col = F.lit(as_of).cast("date")
    before = current.where(F.col("end_ts") < F.lit(as_of).cast("date").cast("timestamp_ntz"))
    stats = before.agg(
        F.max(F.to_date("end_ts")).alias("latest_service_date"),
        F.count(F.when(F.to_date("end_ts") == F.date_sub(as_of_col, 1), F.lit(1))).alias("rows_previous_day"),
    )
    first = F.date_add(F.col("latest_service_date"), 1)
    last = F.date_sub(as_of_col, 1)
    between = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<date>"))
    weekdays = F.size(F.filter(between, lambda d: ~F.dayofweek(d).isin(1, 7)))
    lag = F.when(F.col("latest_service_date").isNotNull(), weekdays).cast("int")
    return stats.select(
        as_of_col.alias("as_of"),
        "latest_service_date",
        lag.alias("lag_business_days"),
        F.coalesce(lag > F.lit(config.max_lag_business_days), F.lit(True)).alias("stale"),
        F.col("rows_previous_day").cast("bigint").alias("rows_previous_day"),
    )


def employee_position_conflicts(
    contacts: DataFrame, employees: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Contacts matching several HR rows, or sharing their exact full name with another contact."""
    people = contacts.select(
        "contact_id", "first_name", "last_name", fold("first_name").alias("_f"), fold("last_name").alias("_l")
    )
    per_name = hr_matches_by_name(employees, config)
    per_contact = people.join(
        per_name, (F.col("_f") == F.col("_e_first")) & (F.col("_l") == F.col("_e_last")), "left"
    ).select(
        "contact_id",
        "first_name",
        "last_name",
        F.coalesce(F.col("_matches"), F.lit(0)).alias("matches"),
        F.coalesce(F.col("_passing"), F.lit(0)).alias("passing"),
        F.coalesce(F.col("_positions"), F.array().cast("array<string>")).alias("positions"),
    )
    same_name = (
        contacts.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
        .groupBy(F.col("first_name").alias("_nf"), F.col("last_name").alias("_nl"))
        .agg((F.count(F.lit(1)) - 1).alias("namesakes"))
    )
    out = per_contact.join(
        same_name, (F.col("first_name") == F.col("_nf")) & (F.col("last_name") == F.col("_nl")), "left"
    ).withColumn("namesakes", F.coalesce(F.col("namesakes"), F.lit(0)).cast("bigint"))
    return out.where((F.col("matches") >= 2) | (F.col("namesakes") >= 1)).select(
        "contact_id",
        "first_name",
        "last_name",
        F.col("matches").cast("bigint").alias("matches"),
        F.col("passing").cast("bigint").alias("passing"),
        "positions",
        "namesakes",
        ((F.col("passing") > 0) | (F.col("matches") == 0)).alias("eligible"),
    )


def run_cutoff(as_of: date, config: ReportConfig = DEFAULT_CONFIG) -> datetime:
    return datetime.combine(as_of, config.run_cutoff)


def late_entries_after_publish(billing: DataFrame, as_of: date, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Current entries of ``as_of``'s default window recorded or corrected after that run's cut-off.

    Only entries with a version inside the window can be current there, so the
    first and latest update times are taken over the versions of those entries
    alone (their narrow ``(entry_id, updated_at)`` pairs), never over the whole history.
    """
    window = ReportWindow.month_to_date(as_of)
    cutoff = F.lit(run_cutoff(as_of, config).isoformat(sep=" ")).cast("timestamp_ntz")
    rows = billing.where(window.contains("end_ts")).select("entry_id", "end_ts", "updated_at")
    ids = rows.select(F.col("entry_id").alias("_wid"))
    versions = billing.select(F.col("entry_id").alias("_eid"), "updated_at")
    times = (
        versions.join(ids, versions["_eid"] == ids["_wid"], "left_semi")
        .groupBy("_eid")
        .agg(F.max("updated_at").alias("_latest"), F.min("updated_at").alias("first_recorded"))
    )
    current = rows.join(
        times, (rows["entry_id"] == times["_eid"]) & (rows["updated_at"] == times["_latest"])
    ).select("entry_id", "end_ts", "updated_at", "first_recorded").distinct()
    return current.where(F.col("updated_at") > cutoff).withColumn(
        "kind", F.when(F.col("first_recorded") > cutoff, F.lit("new")).otherwise(F.lit("corrected"))
    )


def known_at(as_of: date, config: ReportConfig = DEFAULT_CONFIG) -> Column:
    """Whether a billing version was recorded at or before ``as_of``'s run cut-off."""
    cutoff = F.lit(run_cutoff(as_of, config).isoformat(sep=" ")).cast("timestamp_ntz")
    return F.col("updated_at") <= cutoff


def location_mapping_cleanup(mapping: DataFrame) -> DataFrame:
    """Exact repeated rows kept once, then rows with any null removed; values are not trimmed or recased."""
    return mapping.distinct().dropna(how="any")


def daily_volume_anomalies(current: DataFrame, lookback_weeks: int = 4, threshold: float = 0.5) -> DataFrame:
    """Service days whose billing volume departs from the same weekday's recent level.

    Entries and billed minutes are counted per service day (date of the end
    time); a day without billing between the first and the last one counts none.
    The expected volume is the mean of the same weekday over the previous
    ``lookback_weeks`` weeks. A day is flagged when its entry count differs from
    that by more than ``threshold`` (as a share of the expectation). A day
    without history is not flagged.
    """
    billed = (
        current.where(F.col("end_ts").isNotNull())
        .groupBy(F.to_date("end_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("_entries"),
            F.sum(minutes_between("start_ts", "end_ts")).alias("_minutes"),
        )
    )
    # One row per day, so that a single task can order them all.
    followed = billed.withColumn("_next", F.lead("day").over(Window.orderBy("day")))
    through = F.coalesce(F.date_sub("_next", 1), F.col("day"))
    has_billing = F.col("service_date") == F.col("day")
    daily = followed.withColumn("service_date", F.explode(F.sequence("day", through))).select(
        "service_date",
        F.when(has_billing, F.col("_entries")).otherwise(0).alias("entries"),
        F.when(has_billing, F.col("_minutes")).otherwise(0).alias("billed_minutes"),
        F.dayofweek("service_date").alias("weekday"),
    )
    w = Window.partitionBy("weekday").orderBy("service_date").rowsBetween(-lookback_weeks, -1)
    expected = F.avg("entries").over(w)
    scored = daily.withColumn("expected_entries", expected).withColumn(
        "deviation", F.try_divide(F.col("entries") - F.col("expected_entries"), F.col("expected_entries"))
    )
    return scored.select(
        "service_date",
        "entries",
        "billed_minutes",
        F.round("expected_entries", 2).alias("expected_entries"),
        F.round("deviation", 4).alias("deviation"),
        F.coalesce(F.abs(F.col("deviation")) > F.lit(threshold), F.lit(False)).alias("is_anomaly"),
    )


def service_day_completeness(billing: DataFrame, window: ReportWindow, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """For every calendar day of the window: how much of its billing was recorded in time.

    An entry is on time when its first version was recorded before the next morning's run,
    and within the limit when that happened by the end of the second weekday after the
    service. ``missing`` marks weekdays without any billing. Later corrections do not make
    an entry late.
    """
    entries = (
        billing.groupBy("entry_id")
        .agg(F.min("updated_at").alias("_first"), F.max_by("end_ts", "updated_at").alias("end_ts"))
        .where(window.contains("end_ts"))
        .withColumn("_day", F.to_date("end_ts"))
    )
    next_run = F.date_add("_day", 1).cast("timestamp_ntz") + F.expr(f"INTERVAL '{config.run_cutoff.isoformat()}' HOUR TO SECOND")
    weekday = F.dayofweek("_day")
    two_weekdays = F.when(weekday.isin(5, 6), 4).when(weekday == 7, 3).otherwise(2)
    limit = F.date_add("_day", two_weekdays + 1).cast("timestamp_ntz")
    counted = entries.groupBy("_day").agg(
        F.count(F.lit(1)).alias("_entries"),
        F.count_if(F.col("_first") <= next_run).alias("_on_time"),
        F.count_if(F.col("_first") < limit).alias("_within"),
    )
    length = (window.end - window.start).days
    days = billing.sparkSession.range(length).select(F.date_add(F.lit(window.start), F.col("id").cast("int")).alias("service_date"))
    filled = days.join(counted, F.col("service_date") == F.col("_day"), "left").na.fill(0, ["_entries", "_on_time", "_within"])
    return filled.select(
        "service_date",
        F.col("_entries").alias("entries"),
        F.col("_on_time").alias("on_time_entries"),
        F.col("_within").alias("within_limit_entries"),
        F.try_divide(100 * F.col("_on_time"), F.col("_entries")).alias("on_time_percent"),
        ((F.col("_entries") == 0) & F.dayofweek("service_date").between(2, 6)).alias("missing"),
    )
