"""The supervision ledger of a window.

Direct sessions are paired with every overlapping supervision session of the
same client. Overlap is summed per client, direct provider, supervisor and
both locations and rounded; direct and supervision totals are summed
unrounded per client, person and location; the residuals are what the
overlap did not cover. The ledger stacks three row kinds:

* direct-only hours of eligible direct providers,
* overlapped hours (carried in both hours columns) of eligible providers,
* supervision hours that overlap no direct session.

Some rules are deliberately kept from the warehouse report this reproduces,
although they look like defects:

* the position filter joins HR rows by name after the distinct, so a provider
  with two passing HR rows has direct totals counted twice;
* duplicate direct entries count once in totals but once per copy in the
  overlap, and supervision is never deduplicated;
* concurrent supervision is summed, not merged, so a residual may go negative;
* overlap with an excluded provider is still subtracted from the supervisor.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.config import DEFAULT_CONFIG, ROW_DIRECT, ROW_OVERLAP, ROW_SUPERVISION, ReportConfig
from hourglass.functions.text import fold
from hourglass.functions.timecalc import (
    decimal_hours,
    float_hours,
    hours_minus,
    minutes_between,
    minutes_exceed_hours,
    overlap_minutes,
)
from hourglass.operators.intervals import interval_overlap_join
from hourglass.schemas import LEDGER

PAIR_COLUMNS = [
    "direct_entry_id",
    "supervision_entry_id",
    "client_id",
    "direct_provider_id",
    "supervisor_id",
    "direct_location",
    "supervisor_location",
    "overlap_minutes",
]


def staff_of(base: DataFrame, contacts: DataFrame) -> DataFrame:
    """The contacts who billed any of the base rows."""
    billed = base.select(F.col("provider_id").alias("contact_id")).distinct()
    return contacts.select("contact_id", "first_name", "last_name").join(billed, "contact_id", "left_semi")


def direct_rows(base: DataFrame) -> DataFrame:
    return base.where(F.col("role") == "direct")


def supervision_rows(base: DataFrame) -> DataFrame:
    return base.where(F.col("role") == "supervision")


def overlap_pairs(base: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every direct row paired with each strictly overlapping supervision row of the same client.

    Providers and locations are not compared. Double direct entries pair
    separately. ``overlap_minutes`` follows the minute-boundary rule from the
    later start to the earlier end. Client name and office ride along for the
    per-pair rollup, on the supervision rows because these are fewer.
    """
    d = direct_rows(base).select(
        F.col("entry_id").alias("direct_entry_id"),
        F.col("client_id").alias("client_id"),
        F.col("provider_id").alias("direct_provider_id"),
        F.col("location").alias("direct_location"),
        F.col("start_ts").alias("d_start"),
        F.col("end_ts").alias("d_end"),
    )
    s = supervision_rows(base).select(
        F.col("entry_id").alias("supervision_entry_id"),
        F.col("client_id").alias("s_client_id"),
        F.col("client_name").alias("client_name"),
        F.col("office").alias("office"),
        F.col("provider_id").alias("supervisor_id"),
        F.col("location").alias("supervisor_location"),
        F.col("start_ts").alias("s_start"),
        F.col("end_ts").alias("s_end"),
    )
    joined = interval_overlap_join(
        d,
        s,
        keys=[("client_id", "s_client_id")],
        left_interval=("d_start", "d_end"),
        right_interval=("s_start", "s_end"),
        bucket_hours=config.overlap_bucket_hours,
    )
    return joined.select(
        "direct_entry_id",
        "supervision_entry_id",
        "client_id",
        "client_name",
        "office",
        "direct_provider_id",
        "supervisor_id",
        "direct_location",
        "supervisor_location",
        overlap_minutes("d_start", "d_end", "s_start", "s_end").alias("overlap_minutes"),
    )


def overlap_hours_by_pair(pairs: DataFrame) -> DataFrame:
    """Positive overlap summed per client, direct provider, supervisor and both locations, rounded to hundredths.

    Pairs are dealt by client and direct provider, so that rows which repeat the same names lie together.
    """
    return (
        pairs.where(F.col("overlap_minutes") > 0)
        .repartition("client_id", "direct_provider_id")
        .groupBy(
            "client_id",
            "client_name",
            "office",
            "direct_provider_id",
            "supervisor_id",
            "direct_location",
            "supervisor_location",
        )
        .agg(decimal_hours(F.sum("overlap_minutes")).alias("overlap_hours"))
    )


def eligible_direct_providers(
    base: DataFrame, contacts: DataFrame, employees: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Direct providers that count, each with the weight its HR rows give it.

    Candidates are the distinct providers of direct rows, null included. HR
    rows match a candidate's contact on both name parts, ignoring case and
    trailing spaces. A matching row passes when its position is null or not a
    supervising title. Weight is 1 without a contact or matching row, else the
    number of passing rows; candidates with weight 0 are not eligible.
    """
    candidates = direct_rows(base).select("provider_id").distinct()
    people = contacts.select(
        F.col("contact_id"), fold("first_name").alias("_first"), fold("last_name").alias("_last")
    )
    per_name = hr_matches_by_name(employees, config)
    matched = candidates.join(people, candidates["provider_id"] == people["contact_id"], "left").join(
        per_name, (F.col("_first") == F.col("_e_first")) & (F.col("_last") == F.col("_e_last")), "left"
    )
    weight = F.when(F.coalesce(F.col("_matches"), F.lit(0)) == 0, F.lit(1)).otherwise(F.col("_passing"))
    return matched.select("provider_id", weight.cast("bigint").alias("weight")).where(F.col("weight") > 0)


def hr_matches_by_name(employees: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """HR rows per folded (first, last) name: how many there are and how many pass the position filter.

    Aggregating per name before the join keeps one row per name on the HR
    side, so a very common name never multiplies the contacts it matches.
    Rows with a null name part match nobody and are left out.
    """
    titles = [t.lower().rstrip(" ") for t in config.supervisor_positions]
    passes = F.col("position").isNull() | ~fold("position").isin(*titles)
    return (
        employees.select(fold("first_name").alias("_e_first"), fold("last_name").alias("_e_last"), "position")
        .where(F.col("_e_first").isNotNull() & F.col("_e_last").isNotNull())
        .groupBy("_e_first", "_e_last")
        .agg(
            F.count(F.lit(1)).alias("_matches"),
            F.count(F.when(passes, F.lit(1))).alias("_passing"),
            F.array_sort(F.collect_set("position")).alias("_positions"),
        )
    )


def direct_hours_totals(base: DataFrame, eligible: DataFrame) -> DataFrame:
    """Unrounded direct minutes and hours per client, eligible provider and direct location.

    Direct rows are first made distinct on client, provider, times and location,
    so a session entered twice counts once; the minutes are multiplied by the
    provider's weight. The rows are dealt once for both steps, and only their
    totals meet the weights.
    """
    keys = ["client_id", "provider_id", "location"]
    distinct = direct_rows(base).select(*keys, "client_name", "office", "start_ts", "end_ts").repartition(*keys).distinct()
    totals = distinct.groupBy(*keys, "client_name", "office").agg(F.sum(minutes_between("start_ts", "end_ts")).alias("_minutes"))
    weights = eligible.groupBy(F.col("provider_id").alias("_eligible_id")).agg(F.sum("weight").alias("weight"))
    return (
        totals.join(weights, totals["provider_id"].eqNullSafe(F.col("_eligible_id")))
        .select("client_id", "client_name", "office", "provider_id", "location", (F.col("_minutes") * F.col("weight")).alias("total_minutes"))
        .withColumn("total_hours", float_hours("total_minutes"))
    )


def supervision_hours_totals(base: DataFrame) -> DataFrame:
    """Unrounded supervision minutes and hours per client, supervisor and location; no dedup.

    The rows are dealt as the overlap hours will be that are subtracted from these totals.
    """
    return (
        supervision_rows(base)
        .repartition("client_id", "provider_id", "location")
        .groupBy(
            "client_id", "client_name", "office", F.col("provider_id").alias("supervisor_id"), "location"
        )
        .agg(F.sum(minutes_between("start_ts", "end_ts")).alias("total_minutes"))
        .withColumn("total_hours", float_hours("total_minutes"))
    )


def direct_only_hours(direct_totals: DataFrame, overlap: DataFrame) -> DataFrame:
    """Total direct hours minus rounded overlap hours, per client, provider and direct location.

    The residual is computed exactly and rounded to hundredths; it can be a
    stray 0.01 or negative. A null provider matches no overlap.
    """
    by_direct = overlap.groupBy("client_id", "direct_provider_id", "direct_location").agg(
        F.sum("overlap_hours").alias("_overlap")
    )
    t = direct_totals.alias("t")
    o = by_direct.alias("o")
    joined = t.join(
        o,
        (F.col("t.client_id") == F.col("o.client_id"))
        & (F.col("t.provider_id") == F.col("o.direct_provider_id"))
        & (F.col("t.location") == F.col("o.direct_location")),
        "left",
    )
    return joined.select(
        F.col("t.client_id").alias("client_id"),
        F.col("t.client_name").alias("client_name"),
        F.col("t.office").alias("office"),
        F.col("t.provider_id").alias("provider_id"),
        F.col("t.location").alias("location"),
        hours_minus(F.col("t.total_minutes"), F.coalesce(F.col("o._overlap"), F.lit(0))).alias(
            "direct_only_hours"
        ),
    )


def supervision_only_hours(supervision_totals: DataFrame, overlap: DataFrame) -> DataFrame:
    """Supervision hours not covered by overlap, per client, supervisor and location; positive rests only."""
    by_supervisor = overlap.groupBy("client_id", "supervisor_id", "supervisor_location").agg(
        F.sum("overlap_hours").alias("_overlap")
    )
    t = supervision_totals.alias("t")
    o = by_supervisor.alias("o")
    joined = t.join(
        o,
        (F.col("t.client_id") == F.col("o.client_id"))
        & (F.col("t.supervisor_id") == F.col("o.supervisor_id"))
        & (F.col("t.location") == F.col("o.supervisor_location")),
        "left",
    )
    covered = F.coalesce(F.col("o._overlap"), F.lit(0))
    return joined.where(minutes_exceed_hours(F.col("t.total_minutes"), covered)).select(
        F.col("t.client_id").alias("client_id"),
        F.col("t.client_name").alias("client_name"),
        F.col("t.office").alias("office"),
        F.col("t.supervisor_id").alias("supervisor_id"),
        F.col("t.location").alias("location"),
        hours_minus(F.col("t.total_minutes"), covered).alias("supervision_only_hours"),
    )


def _names(contacts: DataFrame, id_name: str, first: str, last: str) -> DataFrame:
    return contacts.select(
        F.col("contact_id").alias(id_name), F.col("first_name").alias(first), F.col("last_name").alias(last)
    )


def assemble_ledger(
    direct_only: DataFrame,
    overlap: DataFrame,
    supervision_only: DataFrame,
    eligible: DataFrame,
    contacts: DataFrame,
) -> DataFrame:
    """Stack the three row kinds with contact names, keeping rows with positive hours."""
    zero = F.lit(0).cast("decimal(10,2)")
    null_str = F.lit(None).cast("string")
    null_id = F.lit(None).cast("bigint")
    eligible_ids = eligible.select(F.col("provider_id").alias("_eligible_id"))

    direct = (
        direct_only.where(F.col("direct_only_hours") > 0)
        .join(_names(contacts, "_pid", "provider_first", "provider_last"), F.col("provider_id") == F.col("_pid"), "left")
        .select(
            "client_id",
            "client_name",
            "office",
            "provider_id",
            "provider_first",
            "provider_last",
            F.col("location").alias("direct_location"),
            F.col("direct_only_hours").alias("direct_hours"),
            zero.alias("supervision_hours"),
            null_str.alias("supervisor_first"),
            null_str.alias("supervisor_last"),
            null_str.alias("supervisor_location"),
            F.lit(ROW_DIRECT).alias("row_type"),
        )
    )
    overlapped = (
        overlap.join(eligible_ids, overlap["direct_provider_id"].eqNullSafe(F.col("_eligible_id")), "left_semi")
        .where(F.col("overlap_hours") > 0)
        .join(
            _names(contacts, "_pid", "provider_first", "provider_last"),
            F.col("direct_provider_id") == F.col("_pid"),
            "left",
        )
        .join(
            _names(contacts, "_sid", "supervisor_first", "supervisor_last"),
            F.col("supervisor_id") == F.col("_sid"),
            "left",
        )
        .select(
            "client_id",
            "client_name",
            "office",
            F.col("direct_provider_id").alias("provider_id"),
            "provider_first",
            "provider_last",
            "direct_location",
            F.col("overlap_hours").alias("direct_hours"),
            F.col("overlap_hours").alias("supervision_hours"),
            "supervisor_first",
            "supervisor_last",
            "supervisor_location",
            F.lit(ROW_OVERLAP).alias("row_type"),
        )
    )
    supervision = (
        supervision_only.where(F.col("supervision_only_hours") > 0)
        .join(
            _names(contacts, "_sid", "supervisor_first", "supervisor_last"),
            F.col("supervisor_id") == F.col("_sid"),
            "left",
        )
        .select(
            "client_id",
            "client_name",
            "office",
            null_id.alias("provider_id"),
            null_str.alias("provider_first"),
            null_str.alias("provider_last"),
            null_str.alias("direct_location"),
            zero.alias("direct_hours"),
            F.col("supervision_only_hours").alias("supervision_hours"),
            "supervisor_first",
            "supervisor_last",
            F.col("location").alias("supervisor_location"),
            F.lit(ROW_SUPERVISION).alias("row_type"),
        )
    )
    return direct.unionByName(overlapped).unionByName(supervision).select(*LEDGER.fieldNames())


@dataclass(frozen=True)
class LedgerBuild:
    """Every intermediate table of one window's ledger, all lazy."""

    base: DataFrame
    pairs: DataFrame
    overlap: DataFrame
    eligible: DataFrame
    direct_totals: DataFrame
    supervision_totals: DataFrame
    direct_only: DataFrame
    supervision_only: DataFrame
    ledger: DataFrame


def build_ledger(
    base: DataFrame,
    contacts: DataFrame,
    employees: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> LedgerBuild:
    """All stages from a window's base rows to its ledger.

    All three row kinds need the overlap hours. ``store`` may compute them once for all
    (see :func:`hourglass.plans.materialize.materialize`); by default each joins the sessions anew.
    The window's staff and the eligible providers are stored too. They are few among all
    contacts, and as Spark knows a stored table's size, it need not shuffle the hours to join them.
    """
    pairs = overlap_pairs(base, config)
    overlap = overlap_hours_by_pair(pairs)
    if store is not None:
        overlap = store(overlap.sortWithinPartitions("client_id", "direct_provider_id"))
        contacts = store(staff_of(base, contacts))
    eligible = eligible_direct_providers(base, contacts, employees, config)
    if store is not None:
        eligible = store(eligible)
    d_tot = direct_hours_totals(base, eligible)
    s_tot = supervision_hours_totals(base)
    d_only = direct_only_hours(d_tot, overlap)
    s_only = supervision_only_hours(s_tot, overlap)
    ledger = assemble_ledger(d_only, overlap, s_only, eligible, contacts)
    return LedgerBuild(base, pairs, overlap, eligible, d_tot, s_tot, d_only, s_only, ledger)
