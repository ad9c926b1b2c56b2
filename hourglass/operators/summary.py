"""From the ledger to hours per provider and clinic.

The steps run in a fixed order: exact dedup, keyed dedup, removal of providers
who appear as supervisors, collapse of overlapped rows, rollup per provider
and office, then clinic-name cleanup and relabelling. Rules kept from the
report this reproduces, although they look like defects:

* the keyed dedup omits the supervisor, so two supervisors with equal overlap
  collapse into one row;
* collapsed direct hours take the maximum across supervisors although the
  ledger subtracted their sum;
* supervisor names are matched by name across all clinics, so namesakes of a
  supervisor are removed too;
* clinics are renamed after the rollup and not regrouped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.config import DEFAULT_CONFIG, ROW_DIRECT, ROW_OVERLAP, ReportConfig
from hourglass.functions.text import blank_to_null, clean_clinic_name, full_name, is_relabel_clinic
from hourglass.schemas import LEDGER

LEDGER_COLUMNS = LEDGER.fieldNames()
# Published ledger order; nulls first, text by code point.
LEDGER_ORDER = [
    "client_name",
    "provider_last",
    "provider_first",
    "supervisor_last",
    "supervisor_first",
    "direct_location",
    "supervisor_location",
]
KEYED_DEDUP_KEYS = [
    "client_id",
    "provider_id",
    "office",
    "direct_hours",
    "supervision_hours",
    "row_type",
    "direct_location",
]


def ledger_exact_dedup(ledger: DataFrame) -> DataFrame:
    """Distinct ledger rows (nulls equal) with ``copies``, the number of input rows equal to each.

    The rows are dealt by client, so later steps that group by client and more need no further shuffle.
    """
    cols = [c for c in LEDGER_COLUMNS if c in ledger.columns]
    return ledger.repartition("client_id").groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def _first_in_order(c: str, order: Column) -> Column:
    """The value of ``c`` on the first row (in ``order``) where it is not null."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c)


def ledger_keyed_dedup(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Collapse rows of one provider repeating client, office, hours, kind and direct location.

    Rows with a null provider pass unchanged. Within a group each other column
    independently takes its first non-null value in ledger order. ``keys`` may
    drop ``row_type`` for a ledger without it.
    """
    keys = [k for k in (keys or KEYED_DEDUP_KEYS) if k in rows.columns]
    cols = [c for c in LEDGER_COLUMNS if c in rows.columns]
    rest = [c for c in cols if c not in keys]
    order = F.struct(*[F.col(c) for c in LEDGER_ORDER])
    keyed = rows.where(F.col("provider_id").isNotNull()).groupBy(*keys).agg(
        *[_first_in_order(c, order) for c in rest]
    )
    passthrough = rows.where(F.col("provider_id").isNull()).select(*cols)
    return keyed.select(*cols).unionByName(passthrough)


def supervisor_names(rows: DataFrame) -> DataFrame:
    """Distinct (first, last) pairs of supervisors over all rows, both parts non-null."""
    return (
        rows.where(F.col("supervisor_first").isNotNull() & F.col("supervisor_last").isNotNull())
        .select(F.col("supervisor_first").alias("_sfirst"), F.col("supervisor_last").alias("_slast"))
        .distinct()
    )


def supervisor_name_exclusion(rows: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Rows whose provider's exact name is not any supervisor's name; null name parts are always kept.

    ``names`` may pass the stored :func:`supervisor_names` of the rows.
    """
    names = supervisor_names(rows) if names is None else names
    return rows.join(
        names,
        (rows["provider_first"] == names["_sfirst"]) & (rows["provider_last"] == names["_slast"]),
        "left_anti",
    )


def overlap_collapse(rows: DataFrame) -> DataFrame:
    """Overlapped rows per provider, office, client and direct location: max direct hours, summed supervision."""
    keys = ["provider_id", "office", "client_id", "direct_location"]
    ov = rows.where(F.col("row_type") == ROW_OVERLAP).dropna(subset=keys)
    return ov.groupBy(*keys).agg(
        F.max("direct_hours").alias("direct_hours"),
        F.sum("supervision_hours").alias("supervision_hours"),
    )


def _nulls_last(c: Column) -> list[Column]:
    return [c.isNull(), c]


def provider_office_rollup(collapsed: DataFrame, rows: DataFrame) -> DataFrame:
    """Collapsed overlap rows plus direct-only rows summed per provider and office (both non-null).

    ``location`` is the first non-null direct location, taking collapsed rows
    first by client and location, then direct-only rows by client, direct
    hours and location (ascending, nulls last).
    """
    direct = rows.where(F.col("row_type") == ROW_DIRECT)
    both = collapsed.select(
        F.lit(0).alias("_src"),
        "provider_id",
        "office",
        "client_id",
        "direct_location",
        F.col("direct_hours").cast("decimal(20,2)").alias("direct_hours"),
        F.col("supervision_hours").cast("decimal(20,2)").alias("supervision_hours"),
        F.lit(None).cast("decimal(20,2)").alias("_order_hours"),
    ).unionByName(
        direct.select(
            F.lit(1).alias("_src"),
            "provider_id",
            "office",
            "client_id",
            "direct_location",
            F.col("direct_hours").cast("decimal(20,2)").alias("direct_hours"),
            F.col("supervision_hours").cast("decimal(20,2)").alias("supervision_hours"),
            F.col("direct_hours").cast("decimal(20,2)").alias("_order_hours"),
        )
    )
    order = F.struct(
        F.col("_src"),
        *_nulls_last(F.col("client_id")),
        *_nulls_last(F.col("_order_hours")),
        *_nulls_last(F.col("direct_location")),
    )
    return (
        both.where(F.col("provider_id").isNotNull() & F.col("office").isNotNull())
        .groupBy("provider_id", "office")
        .agg(
            F.sum("direct_hours").cast("decimal(20,2)").alias("direct_hours"),
            F.sum("supervision_hours").cast("decimal(20,2)").alias("supervision_hours"),
            _first_in_order("direct_location", order).alias("location"),
        )
    )


def plain_ledger_rollup(rows: DataFrame) -> DataFrame:
    """Rollup of a ledger without row kinds: plain sums per provider and office and a first location.

    ``rows`` are the ledger rows left after dedup and supervisor exclusion.
    The location is the first non-null direct location ordered by client,
    direct hours, supervision hours and location (ascending, nulls last).
    """
    order = F.struct(
        *_nulls_last(F.col("client_id")),
        *_nulls_last(F.col("direct_hours")),
        *_nulls_last(F.col("supervision_hours")),
        *_nulls_last(F.col("direct_location")),
    )
    return (
        rows.where(F.col("provider_id").isNotNull() & F.col("office").isNotNull())
        .groupBy("provider_id", "office")
        .agg(
            F.sum("direct_hours").cast("decimal(20,2)").alias("direct_hours"),
            F.sum("supervision_hours").cast("decimal(20,2)").alias("supervision_hours"),
            _first_in_order("direct_location", order).alias("location"),
        )
    )


def provider_display_names(ledger: DataFrame) -> DataFrame:
    """One display name per non-null provider: 'first last' as stored, null when no row has both parts."""
    return (
        ledger.where(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(F.max(full_name("provider_first", "provider_last")).alias("provider_name"))
    )


def clinic_labels(rollup: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``clinic``, ``cleaned_location`` and ``relabelled`` to rollup rows.

    The clinic is the cleaned office; a diagnostics clinic takes the cleaned
    location instead when that is not blank.
    """
    office_clinic = clean_clinic_name("office", config)
    cleaned_loc = blank_to_null(clean_clinic_name("location", config), config)
    relabel = F.coalesce(is_relabel_clinic(office_clinic, config), F.lit(False)) & cleaned_loc.isNotNull()
    return (
        rollup.withColumn("office_clinic", office_clinic)
        .withColumn("cleaned_location", cleaned_loc)
        .withColumn("relabelled", relabel)
        .withColumn("clinic", F.when(F.col("relabelled"), F.col("cleaned_location")).otherwise(F.col("office_clinic")))
    )


@dataclass(frozen=True)
class SummaryBuild:
    """Every intermediate table from a ledger to its summary, all lazy.

    ``collapsed`` is None for a ledger without row kinds, which takes the plain rollup.
    """

    exact: DataFrame
    keyed: DataFrame
    supervisor_names: DataFrame
    kept: DataFrame
    collapsed: DataFrame | None
    rollup: DataFrame
    labelled: DataFrame
    names: DataFrame
    summary: DataFrame


def build_summary(
    ledger: DataFrame, config: ReportConfig = DEFAULT_CONFIG, store: Callable[[DataFrame], DataFrame] = lambda df: df
) -> SummaryBuild:
    """Ledger to summary rows ``(clinic, provider_id, provider_name, direct_hours, supervision_hours)``.

    A ledger without ``row_type`` takes the plain rollup instead of the
    collapse-and-rollup path. Several steps read the rows left after both dedups and the
    supervisors' names; ``store`` may compute these once for all. The names are few, and with
    their size known Spark need not shuffle the rows to compare them.
    """
    has_kind = "row_type" in ledger.columns
    exact = ledger_exact_dedup(ledger).drop("copies")
    keyed = store(ledger_keyed_dedup(exact))
    names_of_supervisors = store(supervisor_names(keyed))
    kept = supervisor_name_exclusion(keyed, names_of_supervisors)
    if has_kind:
        collapsed = overlap_collapse(kept)
        rollup = provider_office_rollup(collapsed, kept)
    else:
        collapsed = None
        rollup = plain_ledger_rollup(kept)
    labelled = clinic_labels(rollup, config)
    names = provider_display_names(ledger)
    summary = labelled.join(names, "provider_id", "left").select(
        "clinic",
        "provider_id",
        "provider_name",
        F.col("direct_hours").cast("decimal(20,2)").alias("direct_hours"),
        F.col("supervision_hours").cast("decimal(20,2)").alias("supervision_hours"),
    )
    return SummaryBuild(exact, keyed, names_of_supervisors, kept, collapsed, rollup, labelled, names, summary)


def high_direct_hours_outliers(summary: DataFrame, limit: float = DEFAULT_CONFIG.outlier_direct_hours) -> DataFrame:
    """Summary rows with direct hours strictly above ``limit``; a warning side table, nothing is removed."""
    return summary.where(F.col("direct_hours") > F.lit(limit).cast("decimal(20,2)"))
