"""Current state of the billing extract.

Each billing entry may be recorded several times; its current state is the
version with the latest ``updated_at``. Versions sharing ``entry_id`` and
``updated_at`` are exact copies, so the pick never depends on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.operators.windows import ReportWindow

BILLING_COLUMNS = [
    "entry_id",
    "client_id",
    "provider_id",
    "service_code_id",
    "start_ts",
    "end_ts",
    "location",
    "updated_at",
    "note",
]


def current_versions(billing: DataFrame, *dealt_by: str) -> DataFrame:
    """One row per ``entry_id``: its latest recorded version, all columns as stored.

    One shuffle on ``entry_id``; Spark inserts a partial per-key limit before the
    exchange, so repeats and superseded versions are mostly dropped map-side.
    Columns a caller does not select are pruned below the window. Rows already dealt to
    partitions by columns that follow from ``entry_id`` stay there if ``dealt_by`` names these.
    """
    latest_first = Window.partitionBy(*dealt_by, "entry_id").orderBy(F.col("updated_at").desc())
    return (
        billing.withColumn("_version_rank", F.row_number().over(latest_first))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def current_in_window(billing: DataFrame, window: ReportWindow, columns: list[str] | None = None) -> DataFrame:
    """Current versions whose end time lies in ``window``.

    Equal to ``window_filter(current_versions(billing), window)`` but cheaper on a
    long history. The wide rows are read with the window predicate pushed into the
    scan. Of all other versions only entry and update time are needed, to tell whether
    a later one took the entry out of the window. Both meet in one shuffle on
    ``entry_id``, and only the latest version of an entry is looked at there.
    """
    columns = columns or BILLING_COLUMNS
    return current_versions(_narrow_outside(billing, window, columns)).where("_inside").select(*columns)


def _narrow_outside(billing: DataFrame, window: ReportWindow, columns: list[str]) -> DataFrame:
    """All versions with ``_inside``; those that end outside ``window`` keep entry and update time only."""
    if "updated_at" not in columns or "entry_id" not in columns:
        raise ValueError("columns must include entry_id and updated_at")
    inside = F.coalesce(window.contains("end_ts"), F.lit(False))
    in_window = billing.where(window.contains("end_ts")).select(*columns, F.lit(True).alias("_inside"))
    others = billing.where(~inside).select("entry_id", "updated_at", F.lit(False).alias("_inside"))
    return in_window.unionByName(others, allowMissingColumns=True)


def blank_outside(billing: DataFrame, window: ReportWindow, columns: list[str]) -> DataFrame:
    """All versions, with ``columns`` filled only if they end in ``window``.

    Entry and update time always stay: they tell whether a later version took an entry out of
    the window. Current versions of the result that lie in the window equal those of ``billing``.
    """
    inside = window.contains("end_ts")
    filled = {c: F.when(inside & F.lit(c in columns), F.col(c)) for c in BILLING_COLUMNS if c not in ("entry_id", "updated_at")}
    return billing.select(*BILLING_COLUMNS).withColumns(filled)


def current_then_and_now(billing: DataFrame, window: ReportWindow, known: Column, columns: list[str]) -> DataFrame:
    """Versions in ``window`` that were current when only ``known`` ones were recorded (``current_then``), are so now (``current_now``), or both.

    Either flag selects what :func:`current_in_window` gives for the known versions or for
    all, but the history is read and dealt by entry only once.
    """
    versions = _narrow_outside(billing, window, columns).withColumn("_late", ~known).repartition("entry_id")
    latest_first = Window.partitionBy("entry_id", "_late").orderBy(F.col("updated_at").desc())
    return (
        versions.withColumn("_corrected", F.max("_late").over(Window.partitionBy("entry_id")))
        .withColumn("_version_rank", F.row_number().over(latest_first))
        .where((F.col("_version_rank") == 1) & F.col("_inside"))
        .select(*columns, (~F.col("_late")).alias("current_then"), (F.col("_late") == F.col("_corrected")).alias("current_now"))
    )


def version_history(billing: DataFrame) -> DataFrame:
    """Every recorded version of each entry, with its period of validity and what it changed.

    ``version`` counts from 1 in order of ``updated_at``; ``valid_to`` is the next version's
    time, null for the current one. ``changed_columns`` names the columns that differ from
    the version before; two nulls are equal. Exact repeats count once. Everything happens in
    one shuffle on ``entry_id``.
    """
    in_time = Window.partitionBy("entry_id").orderBy("updated_at")
    compared = [c for c in BILLING_COLUMNS if c not in ("entry_id", "updated_at")]
    version = F.row_number().over(in_time)
    changes = [F.when((version > 1) & ~F.col(c).eqNullSafe(F.lag(c).over(in_time)), F.lit(c)) for c in compared]
    versions = billing.select(*BILLING_COLUMNS).repartition("entry_id").dropDuplicates(["entry_id", "updated_at"])
    return versions.select(
        "entry_id",
        version.cast("long").alias("version"),
        "updated_at",
        F.lead("updated_at").over(in_time).alias("valid_to"),
        F.array_compact(F.array(*changes)).alias("changed_columns"),
        *compared,
    )
