"""Row counts of every stage of one run, as a metrics table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.operators.report import compliance_report
from hourglass.operators.summary import KEYED_DEDUP_KEYS, high_direct_hours_outliers, ledger_exact_dedup


def _metric(name: str, df: DataFrame, value=None) -> DataFrame:
    value = F.count(F.lit(1)) if value is None else value
    return df.agg(F.coalesce(value, F.lit(0)).cast("bigint").alias("value")).select(
        F.lit(name).alias("metric"), "value"
    )


def stage_audit_metrics(
    run, limit: float | None = None, summary_rows: DataFrame | None = None, report_rows: DataFrame | None = None
) -> DataFrame:
    """Counts of ledger, BACB, removed duplicates, supervisors, excluded, relabelled, summary, report and outlier rows.

    Each metric is an aggregate over one stage of the same run; differences
    are counted directly (copies beyond the first, group members beyond the
    first, rows matching a supervisor name), never by subtracting two jobs.
    """
    ledger = run.ledger.ledger
    summary = run.summary
    # Both kinds of duplicates are counted in one pass, as both dedups deal the rows by client.
    groups = (
        ledger_exact_dedup(ledger)
        .groupBy(*[k for k in KEYED_DEDUP_KEYS if k in ledger.columns])
        .agg(F.sum(F.col("copies") - 1).alias("_copies"), (F.count(F.lit(1)) - 1).alias("_others"))
    )
    removed = groups.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("_exact"),
        F.coalesce(F.sum(F.when(F.col("provider_id").isNotNull(), F.col("_others"))), F.lit(0)).alias("_keyed"),
    )
    excluded = summary.keyed.join(
        summary.supervisor_names,
        (summary.keyed["provider_first"] == summary.supervisor_names["_sfirst"])
        & (summary.keyed["provider_last"] == summary.supervisor_names["_slast"]),
        "left_semi",
    )
    summary_table = run.store(summary.summary) if summary_rows is None else summary_rows
    report_table = compliance_report(summary_table, run.bacb) if report_rows is None else report_rows
    outliers = (
        high_direct_hours_outliers(summary_table)
        if limit is None
        else high_direct_hours_outliers(summary_table, limit)
    )
    parts = [
        _metric("ledger_rows", ledger),
        _metric("bacb_rows", run.bacb),
        removed.selectExpr("stack(2, 'exact_duplicates_removed', _exact, 'keyed_duplicates_removed', _keyed) AS (metric, value)"),
        _metric("supervisor_names", summary.supervisor_names),
        _metric("excluded_rows", excluded),
        _metric("relabelled_rows", summary.labelled, F.count(F.when(F.col("relabelled"), 1))),
        _metric("summary_rows", summary_table),
        _metric("report_rows", report_table),
        _metric("outlier_rows", outliers),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
