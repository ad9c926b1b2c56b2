"""What becomes of each billed session on its way to the report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.config import DEFAULT_CONFIG, ReportConfig
from hourglass.functions.timecalc import minutes_between
from hourglass.operators.extract import service_code_roles
from hourglass.operators.summary import SummaryBuild


def session_report_trace(
    entries: DataFrame,
    service_codes: DataFrame,
    client_roster: DataFrame,
    contacts: DataFrame,
    eligible: DataFrame,
    summary: SummaryBuild,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Each current entry of a window with the first rule that keeps it out of the report, or 'reported'.

    The rules are tried in the order in which the report applies them. Every lookup table has
    one row for each key, so an entry is never repeated.
    """
    codes = service_code_roles(service_codes, config).select("service_code_id", "is_bacb", "role", F.lit(True).alias("_code"))
    clients = client_roster.select("client_id", "office", F.lit(True).alias("_client"))
    allowed = eligible.select("provider_id", F.lit(True).alias("_eligible"))
    supervisors = contacts.join(
        summary.supervisor_names, (F.col("first_name") == F.col("_sfirst")) & (F.col("last_name") == F.col("_slast")), "left_semi"
    ).select(F.col("contact_id").alias("provider_id"), F.lit(True).alias("_supervisor"))
    reported = summary.rollup.select("provider_id", F.col("office").alias("_reported"))
    # All that is known of a provider meets the sessions in one join; a provider works for few offices.
    providers = (
        allowed.unionByName(supervisors, allowMissingColumns=True)
        .unionByName(reported, allowMissingColumns=True)
        .where(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(F.max("_eligible").alias("_eligible"), F.max("_supervisor").alias("_supervisor"), F.collect_set("_reported").alias("_offices"))
    )
    joined = (
        entries.join(codes, "service_code_id", "left")
        .join(clients, "client_id", "left")
        .join(providers, "provider_id", "left")
    )
    outcome = (
        F.when(F.col("_code").isNull(), "unknown_code")
        .when(F.col("provider_id").isNull(), "no_provider")
        .when(F.col("is_bacb"), "bacb")
        .when(F.col("role").isNull(), "other_code")
        .when(F.col("_client").isNull(), "unknown_client")
        .when(F.col("role") == "supervision", "supervision")
        .when(F.col("_eligible").isNull(), "ineligible_provider")
        .when(F.col("office").isNull(), "no_office")
        .when(F.col("_supervisor"), "supervisor_name")
        .when(F.array_contains("_offices", F.col("office")), "reported")
        .otherwise("no_hours")
    )
    return joined.select("entry_id", "provider_id", "client_id", minutes_between("start_ts", "end_ts").alias("minutes"), outcome.alias("outcome"))
