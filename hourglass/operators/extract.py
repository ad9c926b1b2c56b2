"""The warehouse extract of a reporting window: billable rows with client and code role."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.config import DEFAULT_CONFIG, ReportConfig
from hourglass.functions.codes import code_role, is_bacb_code
from hourglass.operators.versions import current_in_window
from hourglass.operators.windows import ReportWindow
from hourglass.sources.tables import Tables

WINDOW_BASE_COLUMNS = [
    "entry_id",
    "client_id",
    "client_name",
    "office",
    "provider_id",
    "service_code",
    "role",
    "start_ts",
    "end_ts",
    "location",
]

_ENTRY_COLUMNS = [
    "entry_id",
    "client_id",
    "provider_id",
    "service_code_id",
    "start_ts",
    "end_ts",
    "location",
    "updated_at",
]


def service_code_roles(service_codes: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every service code with ``is_bacb`` and its ``role`` ('direct', 'supervision' or null).

    Both compare the code text ignoring case (the role also ignores trailing
    spaces); leading and inner spaces count.
    """
    return service_codes.select(
        "service_code_id",
        "service_code",
        F.coalesce(is_bacb_code("service_code", config), F.lit(False)).alias("is_bacb"),
        code_role("service_code", config).alias("role"),
    )


def window_base_rows(
    tables: Tables,
    window: ReportWindow,
    config: ReportConfig = DEFAULT_CONFIG,
    current: DataFrame | None = None,
) -> DataFrame:
    """Direct and supervision rows of a window with client name, office and code role.

    Current entries whose end time lies in the window, inner-joined to their
    service code and client (entries with unknown or null codes or clients drop
    out), keeping codes whose role is direct or supervision. A null location
    becomes the unknown-location label so that it can serve as a grouping key.
    ``current`` may supply already-current entries (for example a maintained
    current-state table); otherwise they are derived from the raw versions.
    """
    return base_rows_of(window_sessions(tables, window, config, current)).select(
        "entry_id",
        "client_id",
        "client_name",
        "office",
        "provider_id",
        "service_code_id",
        "service_code",
        "role",
        "start_ts",
        "end_ts",
        "location",
    )


def window_sessions(
    tables: Tables,
    window: ReportWindow,
    config: ReportConfig = DEFAULT_CONFIG,
    current: DataFrame | None = None,
) -> DataFrame:
    """Current entries of a window that any hours come from, with code and client.

    Their code has a role or is a client-less supervision meeting. Both the base rows and the
    meetings are found in this one table; ``known_client`` is null for entries without a client.
    """
    if current is None:
        entries = current_in_window(tables.billing_entries, window, _ENTRY_COLUMNS)
    else:
        entries = current.where(window.contains("end_ts")).select(*_ENTRY_COLUMNS)
    codes = service_code_roles(tables.service_codes, config).where(F.col("role").isNotNull() | F.col("is_bacb"))
    clients = tables.client_roster.select("client_id", "client_name", "office", F.lit(True).alias("known_client"))
    return (
        entries.join(codes, "service_code_id")
        .join(clients, "client_id", "left")
        .withColumn("location", F.coalesce(F.col("location"), F.lit(config.unknown_location)))
    )


def base_rows_of(found: DataFrame) -> DataFrame:
    """The direct and supervision rows of known clients among :func:`window_sessions`."""
    return found.where(F.col("role").isNotNull() & F.col("known_client").isNotNull())


def bacb_rows_of(found: DataFrame) -> DataFrame:
    """The client-less supervision meetings with a provider among :func:`window_sessions`."""
    return found.where(F.col("is_bacb") & F.col("provider_id").isNotNull())


def bacb_rows(
    tables: Tables,
    window: ReportWindow,
    config: ReportConfig = DEFAULT_CONFIG,
    current: DataFrame | None = None,
) -> DataFrame:
    """Current entries of a window billed under a client-less supervision-meeting code with a provider."""
    cols = ["entry_id", "provider_id", "service_code_id", "start_ts", "end_ts", "updated_at"]
    if current is None:
        entries = current_in_window(tables.billing_entries, window, cols)
    else:
        entries = current.where(window.contains("end_ts")).select(*cols)
    codes = service_code_roles(tables.service_codes, config).where("is_bacb").select("service_code_id")
    return entries.where(F.col("provider_id").isNotNull()).join(codes, "service_code_id")


