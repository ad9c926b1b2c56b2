"""Declared schemas of the input tables and of the published outputs."""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_SIMPLE: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
    "boolean": BooleanType(),
    "double": DoubleType(),
}


def _schema(ddl: str) -> StructType:
    """A nullable struct from ``name type, ...`` (the column types used by this package)."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl.strip()):
        name, type_name = part.split(None, 1)
        dec = re.fullmatch(r"decimal\((\d+),(\d+)\)", type_name)
        dtype = DecimalType(int(dec.group(1)), int(dec.group(2))) if dec else _SIMPLE[type_name]
        fields.append(StructField(name, dtype, True))
    return StructType(fields)

BILLING_ENTRIES = _schema(
    "entry_id bigint, client_id bigint, provider_id bigint, service_code_id bigint, "
    "start_ts timestamp_ntz, end_ts timestamp_ntz, location string, updated_at timestamp_ntz, note string"
)
SERVICE_CODES = _schema("service_code_id bigint, service_code string, description string")
CLIENT_ROSTER = _schema(
    "client_id bigint, client_name string, office string, intake_date date, status string"
)
CONTACTS = _schema(
    "contact_id bigint, first_name string, last_name string, contact_type string"
)
EMPLOYEES = _schema(
    "employee_id bigint, first_name string, last_name string, position string, hire_date date"
)
LOCATION_MAPPING = _schema("location_id bigint, location_name string, clinic_name string")

INPUTS = {
    "billing_entries": BILLING_ENTRIES,
    "service_codes": SERVICE_CODES,
    "client_roster": CLIENT_ROSTER,
    "contacts": CONTACTS,
    "employees": EMPLOYEES,
    "location_mapping": LOCATION_MAPPING,
}

LEDGER = _schema(
    "client_id bigint, client_name string, office string, provider_id bigint, "
    "provider_first string, provider_last string, direct_location string, "
    "direct_hours decimal(10,2), supervision_hours decimal(10,2), supervisor_first string, "
    "supervisor_last string, supervisor_location string, row_type string"
)
BACB_HOURS = _schema("provider_id bigint, bacb_flag boolean, bacb_hours decimal(10,2)")
SUMMARY = _schema(
    "clinic string, provider_id bigint, provider_name string, "
    "direct_hours decimal(20,2), supervision_hours decimal(20,2)"
)
REPORT = _schema(
    "clinic string, provider_id bigint, provider_name string, direct_hours decimal(20,2), "
    "supervision_hours decimal(20,2), bacb_occurred string, bacb_hours decimal(10,2), "
    "total_supervision_hours decimal(20,2), supervision_percent double"
)
DAILY_REPORT = _schema(
    "run_date date, clinic string, provider_id bigint, provider_name string, "
    "direct_hours decimal(20,2), supervision_hours decimal(20,2), bacb_occurred string, "
    "bacb_hours decimal(10,2), total_supervision_hours decimal(20,2), "
    "supervision_percent double, status_band string, rank_in_clinic int"
)
