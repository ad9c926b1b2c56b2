"""Reading the warehouse extract tables with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hourglass.schemas import INPUTS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the table's declared schema."""
    schema = INPUTS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Tables:
    """The five warehouse tables the supervision report reads."""

    billing_entries: DataFrame
    service_codes: DataFrame
    client_roster: DataFrame
    contacts: DataFrame
    employees: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Tables":
        return cls(
            billing_entries=read_table(spark, root, "billing_entries"),
            service_codes=read_table(spark, root, "service_codes"),
            client_roster=read_table(spark, root, "client_roster"),
            contacts=read_table(spark, root, "contacts"),
            employees=read_table(spark, root, "employees"),
        )

    def with_billing(self, billing_entries: DataFrame) -> "Tables":
        """The same dimensions over other billing rows (a stream batch, a cut-off view, ...)."""
        return Tables(billing_entries, self.service_codes, self.client_roster, self.contacts, self.employees)
