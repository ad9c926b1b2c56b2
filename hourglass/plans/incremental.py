"""A window's ledger kept up to date from the billing versions recorded since the last run.

Every ledger row belongs to one client and depends on that client's entries alone, besides
contacts and HR records. So a batch of billing versions changes only the rows of clients
whose entries it adds, alters or takes away. These clients' rows are computed again, and the
buckets of clients that hold them are written anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from hourglass.config import DEFAULT_CONFIG, ReportConfig
from hourglass.operators.extract import window_base_rows
from hourglass.operators.ledger import build_ledger
from hourglass.operators.versions import BILLING_COLUMNS
from hourglass.operators.windows import ReportWindow
from hourglass.plans.materialize import materialize
from hourglass.schemas import LEDGER
from hourglass.sources.tables import Tables
from hourglass.streaming.state import CurrentStateTable, marked, read_buckets, write_buckets

_STORED = StructType([*LEDGER.fields, StructField("_marker", BooleanType()), StructField("bucket", LongType())])


class LedgerStore:
    """A window's ledger and the entries behind it, in the folder ``root``.

    Batches may come in any order and more than once: the latest version of an entry counts.
    The entries are stored after the ledger, so a batch that stopped midway is simply applied
    again. At full scale, ``buckets`` should make ledger buckets of some 100 MB.
    """

    def __init__(self, tables: Tables, window: ReportWindow, root: str, buckets: int = 32, config: ReportConfig = DEFAULT_CONFIG):
        self.tables, self.window, self.buckets, self.config = tables, window, buckets, config
        self.spark = tables.billing_entries.sparkSession
        self.path = f"{root.rstrip('/')}/ledger"
        self.entries = CurrentStateTable(self.spark, f"{root.rstrip('/')}/entries")

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("client_id"), F.lit(self.buckets)).cast("long").alias("bucket")

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The stored ledger rows, of all clients or of the given buckets."""
        return read_buckets(self.spark, self.path, _STORED, buckets).where(~F.col("_marker")).select(*LEDGER.names)

    def apply(self, versions: DataFrame) -> None:
        """Bring entries and ledger up to date with further billing versions."""
        batch = materialize(versions.select(*BILLING_COLUMNS))
        known = self.entries.read()
        replaced = materialize(known.join(batch.select("entry_id"), "entry_id", "left_semi").select(*BILLING_COLUMNS))
        changed = replaced.unionByName(batch)
        clients = changed.where(self.window.contains("end_ts") & F.col("client_id").isNotNull()).select("client_id", self._bucket()).distinct()
        clients = materialize(clients)
        touched = sorted(r["bucket"] for r in clients.select("bucket").distinct().collect())  # at most `buckets` numbers
        if touched:
            others = known.where(self.window.contains("end_ts")).join(clients, "client_id", "left_semi").select(*BILLING_COLUMNS)
            base = window_base_rows(self.tables.with_billing(others.unionByName(changed)), self.window, self.config)
            fresh = build_ledger(materialize(base), self.tables.contacts, self.tables.employees, self.config, materialize).ledger
            kept = self.read(touched).join(clients, "client_id", "left_anti").select(*LEDGER.names)
            rows = kept.unionByName(fresh).select(*LEDGER.names, self._bucket())
            write_buckets(marked(rows, touched, self.spark), self.path)
        self.entries.upsert(batch, 0)


def ledger_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct ledger rows whose number of copies differs, with ``copies_change``; two nulls are equal."""
    both = old.select(*LEDGER.names, F.lit(-1).alias("_copies")).unionByName(new.select(*LEDGER.names, F.lit(1).alias("_copies")))
    return both.groupBy(*LEDGER.names).agg(F.sum("_copies").alias("copies_change")).where("copies_change != 0")
