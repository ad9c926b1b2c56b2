"""The current-state table of billing entries, upserted by micro-batch.

The table is cut into buckets, ranges of ``entry_id``. Ids grow with the time an entry was
first recorded, so a micro-batch of recent entries touches the last buckets and a few
older ones with corrections. Only these are merged with the batch (the greatest
``updated_at`` wins per entry) and written anew, once, as a new version of the bucket (see
:mod:`hourglass.sources.versioned`). The work per batch therefore grows with the batch,
not with the table, and a run that stops at any point leaves the table as it was.

The merge is idempotent and keeps the latest version, so repeats, out-of-order versions
and replays after a failure all leave the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hourglass.operators.versions import BILLING_COLUMNS, current_versions
from hourglass.schemas import BILLING_ENTRIES
from hourglass.sources.versioned import complete_versions, folders, next_version

# Current entries with the number of their bucket.
BUCKETED_ENTRIES = StructType(BILLING_ENTRIES.fields + [StructField("bucket", LongType(), True)])


def bucket_of(entry_id: Column | str, ids_per_bucket: int) -> Column:
    """Number of an entry's id range; -1 without an id."""
    c = F.col(entry_id) if isinstance(entry_id, str) else entry_id
    return F.coalesce(F.floor(c / F.lit(ids_per_bucket)).cast("long"), F.lit(-1).cast("long"))


def write_buckets(df: DataFrame, path: str, dealt: bool = False) -> None:
    """Replace the buckets present in ``df``, leaving the others. One task writes each, so ``df`` should hold whole buckets.

    ``dealt`` tells that every bucket's rows are in one partition already.
    """
    (df if dealt else df.repartition("bucket")).write.partitionBy("bucket").parquet(next_version(df.sparkSession, path))


def read_buckets(spark: SparkSession, path: str, schema: StructType, buckets: list[int] | None = None) -> DataFrame:
    """The newest complete version of every bucket, or of the given ones; empty if there is none."""
    complete = set(complete_versions(spark, path))
    newest = {}
    for folder in folders(spark, f"{path}/output_version=*/bucket=*"):
        version, bucket = folder.rsplit("/bucket=", 1)
        if version in complete and (buckets is None or int(bucket) in buckets):
            newest[int(bucket)] = folder
    if not newest:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*newest.values()).select(*schema.names)


class CurrentStateTable:
    """The table in the folder ``root``. At full scale, ``ids_per_bucket`` should make buckets of some 100 MB."""

    def __init__(self, spark: SparkSession, root: str, ids_per_bucket: int = 250_000):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/state"
        self.ids_per_bucket = ids_per_bucket

    def read_bucketed(self, buckets: list[int] | None = None) -> DataFrame:
        """Current entries with their ``bucket``; empty before the first batch."""
        return read_buckets(self.spark, self.path, BUCKETED_ENTRIES, buckets)

    def read(self) -> DataFrame:
        """The current entries, one row per ``entry_id``."""
        return self.read_bucketed().drop("bucket")

    def upsert(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, list[int]]:
        """Merge a batch into the table; return the new rows of the touched buckets and the bucket numbers.

        The list holds one number for each id range that the batch touches.
        """
        incoming = batch.select(*BILLING_COLUMNS).withColumn("bucket", bucket_of("entry_id", self.ids_per_bucket))
        touched = sorted(r["bucket"] for r in incoming.select("bucket").distinct().collect())
        if touched:
            versions = self.read_bucketed(touched).unionByName(incoming).repartition("bucket")
            write_buckets(current_versions(versions, "bucket"), self.path, dealt=True)
        return self.read_bucketed(touched), touched


def marked(df: DataFrame, touched: list[int], spark: SparkSession) -> DataFrame:
    """``df`` (with a ``bucket`` column) plus one marker row per touched bucket.

    A write replaces only buckets that receive rows; the marker guarantees that a
    bucket whose result became empty is replaced too.
    Readers drop rows with ``_marker`` set.
    """
    markers = spark.createDataFrame([(b,) for b in touched], "bucket long").select(
        *[F.lit(None).cast(t).alias(c) for c, t in df.dtypes if c != "bucket"], "bucket"
    )
    return df.withColumn("_marker", F.lit(False)).unionByName(markers.withColumn("_marker", F.lit(True)))


def read_unmarked(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The buckets under ``path`` without their markers; ``schema`` names the columns."""
    fields = StructType.fromDDL(f"{schema}, _marker boolean, bucket long")
    return read_buckets(spark, path, fields).where(~F.col("_marker")).drop("_marker", "bucket")


def billing_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Billing versions read as a stream of parquet files from ``source_dir``."""
    reader = spark.readStream.schema(BILLING_ENTRIES).option("pathGlobFilter", file_glob)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source_dir)


def run_to_completion(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Process every available file in micro-batches through ``handler(batch, batch_id)``, then stop.

    Progress is kept in ``checkpoint``: a restart resumes after the last
    committed batch and replays an uncommitted one.
    """
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
