"""Dealing documents to shards of near equal size, equal texts together.

Longest processing time first: the largest unit goes to the least loaded shard. A
heap on one machine cannot hold every group of a corpus, so groups that are large
against a shard are units of their own (their number is bounded by the sizes), and
the many small ones are bundled by hash into a fixed number of units.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.plans.materialize import materialize

UNITS_PER_SHARD = 100  # bundles for each shard, and the largest number of groups that count as large
SLOT_ROWS = 50_000  # rows numbered together


def least_loaded(sizes: Iterable[tuple[int, int]], shards: int) -> dict[int, int]:
    """Shard of each unit: (unit, size) pairs, largest first, each to the shard with the least so far."""
    heap = [(0, shard) for shard in range(shards)]
    out = {}
    for unit, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(heap)
        out[unit] = shard
        heapq.heappush(heap, (load + size, shard))
    return out


def assign_shards(docs: DataFrame, shards: int, overhead: int = 16) -> DataFrame:
    """Shard and slot of each document: doc_id, size, text_crc32, shard, slot.

    `size` is the text's UTF-8 bytes plus `overhead`; a null text counts as empty.
    Documents with equal texts share a shard, also when their group is larger than a
    shard should be. Slots number the rows of a shard from 0 without gaps.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(
        docs.select("doc_id", (F.octet_length(text) + overhead).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("_group"))
    )
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    bundles = shards * UNITS_PER_SHARD
    groups = rows.groupBy("_group").agg(F.sum("size").alias("size"))
    large = F.col("size") * bundles > total
    bundle = F.pmod(F.xxhash64("_group", F.lit(1)), F.lit(bundles))
    units = groups.groupBy(large.alias("large"), F.when(large, F.col("_group")).otherwise(bundle).alias("unit")).agg(F.sum("size").alias("size")).collect()
    placed = least_loaded((((u["large"], u["unit"]), u["size"]) for u in units), shards)
    spark = docs.sparkSession
    alone, bundled = (
        spark.createDataFrame([(unit, shard) for (is_large, unit), shard in placed.items() if is_large == kind], f"{name} long, {name}_shard int")
        for kind, name in ((True, "_alone"), (False, "_bundle"))
    )
    # Both tables have at most shards * UNITS_PER_SHARD rows.
    dealt = rows.join(F.broadcast(alone), F.col("_group") == F.col("_alone"), "left").join(F.broadcast(bundled), bundle == F.col("_bundle"), "left")
    dealt = dealt.withColumn("shard", F.coalesce("_alone_shard", "_bundle_shard"))
    cells = max(1, -(-count // (shards * SLOT_ROWS)))
    dealt = dealt.withColumn("_cell", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(cells)))
    counts = dealt.groupBy("shard", "_cell").agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select("shard", "_cell", before.alias("_before"))
    number = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy("doc_id", "text_crc32", "size"))
    return dealt.join(offsets, ["shard", "_cell"]).select("doc_id", "size", "text_crc32", "shard", (F.col("_before") + number - 1).alias("slot"))
