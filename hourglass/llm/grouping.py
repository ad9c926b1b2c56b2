"""Bringing the rows of a bucket together in tasks of bounded size, and components of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.plans.materialize import checkpoint_dir


def comparison_cells(members: DataFrame, bucket: str, member: str, rows: int) -> DataFrame:
    """Deal the rows of each bucket with two or more members to cells in which they are compared.

    A bucket of up to `rows` members is one cell. A larger one is cut into blocks
    by a hash of the member, and each pair of blocks is a cell, so a hot bucket is
    spread over many tasks and none holds more than about twice `rows`. Adds
    `cell`, `block` and `other` (the two blocks compared; equal within a block).
    """
    sizes = members.groupBy(bucket).agg(F.count(F.lit(1)).alias("_size")).where("_size > 1")
    blocks = F.ceil(F.col("_size") / F.lit(rows)).cast("int")
    return (
        members.join(sizes, bucket)
        .withColumn("_blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("cell", F.xxhash64(bucket, F.least("block", "other"), F.greatest("block", "other")))
        .drop("_size", "_blocks")
    )


def gathered(cells: DataFrame) -> DataFrame:
    """The rows of each cell side by side in one partition, for `whole_groups`."""
    return cells.repartition("cell").sortWithinPartitions("cell")


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """From batches sorted by `key`, yield tables that hold whole groups, with the groups' boundaries."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        starts_new = bool(held) and held[-1].column(key)[-1].as_py() != keys[0]
        if starts_new:
            yield _with_cuts(held, key)
            held = []
        if len(changes):
            last = int(changes[-1])
            yield _with_cuts([*held, batch.slice(0, last)], key)
            held = [batch.slice(last)]
        else:
            held.append(batch)
    if held:
        yield _with_cuts(held, key)


def _with_cuts(batches: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    keys = table.column(key).to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def matrix(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Rows of equally long binary values as a numpy matrix."""
    values = column.combine_chunks()
    values = values.chunk(0) if isinstance(values, pa.ChunkedArray) else values
    values = values.cast(pa.large_binary())
    ends = np.frombuffer(values.buffers()[1], dtype=np.int64)[values.offset : values.offset + len(values) + 1]
    return np.frombuffer(values.buffers()[2], dtype=np.uint8)[ends[0] : ends[-1]].view(dtype).reshape(len(values), -1)


def linked_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest index reachable from each of `count` points over the given links."""
    roots = np.arange(count)
    while len(left):
        low = np.minimum(roots[left], roots[right])
        before = roots.copy()
        np.minimum.at(roots, left, low)
        np.minimum.at(roots, right, low)
        roots = roots[roots]
        if np.array_equal(before, roots):
            break
    return roots


def components(links: DataFrame) -> DataFrame:
    """Connected components of `links` (a, b): each linked id with the smallest id reachable from it.

    Alternates two rewrites until nothing changes: every larger neighbour of a
    node is linked to the node's smallest neighbour, then every smaller one is.
    Links never grow in number, a hub is only ever joined (so adaptive execution
    can split it), and each pass is checkpointed, so lost executors cost one pass.
    Returns (id, component_id); ids without a link have no row.
    """
    checkpoint_dir(links.sparkSession)
    edges = (
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where("u > v")
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = small.select("e.*").where("u > v").distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("id")).distinct().withColumn("component_id", F.col("id"))
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(roots)
