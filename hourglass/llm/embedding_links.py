"""Near-duplicate embeddings by spherical-cap filters over random product codes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.grouping import comparison_cells, components, gathered, linked_roots, matrix, whole_groups
from hourglass.plans.materialize import materialize


@dataclass(frozen=True)
class CapRules:
    """When two vectors are linked, and how surely a link is found.

    A filter is the spherical cap around one direction of a product code: the
    components, turned at random, are cut into four parts, and a direction takes one
    of `words` random codewords for each. A vector lies in the caps of its nearest
    directions: in as many as two vectors at the cosine `cosine` need to share one
    with the probability `recall`. That number grows with the code, and is measured on
    random pairs. Vectors shorter than `exhaustive_below` are all compared instead.

    Vectors in one cap are first compared by `code_bits` signs, a multiple of eight. Linked
    vectors differ in few of them: the bar lies six standard deviations above the
    expected number.
    """

    cosine: float = 0.95
    recall: float = 0.995
    exhaustive_below: int = 16
    cell_rows: int = 2000
    code_bits: int = 128

    def most_different_bits(self) -> float:
        share = np.arccos(self.cosine) / np.pi
        return self.code_bits * share + 6 * (self.code_bits * share * (1 - share)) ** 0.5


@lru_cache(maxsize=8)
def product_code(dimensions: int, words: int) -> list[np.ndarray]:
    """Four matrices of unit codewords, one for each part of the components."""
    draw = np.random.default_rng(dimensions)
    parts = [draw.standard_normal((words, len(p))) for p in np.array_split(np.arange(dimensions), 4)]
    return [p / np.linalg.norm(p, axis=1, keepdims=True) / 2 for p in parts]


@lru_cache(maxsize=8)
def random_turn(dimensions: int) -> np.ndarray:
    """A rotation that spreads any vector evenly over the parts of the code."""
    return np.linalg.qr(np.random.default_rng(dimensions + 1).standard_normal((dimensions, dimensions)))[0]


@lru_cache(maxsize=8)
def code_planes(dimensions: int, bits: int) -> np.ndarray:
    """Random planes; the sides on which a vector lies are its sign code."""
    return np.random.default_rng(dimensions + 2).standard_normal((bits, dimensions))


def nearest_filters(vector: np.ndarray, words: int, count: int) -> np.ndarray:
    """List-decode a unit vector: the numbers of the `count` directions nearest to it, nearest first.

    Sums over the first two and the last two parts are formed once. The bar falls from
    the best product until enough directions pass; only halves that could still pass
    with the best other half are combined.
    """
    code = product_code(len(vector), words)
    parts = np.array_split(random_turn(len(vector)) @ vector, 4)
    near = [c @ p for c, p in zip(code, parts, strict=True)]
    first, second = (np.add.outer(near[k], near[k + 1]).ravel() for k in (0, 2))
    spread = len(vector) ** -0.5
    bar = first.max() + second.max()
    while True:
        bar -= 0.25 * spread
        rows, columns = np.flatnonzero(first >= bar - second.max()), np.flatnonzero(second >= bar - first.max())
        products = np.add.outer(first[rows], second[columns])
        at, others = np.nonzero(products >= bar)
        if len(at) >= min(count, words**4):
            best = np.argsort(-products[at, others], kind="stable")[:count]
            return rows[at[best]] * words**2 + columns[others[best]]


@lru_cache(maxsize=8)
def needed_filters(dimensions: int, words: int, rules: CapRules) -> int:
    """In how many filters each vector must lie, from 3,000 random pairs at the cosine of a link."""
    draw, most, needed = np.random.default_rng(3), 256, []
    for _ in range(3000):
        one, other = np.linalg.qr(draw.standard_normal((dimensions, 2)))[0].T
        near = rules.cosine * one + (1 - rules.cosine**2) ** 0.5 * other
        _, x, y = np.intersect1d(nearest_filters(one, words, most), nearest_filters(near, words, most), return_indices=True)
        needed.append(np.maximum(x, y).min() + 1 if len(x) else most)
    return int(np.quantile(needed, rules.recall, method="higher"))


def _decoder(words: int, rules: CapRules) -> Callable:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, filters, codes, vectors = [], [], [], []
            for i, values in zip(batch.column("vec_id").to_pylist(), batch.column("embedding"), strict=True):
                if i is None or not values.is_valid or not len(values) or values.values.null_count:
                    continue
                vector = values.values.to_numpy().astype(np.float64)
                size = np.abs(vector).max()
                if not np.isfinite(vector).all() or size == 0:
                    continue
                vector = vector / size
                vector /= np.linalg.norm(vector)
                few = len(vector) < rules.exhaustive_below
                ids.append(i)
                filters.append(np.zeros(1, np.int64) if few else np.sort(nearest_filters(vector, words, needed_filters(len(vector), words, rules))))
                codes.append(np.packbits(code_planes(len(vector), rules.code_bits) @ vector > 0).tobytes())
                vectors.append(vector.tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(filters, pa.list_(pa.int64())), pa.array(codes, pa.binary()), pa.array(vectors, pa.binary())],
                names=["vec_id", "filters", "code", "vector"],
            )

    return decode


def _screen(rules: CapRules) -> Callable:
    """The members of each cell whose sign code is close enough to another's for a link."""
    least = rules.code_bits - 2 * rules.most_different_bits()

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, "cell"):
            block, other = table.column("block").to_numpy(), table.column("other").to_numpy()
            signs = np.unpackbits(matrix(table.column("code"), np.uint8), axis=1)
            near = np.zeros(len(signs), dtype=bool)
            for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                sides = signs[low:high].astype(np.float32) * 2 - 1
                alike = sides @ sides.T >= least  # equal signs less different ones
                if block[low] != other[low]:
                    alike &= block[low:high, None] != block[low:high]
                else:
                    np.fill_diagonal(alike, False)
                near[low:high] = alike.any(axis=1)
            yield from table.select(["vec_id", "filter", "cell", "block", "other"]).filter(pa.array(near)).to_batches()

    return screen


def smallest_shared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Row by row, the smallest value that two matrices of filter numbers share (-1 pads a row)."""
    best = np.full(len(left), np.iinfo(np.int64).max)
    for k in range(left.shape[1]):
        value = left[:, k]
        shared = (right == value[:, None]).any(axis=1) & (value >= 0)
        best = np.where(shared, np.minimum(best, value), best)
    return best


def _linker(rules: CapRules) -> Callable:
    """In each cell, count the links whose smallest shared filter this is, and name each linked group's root."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, "cell"):
            ids, here = table.column("vec_id").to_numpy(), table.column("filter").to_numpy()
            block, other = table.column("block").to_numpy(), table.column("other").to_numpy()
            raw, lists = table.column("vector").to_pylist(), table.column("filters").to_pylist()
            found = []
            for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                order = low + np.argsort(ids[low:high], kind="stable")
                points = np.stack([np.frombuffer(raw[i]) for i in order])
                across = block[order[0]] != other[order[0]]
                linked = np.triu(points @ points.T >= rules.cosine, 1)
                if across:
                    linked &= block[order][:, None] != block[order]
                a, b = np.nonzero(linked)
                if not len(a):
                    continue
                wide = max(len(lists[i]) for i in order)
                held = np.array([lists[i] + [-1] * (wide - len(lists[i])) for i in order])
                counts = np.zeros(len(order), np.int64)
                for s in range(0, len(a), 100_000):
                    x, y = a[s : s + 100_000], b[s : s + 100_000]
                    own = smallest_shared(held[x], held[y]) == here[low]
                    counts += np.bincount(x[own], minlength=len(order)) + np.bincount(y[own], minlength=len(order))
                roots = linked_roots(len(order), a, b)
                some = np.unique(np.concatenate([a, b]))
                found.append(np.stack([ids[order][some], counts[some], ids[order][roots[some]]]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)], names=["vec_id", "n_links", "root"])

    return link


def embedding_links(vectors: DataFrame, rules: CapRules = CapRules()) -> DataFrame:
    """Each vector's links and linked group: vec_id, n_links, component_id, kept.

    Vectors that share a cap filter are compared, first by their short sign codes.
    Whole vectors are sent only to the filters where a partner is left, and decided by
    exact cosine. A pair that shares several filters counts only in the smallest, so
    links are summed without listing pairs. Only vectors of one length are compared.

    Null, zero and non-finite vectors, and vectors with a null component, have no
    links. Rows that repeat a vec_id count as one vector, with the smallest of their
    embeddings. Rows without a vec_id are kept, in no group.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    single = rows.where("vec_id is not null").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    words = max(8, int(np.ceil((rows.count() / 4) ** 0.25)))
    decoded = materialize(single.mapInArrow(_decoder(words, rules), "vec_id long, filters array<long>, code binary, vector binary"))
    members = decoded.select("vec_id", "code", F.octet_length("vector").alias("_bytes"), F.explode("filters").alias("filter"))
    members = members.withColumn("bucket", F.xxhash64("_bytes", "filter")).drop("_bytes")
    cells = gathered(comparison_cells(members, "bucket", "vec_id", rules.cell_rows).drop("bucket"))
    near = materialize(cells.mapInArrow(_screen(rules), "vec_id long, filter long, cell long, block int, other int"))
    found = materialize(gathered(near.join(decoded.drop("code"), "vec_id")).mapInArrow(_linker(rules), "vec_id long, n_links long, root long"))
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = components(found.where("vec_id <> root").select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    return (
        rows.select("vec_id")
        .join(links, "vec_id", "left")
        .join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
            F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
        )
    )
