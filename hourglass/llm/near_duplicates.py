"""Near-duplicate documents by min-max hashing of word shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.grouping import comparison_cells, components, gathered, matrix, whole_groups
from hourglass.llm.text_arrays import LOWER, RollingHash, mix, shingles, text_slices, words
from hourglass.plans.materialize import materialize

SIGNATURE_TYPE = "doc_id long, set_hash long, n_shingles long, bands array<long>, sketch binary"


@dataclass(frozen=True)
class NearDuplicateRules:
    """What counts as a near copy, and how candidates are found.

    Two documents are linked when 100 * |A & B| >= percent * |A | B| over their
    sets of `shingle_words`-word shingles. `permutations` hash functions give two
    signature values each. Bands of `band_rows` values find a pair at the
    threshold with a probability above 0.9999; `margin` is how far below the
    threshold an estimate may lie before a pair is left unverified (over four
    standard deviations).
    """

    shingle_words: int = 5
    percent: int = 80
    permutations: int = 64
    band_rows: int = 5
    margin: float = 0.15
    nearest: int = 4
    cell_rows: int = 2000


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of rows: shingle hashes, sorted and distinct within each text, and the texts' offsets."""
    for first, end, data, offsets in text_slices(texts):
        lowered = LOWER[data]
        starts, ends, word_offsets = words(lowered, offsets)
        hashes, begins = shingles(RollingHash(lowered).of(starts, ends), word_offsets, size)
        sets = [np.unique(hashes[begins[i] : begins[i + 1]]) for i in range(end - first)]
        yield np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def min_max_signatures(hashes: np.ndarray, begins: np.ndarray, permutations: int) -> np.ndarray:
    """The smallest and the largest value of each non-empty set under each permutation, side by side."""
    draw = np.random.default_rng(11).integers(1, 2**62, (2, permutations), dtype=np.uint64)
    filled = np.flatnonzero(np.diff(begins))
    out = np.zeros((len(begins) - 1, 2 * permutations), dtype=np.uint64)
    permuted = np.empty_like(hashes)
    for k in range(permutations if len(filled) else 0):
        np.add(hashes, draw[0, k], out=permuted)
        np.multiply(permuted, draw[1, k] * np.uint64(2) + np.uint64(1), out=permuted)
        out[filled, 2 * k] = np.minimum.reduceat(permuted, begins[filled])
        out[filled, 2 * k + 1] = np.maximum.reduceat(permuted, begins[filled])
    return out


def _signer(rules: NearDuplicateRules) -> Callable:
    bands = 2 * rules.permutations // rules.band_rows

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for hashes, begins in shingle_sets(batch.column("text"), rules.shingle_words):
                rows = len(begins) - 1
                values = mix(min_max_signatures(hashes, begins, rules.permutations))
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes), dtype=np.uint64)])
                keys = np.empty((rows, bands), dtype=np.uint64)
                for b in range(bands):
                    key = np.full(rows, b + 1, dtype=np.uint64)
                    for k in range(b * rules.band_rows, (b + 1) * rules.band_rows):
                        key = mix(key + values[:, k])
                    keys[:, b] = key
                sketch = values.astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, rows),
                        pa.array((sums[begins[1:]] - sums[begins[:-1]]).view(np.int64)),
                        pa.array(np.diff(begins).astype(np.int64)),
                        pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * bands, keys.ravel().view(np.int64)),
                        pa.array([r.tobytes() for r in sketch], pa.binary()),
                    ],
                    names=["doc_id", "set_hash", "n_shingles", "bands", "sketch"],
                )
                row += rows

    return sign


def _sets_of(texts: pa.Array, size: int) -> list[np.ndarray]:
    return [hashes[begins[i] : begins[i + 1]] for hashes, begins in shingle_sets(texts, size) for i in range(len(begins) - 1)]


def _is_link(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * shared >= percent * (len(left) + len(right) - shared)


def _estimates(sketches: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Similarity from the share of equal values; one byte of each is kept, so 1 in 256 others agree by chance."""
    return ((sketches == sketch).mean(axis=1) * 256 - 1) / 255


def _nearest(rules: NearDuplicateRules) -> Callable:
    """Each member of a cell with its few most similar earlier members: enough to connect most copies."""
    least = rules.percent / 100 - rules.margin

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, "cell"):
            ids, block, other = (table.column(c).to_numpy() for c in ("doc_id", "block", "other"))
            sketches, found = matrix(table.column("sketch"), np.uint8), []
            for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                order = low + np.argsort(ids[low:high], kind="stable")
                for at, i in enumerate(order[1:], 1):
                    earlier = order[:at]
                    if block[i] != other[i]:
                        earlier = earlier[block[earlier] != block[i]]
                    alike = _estimates(sketches[earlier], sketches[i])
                    best = np.argsort(-alike, kind="stable")[: rules.nearest]
                    best = earlier[best[alike[best] >= least]]
                    found += [(ids[j], ids[i]) for j in best if ids[j] != ids[i]]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names=["a", "b"])

    return pair


def _open_pairs(table: pa.Table, cuts: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Rows of one cell that may be near copies and are in different groups so far.

    A pair counts only in the first band that it shares, found from the keys by which
    documents were brought together.
    """
    groups, place, block, other = (table.column(c).to_numpy() for c in ("component_id", "place", "block", "other"))
    sketches, pairs = matrix(table.column("sketch"), np.uint8), []
    keys = table.column("bands").combine_chunks().flatten().to_numpy().reshape(len(sketches), -1)
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        if (groups[low:high] == groups[low]).all():
            continue
        for i in range(low + 1, high):
            earlier = low + np.flatnonzero(groups[low:i] != groups[i])
            if block[i] != other[i]:
                earlier = earlier[block[earlier] != block[i]]
            earlier = earlier[_estimates(sketches[earlier], sketches[i]) >= least]
            if len(earlier):
                first = (keys[earlier] == keys[i]).argmax(axis=1)
                pairs += [(j, i) for j in earlier[first == place[i]]]
    return pairs


def _undecided(rules: NearDuplicateRules) -> Callable:
    """The members of each cell that are in a pair still to be confirmed there."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, "cell"):
            pairs = _open_pairs(table, cuts, rules.percent / 100 - rules.margin)
            if pairs:
                yield from table.take(np.unique(pairs)).to_batches()

    return choose


def _crossing(rules: NearDuplicateRules) -> Callable:
    """Confirmed links between members of a cell that are in different groups so far."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, "cell"):
            pairs = _open_pairs(table, cuts, rules.percent / 100 - rules.margin)
            if pairs:
                ids, used = table.column("doc_id").to_numpy(), np.unique(pairs)
                sets = dict(zip(used, _sets_of(table.column("text").take(used).combine_chunks(), rules.shingle_words), strict=True))
                links = [(ids[j], ids[i]) for j, i in pairs if _is_link(sets[j], sets[i], rules.percent)]
                if links:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links, strict=True)], names=["a", "b"])

    return confirm


def _verifier(rules: NearDuplicateRules) -> Callable:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (_sets_of(batch.column(name), rules.shingle_words) for name in ("text_a", "text_b"))
            linked = [_is_link(x, y, rules.percent) for x, y in zip(*sides, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return verify


def near_duplicate_groups(docs: DataFrame, rules: NearDuplicateRules = NearDuplicateRules()) -> DataFrame:
    """Each document's near-duplicate group: doc_id, n_shingles, component_id, kept.

    Documents with equal shingle sets are one class, represented by the smallest
    doc_id. Representatives that share a band of min-max values are candidates;
    candidate pairs are confirmed on their full shingle sets. A first pass confirms
    each document's nearest candidates, a second all candidate pairs that are still
    in different groups. So no link that would join two groups is left out, and a
    group of copies never yields all its pairs. Both choose from short signatures and
    fetch texts only for what is left to confirm.

    Texts without a word have an empty set and are linked with nothing. Rows that
    repeat a doc_id count as one document. Rows without a doc_id are kept, in no group.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = materialize(docs.mapInArrow(_signer(rules), SIGNATURE_TYPE))
    named = signed.where("doc_id is not null and n_shingles > 0")
    classes = named.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("representative"))
    chosen = named.join(
        classes.select("set_hash", "n_shingles", F.col("representative").alias("doc_id")), ["set_hash", "n_shingles", "doc_id"], "left_semi"
    ).dropDuplicates(["doc_id", "set_hash"])
    banded = chosen.select("doc_id", F.posexplode("bands").alias("place", "band"))
    cells = materialize(comparison_cells(banded, "band", "doc_id", rules.cell_rows).select("doc_id", "cell", "block", "other", "place"))
    rows = cells.join(named.select("doc_id", "sketch"), "doc_id")
    pairs = gathered(rows).mapInArrow(_nearest(rules), "a long, b long").distinct()
    first, second = (docs.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab")
    texts = pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")
    links = materialize(texts.mapInArrow(_verifier(rules), "a long, b long"))
    groups = components(links)

    labelled = cells.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    divided = labelled.groupBy("cell").agg(F.min("component_id").alias("_low"), F.max("component_id").alias("_high")).where("_low <> _high").select("cell")
    open_rows = labelled.join(divided, "cell", "left_semi").join(named.select("doc_id", "sketch", "bands"), "doc_id")
    undecided = materialize(gathered(open_rows).mapInArrow(_undecided(rules), open_rows.schema))
    more = materialize(gathered(undecided.join(docs, "doc_id")).mapInArrow(_crossing(rules), "a long, b long"))
    if not more.isEmpty():
        groups = components(links.unionByName(more))
    member = classes.join(groups, classes.representative == groups.id, "left").select(
        "set_hash", "n_shingles", F.coalesce("component_id", "representative").alias("component_id")
    )
    return (
        signed.select("doc_id", "set_hash", "n_shingles")
        .join(member, ["set_hash", "n_shingles"], "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, rules: NearDuplicateRules = NearDuplicateRules()) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest doc_id stays."""
    dropped = near_duplicate_groups(docs, rules).where("not kept").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs.doc_id == F.col("_dropped"), "left_anti")
