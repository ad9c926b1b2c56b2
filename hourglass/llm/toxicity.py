"""Toxicity by a factorization machine over hashed terms.

Besides a weight for each term, the machine learns a short vector for each; the
products of these vectors score pairs of terms, so that two words can matter
together that say little alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.text_arrays import LOWER, RollingHash, mix, text_slices
from hourglass.plans.materialize import materialize

_BITS = 20
_STEMS = (4, 5, 6, 7, 8)
_TERM = np.zeros(256, dtype=bool)
_TERM[48:58] = _TERM[97:123] = _TERM[128:] = True


class FactorizationMachine(NamedTuple):
    """Weights and factors of the terms that carry a signal; `place` maps a hashed term to its row, -1 if none."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    place: np.ndarray

    def score(self, terms: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Probabilities for sets of rows; `begins` has one more entry than there are sets."""
        rows = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
        n = len(begins) - 1
        linear = np.bincount(rows, self.weights[terms], minlength=n)
        pairs = np.zeros(n)
        for factor in self.factors.T:
            value = factor[terms]
            pairs += (np.bincount(rows, value, minlength=n) ** 2 - np.bincount(rows, value**2, minlength=n)) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + pairs, -30, 30)))


def text_terms(data: np.ndarray, offsets: np.ndarray, place: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed terms of each text, and their offsets.

    Terms are lower-case runs of letters and digits, and the first 4 to 8 bytes of
    longer ones, which stand for a stem with any ending. With `place`, only terms that
    have a row there are returned, as rows.
    """
    lowered = LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _TERM[lowered]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    text = np.searchsorted(offsets, starts, side="right") - 1
    rolling, found = RollingHash(lowered), []
    for length in (None, *_STEMS):
        longer = slice(None) if length is None else ends - starts > length
        first = starts[longer]
        hashes = rolling.of(first, ends if length is None else first + length)
        terms = (mix(hashes + np.uint64(length or 0)) >> np.uint64(64 - _BITS)).astype(np.int64)
        of = text[longer]
        if place is not None:
            terms = place[terms]
            of, terms = of[terms >= 0], terms[terms >= 0]
        found.append((of << _BITS) | terms)
    distinct = np.unique(np.concatenate(found))
    return distinct & ((1 << _BITS) - 1), np.searchsorted(distinct >> _BITS, np.arange(len(offsets)))


def _collect_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column("text")):
            terms, begins = text_terms(data, offsets)
            lists = pa.ListArray.from_arrays(begins.astype(np.int32), terms.astype(np.int32))
            kept = [batch.column(c).slice(row, end - row) for c in ("toxic", "place")]
            yield pa.RecordBatch.from_arrays([*kept, lists], names=["toxic", "place", "terms"])


def terms_of_pairs(terms: np.ndarray, rows: np.ndarray, toxic: np.ndarray, most_terms: int = 2048, errors: float = 7.0) -> np.ndarray:
    """Which terms belong to a pair that is toxic more or less often than its two terms explain.

    The expected share of a pair adds what each term alone does to the log-odds; a pair counts
    when it departs by `errors` standard errors. Pairs are taken among the `most_terms` terms
    found in most documents, which bounds the counts to that number squared.
    """
    count, share, toxic = len(toxic), toxic.mean(), toxic.astype(np.float32)
    seen = np.bincount(terms, minlength=1 << _BITS)
    common = np.argsort(-seen, kind="stable")[:most_terms]
    common = common[seen[common] >= 10]
    column = np.full(1 << _BITS, -1, dtype=np.int32)
    column[common] = np.arange(len(common))
    at = column[terms]
    holds = np.zeros((count, len(common)), dtype=np.float32)
    holds[rows[at >= 0], at[at >= 0]] = 1
    alone = seen[common].astype(np.float32)
    marked = toxic @ holds
    odds = np.log((marked + 4 * share) / (alone - marked + 4 * (1 - share))).astype(np.float32)
    average = np.float32(np.log(share / (1 - share)))
    found = np.zeros(len(common), dtype=bool)
    for begin in range(0, len(common), 512):
        block = slice(begin, begin + 512)
        together = holds[:, block].T @ holds
        expected = together / (1 + np.exp(average - odds[block, None] - odds))
        error = np.sqrt(np.maximum(expected * (1 - expected / np.maximum(together, 1)), np.maximum(together, 8) * share * (1 - share)))
        apart = np.abs((holds[:, block] * toxic[:, None]).T @ holds - expected) > errors * error
        # Terms that nearly always stand together, like a word and its stem, are no pair.
        apart &= (together >= 10) & (together < 0.8 * np.minimum(alone[block, None], alone))
        found |= apart.any(axis=0)
    pairs = np.zeros(1 << _BITS, dtype=bool)
    pairs[common[found]] = True
    return pairs


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, most_documents: int = 10_000, most_terms: int = 20_000_000, factors: int = 4, seed: int = 5
) -> FactorizationMachine:
    """Learn from the documents that `labels` marks, up to `most_documents` in all, half of each class at most.

    The sample has the smallest hashes of doc_id, and ends where its documents hold
    `most_terms` terms together. A term takes part if its share of toxic documents differs
    from the average by five standard errors, or if it does so together with another term
    (see `terms_of_pairs`). The bias is set to the share of toxic documents among all labels,
    so scores do not depend on how many were left out of the sample. Without both classes the
    machine scores every text with the share of toxic ones (0 without labels).
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    totals = dict(known.groupBy("toxic").count().collect())
    picked = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents // 2) for k in (0, 1)]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select("toxic", F.xxhash64("doc_id").alias("place"), "text")
    listed = materialize(sample.mapInArrow(_collect_terms, "toxic int, place long, terms array<int>"))
    sizes = listed.select("place", F.size("terms").alias("size")).orderBy("place").toArrow()  # at most `most_documents` rows
    within = np.cumsum(sizes.column("size").to_numpy()) <= most_terms
    last = int(sizes.column("place").to_numpy()[within].max()) if within.any() else -(2**63)
    found = listed.where(F.col("place") <= last).select("toxic", "terms").toArrow().combine_chunks()
    toxic = found.column("toxic").to_numpy().astype(float)
    lists = pa.concat_arrays(found.column("terms").chunks) if found.num_rows else pa.array([], pa.list_(pa.int32()))
    terms, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
    place = np.full(1 << _BITS, -1, dtype=np.int32)
    share = toxic.mean() if len(toxic) else 0.0
    if not 0 < share < 1:
        return FactorizationMachine(30.0 if share else -30.0, np.zeros(0), np.zeros((0, factors)), place)
    rows = np.repeat(np.arange(len(toxic)), sizes)
    seen = np.bincount(terms, minlength=1 << _BITS)
    marked = np.bincount(terms, toxic[rows], minlength=1 << _BITS)
    signal = np.abs(marked - seen * share) > 5 * np.sqrt(np.maximum(seen, 5) * share * (1 - share))
    signal |= terms_of_pairs(terms, rows, toxic)
    place[signal] = np.arange(signal.sum())
    kept = signal[terms]
    terms, rows = place[terms[kept]], rows[kept]
    bias, weights = np.log(share / (1 - share)), np.zeros(int(signal.sum()))
    vectors = np.random.default_rng(seed).normal(0, 0.05, (len(weights), factors))
    squares = [np.full_like(x, 1e-8) for x in (np.zeros(1), weights, vectors)]
    begins = np.searchsorted(rows, np.arange(len(toxic) + 1))
    for _ in range(400):
        error = FactorizationMachine(bias, weights, vectors, place).score(terms, begins) - toxic
        sums = np.stack([np.bincount(rows, v[terms], minlength=len(toxic)) for v in vectors.T], axis=1)
        slope = error[rows][:, None] * (sums[rows] - vectors[terms])
        slopes = (
            np.array([error.mean()]),
            np.bincount(terms, error[rows], minlength=len(weights)) / len(toxic) + 1e-5 * weights,
            np.stack([np.bincount(terms, s, minlength=len(weights)) for s in slope.T], axis=1) / len(toxic) + 1e-4 * vectors,
        )
        steps = []
        for square, gradient in zip(squares, slopes, strict=True):
            square += gradient**2
            steps.append(0.2 * gradient / np.sqrt(square))
        bias, weights, vectors = bias - steps[0][0], weights - steps[1], vectors - 0.2 * steps[2]
    clean_part, toxic_part = (min(1.0, most_documents // 2 / totals[k]) for k in (0, 1))
    return FactorizationMachine(float(bias + np.log(clean_part / toxic_part)), weights, vectors, place)


def score_toxicity(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """doc_id and score (0 to 1) of every document, from its whole text; a null text is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = shared.value
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column("text")):
                scores = machine.score(*text_terms(data, offsets, machine.place))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, end - row), pa.array(scores)], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
