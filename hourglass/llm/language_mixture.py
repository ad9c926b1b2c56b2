"""Which languages a text is written in, and in what proportions.

A text is taken as words drawn from several languages. The likelihood of a word in
a language comes from its byte trigrams and the word itself. Expectation-
maximisation estimates the proportions; a language stays in the mixture only if the
likelihood it adds is worth its parameter. A background component, under which every
feature is equally likely, takes the words that none of these languages explains.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.text_arrays import LOWER, RollingHash, text_slices, words

UNDETERMINED = "und"
_BITS = 16
_PREDICTED_BYTES = 1_000_000  # texts judged at once; each of their words has a number for every language
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[65:91] = _LETTERS[97:123] = True


class LanguageModel(NamedTuple):
    """Log-probabilities of hashed features; a row for each language."""

    languages: list[str]
    scores: np.ndarray


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words (starts, ends, first of each text) and hashed features: by position for trigrams, by word for words."""
    lowered = LOWER[data]
    starts, ends, first = words(lowered, offsets)
    rolling = RollingHash(lowered)
    trigrams = (rolling.every(3) >> np.uint64(64 - _BITS)).astype(np.int64)
    whole = (rolling.of(starts, ends) >> np.uint64(64 - _BITS)).astype(np.int64) + (1 << _BITS)
    return starts, ends, first, trigrams, whole


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch.column("lang").to_pylist()
        for row, _, data, offsets in text_slices(batch.column("text")):
            starts, ends, first, trigrams, whole = _features(data, offsets)
            inside = np.zeros(len(data) + 1, dtype=np.int64)
            long = ends - starts >= 3
            inside[starts[long]] += 1
            inside[ends[long] - 2] -= 1
            inside = np.cumsum(inside)[: len(trigrams)] > 0
            for i in range(len(offsets) - 1):
                seen = counts.setdefault(languages[row + i], np.zeros(2 << _BITS, dtype=np.int64))
                here = slice(offsets[i], max(offsets[i], offsets[i + 1] - 2))
                np.add.at(seen, trigrams[here][inside[here]], 1)
                np.add.at(seen, whole[first[i] : first[i + 1]], 1)
    for language, seen in counts.items():
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(some)), pa.array(some), pa.array(seen[some])], names=["lang", "feature", "n"])


def fit_languages(labelled: DataFrame, most_documents: int = 8000) -> LanguageModel:
    """Learn every language in `lang`, each from the texts of about `most_documents` labelled documents.

    A language with no more documents than that is learned from all of them, another from
    those with the smallest hashes, so a rare language is learned in a corpus of any size.
    The model has 2 ** 17 numbers for each language, whatever the size of the corpus.
    """
    known = labelled.where("lang is not null and text is not null and doc_id is not null")
    known = known.select("lang", "text", (F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5).alias("_place"))
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("_size"), F.min("_place").alias("_first"))
    bars = sizes.select("lang", F.greatest("_first", F.lit(float(most_documents)) / F.col("_size")).alias("_bar"))
    sample = known.join(F.broadcast(bars), "lang").where("_place <= _bar").select("lang", "text")
    rows = sample.mapInArrow(_count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    found = rows.groupBy("lang").agg(F.collect_list(F.struct("feature", "n")).alias("features")).orderBy("lang").toArrow()
    languages = found.column("lang").to_pylist()
    scores = np.zeros((len(languages), 2 << _BITS))
    for k, features in enumerate(found.column("features")):
        scores[k, features.values.field("feature").to_numpy()] = features.values.field("n").to_numpy()
    for part in (slice(0, 1 << _BITS), slice(1 << _BITS, None)):
        share = scores[:, part] / np.maximum(scores[:, part].sum(axis=1, keepdims=True), 1)
        scores[:, part] = np.log(share + 1e-6)
    return LanguageModel(languages, scores.astype(np.float32))


def _mixtures(likelihood: np.ndarray, begins: np.ndarray, active: np.ndarray, passes: int) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation for many texts at once: proportions and log-likelihoods.

    `likelihood` has a row for each word, `begins` each text's first word, `active`
    the languages that each text may use.
    """
    sizes = np.diff(np.append(begins, len(likelihood)))
    shares = active / active.sum(axis=1, keepdims=True)
    for _ in range(passes):
        weighted = likelihood * np.repeat(shares, sizes, axis=0)
        weighted /= np.maximum(weighted.sum(axis=1, keepdims=True), 1e-300)
        shares = np.add.reduceat(weighted, begins, axis=0) / sizes[:, None]
    total = (likelihood * np.repeat(shares, sizes, axis=0)).sum(axis=1)
    return shares, np.add.reduceat(np.log(np.maximum(total, 1e-300)), begins)


def select_languages(logs: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Proportions of each text's best language set by penalised likelihood.

    Starts from all languages and drops the weakest one at a time; each language kept
    costs half the logarithm of the number of words, doubled for the words' shared trigrams.
    """
    likelihood = np.exp(logs - logs.max(axis=1, keepdims=True))
    sizes = np.diff(np.append(begins, len(logs)))
    active = np.ones((len(begins), logs.shape[1]))
    best, best_score = np.zeros_like(active), np.full(len(begins), -np.inf)
    for count in range(logs.shape[1], 0, -1):
        shares, fit = _mixtures(likelihood, begins, active, passes=6 if count > 1 else 1)
        score = fit - (count - 1) * np.log(sizes + 1)
        better = score >= best_score
        best[better], best_score[better] = shares[better], score[better]
        weakest = np.where(active > 0, shares, np.inf).argmin(axis=1)
        active[np.arange(len(begins)), weakest] = 0
    return best


def known_share(logs: np.ndarray, background: np.ndarray, begins: np.ndarray, shares: np.ndarray, passes: int = 8) -> np.ndarray:
    """The share of each text's words that its languages explain better than the background does."""
    sizes = np.diff(np.append(begins, len(logs)))
    top = np.maximum(logs.max(axis=1), background)
    mixed = np.zeros(len(logs))
    for k in range(logs.shape[1]):
        mixed += np.exp(logs[:, k] - top) * np.repeat(shares[:, k], sizes)
    chance = np.exp(background - top)
    known = np.full(len(begins), 0.5)
    for _ in range(passes):
        spread = np.repeat(known, sizes)
        explained = spread * mixed
        known = np.add.reduceat(explained / np.maximum(explained + (1 - spread) * chance, 1e-300), begins) / sizes
    return known


def _has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    found = np.diff(np.concatenate([[0], np.cumsum(_LETTERS[data])])[offsets]) > 0
    for i in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[i] = any(map(str.isalpha, data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "replace")))
    return found


def _predictor(model: LanguageModel) -> Callable:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column("text"), _PREDICTED_BYTES):
                starts, ends, first, trigrams, whole = _features(data, offsets)
                shares, known = np.zeros((end - row, len(model.languages))), np.zeros(end - row)
                usable = np.flatnonzero(_has_letter(data, offsets) & (np.diff(first) > 0))
                if len(usable) and model.languages:
                    logs = np.empty((len(starts), len(model.languages)))
                    last = np.maximum(starts, ends - 2)
                    for k, scores in enumerate(model.scores):
                        sums = np.concatenate([[0.0], np.cumsum(scores[trigrams], dtype=np.float64), [0.0, 0.0]])
                        logs[:, k] = np.where(last > starts, sums[last] - sums[starts], 0) + scores[whole]
                    held = np.repeat(np.isin(np.arange(end - row), usable), np.diff(first))
                    sizes = np.diff(first)[usable]
                    begins, logs = np.cumsum(sizes) - sizes, logs[held]
                    shares[usable] = select_languages(logs, begins)
                    features = 1 + np.maximum(ends - starts - 2, 0)[held]
                    known[usable] = known_share(logs, -_BITS * np.log(2) * features, begins, shares[usable])
                top = shares.argmax(axis=1) if model.languages else np.zeros(end - row, int)
                score = shares.max(axis=1) if model.languages else np.zeros(end - row)
                names = [model.languages[t] if ok else UNDETERMINED for t, ok in zip(top, score > 0, strict=True)]
                mixture = [[(model.languages[k], s[k]) for k in np.flatnonzero(s)] for s in shares]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("others").slice(row, end - row),
                        batch.column("text").slice(row, end - row),
                        pa.array(names, pa.string()),
                        pa.array(np.minimum(score, 1.0)),
                        pa.array(mixture, pa.map_(pa.string(), pa.float64())),
                        pa.array(known),
                    ],
                    names=["others", "text", "language", "share", "mixture", "known"],
                )

    return predict


def detect_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Every document as `others` (a struct of its columns but the text) and `text`, with its languages.

    `language` is the one with the largest share of the words, `share` that share, and
    `mixture` maps each language of the text to its share. `known` is the share of words that
    these languages explain; it is near 0 for a text in a language that was not learned. A text
    that is null or has no letter, and any text if the model knows no language, is `und` with
    share and `known` 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _predictor(shared.value)(batches)

    rows = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("others"), "text")
    kind = rows.schema["others"].dataType.simpleString()
    return rows.mapInArrow(predict, f"others {kind}, text string, language string, share double, mixture map<string,double>, known double")
