"""Phrases whose words stand together more often than chance, from counts of all phrases.

Counting works on the suffixes of all word sequences, cut to the longest phrase wanted. A
first pass counts how many suffixes begin with each prefix. Prefixes are then put into
groups that fit a memory budget; a prefix too large for one is extended by its next word.
Each group's suffixes meet in one task, which builds their tree on its own and reads the
count of every phrase from the totals of its leaves.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.llm.grouping import whole_groups
from hourglass.llm.text_arrays import LOWER, RollingHash, mix, text_slices, word_strings, words
from hourglass.plans.materialize import materialize

UNKNOWN_LANGUAGE = "und"
_SLOTS = 16  # bits of a prefix's place in the table of prefix sizes
_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?", 10, 11, 12, 13]] = True
_INSIDE = ~_BREAKS
_INSIDE[[9, 32]] = False


def _sequences(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[str]]]:
    """Yield (bytes, starts, ends, piece of each word, language of each word, languages) for slices of texts."""
    encoded = batch.column("lang").dictionary_encode()
    languages = encoded.dictionary.to_pylist()
    for row, end, data, offsets in text_slices(batch.column("text")):
        lowered = LOWER[data]
        starts, ends, first = words(lowered, offsets, _INSIDE)
        text = np.repeat(np.arange(end - row), np.diff(first))
        pieces = np.cumsum(_BREAKS[lowered])[starts] + text
        yield lowered, starts, ends, pieces, encoded.indices.to_numpy()[row + text], languages


def _prefixes(lowered: np.ndarray, starts: np.ndarray, ends: np.ndarray, pieces: np.ndarray, language: np.ndarray, languages: list[str], depth: int) -> list[np.ndarray]:
    """A hash of the first 1 to `depth` words of every suffix, its language included."""
    names = np.array([zlib.crc32(name.encode()) for name in languages], dtype=np.uint64)
    hashes = RollingHash(lowered).of(starts, ends)
    found, prefix = [], names[language]
    for k in range(depth):
        following = np.zeros(len(starts), dtype=np.uint64)
        here = np.flatnonzero(pieces[k:] == pieces[: len(pieces) - k])
        following[here] = hashes[here + k]
        prefix = mix(prefix * np.uint64(3) + following + np.uint64(1))
        found.append(prefix)
    return found


def _slot(prefix: np.ndarray) -> np.ndarray:
    return (prefix >> np.uint64(64 - _SLOTS)).astype(np.int64)


def _measure(depth: int) -> Callable:
    """Words of each language (depth 0), and suffixes by slot of their prefix of each depth."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros((depth, 1 << _SLOTS), dtype=np.int64)
        totals: dict[str, int] = {}
        for batch in batches:
            for part in _sequences(batch):
                for k, prefix in enumerate(_prefixes(*part, depth)):
                    sizes[k] += np.bincount(_slot(prefix), minlength=1 << _SLOTS)
                for name, count in zip(part[5], np.bincount(part[4], minlength=len(part[5])), strict=True):
                    totals[name] = totals.get(name, 0) + int(count)
        level, slot = np.nonzero(sizes)
        columns = ([None] * len(slot) + [*totals], np.append(level + 1, np.zeros(len(totals), int)), np.append(slot, np.zeros(len(totals), int)), np.append(sizes[level, slot], [*totals.values()]))
        kinds = (pa.string(), pa.int32(), pa.int32(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["lang", "depth", "slot", "n"])

    return measure


def _deal(large: np.ndarray, groups: int) -> Callable:
    """Each slice's distinct suffixes with their counts: a row for each group, language and prefix depth.

    A suffix goes to the group of its shortest prefix that is not `large`. Suffixes are
    written one in a line, so that a row costs little more than its text.
    """
    depth = len(large)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _sequences(batch):
                lowered, starts, ends, pieces, language, languages = part
                if not len(starts):
                    continue
                prefixes = _prefixes(*part, depth)
                level, chosen = np.full(len(starts), depth), prefixes[-1]
                for k in range(depth - 2, -1, -1):
                    small = ~large[k][_slot(prefixes[k])]
                    level, chosen = np.where(small, k + 1, level), np.where(small, prefixes[k], chosen)
                place = ((chosen % np.uint64(groups)).astype(np.int64) * len(languages) + language) * depth + level - 1
                terms = word_strings(lowered, starts, ends, _INSIDE).dictionary_encode()
                grid = np.zeros((len(starts), depth), dtype=np.int64)  # words of each suffix; 0 behind its piece's end
                for k in range(depth):
                    here = np.flatnonzero(pieces[k:] == pieces[: len(pieces) - k])
                    grid[here, k] = terms.indices.to_numpy()[here + k] + 1
                order = np.lexsort((prefixes[-1], place))
                grid, place = grid[order], place[order]
                new = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (grid[1:] != grid[:-1]).any(axis=1)))
                counts = np.diff(np.append(new, len(order))).astype(np.int32)
                grid, place = grid[new], place[new]
                lines = _joined(terms.dictionary, grid, "\n")
                runs = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
                edges, place = np.append(runs, len(place)), place[runs]
                ends_of_lines = np.frombuffer(lines.buffers()[1], dtype=np.int64)[edges]
                text = pa.Array.from_buffers(pa.large_string(), len(runs), [None, pa.py_buffer(ends_of_lines), lines.buffers()[2]])
                packed = pa.Array.from_buffers(pa.large_binary(), len(runs), [None, pa.py_buffer(edges * 4), pa.py_buffer(counts)])
                columns = [
                    pa.array((place // depth // len(languages)).astype(np.int32)),
                    pa.array(languages, pa.string()).take(pa.array(place // depth % len(languages))),
                    pa.array((place % depth + 1).astype(np.int32)),
                    text.cast(pa.string()),
                    packed.cast(pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["group", "lang", "depth", "suffixes", "counts"])

    return deal


def _joined(dictionary: pa.Array, grid: np.ndarray, *last: str) -> pa.Array:
    """The words of each row of codes (from 1; 0 is none), with a space between two, and `last` behind them."""
    columns = [dictionary.take(pa.array(np.maximum(c - 1, 0), mask=c == 0)) for c in grid.T]
    ends = [pa.scalar(x, pa.large_string()) for x in last]
    return pc.binary_join_element_wise(*columns, *ends, pa.scalar(" ", pa.large_string()), null_handling="skip")


def _trees(depth: int, least: int) -> Callable:
    """Build each group's suffix tree and yield its phrases with their counts.

    A phrase whose suffixes all lie in the group is left out below `least`; the count of one
    that is shorter than its group's prefix is a part, to be added up.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, "group"):
            for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
                group = table.slice(begin, end - begin).combine_chunks().to_batches()[0]
                for _, _, data, offsets in text_slices(group.column("suffixes"), 2**62):
                    yield tree(group, data, offsets)

    def tree(group: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        packed = group.column("counts").to_pylist()
        counts = np.frombuffer(b"".join(packed), dtype=np.int32)
        suffixes = np.array([len(p) // 4 for p in packed])
        languages = group.column("lang").dictionary_encode()
        prefix = np.repeat(group.column("depth").to_numpy(), suffixes)
        starts, ends, _ = words(data, offsets, _INSIDE)
        terms = word_strings(data, starts, ends, _INSIDE).dictionary_encode()
        line = np.cumsum(data == 10)[starts]
        grid = np.zeros((len(counts), depth), dtype=np.int64)
        grid[line, np.arange(len(line)) - np.searchsorted(line, line)] = terms.indices.to_numpy() + 1

        node, levels = np.repeat(languages.indices.to_numpy().astype(np.int64), suffixes), []
        for k in range(depth):
            keys, first, below = np.unique(node * (len(terms.dictionary) + 1) + grid[:, k], return_index=True, return_inverse=True)
            levels.append((first, node[first], len(keys)))
            node = below
        totals = np.bincount(node, counts).astype(np.int64)  # of the leaves
        found = []
        for k in range(depth - 1, -1, -1):
            first, parents, _ = levels[k]
            kept = (grid[first, k] > 0) & ((totals >= least) | (prefix[first] > k + 1))
            of = np.repeat(languages.indices.to_numpy(), suffixes)[first[kept]]
            phrases = _joined(terms.dictionary, grid[first[kept], : k + 1])
            found.append((languages.dictionary.take(pa.array(of)), pa.array(np.full(len(of), k + 1, dtype=np.int32)), phrases.cast(pa.string()), pa.array(totals[kept])))
            totals = np.bincount(parents, totals).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in zip(*found, strict=True)], names=["lang", "words", "phrase", "n"])

    return build


def phrase_counts(docs: DataFrame, most_words: int = 3, least: int = 10, group_suffixes: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """How often each phrase of up to `most_words` words occurs in each language, and each language's words.

    Returns (lang, words, phrase, n) for phrases found `least` times or more, and (lang, n).
    Texts are lower-cased in A-Z and cut into pieces at . , ; : ! ? and line ends; words are
    what spaces and tabs separate in a piece, and phrases do not reach over its end. A null
    text is empty, a null language `und`. `group_suffixes` is the memory budget of a task.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    measured = materialize(texts.mapInArrow(_measure(most_words), "lang string, depth int, slot int, n long"))
    totals = measured.where("depth = 0").groupBy("lang").agg(F.sum("n").alias("n")).where("n > 0")
    prefixes = measured.where("depth > 0").groupBy("depth", "slot").agg(F.sum("n").alias("n"))
    sizes = prefixes.toArrow()  # at most 2 ** 16 rows for each depth
    level, slot, size = (sizes.column(c).to_numpy() for c in ("depth", "slot", "n"))
    groups = max(1, -(-int(size[level == 1].sum()) // group_suffixes))
    large = np.zeros((most_words, 1 << _SLOTS), dtype=bool)
    large[level - 1, slot] = size > max(1, group_suffixes // 8)
    suffixes = texts.mapInArrow(_deal(large, groups), "group int, lang string, depth int, suffixes string, counts binary")
    grouped = suffixes.repartition(groups, "group").sortWithinPartitions("group")
    parts = grouped.mapInArrow(_trees(most_words, least), "lang string, words int, phrase string, n long")
    counts = parts.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return materialize(counts), totals


def collocations(docs: DataFrame, most_words: int = 3, least: int = 10, top: int = 2000) -> DataFrame:
    """The `top` phrases of 2 to `most_words` words of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase found a times is cut in two parts, found l and r times; its score is
    a * a / (l * r) in millionths, rounded down, at the cut where that is lowest (the first of
    equals). A phrase is left out if a longer one contains it and is found at least half as
    often. n counts the words of the language. See `phrase_counts` for what a phrase is.
    """
    counts, totals = phrase_counts(docs, most_words, least)
    candidates = counts.where("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"))
    cut = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cut = cut.withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    cut = cut.withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    score = F.expr("(cast(1000000 as decimal(7,0)) * cast(a as decimal(15,0)) * cast(a as decimal(15,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    lowest = (
        cut.join(left, ["lang", "first"])
        .join(right, ["lang", "rest"])
        .groupBy("lang", "words", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    inner = F.expr(
        "flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), s -> array_join(slice(split(phrase, ' '), s, m), ' '))))"
    )
    longer = candidates.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("_longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("_longer").alias("_longer"))
    kept = lowest.join(longer, ["lang", "phrase"], "left").where("_longer is null or 100 * _longer < 50 * a")
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))  # the best of each part first, so that no task sorts a whole language
    best = kept.withColumn("_place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("_place") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
