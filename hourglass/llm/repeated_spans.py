"""Removing passages that occur earlier in the corpus, by longest previous factors.

A byte goes when it lies in a string of `min_bytes` bytes that also starts
earlier. Sorting every suffix of the corpus would cost many times its size, so
the work is split:

1. Each window of `min_bytes` bytes is named by the smallest hash among its short
   substrings. Neighbouring windows with the same smallest substring form one
   context. Equal windows always get the same name, wherever they stand.
2. Contexts are sorted by name and content. A context that occurs earlier as a
   whole is a repeat. A context whose name has other contents may repeat in part.
3. Only for those are suffixes sorted. A suffix has a previous factor of
   `min_bytes` bytes when it has an equal neighbour in suffix order (compared over
   `min_bytes` bytes) with a smaller position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.llm.grouping import whole_groups
from hourglass.llm.text_arrays import RollingHash, mix, text_slices
from hourglass.plans.materialize import materialize

NAME_BYTES = 24
_HIGH = np.uint64(0xFFFFFFFF00000000)


class Contexts(NamedTuple):
    """Runs of windows with one smallest substring; starts count from the slice's first byte."""

    starts: np.ndarray
    windows: np.ndarray
    text: np.ndarray
    names: np.ndarray
    contents: np.ndarray
    repeats: np.ndarray  # whether the same text has this content at an earlier start


def contexts(data: np.ndarray, offsets: np.ndarray, min_bytes: int) -> Contexts:
    """Cut every text into contexts. Texts shorter than `min_bytes` have none."""
    rolling = RollingHash(data)
    hashes = rolling.every(NAME_BYTES)
    lowest = (hashes & _HIGH) | np.arange(len(hashes), dtype=np.uint64)
    span, reach = min_bytes - NAME_BYTES + 1, 1
    while reach < span and len(lowest):
        step = min(reach, span - reach)
        lowest = np.minimum(lowest[: max(0, len(lowest) - step)], lowest[step:])
        reach += step
    ends = np.zeros(len(data) + 1, dtype=np.int64)
    filled = np.flatnonzero(np.diff(offsets))
    last_start = np.repeat(offsets[1:][filled] - min_bytes, np.diff(offsets)[filled])
    inside = np.flatnonzero(np.arange(len(lowest)) <= last_start[: len(lowest)])
    at = (lowest[inside] & ~_HIGH).astype(np.int64)
    cuts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]])) if len(at) else ends[:0]
    starts = inside[cuts]
    windows = np.diff(np.append(cuts, len(at)))
    text = np.searchsorted(offsets, starts, side="right") - 1
    contents = rolling.of(starts, starts + windows + min_bytes - 1)
    repeats = np.ones(len(starts), dtype=bool)
    repeats[np.unique(mix(contents + text.astype(np.uint64)), return_index=True)[1]] = False
    return Contexts(starts, windows, text, hashes[at[cuts]], contents, repeats)


def _namer(min_bytes: int) -> Callable:
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, order = (batch.column(c).to_numpy() for c in ("_key", "_order"))
            for first, _, data, offsets in text_slices(batch.column("_text")):
                found = contexts(data, offsets, min_bytes)
                new = ~found.repeats
                text = found.text[new]
                place = (found.starts[new] - offsets[text]) * 256 + found.windows[new]
                columns = [keys[first + text], order[first + text], place, found.names[new].view(np.int64), found.contents[new].view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["_key", "_order", "place", "name", "content"])

    return name


def _cutter(min_bytes: int) -> Callable:
    """The bytes of each context that may repeat in part."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, order = (batch.column(c).to_numpy() for c in ("_key", "_order"))
            wanted = batch.column("partial")
            for first, end, data, offsets in text_slices(batch.column("_text")):
                some = wanted.slice(first, end - first)
                places = some.flatten().to_numpy()
                text = np.repeat(np.arange(end - first), some.value_lengths().fill_null(0).to_numpy())
                starts = places // 256 + offsets[text]
                sizes = places % 256 + min_bytes - 1
                hashes = RollingHash(data).every(NAME_BYTES)
                span = np.arange(min_bytes - NAME_BYTES + 1)
                first_window = hashes[starts[:, None] + span]
                names = np.take_along_axis(first_window, (first_window & _HIGH).argmin(axis=1)[:, None], axis=1)[:, 0] if len(starts) else hashes[:0]
                pieces = [data[s : s + n].tobytes() for s, n in zip(starts, sizes, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[first + text]), pa.array(order[first + text]), pa.array(places // 256), pa.array(names.view(np.int64)), pa.array(pieces, pa.binary())],
                    names=["_key", "_order", "start", "name", "piece"],
                )

    return cut


def previous_factors(suffixes: np.ndarray, order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether each suffix has an equal one at a smaller (order, start).

    `suffixes` are cut to the length that matters, so a longest previous factor
    reaches it exactly when the neighbours in suffix order are equal. Ties in suffix
    order stand by position: the first of a run is its smallest position.
    """
    position = np.lexsort((starts, order))
    sorted_by = position[np.argsort(suffixes[position], kind="stable")]
    ranked = suffixes[sorted_by]
    new_run = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    first = sorted_by[np.maximum.accumulate(np.where(new_run, np.arange(len(ranked)), 0))]
    out = np.zeros(len(suffixes), dtype=bool)
    out[sorted_by] = (order[first] < order[sorted_by]) | (starts[first] < starts[sorted_by])
    return out


def _matcher(min_bytes: int) -> Callable:
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(batches, "name"):
            pieces = table.column("piece").to_pylist()
            sizes = np.array([len(p) for p in pieces])
            windows = sizes - min_bytes + 1
            row = np.repeat(np.arange(len(pieces)), windows)
            shift = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
            every = np.lib.stride_tricks.sliding_window_view(data, min_bytes)
            suffixes = every[np.repeat(np.cumsum(sizes) - sizes, windows) + shift].view(f"S{min_bytes}")[:, 0]
            starts = table.column("start").to_numpy()[row] + shift
            again = np.flatnonzero(previous_factors(suffixes, table.column("_order").to_numpy()[row], starts))
            runs = np.flatnonzero(np.concatenate([[True], (np.diff(again) != 1) | (np.diff(row[again]) != 0)])) if len(again) else again
            lengths = np.diff(np.append(runs, len(again))) + min_bytes - 1
            begins = again[runs]
            keys = table.column("_key").to_numpy()[row[begins]]
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(starts[begins] * 2**16 + lengths)], names=["_key", "span"])

    return match


def _remover(min_bytes: int) -> Callable:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, spans = [], [], []
            for first, end, data, offsets in text_slices(batch.column("_text")):
                own = contexts(data, offsets, min_bytes)
                starts, sizes = [own.starts[own.repeats]], [own.windows[own.repeats] + min_bytes - 1]
                for name, unit, added in (("whole", 256, min_bytes - 1), ("spans", 2**16, 0)):
                    lists = batch.column(name).slice(first, end - first)
                    packed = lists.flatten().to_numpy()
                    text = np.repeat(np.arange(end - first), lists.value_lengths().fill_null(0).to_numpy())
                    starts.append(packed // unit + offsets[text])
                    sizes.append(packed % unit + added)
                begin = np.concatenate(starts).astype(np.int64)
                close = begin + np.concatenate(sizes).astype(np.int64)
                depth = np.bincount(begin, minlength=len(data) + 1) - np.bincount(close, minlength=len(data) + 1)
                gone = np.cumsum(depth)[:-1] > 0
                opens = gone.copy()
                opens[1:] &= ~gone[:-1] | np.isin(np.arange(1, len(data)), offsets, assume_unique=False) if len(data) else False
                totals, runs = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, opens))
                removed.append(np.diff(totals))
                spans.append(np.diff(runs))
                rest = data[~gone].tobytes()
                edges = offsets - totals
                kept += [rest[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
            if kept:
                columns = [batch.column("others"), pa.array(kept, pa.binary()), pa.array(np.concatenate(removed)), pa.array(np.concatenate(spans))]
                yield pa.RecordBatch.from_arrays(columns, names=["others", "kept", "n_removed", "n_spans"])

    return remove


def remove_repeated_spans(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Every document's columns but the text, as struct `others`, with what is left of its text.

    `kept` holds the remaining bytes of the text in UTF-8, `n_removed` the number of
    bytes removed and `n_spans` the number of maximal removed runs. Earlier means a
    smaller doc_id, or the same doc_id and a smaller start; documents without a doc_id
    come last. Strings are judged on the input, not on what is left. A null text is
    empty. Rows that repeat a doc_id keep what only they share at equal starts.
    `min_bytes` must lie between 32 and 250.
    """
    if not 32 <= min_bytes <= 250:
        raise ValueError("min_bytes must lie between 32 and 250")
    others = [c for c in docs.columns if c != "text"]
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("_key"), number.alias("_order"), F.col("text").alias("_text"), F.struct(*others).alias("others"))
    named = keyed.select("_key", "_order", "_text").mapInArrow(_namer(min_bytes), "_key long, _order long, place long, name long, content long")
    by_name = Window.partitionBy("name")
    place = F.struct("_order", F.expr("place div 256"))
    first = F.min(place).over(Window.partitionBy("name", "content").orderBy("_order", "place"))
    judged = named.select(
        "_key", "place", (place > first).alias("again"), (F.min("content").over(by_name) != F.max("content").over(by_name)).alias("varies")
    ).where("again or varies")
    flags = materialize(
        judged.groupBy("_key").agg(
            F.collect_set(F.when(F.col("again"), F.col("place"))).alias("whole"), F.collect_set(F.when(~F.col("again"), F.col("place"))).alias("partial")
        )
    )
    # Both uses of the texts join on the same key with the same columns, so their shuffle is done once.
    suspects = keyed.join(flags.select("_key", "partial"), "_key", "left").where("size(partial) > 0")
    pieces = suspects.mapInArrow(_cutter(min_bytes), "_key long, _order long, start long, name long, piece binary")
    spans = pieces.repartition("name").sortWithinPartitions("name").mapInArrow(_matcher(min_bytes), "_key long, span long")
    spans = spans.groupBy("_key").agg(F.collect_set("span").alias("spans"))
    judged = keyed.join(flags.select("_key", "whole"), "_key", "left").join(spans, "_key", "left")
    others_type = keyed.schema["others"].dataType.simpleString()
    return judged.mapInArrow(_remover(min_bytes), f"others {others_type}, kept binary, n_removed long, n_spans long")
