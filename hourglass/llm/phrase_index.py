"""A positional inverted index of the training texts, searched for passages of benchmark items.

The index is cut into segments of documents. A segment holds, for each of its terms, the
sorted positions at which the term stands. A phrase occurs where the lists of its terms,
each moved back by the term's place in the phrase, have a position in common. The shortest
list is taken first, so a phrase costs as much as its rarest term. Segments are searched
independently, wherever they are stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.llm.query_blocks import query_blocks
from hourglass.llm.text_arrays import LOWER, TERM_BYTES, text_slices, word_strings, words
from hourglass.plans.materialize import materialize

SEGMENT_BYTES = 2_000_000
POSTINGS = 1_000_000  # occurrences followed at once; one term's list may be longer
GAP = 64  # unused positions between two documents, so that no match reaches from one into the next
_SEGMENT = "doc_ids array<long>, sizes array<int>, terms array<string>, counts array<int>, positions binary"


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column("text"), SEGMENT_BYTES):
            lowered = LOWER[data]
            starts, ends, first = words(lowered, offsets, TERM_BYTES)
            terms = word_strings(lowered, starts, ends, TERM_BYTES).dictionary_encode()
            codes, sizes = terms.indices.to_numpy(), np.diff(first)
            order = np.argsort(codes, kind="stable")
            positions = (np.arange(len(codes)) + GAP * np.repeat(np.arange(end - row), sizes))[order]
            lists = (
                batch.column("doc_id").slice(row, end - row),
                pa.array(sizes.astype(np.int32)),
                terms.dictionary.cast(pa.string()),
                pa.array(np.bincount(codes, minlength=len(terms.dictionary)).astype(np.int32)),
            )
            columns = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in lists]
            columns.append(pa.array([positions.astype(np.int32).tobytes()], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_ids", "sizes", "terms", "counts", "positions"])


def index_documents(docs: DataFrame) -> DataFrame:
    """Write the index of every whole text and return it, one row for each segment.

    Terms are runs of digits, letters and characters outside ASCII, with A-Z lower-cased. A
    null text has none. doc_id must be an integer; rows that repeat one are kept. Each
    segment is a row group of its own, so neither writing nor reading holds several of them.
    """
    segments = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_index, _SEGMENT)
    return materialize(segments, {"parquet.block.row.count.limit": "1"})


def document_sizes(index: DataFrame) -> DataFrame:
    """doc_id and n_words of every indexed document."""
    return index.select(F.explode(F.arrays_zip("doc_ids", "sizes")).alias("d")).select(F.col("d.doc_ids").alias("doc_id"), F.col("d.sizes").cast("long").alias("n_words"))


class Windows(NamedTuple):
    """Runs of words to look for: a row of vocabulary codes for each, -1 after its last word."""

    ids: pa.Array
    owner: np.ndarray
    vocabulary: pa.Array
    codes: np.ndarray


def read_windows(rows: pa.Table, key: str, text: str, size: int) -> Windows:
    """Every run of `size` words of each text; a shorter text is one run, a text without words none."""
    column = rows.column(text).combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    found, firsts = [], [np.zeros(1, dtype=np.int64)]
    for _, _, data, offsets in text_slices(column):
        lowered = LOWER[data]
        starts, ends, first = words(lowered, offsets, TERM_BYTES)
        found.append(word_strings(lowered, starts, ends, TERM_BYTES))
        firsts.append(first[1:] + firsts[-1][-1])
    terms, first = pa.concat_arrays(found).dictionary_encode(), np.concatenate(firsts)
    counts = np.diff(first)
    runs = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    owner = np.repeat(np.arange(len(counts)), runs)
    begin = first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    at = begin[:, None] + np.arange(size)
    codes = np.where(at < first[owner + 1][:, None], np.append(terms.indices.to_numpy(), -1)[np.minimum(at, len(terms))], -1)
    keys = rows.column(key).combine_chunks()
    return Windows(keys.chunk(0) if isinstance(keys, pa.ChunkedArray) else keys, owner, terms.dictionary, codes)


class _Segment:
    """The posting lists of one segment, as one sorted array of term * span + position."""

    def __init__(self, row: pa.RecordBatch, vocabulary: pa.Array, width: int):
        counts, sizes = (row.column(name).flatten().to_numpy().astype(np.int64) for name in ("counts", "sizes"))
        positions = np.frombuffer(row.column("positions")[0].as_buffer(), dtype=np.int32)
        self.span = int(positions.max(initial=0)) + width + GAP + 1
        self.postings = np.repeat(np.arange(len(counts)), counts) * self.span + positions
        self.begins = np.append(np.cumsum(counts) - counts, len(positions))
        place = pc.index_in(vocabulary, value_set=row.column("terms").flatten().cast(vocabulary.type))
        self.place = place.fill_null(-1).to_numpy().astype(np.int64)  # 32 bits do not hold term * span
        self.doc_ids = row.column("doc_ids").flatten().to_numpy()
        self.documents, self.sizes = np.cumsum(sizes) - sizes + GAP * np.arange(len(sizes)), sizes

    def distance(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """How far the next occurrence of each term lies from the given position; very far if there is none."""
        wanted = terms * self.span + positions
        return np.append(self.postings, 2**62)[np.searchsorted(self.postings, wanted)] - wanted

    def matches(self, codes: np.ndarray, near: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows that occur, their first positions, and a position inside each occurrence that holds a word."""
        held = np.flatnonzero(((codes < 0) | (self.place[codes] >= 0)).all(axis=1))
        terms = np.where(codes[held] >= 0, self.place[codes[held]], -2)
        lengths = np.where(terms >= 0, np.diff(self.begins)[terms], 2**62)
        by_rarity = np.argsort(lengths, axis=1, kind="stable")
        blocks = np.cumsum(lengths[np.arange(len(held)), by_rarity[:, 0]]) // (POSTINGS // (near or 1))
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1), len(held)]
        found = []
        for begin, end in zip(cuts, cuts[1:]):
            row, start, inside = self._follow(terms[begin:end], by_rarity[begin:end], near)
            found.append((held[begin:end][row], start, inside))
        return tuple(np.concatenate(column) for column in zip(*found, strict=True))

    def _follow(self, terms: np.ndarray, by_rarity: np.ndarray, near: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The occurrences of each row's rarest term around which its other terms stand as well."""
        rarest = by_rarity[:, 0]
        first = terms[np.arange(len(terms)), rarest]
        times = np.diff(self.begins)[first]
        row = np.repeat(np.arange(len(terms)), times)
        posting = np.repeat(self.begins[first] - (np.cumsum(times) - times), times) + np.arange(len(row))
        inside = self.postings[posting] % self.span
        if near is None:
            start = inside - rarest[row]
        else:
            start = (inside[:, None] - np.arange(near)).reshape(-1)
            row, inside = np.repeat(row, near), np.repeat(inside, near)
        for k in range(1, terms.shape[1]):
            column = by_rarity[row, k]
            term = terms[row, column]
            far = self.distance(term, start + column if near is None else start)
            right = (term < 0) | (far <= (0 if near is None else near - 1))
            row, start, inside = row[right], start[right], inside[right]
        return row, start, inside


def _search(windows: Windows, near: int | None) -> Callable:
    """Matches of one block of windows in each segment, joined where they overlap or touch."""
    lengths = (windows.codes >= 0).sum(axis=1) if near is None else np.full(len(windows.codes), near)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                segment = _Segment(batch.slice(at, 1), windows.vocabulary, windows.codes.shape[1])
                window, start, inside = segment.matches(windows.codes, near)
                doc = np.searchsorted(segment.documents, inside, side="right") - 1
                end = np.minimum(start + lengths[window] - segment.documents[doc], segment.sizes[doc])
                start, owner = np.maximum(start - segment.documents[doc], 0), windows.owner[window]
                order = np.lexsort((start, owner, doc))
                doc, owner, start, end = doc[order], owner[order], start[order], end[order]
                new = np.ones(len(doc) + 1, dtype=bool)
                new[1:-1] = (doc[1:] != doc[:-1]) | (owner[1:] != owner[:-1]) | (start[1:] > end[:-1])
                first, last = np.flatnonzero(new)[:-1], np.flatnonzero(new)[1:] - 1
                columns = [pa.array(segment.doc_ids[doc[first]]), windows.ids.take(pa.array(owner[first])), pa.array(start[first]), pa.array(end[last])]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "key", "first_word", "end_word"])

    return search


def find_passages(index: DataFrame, items: DataFrame, key: str = "item_id", text: str = "text", window: int = 10, near: int | None = None) -> DataFrame:
    """Where documents hold runs of `window` words of an item: doc_id, key, first_word, end_word.

    An item with fewer words is one run; one without words is never found. By default the
    run must occur word for word. With `near`, its words may stand in any order among that
    many consecutive words of the document (at most 64); a word that the run repeats need
    occur only once. Words are counted from 0, `end_word` is the one after the last, and
    matches of one item that overlap or touch are one row. Items are sent to the index in
    blocks of bounded size; repeated items count once.
    """
    if near is not None and not window <= near <= GAP:
        raise ValueError(f"near must lie between window and {GAP}")
    kind = items.schema[key].dataType.simpleString()
    found = [
        index.mapInArrow(_search(read_windows(rows, key, text, window), near), f"doc_id long, key {kind}, first_word long, end_word long")
        for rows in query_blocks(items, key, text)
    ]
    empty = index.sparkSession.createDataFrame([], f"doc_id long, key {kind}, first_word long, end_word long")
    return reduce(DataFrame.unionByName, found or [empty]).withColumnRenamed("key", key)


def contamination(index: DataFrame, passages: DataFrame, key: str = "item_id") -> DataFrame:
    """Each indexed document with n_words, n_hit (words inside any passage) and `items`, the keys found as sorted strings.

    A word inside several passages is counted once. Rows that repeat a doc_id are judged by
    the passages of all of them.
    """
    before = Window.partitionBy("doc_id").orderBy("first_word", "end_word").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("first_word", F.coalesce(F.max("end_word").over(before), F.lit(0)))
    hits = passages.distinct().withColumn("new", F.greatest(F.col("end_word") - reached, F.lit(0)))
    hits = hits.groupBy("doc_id").agg(F.sum("new").alias("n_hit"), F.array_sort(F.collect_set(F.col(key).cast("string"))).alias("items"))
    joined = document_sizes(index).join(hits, "doc_id", "left")
    return joined.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
