"""Ranked lexical search that scores equal documents once.

For a given set of queries a document is fully described by how often it holds each of
their terms, and by its length. Documents that agree in both form a class: they are found
by a hash and confirmed by comparing the term counts themselves. A class is scored once,
and its members then enter the ranking in order of doc_id.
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

_CELLS = 4_000_000  # numbers held at once while scoring


class Queries(NamedTuple):
    """Queries with at least one term: `terms` of each are `codes[begins[i]:begins[i + 1]]`, repeats included."""

    ids: pa.Array
    vocabulary: pa.Array
    codes: np.ndarray
    begins: np.ndarray


def text_terms(texts: pa.Array) -> Iterator[tuple[int, int, pa.Array, np.ndarray]]:
    """Yield (first row, end row, terms, first term of each text) for runs of rows; A-Z are lower-cased."""
    for row, end, data, offsets in text_slices(texts):
        lowered = LOWER[data]
        starts, ends, first = words(lowered, offsets, TERM_BYTES)
        yield row, end, word_strings(lowered, starts, ends, TERM_BYTES), first


def read_queries(rows: pa.Table, key: str, text: str) -> Queries:
    """The terms of a block of queries; rows that share a key are one query."""
    keys = rows.column(key).combine_chunks().dictionary_encode(null_encoding="encode")
    keys = keys.chunk(0) if isinstance(keys, pa.ChunkedArray) else keys
    column = rows.column(text).combine_chunks()
    terms, owners = [], []
    for row, _, found, first in text_terms(column.chunk(0) if isinstance(column, pa.ChunkedArray) else column):
        terms.append(found)
        owners.append(np.repeat(keys.indices.to_numpy()[row : row + len(first) - 1], np.diff(first)))
    encoded = pa.concat_arrays(terms).dictionary_encode()
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    used, begins = np.unique(owner[order], return_index=True)
    return Queries(keys.dictionary.take(pa.array(used)), encoded.dictionary, encoded.indices.to_numpy()[order], begins)


def _bags(vocabulary: pa.Array) -> Callable:
    """Each document's number of terms, and its bag: pairs of a vocabulary code and a count, by code."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, terms, first in text_terms(batch.column("text")):
                codes = pc.index_in(terms, value_set=vocabulary).fill_null(-1).to_numpy().astype(np.int64)
                text = np.repeat(np.arange(end - row), np.diff(first))
                held, counts = np.unique((text * len(vocabulary) + codes)[codes >= 0], return_counts=True)
                pairs = np.stack([held % len(vocabulary), counts], axis=1).astype(np.int32)
                begins = np.searchsorted(held // len(vocabulary), np.arange(end - row + 1)) * 8
                bags = pa.Array.from_buffers(pa.large_binary(), end - row, [None, pa.py_buffer(begins.astype(np.int64)), pa.py_buffer(pairs)])
                sizes = pa.array(np.diff(first).astype(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, end - row), sizes, bags.cast(pa.binary())], names=["doc_id", "n", "bag"])

    return collect


def _pairs(bags: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a column of bags, and the number of pairs of each."""
    column = bags.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data.view(np.int32).reshape(-1, 2), np.diff(offsets) // 8


def _count_documents(terms: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(terms, dtype=np.int64)
        for batch in batches:
            seen += np.bincount(_pairs(batch.column("bag"))[0][:, 0], minlength=terms)
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], names=["code", "df"])

    return count


def _best(owner: np.ndarray, score: np.ndarray, doc: np.ndarray, top: int) -> np.ndarray:
    """Places of each query's `top` best documents."""
    order = np.lexsort((doc, -score, owner))
    sorted_owner = owner[order]
    rank = np.arange(len(order)) - np.searchsorted(sorted_owner, sorted_owner)
    return order[rank < top]


def _score(queries: Queries, weights: np.ndarray, top: int) -> Callable:
    """The best documents of each query among the classes of one task."""
    size = max(1, _CELLS // max(len(weights), len(queries.codes)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bar = np.ones(len(queries.ids), dtype=np.int64)
        owners, scores, docs = (np.zeros(0, dtype=np.int64) for _ in range(3))
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                pairs, sizes = _pairs(part.column("bag"))
                of, code, count = np.repeat(np.arange(part.num_rows), sizes), pairs[:, 0], pairs[:, 1].astype(np.int64)
                gains = np.zeros((len(weights), part.num_rows), dtype=np.int64)
                gains[code, of] = weights[code] * (1_000_000_000 * count // (1000 * count + 12 * part.column("m").to_numpy()[of]))
                totals = np.add.reduceat(gains[queries.codes], queries.begins, axis=0)
                least = bar
                if part.num_rows > top:
                    least = np.maximum(bar, np.partition(totals, -top, axis=1)[:, -top])
                query, found = np.nonzero(totals >= least[:, None])
                members = part.column("members")
                counts = members.value_lengths().to_numpy()
                firsts = np.cumsum(counts) - counts
                times = counts[found]
                place = np.repeat(firsts[found] - (np.cumsum(times) - times), times) + np.arange(times.sum())
                owners = np.concatenate([owners, np.repeat(query, times)])
                scores = np.concatenate([scores, np.repeat(totals[query, found], times)])
                docs = np.concatenate([docs, members.flatten().to_numpy()[place]])
                kept = _best(owners, scores, docs, top)
                owners, scores, docs = owners[kept], scores[kept], docs[kept]
                full = np.flatnonzero(np.bincount(owners, minlength=len(bar)) == top)
                bar[full] = scores[np.searchsorted(owners, full, side="right") - 1]
        yield pa.RecordBatch.from_arrays([queries.ids.take(pa.array(owners)), pa.array(docs), pa.array(scores)], names=["key", "doc_id", "score"])

    return score


def ranked_search(docs: DataFrame, queries: DataFrame, key: str = "item_id", text: str = "text", top: int = 20) -> DataFrame:
    """The `top` documents of each query with a score above 0: key, rank, doc_id, score.

    Terms are runs of digits, letters and characters outside ASCII, with A-Z lower-cased.
    A term weighs more the fewer documents hold it, counts less with each repetition, and
    less in long documents; all is integer arithmetic, so reruns agree. Equal scores are
    ranked by doc_id. A term that a query repeats counts each time.

    Queries are sent to the documents in blocks of bounded size. Of a class of equal
    documents only the `top` smallest ids are moved, so copies never gather in one task.
    Null texts hold no terms, a query without terms finds nothing, repeated queries count
    once, and queries that share a key are one. doc_id must be an integer.
    """
    found = [_search_block(docs, read_queries(rows, key, text), top) for rows in query_blocks(queries, key, text)]
    kind = queries.schema[key].dataType.simpleString()
    if not found:
        return docs.sparkSession.createDataFrame([], f"{key} {kind}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found).withColumnRenamed("key", key)


def _search_block(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    key = docs.sparkSession.createDataFrame(pa.table({"key": queries.ids})).schema["key"].dataType.simpleString()
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if not len(queries.codes):
        return docs.sparkSession.createDataFrame([], f"key {key}, rank int, doc_id long, score long")
    bags = materialize(ids.mapInArrow(_bags(queries.vocabulary), "doc_id long, n long, bag binary"))
    count, length = bags.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    known = bags.select("bag").mapInArrow(_count_documents(len(queries.vocabulary)), "code long, df long").groupBy("code").agg(F.sum("df").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * count + 2) / (2 * F.col("df") + 1))).cast("long")
    table = known.select("code", weight.alias("weight")).toArrow()  # at most one row for each term of the block
    weights = np.zeros(len(queries.vocabulary), dtype=np.int64)
    weights[table.column("code").to_numpy()] = table.column("weight").to_numpy()

    length_part = F.expr(f"75 + (25 * n * {count}L) div {max(length, 1)}L")
    classes = bags.where(F.length("bag") > 0).select("doc_id", "bag", length_part.alias("m")).withColumn("name", F.xxhash64("m", "bag"))
    same = ["name", "m", "bag"]
    first = F.row_number().over(Window.partitionBy(*same).orderBy("doc_id"))
    members = classes.withColumn("_place", first).where(F.col("_place") <= top).groupBy(*same).agg(F.collect_list("doc_id").alias("members"))
    best = members.select("m", "bag", "members").mapInArrow(_score(queries, weights, top), f"key {key}, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= top).select("key", "rank", "doc_id", "score")
