"""Quality rules as a ledger: every rule is judged once, policies are applied afterwards.

The ledger holds a document's measurements and one bit for each failed rule. A
policy is a named set of rules, so a new version, or a look at what one rule costs,
needs no second pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm.text_arrays import RollingHash, mix, shingles, text_slices, words

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

#: Rule name to failure condition; a rule's bit is its place here, so new rules go last.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
}

#: Versioned policies: a document is kept when it fails none of their rules.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "2026-1": ("few_words", "repeated_words", "symbols", "repeated_lines"),
    "2026-2": tuple(RULES),
}


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_slices(batch.column("text")):
            starts, ends, word_at = words(data, offsets)
            rolling = RollingHash(data)

            def total(marks: np.ndarray, offsets: np.ndarray = offsets) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])

            inside = np.zeros(len(data) + 1, dtype=np.int32)
            inside[starts] += 1
            inside[ends] -= 1
            in_word = np.cumsum(inside[:-1]) > 0
            in_word[starts] = True

            runs, begins = shingles(rolling.of(starts, ends), word_at, 3)
            text = np.repeat(np.arange(end - first), np.diff(begins))
            _, which, counts = np.unique(mix(runs + text.astype(np.uint64)), return_inverse=True, return_counts=True)
            again = np.flatnonzero(counts[which] > 1)
            at = word_at[text[again]] + again - begins[text[again]]
            covered = np.zeros(len(starts) + 2, dtype=bool)
            for k in range(3):
                covered[at + k] = True

            line_starts = np.union1d(np.flatnonzero(data == 10) + 1, offsets[:-1]).astype(np.int64)
            line_starts = line_starts[line_starts < len(data)]
            line_ends = np.append(line_starts[1:], len(data))
            line_ends = line_ends - (data[line_ends - 1] == 10) if len(line_starts) else line_ends[:0]
            full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
            line_starts, line_ends = line_starts[full], line_ends[full]
            line_text = np.searchsorted(offsets, line_starts, side="right") - 1
            names = mix(rolling.of(line_starts, line_ends) + line_text.astype(np.uint64))
            repeated = np.ones(len(names), dtype=bool)
            repeated[np.unique(names, return_index=True)[1]] = False

            columns = (
                np.diff(word_at),
                total(in_word & ((data & 0xC0) != 0x80)),
                total(_SYMBOLS[data]),
                np.bincount(line_text, minlength=end - first),
                np.bincount(line_text[repeated], minlength=end - first),
                np.diff(np.concatenate([[0], np.cumsum(covered)])[word_at]),
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, end - first), *(pa.array(c.astype(np.int64)) for c in columns)], names=["doc_id", *MEASURES]
            )


def quality_ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements, and `failures`: a bit for each failed rule of RULES.

    Words are runs without ASCII white space. `n_lines` counts lines with a word,
    `n_dup_lines` those equal to an earlier one, and `n_repeat_words` the words in
    three-word runs that the text holds twice or more. A null text is empty.
    """
    measured = docs.select("doc_id", "text").mapInArrow(_measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{m} long" for m in MEASURES))
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures.cast("long"))


def policy_mask(policy: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row fails no rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those kept if it were dropped.

    One aggregation over the distinct failure masks; no text is read again.
    """
    masks = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy_mask(policy))).alias("mask")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit")) for r in POLICIES[policy]))
    rows = masks.select("mask", "n", F.explode(rules).alias("r")).select("mask", "n", "r.*")
    return rows.groupBy("rule").agg(
        F.sum(F.when(F.col("mask").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("mask") == F.col("bit"), F.col("n")).otherwise(0)).alias("only_this"),
    )
