"""Taking a set of queries to all documents in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def query_blocks(queries: DataFrame, key: str, text: str, most_bytes: int = 16_000_000) -> Iterator[pa.Table]:
    """Yield the distinct queries in tables of about `most_bytes` of text, small enough to send to every task.

    Queries are dealt by a hash of their key, so those that share one stay in one block.
    """
    rows = queries.select(key, text).distinct()
    total = rows.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = -(-total // most_bytes)
    for block in range(blocks):
        yield rows.where(F.pmod(F.xxhash64(key), F.lit(blocks)) == block).orderBy(key, text).toArrow().combine_chunks()
