"""Interval-overlap join partitioned by time buckets.

Two rows overlap when their keys are equal and ``a.start < b.end`` and
``b.start < a.end``; intervals that only touch do not overlap. A plain
equi-join on the keys compares every pair of a key, which is quadratic for a
busy key. Here each interval is exploded to the time buckets it touches and the
join runs on ``keys + bucket``, so a row is compared with the rows that are
roughly concurrent with it.

A long interval, often a mistyped year, would touch very many buckets. Long
intervals are joined apart from the usual ones: broadcast if they are counted
and few, else in buckets of several weeks.

A reversed interval (end before start) overlaps exactly the well-formed ones
that contain both its times, and never another reversed one. It stands in the
single bucket of its end. A pair is kept only in the bucket of the later of the
two earliest times, which both rows have, so it is produced exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONG_DAYS = 7  # an interval over more days than this is long
WIDE = 512  # buckets of four hours in a wide one, which long intervals are joined in
BROADCAST_ROWS = 20_000  # long intervals of one side that may be sent to every task


def _bucket_of(ts: Column, bucket_hours: int) -> Column:
    """Bucket number of a zone-less timestamp: whole wall-clock hours since 1970 divided by the width."""
    hours = F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(24) + F.hour(ts).cast("bigint")
    return F.floor(hours / F.lit(bucket_hours)).cast("bigint")


def _in_buckets(df: DataFrame, interval: tuple[str, str], bucket_hours: int, name: str) -> DataFrame:
    """A row for each bucket from an interval's earliest time to its end."""
    first = _bucket_of(F.least(*interval), bucket_hours)
    return df.withColumn(name, F.explode(F.sequence(first, _bucket_of(F.col(interval[1]), bucket_hours))))


def interval_overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[tuple[str, str]],
    left_interval: tuple[str, str],
    right_interval: tuple[str, str],
    bucket_hours: int = 4,
    extra_condition=None,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """All pairs of ``left`` and ``right`` rows with equal keys whose intervals strictly overlap.

    Column names of the two sides must be disjoint. ``keys`` pairs a left column
    with a right column; null keys and null times never pair.
    ``extra_condition(l, r)`` may add a further predicate on the two
    sides. The output has every column of both sides. Both sides are read once to count
    their long intervals, so they should be stored tables or cheap to compute.
    """
    (ls, le), (rs, re_) = left_interval, right_interval

    def joined(l: DataFrame, r: DataFrame, hours: int | None) -> DataFrame:
        if hours is not None:
            l, r = _in_buckets(l, left_interval, hours, "_left_bucket"), _in_buckets(r, right_interval, hours, "_right_bucket")
        cond = (l[ls] < r[re_]) & (r[rs] < l[le])
        if hours is not None:
            later = F.greatest(F.least(l[ls], l[le]), F.least(r[rs], r[re_]))
            cond = cond & (l["_left_bucket"] == r["_right_bucket"]) & (l["_left_bucket"] == _bucket_of(later, hours))
        for lk, rk in keys:
            cond = cond & (l[lk] == r[rk])
        if extra_condition is not None:
            cond = cond & extra_condition(l, r)
        return l.join(r, cond).select(*left.columns, *right.columns)

    def known(df: DataFrame, interval: tuple[str, str]) -> tuple[DataFrame, Column]:
        start, end = interval
        is_long = F.datediff(F.to_date(end), F.to_date(F.least(start, end))) > LONG_DAYS
        return df.where(F.col(start).isNotNull() & F.col(end).isNotNull()), is_long

    (every_left, left_is_long), (every_right, right_is_long) = known(left, left_interval), known(right, right_interval)
    sides = every_left.where(left_is_long).select(F.lit(1).alias("l"), F.lit(0).alias("r")).unionByName(
        every_right.where(right_is_long).select(F.lit(0).alias("l"), F.lit(1).alias("r"))
    )
    count_left, count_right = (n or 0 for n in sides.agg(F.sum("l"), F.sum("r")).first())
    if not count_left and not count_right:
        return joined(every_left, every_right, bucket_hours)
    usual_left, long_left = every_left.where(~left_is_long), every_left.where(left_is_long)
    usual_right, long_right = every_right.where(~right_is_long), every_right.where(right_is_long)
    pairs = joined(usual_left, usual_right, bucket_hours)
    for count, l, r, rare in ((count_right, every_left, long_right, 1), (count_left, long_left, usual_right, 0)):
        if 0 < count <= broadcast_rows:
            both = [l, r]
            both[rare] = F.broadcast(both[rare])
            pairs = pairs.unionByName(joined(*both, None))
        elif count:
            pairs = pairs.unionByName(joined(l, r, max(bucket_hours, 4 * WIDE)))
    return pairs
