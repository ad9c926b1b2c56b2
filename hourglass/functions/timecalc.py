"""Minute and hour arithmetic on wall-clock (``timestamp_ntz``) columns.

Billing minutes follow the warehouse rule: the number of minute boundaries
crossed between start and end, not the elapsed time. 09:00:59 to 10:00:00 is
60 minutes and 09:00:00 to 09:00:59 is 0. The expressions only read calendar
fields of zone-less values, so the session time zone and daylight-saving
shifts never change the result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``; negative when reversed, null if either is null."""
    s, e = _col(start), _col(end)
    days = F.datediff(F.to_date(e), F.to_date(s)).cast("bigint")
    return (
        days * F.lit(1440)
        + (F.hour(e) - F.hour(s)).cast("bigint") * F.lit(60)
        + (F.minute(e) - F.minute(s)).cast("bigint")
    )


def overlap_minutes(a_start, a_end, b_start, b_end) -> Column:
    """Minutes (boundary rule) from the later start to the earlier end of two intervals."""
    return minutes_between(
        F.greatest(_col(a_start), _col(b_start)), F.least(_col(a_end), _col(b_end))
    )


def decimal_hours(minutes: Column | str, scale_type: str = "decimal(10,2)") -> Column:
    """Minutes divided by 60, rounded to two places half away from zero, as an exact decimal."""
    return (_col(minutes).cast("decimal(20,0)") / F.lit(60)).cast(scale_type)


def float_hours(minutes: Column | str) -> Column:
    """Minutes divided by 60 as an unrounded double."""
    return _col(minutes).cast("double") / F.lit(60.0)


def hours_minus(minutes: Column | str, hours: Column | str, scale_type: str = "decimal(10,2)") -> Column:
    """``minutes / 60 - hours`` computed exactly, then rounded to two places."""
    exact = (_col(minutes).cast("decimal(22,2)") - _col(hours) * F.lit(60)) / F.lit(60)
    return exact.cast(scale_type)


def minutes_exceed_hours(minutes: Column | str, hours: Column | str) -> Column:
    """Exact test ``minutes / 60 > hours``."""
    return _col(minutes).cast("decimal(22,2)") > _col(hours) * F.lit(60)


def to_ntz(day) -> Column:
    """Midnight of a date as a ``timestamp_ntz`` literal (no time zone involved)."""
    return F.lit(day).cast("date").cast("timestamp_ntz")
