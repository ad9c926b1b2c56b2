"""Supervision percentages and their status bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourglass.config import DEFAULT_CONFIG, ReportConfig


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_percent(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` computed on decimals, rounded half to even to two places, as a double.

    Null when ``whole`` is zero or null; not capped at 100.
    """
    scaled = _col(part).cast("decimal(24,2)") * F.lit(100)
    ratio = F.try_divide(scaled, _col(whole).cast("decimal(22,2)"))
    return F.bround(ratio, 2).cast("double")


def status_band(percent: Column | str, config: ReportConfig = DEFAULT_CONFIG) -> Column:
    """'red' up to the red limit, 'green' from the green limit, 'yellow' between, null for null."""
    p = _col(percent)
    return (
        F.when(p <= F.lit(config.red_max_percent), F.lit("red"))
        .when(p >= F.lit(config.green_min_percent), F.lit("green"))
        .when(p.isNotNull(), F.lit("yellow"))
    )


def occurred_flag(present: Column | str) -> Column:
    """'Yes' when true, 'No' when false or missing."""
    return F.when(_col(present), F.lit("Yes")).otherwise(F.lit("No"))


def flag_band(occurred: Column | str) -> Column:
    """'green' for 'Yes', 'red' for 'No'."""
    o = _col(occurred)
    return F.when(o == "Yes", F.lit("green")).when(o == "No", F.lit("red"))
