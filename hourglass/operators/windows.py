"""Reporting windows: an entry belongs wholly to the window that holds its end time."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.functions.timecalc import to_ntz


@dataclass(frozen=True)
class ReportWindow:
    """Half-open day range ``[start, end)`` applied to the end time of each entry."""

    start: date
    end: date

    @classmethod
    def month_to_date(cls, as_of: date, start: date | None = None) -> "ReportWindow":
        """The daily run's window.

        By default ``[first of as_of's month, as_of)``, which is empty on the 1st,
        so a default run never reports a month's last day. With an explicit
        ``start`` the window runs through ``as_of``: ``[start, as_of + 1 day)``.
        """
        if start is None:
            return cls(as_of.replace(day=1), as_of)
        return cls(start, as_of + timedelta(days=1))

    @classmethod
    def calendar_month(cls, month: date) -> "ReportWindow":
        """The whole month holding ``month``: ``[first day, first day of next month)``."""
        first = month.replace(day=1)
        nxt = (first + timedelta(days=32)).replace(day=1)
        return cls(first, nxt)

    @property
    def is_empty(self) -> bool:
        return self.end <= self.start

    def contains(self, ts: Column | str) -> Column:
        """``ts`` at or after the start's midnight and before the end's midnight; null never qualifies."""
        c = F.col(ts) if isinstance(ts, str) else ts
        return (c >= to_ntz(self.start)) & (c < to_ntz(self.end))


def window_filter(entries: DataFrame, window: ReportWindow, end_col: str = "end_ts") -> DataFrame:
    """Rows whose end time lies in the window; start time is ignored (an entry is never clipped)."""
    return entries.where(window.contains(end_col))


def month_to_date_entries(current: DataFrame, window: ReportWindow) -> DataFrame:
    """Current entries of a window, with the bounds repeated on every row."""
    return window_filter(current, window).select(
        "entry_id",
        "end_ts",
        F.lit(window.start).cast("date").alias("window_start"),
        F.lit(window.end).cast("date").alias("window_end"),
    )
