"""Supervision-hours analytics on Spark.

From billed therapy sessions this package finds where direct-service sessions
and supervision sessions of the same client overlap in time, splits the hours
into direct-only, overlapped and supervision-only time, rolls them up by
provider and clinic, and builds a month-to-date compliance report with
percentages, status bands, data-quality checks and dated snapshots.

Every operator is a function from DataFrames to a DataFrame built from native
Spark expressions, so Catalyst can prune, push down and plan the whole run as
one job.
"""

from hourglass.config import DEFAULT_CONFIG, ReportConfig
from hourglass.operators.windows import ReportWindow

__all__ = ["DEFAULT_CONFIG", "ReportConfig", "ReportWindow"]
