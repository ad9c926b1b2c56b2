"""Roles of service codes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourglass.config import DEFAULT_CONFIG, ReportConfig
from hourglass.functions.text import fold


def code_role(code: Column | str, config: ReportConfig = DEFAULT_CONFIG) -> Column:
    """'direct', 'supervision' or null, comparing the code text ignoring case and trailing spaces."""
    folded = fold(code)
    direct = [c.lower().rstrip(" ") for c in config.direct_codes]
    supervision = [c.lower().rstrip(" ") for c in config.supervision_codes]
    return F.when(folded.isin(*direct), F.lit("direct")).when(
        folded.isin(*supervision), F.lit("supervision")
    )


def is_bacb_code(code: Column | str, config: ReportConfig = DEFAULT_CONFIG) -> Column:
    """True when the code text matches one of the client-less supervision meeting patterns."""
    c = F.col(code) if isinstance(code, str) else code
    return reduce(lambda a, b: a | b, [c.ilike(p) for p in config.bacb_code_patterns])
