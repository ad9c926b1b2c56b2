"""Text cleanup of offices, locations, names and output keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourglass.config import DEFAULT_CONFIG, ReportConfig

_STRIP_BOTH = r"(?U)^\s+|\s+$"
_STRIP_RIGHT = r"(?U)\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str) -> Column:
    """Comparison form of a code, title or name: lower case without trailing spaces."""
    return F.lower(F.rtrim(_col(c)))


def clean_clinic_name(c: Column | str, config: ReportConfig = DEFAULT_CONFIG) -> Column:
    """Display clinic name of a raw office or location string.

    In order: drop a leading organisation prefix (any case, only at the very
    first character), strip Unicode whitespace at both ends, delete every
    occurrence of each removal text in turn (case-sensitive, anywhere, so
    ``North Clinical`` becomes ``Northal``), strip trailing whitespace. Null
    and the empty string pass through unchanged.
    """
    out = F.regexp_replace(_col(c), config.clinic_prefix_regex, "")
    out = F.regexp_replace(out, _STRIP_BOTH, "")
    for text in config.clinic_removals:
        out = F.replace(out, F.lit(text), F.lit(""))
    return F.regexp_replace(out, _STRIP_RIGHT, "")


def blank_to_null(c: Column | str, config: ReportConfig = DEFAULT_CONFIG) -> Column:
    """Null for a null value or one of the blank spellings ('' and 'nan')."""
    c = _col(c)
    return F.when(~c.isin(*config.blank_locations), c)


def is_relabel_clinic(clinic: Column | str, config: ReportConfig = DEFAULT_CONFIG) -> Column:
    """True when the cleaned clinic is a diagnostics office (any case); null for null."""
    return F.lower(_col(clinic)).contains(config.relabel_marker.lower())


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first + ' ' + last`` exactly as stored; null when either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def clinic_key(c: Column | str, config: ReportConfig = DEFAULT_CONFIG) -> Column:
    """Short output key: the first 31 code points with unsafe characters replaced by '_'."""
    unsafe = config.clinic_key_unsafe
    return F.translate(F.substring(_col(c), 1, config.clinic_key_length), unsafe, "_" * len(unsafe))
