"""Business constants of the supervision report, kept in one frozen object.

The code texts, job titles, patterns and labels below must equal the billing
warehouse's own values for the hours to come out right; callers may pass a
different ``ReportConfig`` to adapt them to another site.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import time

# Row kinds of the supervision ledger, as published.
ROW_DIRECT = "Direct (no supervision overlap)"
ROW_OVERLAP = "Direct overlapped with supervision"
ROW_SUPERVISION = "Supervision without direct overlap"


@dataclass(frozen=True)
class ReportConfig:
    # Service code of direct therapy delivered by a technician.
    direct_codes: tuple[str, ...] = ("97153",)
    # Service codes billed for supervision of a technician's session.
    supervision_codes: tuple[str, ...] = ("97155", "Non-billable: PM Admin", "PDS | BCBA")
    # Job titles of supervising analysts, who never count as direct providers.
    supervisor_positions: tuple[str, ...] = ("BCBA", "Board Certified Behavior Analyst")
    # LIKE patterns (case ignored) of supervision meetings billed without a client.
    bacb_code_patterns: tuple[str, ...] = (
        "%BACB%Supervision%Meeting%client%",
        "%VA%Medicaid%Supervision%client%",
    )
    # Location given to an entry with none, so that it can still be a grouping key.
    unknown_location: str = "(Unknown)"
    # Clinic-name cleanup: a leading organisation prefix, then suffixes deleted in order.
    clinic_prefix_regex: str = r"(?iU)^ORGANIZATION[:_]\s*"
    clinic_removals: tuple[str, ...] = (" Clinic", " Clin")
    # Cleaned locations that count as blank.
    blank_locations: tuple[str, ...] = ("", "nan")
    # Clinics whose hours are shown under the provider's service location instead.
    relabel_marker: str = "diagnostics"
    # Status bands of the supervision percent: red up to 5, green from 10.
    red_max_percent: float = 5.0
    green_min_percent: float = 10.0
    # Plausibility limit of a summary row's direct hours.
    outlier_direct_hours: float = 200.0
    # Per-clinic output keys: at most 31 characters, these characters replaced by '_'.
    clinic_key_length: int = 31
    clinic_key_unsafe: str = "/\\?*[]:"
    # The daily run's scheduled time; rows recorded later missed that day's report.
    run_cutoff: time = time(7, 30)
    # Freshness: the largest allowed lag of the latest service day, in business days.
    max_lag_business_days: int = 2
    # Resume date when nothing has been published yet: as_of minus this many days.
    resume_lookback_days: int = 7
    # Width in hours of the time buckets that partition the interval-overlap join. Few sessions
    # pass midnight, so with whole days almost every session is in one bucket only.
    overlap_bucket_hours: int = 24


DEFAULT_CONFIG = ReportConfig()
