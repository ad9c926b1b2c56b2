"""Reference SQL (DuckDB dialect) stating what the jobs return, written independently of the Spark code.

Each job's SQL is the top-level constant ``<JOB NAME>_SQL``: a chain of named
common table expressions over the warehouse tables (registered as views under
their own names) built by :func:`chain_sql`, then the job's own select. The
parameters are the jobs' defaults (``hourglass.jobs.DEFAULTS``). Tests run both
and compare the rows.
"""

from __future__ import annotations

from datetime import date, timedelta

# Window of the start/end jobs, run date of the daily jobs and closed month.
WINDOW_START = "2026-10-01"
WINDOW_END = "2026-11-01"
AS_OF = "2026-10-15"
MONTH = "2026-10-01"

# Java's Unicode White_Space set, spelled for RE2.
_WS = r"[\s\x{0B}\x{85}\pZ]"


def minutes_sql(s: str, e: str) -> str:
    """Minute boundaries crossed from ``s`` to ``e``."""
    return f"date_diff('minute', date_trunc('minute', {s}), date_trunc('minute', {e}))"


def clean_sql(x: str) -> str:
    """Display clinic name of a raw office or location string."""
    no_prefix = f"regexp_replace({x}, '^(?i)ORGANIZATION[:_]{_WS}*', '')"
    stripped = f"regexp_replace({no_prefix}, '^{_WS}+|{_WS}+$', '', 'g')"
    removed = f"replace(replace({stripped}, ' Clinic', ''), ' Clin', '')"
    return f"regexp_replace({removed}, '{_WS}+$', '')"


def _window(start: str, end: str) -> str:
    return f"end_ts >= TIMESTAMP '{start}' AND end_ts < TIMESTAMP '{end}'"


def _ctes(start: str, end: str, billing: str = "billing_entries") -> dict[str, str]:
    m = minutes_sql("start_ts", "end_ts")
    ledger_order = ", ".join(
        f"{c} ASC NULLS FIRST"
        for c in (
            "client_name",
            "provider_last",
            "provider_first",
            "supervisor_last",
            "supervisor_first",
            "direct_location",
            "supervisor_location",
        )
    )

    def first(c: str) -> str:
        return f"first({c} ORDER BY {ledger_order}) FILTER (WHERE {c} IS NOT NULL) AS {c}"

    return {
        "cur": f"""
            SELECT entry_id, client_id, provider_id, service_code_id, start_ts, end_ts, location, updated_at, note
            FROM (SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY updated_at DESC) AS rn
                  FROM {billing}) WHERE rn = 1""",
        "codes": """
            SELECT service_code_id, service_code,
                   coalesce(service_code ILIKE '%BACB%Supervision%Meeting%client%'
                            OR service_code ILIKE '%VA%Medicaid%Supervision%client%', false) AS is_bacb,
                   CASE WHEN lower(rtrim(service_code, ' ')) = '97153' THEN 'direct'
                        WHEN lower(rtrim(service_code, ' ')) IN ('97155', 'non-billable: pm admin', 'pds | bcba')
                        THEN 'supervision' END AS role
            FROM service_codes""",
        "base": f"""
            SELECT c.entry_id, c.client_id, r.client_name, r.office, c.provider_id, c.service_code_id,
                   k.service_code, k.role, c.start_ts, c.end_ts, coalesce(c.location, '(Unknown)') AS location
            FROM cur c JOIN codes k ON c.service_code_id = k.service_code_id
                       JOIN client_roster r ON c.client_id = r.client_id
            WHERE c.{_window(start, end)} AND k.role IS NOT NULL""",
        "pairs": f"""
            SELECT d.entry_id AS direct_entry_id, s.entry_id AS supervision_entry_id, d.client_id,
                   d.client_name, d.office, d.provider_id AS direct_provider_id, s.provider_id AS supervisor_id,
                   d.location AS direct_location, s.location AS supervisor_location,
                   {minutes_sql('greatest(d.start_ts, s.start_ts)', 'least(d.end_ts, s.end_ts)')} AS overlap_minutes
            FROM base d JOIN base s
              ON d.client_id = s.client_id AND d.start_ts < s.end_ts AND s.start_ts < d.end_ts
            WHERE d.role = 'direct' AND s.role = 'supervision'""",
        "ohp": """
            SELECT client_id, client_name, office, direct_provider_id, supervisor_id, direct_location,
                   supervisor_location, CAST(round(sum(overlap_minutes)::DOUBLE / 60, 2) AS DECIMAL(10,2)) AS overlap_hours
            FROM pairs WHERE overlap_minutes > 0
            GROUP BY client_id, client_name, office, direct_provider_id, supervisor_id, direct_location, supervisor_location""",
        "cand": "SELECT DISTINCT provider_id FROM base WHERE role = 'direct'",
        "elig_all": """
            SELECT cand.provider_id,
                   CASE WHEN count(e.employee_id) = 0 THEN 1
                        ELSE count(e.employee_id) FILTER (WHERE e.position IS NULL OR lower(rtrim(e.position, ' '))
                             NOT IN ('bcba', 'board certified behavior analyst')) END AS weight
            FROM cand LEFT JOIN contacts p ON p.contact_id = cand.provider_id
                      LEFT JOIN employees e ON lower(rtrim(e.first_name, ' ')) = lower(rtrim(p.first_name, ' '))
                                           AND lower(rtrim(e.last_name, ' ')) = lower(rtrim(p.last_name, ' '))
            GROUP BY cand.provider_id""",
        "eligible": "SELECT provider_id, CAST(weight AS BIGINT) AS weight FROM elig_all WHERE weight > 0",
        "dd": """SELECT DISTINCT client_id, client_name, office, provider_id, start_ts, end_ts, location
                 FROM base WHERE role = 'direct'""",
        "dtot": f"""
            SELECT dd.client_id, dd.client_name, dd.office, dd.provider_id, dd.location,
                   CAST(sum({m} * el.weight) AS BIGINT) AS total_minutes,
                   CAST(sum({m} * el.weight) AS DOUBLE) / 60 AS total_hours
            FROM dd JOIN eligible el ON dd.provider_id IS NOT DISTINCT FROM el.provider_id
            GROUP BY dd.client_id, dd.client_name, dd.office, dd.provider_id, dd.location""",
        "stot": f"""
            SELECT client_id, client_name, office, provider_id AS supervisor_id, location,
                   CAST(sum({m}) AS BIGINT) AS total_minutes, CAST(sum({m}) AS DOUBLE) / 60 AS total_hours
            FROM base WHERE role = 'supervision'
            GROUP BY client_id, client_name, office, provider_id, location""",
        "obd": """SELECT client_id, direct_provider_id, direct_location, sum(overlap_hours) AS ov
                  FROM ohp GROUP BY client_id, direct_provider_id, direct_location""",
        "donly": """
            SELECT t.client_id, t.client_name, t.office, t.provider_id, t.location,
                   CAST(round(t.total_minutes::DOUBLE / 60 - coalesce(o.ov, 0)::DOUBLE, 2) AS DECIMAL(10,2)) AS direct_only_hours
            FROM dtot t LEFT JOIN obd o ON o.client_id = t.client_id AND o.direct_provider_id = t.provider_id
                                       AND o.direct_location = t.location""",
        "obs": """SELECT client_id, supervisor_id, supervisor_location, sum(overlap_hours) AS ov
                  FROM ohp GROUP BY client_id, supervisor_id, supervisor_location""",
        "sonly": """
            SELECT t.client_id, t.client_name, t.office, t.supervisor_id, t.location,
                   CAST(round(t.total_minutes::DOUBLE / 60 - coalesce(o.ov, 0)::DOUBLE, 2) AS DECIMAL(10,2)) AS supervision_only_hours
            FROM stot t LEFT JOIN obs o ON o.client_id = t.client_id AND o.supervisor_id = t.supervisor_id
                                       AND o.supervisor_location = t.location
            WHERE t.total_minutes::DOUBLE / 60 - coalesce(o.ov, 0)::DOUBLE > 0""",
        "ledger": """
            SELECT d.client_id, d.client_name, d.office, d.provider_id, p.first_name AS provider_first,
                   p.last_name AS provider_last, d.location AS direct_location, d.direct_only_hours AS direct_hours,
                   CAST(0 AS DECIMAL(10,2)) AS supervision_hours, NULL::VARCHAR AS supervisor_first,
                   NULL::VARCHAR AS supervisor_last, NULL::VARCHAR AS supervisor_location,
                   'Direct (no supervision overlap)' AS row_type
            FROM donly d LEFT JOIN contacts p ON p.contact_id = d.provider_id
            WHERE d.direct_only_hours > 0
            UNION ALL
            SELECT o.client_id, o.client_name, o.office, o.direct_provider_id, p.first_name, p.last_name,
                   o.direct_location, o.overlap_hours, o.overlap_hours, s.first_name, s.last_name,
                   o.supervisor_location, 'Direct overlapped with supervision'
            FROM ohp o LEFT JOIN contacts p ON p.contact_id = o.direct_provider_id
                       LEFT JOIN contacts s ON s.contact_id = o.supervisor_id
            WHERE o.overlap_hours > 0
              AND EXISTS (SELECT 1 FROM eligible e WHERE e.provider_id IS NOT DISTINCT FROM o.direct_provider_id)
            UNION ALL
            SELECT so.client_id, so.client_name, so.office, NULL::BIGINT, NULL::VARCHAR, NULL::VARCHAR,
                   NULL::VARCHAR, CAST(0 AS DECIMAL(10,2)), so.supervision_only_hours, s.first_name, s.last_name,
                   so.location, 'Supervision without direct overlap'
            FROM sonly so LEFT JOIN contacts s ON s.contact_id = so.supervisor_id
            WHERE so.supervision_only_hours > 0""",
        "bacb": f"""
            SELECT c.provider_id, true AS bacb_flag,
                   CAST(round(sum({minutes_sql('c.start_ts', 'c.end_ts')})::DOUBLE / 60, 2) AS DECIMAL(10,2)) AS bacb_hours
            FROM cur c JOIN codes k ON c.service_code_id = k.service_code_id
            WHERE k.is_bacb AND c.provider_id IS NOT NULL AND c.{_window(start, end)}
            GROUP BY c.provider_id""",
        "exact": "SELECT DISTINCT * FROM ledger",
        "keyed": f"""
            SELECT client_id, {first('client_name')}, office, provider_id, {first('provider_first')},
                   {first('provider_last')}, direct_location, direct_hours, supervision_hours,
                   {first('supervisor_first')}, {first('supervisor_last')}, {first('supervisor_location')}, row_type
            FROM exact WHERE provider_id IS NOT NULL
            GROUP BY client_id, provider_id, office, direct_hours, supervision_hours, row_type, direct_location
            UNION ALL
            SELECT * FROM exact WHERE provider_id IS NULL""",
        "snames": """SELECT DISTINCT supervisor_first AS f, supervisor_last AS l FROM keyed
                     WHERE supervisor_first IS NOT NULL AND supervisor_last IS NOT NULL""",
        "kept": """SELECT * FROM keyed k WHERE NOT EXISTS
                     (SELECT 1 FROM snames s WHERE s.f = k.provider_first AND s.l = k.provider_last)""",
        "collapsed": """
            SELECT provider_id, office, client_id, direct_location, max(direct_hours) AS direct_hours,
                   CAST(sum(supervision_hours) AS DECIMAL(20,2)) AS supervision_hours
            FROM kept WHERE row_type = 'Direct overlapped with supervision' AND provider_id IS NOT NULL
              AND office IS NOT NULL AND client_id IS NOT NULL AND direct_location IS NOT NULL
            GROUP BY provider_id, office, client_id, direct_location""",
        "rollup": """
            SELECT provider_id, office, CAST(sum(direct_hours) AS DECIMAL(20,2)) AS direct_hours,
                   CAST(sum(supervision_hours) AS DECIMAL(20,2)) AS supervision_hours,
                   first(direct_location ORDER BY src, client_id ASC NULLS LAST, oh ASC NULLS LAST,
                         direct_location ASC NULLS LAST) FILTER (WHERE direct_location IS NOT NULL) AS location
            FROM (SELECT 0 AS src, provider_id, office, client_id, direct_location, direct_hours,
                         supervision_hours, NULL::DECIMAL(20,2) AS oh FROM collapsed
                  UNION ALL
                  SELECT 1, provider_id, office, client_id, direct_location, direct_hours, supervision_hours,
                         direct_hours FROM kept WHERE row_type = 'Direct (no supervision overlap)')
            WHERE provider_id IS NOT NULL AND office IS NOT NULL
            GROUP BY provider_id, office""",
        "lab": f"""
            SELECT *, coalesce(contains(lower(office_clinic), 'diagnostics'), false)
                      AND cleaned_location IS NOT NULL AS relabelled
            FROM (SELECT r.*, {clean_sql('office')} AS office_clinic,
                         CASE WHEN {clean_sql('location')} IN ('', 'nan') THEN NULL
                              ELSE {clean_sql('location')} END AS cleaned_location
                  FROM rollup r)""",
        "pnames": """SELECT provider_id, max(provider_first || ' ' || provider_last) AS provider_name
                     FROM ledger WHERE provider_id IS NOT NULL GROUP BY provider_id""",
        "summary": """
            SELECT CASE WHEN relabelled THEN cleaned_location ELSE office_clinic END AS clinic, l.provider_id,
                   n.provider_name, l.direct_hours, l.supervision_hours
            FROM lab l LEFT JOIN pnames n ON n.provider_id = l.provider_id""",
        "report": """
            SELECT s.clinic, s.provider_id, s.provider_name, s.direct_hours, s.supervision_hours,
                   CASE WHEN b.provider_id IS NOT NULL THEN 'Yes' ELSE 'No' END AS bacb_occurred,
                   CAST(coalesce(b.bacb_hours, 0) AS DECIMAL(10,2)) AS bacb_hours,
                   CAST(s.supervision_hours + coalesce(b.bacb_hours, 0) AS DECIMAL(20,2)) AS total_supervision_hours,
                   CASE WHEN s.direct_hours = 0 THEN NULL
                        ELSE round_even(100 * CAST(s.supervision_hours + coalesce(b.bacb_hours, 0) AS DOUBLE)
                                        / CAST(s.direct_hours AS DOUBLE), 2) END AS supervision_percent
            FROM summary s LEFT JOIN bacb b ON b.provider_id = s.provider_id""",
    }


_ORDER = [
    "cur", "codes", "base", "pairs", "ohp", "cand", "elig_all", "eligible", "dd", "dtot", "stot", "obd",
    "donly", "obs", "sonly", "ledger", "bacb", "exact", "keyed", "snames", "kept", "collapsed", "rollup",
    "lab", "pnames", "summary", "report",
]


def chain_sql(
    final: str,
    start: str = WINDOW_START,
    end: str = WINDOW_END,
    extra: dict[str, str] | None = None,
    billing: str = "billing_entries",
    ledger: str | None = None,
) -> str:
    ctes = _ctes(start, end, billing)
    order = list(_ORDER)
    if ledger is not None:
        ctes["ledger_raw"] = ctes["ledger"]
        ctes["ledger"] = ledger
        order.insert(order.index("ledger"), "ledger_raw")
    body = ",\n".join(f"{name} AS ({ctes[name]})" for name in order)
    if extra:
        body += ",\n" + ",\n".join(f"{k} AS ({v})" for k, v in extra.items())
    return f"WITH {body}\n{final}"


def _band(p: str) -> str:
    return (
        f"CASE WHEN {p} <= 5 THEN 'red' WHEN {p} >= 10 THEN 'green' WHEN {p} IS NOT NULL THEN 'yellow' END"
    )


def _daily(as_of: str, start: str | None = None, billing: str = "billing_entries") -> str:
    """The daily report's rows for run date ``as_of``."""
    d = date.fromisoformat(as_of)
    if start is None:
        ws, we = d.replace(day=1).isoformat(), d.isoformat()
    else:
        ws, we = start, (d + timedelta(days=1)).isoformat()
    return chain_sql(
        f"""SELECT DATE '{as_of}' AS run_date, clinic, provider_id, provider_name, direct_hours, supervision_hours,
                   bacb_occurred, bacb_hours, total_supervision_hours, supervision_percent,
                   {_band('supervision_percent')} AS status_band,
                   CAST(row_number() OVER (PARTITION BY clinic ORDER BY supervision_percent ASC NULLS LAST,
                        provider_id ASC, direct_hours ASC) AS INTEGER) AS rank_in_clinic
            FROM report""",
        ws,
        we,
        billing=billing,
    )






def _pct(num: str, den: str) -> str:
    return f"CASE WHEN {den} = 0 THEN NULL ELSE round_even(100 * CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE), 2) END"


def _sheet_key(c: str) -> str:
    return f"translate(substr({c}, 1, 31), '/\\?*[]:', '_______')"


def _dates(first: str, last: str) -> list[str]:
    a, b = date.fromisoformat(first), date.fromisoformat(last)
    return [(a + timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]


# Dates and fragments shared by the reference queries below.
_AS_OF_DATE = date.fromisoformat(AS_OF)
_MTD_START = _AS_OF_DATE.replace(day=1).isoformat()
_MONTH_DATE = date.fromisoformat(MONTH)
_NEXT_MONTH = (_MONTH_DATE + timedelta(days=32)).replace(day=1)
_LAST_DAY = (_NEXT_MONTH - timedelta(days=1)).isoformat()
_MINUTES = minutes_sql("start_ts", "end_ts")
_PREV_MONTH = (_MONTH_DATE - timedelta(days=1)).replace(day=1)
_PREV_LAST = (_MONTH_DATE - timedelta(days=1)).isoformat()
_CLOSED = _daily(_LAST_DAY, MONTH)
_CLOSED_PREV = _daily(_PREV_LAST, _PREV_MONTH.isoformat())
_CUTOFF = f"TIMESTAMP '{AS_OF} 07:30:00'"
_PUBLISHED = _daily(AS_OF, billing=f"(SELECT * FROM billing_entries WHERE updated_at <= {_CUTOFF})")
_RESTATED = _daily(AS_OF)
_RESUME_START = (_AS_OF_DATE - timedelta(days=7)).isoformat()
_RESUME_END = (_AS_OF_DATE + timedelta(days=1)).isoformat()
_PUBLISH_DATES = sorted({"2026-10-13", "2026-10-14", "2026-10-15"})
_PLAIN_ORDER = ("client_id ASC NULLS LAST, direct_hours ASC NULLS LAST, supervision_hours ASC NULLS LAST, "
               "direct_location ASC NULLS LAST")
_LEDGER_ORDER_SQL = ", ".join(
    f"{c} ASC NULLS FIRST" for c in ("client_name", "provider_last", "provider_first", "supervisor_last",
                                      "supervisor_first", "direct_location", "supervisor_location"))


def _first_in_ledger_order(c: str) -> str:
    return f"first({c} ORDER BY {_LEDGER_ORDER_SQL}) FILTER (WHERE {c} IS NOT NULL) AS {c}"


_PLAIN = f"""
    SELECT provider_id, office, CAST(sum(direct_hours) AS DECIMAL(20,2)) AS direct_hours,
           CAST(sum(supervision_hours) AS DECIMAL(20,2)) AS supervision_hours,
           first(direct_location ORDER BY {_PLAIN_ORDER}) FILTER (WHERE direct_location IS NOT NULL) AS location
    FROM pkept WHERE provider_id IS NOT NULL AND office IS NOT NULL GROUP BY provider_id, office"""
_PLAIN_EXTRA = {
    "pl": "SELECT DISTINCT * EXCLUDE (row_type) FROM ledger",
    "pkeyed": f"""
        SELECT client_id, {_first_in_ledger_order('client_name')}, office, provider_id, {_first_in_ledger_order('provider_first')},
               {_first_in_ledger_order('provider_last')}, direct_location, direct_hours, supervision_hours,
               {_first_in_ledger_order('supervisor_first')}, {_first_in_ledger_order('supervisor_last')}, {_first_in_ledger_order('supervisor_location')}
        FROM pl WHERE provider_id IS NOT NULL
        GROUP BY client_id, provider_id, office, direct_hours, supervision_hours, direct_location
        UNION ALL SELECT * FROM pl WHERE provider_id IS NULL""",
    "psn": """SELECT DISTINCT supervisor_first AS f, supervisor_last AS l FROM pkeyed
              WHERE supervisor_first IS NOT NULL AND supervisor_last IS NOT NULL""",
    "pkept": """SELECT * FROM pkeyed k WHERE NOT EXISTS
                (SELECT 1 FROM psn s WHERE s.f = k.provider_first AND s.l = k.provider_last)""",
}
_UNION_SPANS = f"""
    sp AS (SELECT d.entry_id, s.provider_id AS sprov, greatest(d.start_ts, s.start_ts) AS ss,
                  least(d.end_ts, s.end_ts) AS se
           FROM base d JOIN base s ON d.client_id = s.client_id AND d.start_ts < s.end_ts AND s.start_ts < d.end_ts
           WHERE d.role = 'direct' AND s.role = 'supervision' AND d.start_ts < d.end_ts),
    fl AS (SELECT *, CASE WHEN prev_end IS NULL OR ss > prev_end THEN 1 ELSE 0 END AS nw
           FROM (SELECT *, max(se) OVER (PARTITION BY entry_id ORDER BY ss, se
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
                 FROM sp WHERE ss <= se)),
    isl AS (SELECT *, sum(nw) OVER (PARTITION BY entry_id ORDER BY ss, se ROWS UNBOUNDED PRECEDING) AS island FROM fl),
    pieces AS (SELECT entry_id, island, min(ss) AS ps, max(se) AS pe FROM isl GROUP BY entry_id, island),
    cov AS (SELECT entry_id, sum({minutes_sql('ps', 'pe')}) AS mins FROM pieces GROUP BY entry_id),
    sup AS (SELECT entry_id, count(DISTINCT sprov) AS n FROM sp GROUP BY entry_id)"""

BILLING_CURRENT_VERSIONS_SQL = chain_sql("SELECT * FROM cur")

SESSION_MINUTES_SQL = (
    chain_sql(
        f"""SELECT entry_id, CAST({_MINUTES} AS BIGINT) AS minutes,
                   CAST(round({_MINUTES}::DOUBLE / 60, 2) AS DECIMAL(10,2)) AS hours
            FROM cur WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL"""
    )
)

MONTH_TO_DATE_ENTRIES_SQL = (
    chain_sql(
        f"""SELECT entry_id, end_ts, DATE '{_MTD_START}' AS window_start, DATE '{AS_OF}' AS window_end
            FROM cur WHERE {_window(_MTD_START, AS_OF)}"""
    )
)

BACB_CODE_MATCHES_SQL = chain_sql("SELECT service_code_id, service_code, is_bacb, role FROM codes")

WINDOW_BASE_ROWS_SQL = chain_sql("SELECT * EXCLUDE (service_code_id) FROM base")

DIRECT_SUPERVISION_OVERLAP_PAIRS_SQL = (
    chain_sql(
        """SELECT direct_entry_id, supervision_entry_id, client_id, direct_provider_id, supervisor_id,
                  direct_location, supervisor_location, CAST(overlap_minutes AS BIGINT) AS overlap_minutes FROM pairs"""
    )
)

OVERLAP_HOURS_BY_PAIR_SQL = chain_sql("SELECT * FROM ohp")

ELIGIBLE_DIRECT_PROVIDERS_SQL = chain_sql("SELECT * FROM eligible")

DIRECT_HOURS_TOTALS_SQL = chain_sql("SELECT * FROM dtot")

SUPERVISION_HOURS_TOTALS_SQL = chain_sql("SELECT * FROM stot")

DIRECT_ONLY_HOURS_SQL = chain_sql("SELECT * FROM donly")

SUPERVISION_ONLY_HOURS_SQL = chain_sql("SELECT * FROM sonly")

SUPERVISION_LEDGER_SQL = chain_sql("SELECT * FROM ledger")

BACB_SUPERVISION_HOURS_SQL = chain_sql("SELECT * FROM bacb")

LEDGER_EXACT_DEDUP_SQL = chain_sql("SELECT *, count(*) AS copies FROM ledger GROUP BY ALL")

LEDGER_KEYED_DEDUP_SQL = chain_sql("SELECT * FROM keyed")

SUPERVISOR_NAME_EXCLUSION_SQL = chain_sql("SELECT * FROM kept")

OVERLAP_COLLAPSE_SQL = chain_sql("SELECT * FROM collapsed")

PROVIDER_OFFICE_ROLLUP_SQL = chain_sql("SELECT * FROM rollup")

PROVIDER_DISPLAY_NAMES_SQL = chain_sql("SELECT * FROM pnames")

PROVIDER_SUPERVISION_SUMMARY_SQL = chain_sql("SELECT * FROM summary")

SUPERVISION_COMPLIANCE_REPORT_SQL = chain_sql("SELECT * FROM report")

HIGH_DIRECT_HOURS_OUTLIERS_SQL = chain_sql("SELECT * FROM summary WHERE direct_hours > 200")

DIAGNOSTICS_RELABELLED_ROWS_SQL = (
    chain_sql(
        """SELECT provider_id, office, cleaned_location,
                  CASE WHEN relabelled THEN cleaned_location ELSE office_clinic END AS clinic, relabelled
           FROM lab WHERE coalesce(contains(lower(office_clinic), 'diagnostics'), false)"""
    )
)

SUPERVISION_PERCENT_BANDS_SQL = (
    chain_sql(
        f"""SELECT clinic, provider_id, supervision_percent, bacb_occurred,
                   {_band('supervision_percent')} AS status_band,
                   CASE WHEN bacb_occurred = 'Yes' THEN 'green' ELSE 'red' END AS bacb_band
            FROM report"""
    )
)

CLINIC_SHEET_KEY_SQL = (
    chain_sql(
        """SELECT clinic, clinic_key, count(*) OVER (PARTITION BY clinic_key) > 1 AS collides
           FROM (SELECT clinic, translate(substr(clinic, 1, 31), '/\\?*[]:', '_______') AS clinic_key
                 FROM (SELECT DISTINCT clinic FROM report WHERE clinic IS NOT NULL))"""
    )
)

BACB_ONLY_PROVIDERS_SQL = (
    chain_sql(
        """SELECT b.provider_id, c.first_name || ' ' || c.last_name AS provider_name, b.bacb_hours
           FROM bacb b LEFT JOIN contacts c ON c.contact_id = b.provider_id
           WHERE b.provider_id NOT IN (SELECT provider_id FROM report WHERE provider_id IS NOT NULL)"""
    )
)

PROVIDER_CASELOAD_SQL = (
    chain_sql(
        f"""SELECT provider_id, count(DISTINCT client_id) AS clients, count(*) AS sessions,
                   CAST(sum({_MINUTES}) AS BIGINT) AS direct_minutes
            FROM base WHERE role = 'direct' AND provider_id IS NOT NULL GROUP BY provider_id"""
    )
)

DAILY_HOURS_BY_CLINIC_SQL = (
    chain_sql(
        f"""SELECT CAST(end_ts AS DATE) AS service_date, {clean_sql('office')} AS clinic,
                   CAST(coalesce(sum({_MINUTES}) FILTER (WHERE role = 'direct'), 0) AS BIGINT) AS direct_minutes,
                   CAST(coalesce(sum({_MINUTES}) FILTER (WHERE role = 'supervision'), 0) AS BIGINT) AS supervision_minutes,
                   count(*) AS entries
            FROM base GROUP BY ALL"""
    )
)

CLIENT_SUPERVISION_COVERAGE_SQL = (
    chain_sql(
        """SELECT client_id, max(client_name) AS client_name, max(office) AS office,
                  CAST(coalesce(sum(direct_hours) FILTER (WHERE row_type = 'Direct (no supervision overlap)'), 0) AS DECIMAL(20,2)) AS direct_only_hours,
                  CAST(coalesce(sum(direct_hours) FILTER (WHERE row_type = 'Direct overlapped with supervision'), 0) AS DECIMAL(20,2)) AS overlapped_hours,
                  CAST(coalesce(sum(supervision_hours) FILTER (WHERE row_type = 'Supervision without direct overlap'), 0) AS DECIMAL(20,2)) AS supervision_only_hours,
                  CASE WHEN coalesce(sum(direct_hours) FILTER (WHERE row_type <> 'Supervision without direct overlap'), 0) = 0 THEN NULL
                       ELSE round_even(100 * CAST(coalesce(sum(direct_hours) FILTER (WHERE row_type = 'Direct overlapped with supervision'), 0) AS DOUBLE)
                            / CAST(sum(direct_hours) FILTER (WHERE row_type <> 'Supervision without direct overlap') AS DOUBLE), 2) END AS supervised_percent
           FROM ledger GROUP BY client_id"""
    )
)

SUPERVISOR_WORKLOAD_SQL = (
    chain_sql(
        f"""SELECT supervisor_id, clinic,
                   CAST(coalesce(sum(ov), 0) AS DECIMAL(20,2)) AS overlapped_hours,
                   CAST(coalesce(sum(un), 0) AS DECIMAL(20,2)) AS unoverlapped_hours,
                   count(DISTINCT client_id) AS clients, count(DISTINCT tech) AS technicians
            FROM (SELECT supervisor_id, {clean_sql('office')} AS clinic, overlap_hours AS ov, 0 AS un,
                         client_id, direct_provider_id AS tech FROM ohp
                  UNION ALL
                  SELECT supervisor_id, {clean_sql('office')}, 0, supervision_only_hours, client_id, NULL FROM sonly)
            GROUP BY supervisor_id, clinic"""
    )
)

DAILY_SUPERVISION_REPORT_SQL = _daily(AS_OF)

CLOSED_MONTH_REPORT_SQL = _CLOSED

LOCATION_MAPPING_CLEANUP_SQL = "SELECT DISTINCT * FROM location_mapping WHERE location_id IS NOT NULL AND location_name IS NOT NULL AND clinic_name IS NOT NULL"

CLINIC_NAME_CLEANUP_SQL = (
    f"""SELECT office, {clean_sql('office')} AS clinic,
           contains(lower({clean_sql('office')}), 'diagnostics') AS is_diagnostics
    FROM (SELECT DISTINCT office FROM client_roster)"""
)

ORPHAN_REFERENCE_CHECK_SQL = (
    chain_sql(
        """SELECT 'client_id' AS id_column, client_id AS missing_id, count(*) AS entries FROM cur
           WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM client_roster WHERE client_id IS NOT NULL) GROUP BY client_id
           UNION ALL
           SELECT 'provider_id', provider_id, count(*) FROM cur
           WHERE provider_id IS NOT NULL AND provider_id NOT IN (SELECT contact_id FROM contacts WHERE contact_id IS NOT NULL) GROUP BY provider_id
           UNION ALL
           SELECT 'service_code_id', service_code_id, count(*) FROM cur
           WHERE service_code_id IS NOT NULL AND service_code_id NOT IN (SELECT service_code_id FROM service_codes WHERE service_code_id IS NOT NULL) GROUP BY service_code_id"""
    )
)

DUPLICATE_SESSION_REPORT_SQL = (
    chain_sql(
        """SELECT client_id, provider_id, service_code_id, start_ts, end_ts, location, count(*) AS entries,
                  min(entry_id) AS first_entry_id, list_sort(list(entry_id)) AS entry_ids
           FROM cur GROUP BY client_id, provider_id, service_code_id, start_ts, end_ts, location HAVING count(*) >= 2"""
    )
)

BILLING_ENTRY_VALIDATION_SQL = (
    chain_sql(
        """SELECT entry_id, updated_at, reasons FROM (
             SELECT c.entry_id, c.updated_at, concat_ws(';',
               CASE WHEN c.start_ts IS NULL THEN 'null_start' END,
               CASE WHEN c.end_ts IS NULL THEN 'null_end' END,
               CASE WHEN c.end_ts < c.start_ts THEN 'end_before_start' END,
               CASE WHEN c.end_ts = c.start_ts THEN 'zero_length' END,
               CASE WHEN c.end_ts - c.start_ts > INTERVAL 24 HOUR THEN 'over_24h' END,
               CASE WHEN c.service_code_id IS NULL OR NOT EXISTS (SELECT 1 FROM service_codes k WHERE k.service_code_id = c.service_code_id) THEN 'unknown_code' END,
               CASE WHEN c.client_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM client_roster r WHERE r.client_id = c.client_id) THEN 'unknown_client' END,
               CASE WHEN c.provider_id IS NULL OR NOT EXISTS (SELECT 1 FROM contacts p WHERE p.contact_id = c.provider_id) THEN 'unknown_provider' END
             ) AS reasons FROM cur c) WHERE reasons <> ''"""
    )
)

LATE_ENTRIES_AFTER_PUBLISH_SQL = (
    f"""
    WITH times AS (SELECT entry_id, max(updated_at) AS latest, min(updated_at) AS first_recorded
                   FROM billing_entries GROUP BY entry_id),
         cur AS (SELECT DISTINCT b.entry_id, b.end_ts, b.updated_at, t.first_recorded
                 FROM billing_entries b JOIN times t ON t.entry_id = b.entry_id AND b.updated_at = t.latest)
    SELECT entry_id, end_ts, updated_at, first_recorded,
           CASE WHEN first_recorded > TIMESTAMP '{AS_OF} 07:30:00' THEN 'new' ELSE 'corrected' END AS kind
    FROM cur WHERE {_window(_MTD_START, AS_OF)} AND updated_at > TIMESTAMP '{AS_OF} 07:30:00'"""
)

DATA_FRESHNESS_CHECK_SQL = (
    chain_sql(
        f"""SELECT DATE '{AS_OF}' AS as_of, latest AS latest_service_date,
                   CASE WHEN latest IS NULL THEN NULL ELSE CAST((SELECT count(*) FROM range(latest + 1, DATE '{AS_OF}', INTERVAL 1 DAY) t(d)
                        WHERE dayofweek(d) NOT IN (0, 6)) AS INTEGER) END AS lag_business_days,
                   CASE WHEN latest IS NULL THEN true ELSE (SELECT count(*) FROM range(latest + 1, DATE '{AS_OF}', INTERVAL 1 DAY) t(d)
                        WHERE dayofweek(d) NOT IN (0, 6)) > 2 END AS stale,
                   prev AS rows_previous_day
            FROM (SELECT max(CAST(end_ts AS DATE)) AS latest,
                         count(*) FILTER (WHERE CAST(end_ts AS DATE) = DATE '{AS_OF}' - 1) AS prev
                  FROM cur WHERE end_ts < TIMESTAMP '{AS_OF}')"""
    )
)

EMPLOYEE_POSITION_CONFLICTS_SQL = (
    f"""
    WITH m AS (
      SELECT p.contact_id, p.first_name, p.last_name, count(e.employee_id) AS matches,
             count(e.employee_id) FILTER (WHERE e.position IS NULL OR lower(rtrim(e.position, ' '))
                NOT IN ('bcba', 'board certified behavior analyst')) AS passing,
             list_sort(list(DISTINCT e.position) FILTER (WHERE e.position IS NOT NULL)) AS positions
      FROM contacts p LEFT JOIN employees e ON lower(rtrim(e.first_name, ' ')) = lower(rtrim(p.first_name, ' '))
                                           AND lower(rtrim(e.last_name, ' ')) = lower(rtrim(p.last_name, ' '))
      GROUP BY p.contact_id, p.first_name, p.last_name),
    n AS (SELECT first_name, last_name, count(*) - 1 AS namesakes FROM contacts
          WHERE first_name IS NOT NULL AND last_name IS NOT NULL GROUP BY first_name, last_name)
    SELECT m.contact_id, m.first_name, m.last_name, m.matches, m.passing, m.positions,
           CAST(coalesce(n.namesakes, 0) AS BIGINT) AS namesakes, (m.passing > 0 OR m.matches = 0) AS eligible
    FROM m LEFT JOIN n ON n.first_name = m.first_name AND n.last_name = m.last_name
    WHERE m.matches >= 2 OR coalesce(n.namesakes, 0) >= 1"""
)

STREAMING_CURRENT_ENTRIES_SQL = chain_sql("SELECT * FROM cur")

STREAMING_VALIDATION_QUARANTINE_SQL = BILLING_ENTRY_VALIDATION_SQL

STREAMING_BACB_HOURS_SQL = (
    chain_sql(
        f"""SELECT CAST(date_trunc('month', c.end_ts) AS DATE) AS month, c.provider_id,
                   CAST(round(sum({minutes_sql('c.start_ts', 'c.end_ts')})::DOUBLE / 60, 2) AS DECIMAL(10,2)) AS bacb_hours
            FROM cur c JOIN codes k ON c.service_code_id = k.service_code_id
            WHERE k.is_bacb AND c.provider_id IS NOT NULL AND c.end_ts IS NOT NULL
            GROUP BY 1, 2"""
    )
)

STREAMING_MONTH_TO_DATE_REPORT_SQL = _CLOSED

PROVIDER_DOUBLE_BOOKING_SQL = (
    chain_sql(
        f"""SELECT a.provider_id, a.entry_id AS first_entry_id, b.entry_id AS second_entry_id,
                   a.client_id AS first_client_id, b.client_id AS second_client_id,
                   CAST({minutes_sql('greatest(a.start_ts, b.start_ts)', 'least(a.end_ts, b.end_ts)')} AS BIGINT) AS overlap_minutes
            FROM base a JOIN base b ON a.provider_id = b.provider_id AND a.client_id <> b.client_id
             AND a.entry_id < b.entry_id AND a.start_ts < b.end_ts AND b.start_ts < a.end_ts"""
    )
)

SUPERVISED_MINUTES_UNION_SQL = (
    chain_sql(
        f"""SELECT d.entry_id, d.client_id, d.provider_id, CAST({_MINUTES} AS BIGINT) AS session_minutes,
                   CAST(coalesce(cov.mins, 0) AS BIGINT) AS supervised_minutes,
                   CAST(coalesce(sup.n, 0) AS BIGINT) AS supervisors
            FROM base d LEFT JOIN cov ON cov.entry_id = d.entry_id LEFT JOIN sup ON sup.entry_id = d.entry_id
            WHERE d.role = 'direct' AND d.start_ts IS NOT NULL AND d.end_ts IS NOT NULL AND d.start_ts < d.end_ts""",
    ).replace("\nSELECT d.entry_id", "," + _UNION_SPANS + "\nSELECT d.entry_id", 1)
)

CLINIC_COMPLIANCE_ROLLUP_SQL = (
    f"""
    SELECT clinic, count(*) AS rows, count(*) FILTER (WHERE status_band = 'red') AS red,
           count(*) FILTER (WHERE status_band = 'yellow') AS yellow,
           count(*) FILTER (WHERE status_band = 'green') AS green,
           count(*) FILTER (WHERE status_band IS NULL) AS unbanded,
           CAST(sum(direct_hours) AS DECIMAL(20,2)) AS direct_hours,
           CAST(sum(total_supervision_hours) AS DECIMAL(20,2)) AS total_supervision_hours,
           {_pct('sum(total_supervision_hours)', 'sum(direct_hours)')} AS clinic_percent
    FROM ({_daily(AS_OF)}) GROUP BY clinic"""
)

CLINIC_REPORT_SPLIT_SQL = (
    f"""
    SELECT clinic, {_sheet_key('clinic')} AS clinic_key, count(*) AS row_count
    FROM ({_daily(AS_OF)}) WHERE clinic IS NOT NULL GROUP BY clinic"""
)

MONTH_OVER_MONTH_PROVIDER_CHANGE_SQL = (
    f"""
    WITH c AS (SELECT provider_id, CAST(sum(direct_hours) AS DECIMAL(20,2)) AS d,
                      CAST(sum(supervision_hours) + max(bacb_hours) AS DECIMAL(20,2)) AS s
               FROM ({_CLOSED}) GROUP BY provider_id),
         p AS (SELECT provider_id, CAST(sum(direct_hours) AS DECIMAL(20,2)) AS d,
                      CAST(sum(supervision_hours) + max(bacb_hours) AS DECIMAL(20,2)) AS s
               FROM ({_CLOSED_PREV}) GROUP BY provider_id)
    SELECT coalesce(c.provider_id, p.provider_id) AS provider_id, p.d AS previous_direct_hours,
           {_pct('p.s', 'p.d')} AS previous_percent, c.d AS current_direct_hours,
           {_pct('c.s', 'c.d')} AS current_percent, {_pct('c.s', 'c.d')} - {_pct('p.s', 'p.d')} AS change
    FROM p FULL OUTER JOIN c ON p.provider_id = c.provider_id"""
)

LATE_ENTRY_IMPACT_SQL = (
    f"""
    WITH p AS (SELECT clinic, provider_id, CAST(sum(direct_hours) AS DECIMAL(20,2)) AS d,
                      CAST(sum(total_supervision_hours) AS DECIMAL(20,2)) AS t
               FROM ({_PUBLISHED}) GROUP BY clinic, provider_id),
         r AS (SELECT clinic, provider_id, CAST(sum(direct_hours) AS DECIMAL(20,2)) AS d,
                      CAST(sum(total_supervision_hours) AS DECIMAL(20,2)) AS t
               FROM ({_RESTATED}) GROUP BY clinic, provider_id)
    SELECT CASE WHEN p.provider_id IS NOT NULL THEN p.clinic ELSE r.clinic END AS clinic,
           coalesce(p.provider_id, r.provider_id) AS provider_id,
           p.d AS published_direct_hours, p.t AS published_total_hours,
           r.d AS restated_direct_hours, r.t AS restated_total_hours,
           (p.provider_id IS NULL OR r.provider_id IS NULL OR p.d IS DISTINCT FROM r.d
            OR p.t IS DISTINCT FROM r.t) AS changed
    FROM p FULL OUTER JOIN r ON p.clinic IS NOT DISTINCT FROM r.clinic AND p.provider_id = r.provider_id"""
)

REPORT_HISTORY_BACKFILL_SQL = (
    " UNION ALL ".join(
        f"SELECT * FROM ({_daily(d)})" for d in _dates("2026-10-01", "2026-10-07")
    )
)

REPORT_SNAPSHOT_PUBLISH_SQL = (
    "SELECT *, run_date = max(run_date) OVER () AS is_current FROM ("
    + " UNION ALL ".join(f"SELECT * FROM ({_daily(d)})" for d in _PUBLISH_DATES)
    + ")"
)

RESUMED_LEDGER_EXTRACT_SQL = (
    chain_sql(
        f"SELECT DATE '{AS_OF}' AS run_date, DATE '{_RESUME_START}' AS window_start, * FROM ledger",
        _RESUME_START,
        _RESUME_END,
    )
)


PLAIN_LEDGER_ROLLUP_SQL = chain_sql(_PLAIN, extra=_PLAIN_EXTRA)

STAGE_AUDIT_METRICS_SQL = (
    chain_sql(
        """SELECT 'ledger_rows' AS metric, (SELECT count(*) FROM ledger) AS value
           UNION ALL SELECT 'bacb_rows', (SELECT count(*) FROM bacb)
           UNION ALL SELECT 'exact_duplicates_removed', (SELECT count(*) FROM ledger) - (SELECT count(*) FROM exact)
           UNION ALL SELECT 'keyed_duplicates_removed', (SELECT count(*) FROM exact) - (SELECT count(*) FROM keyed)
           UNION ALL SELECT 'supervisor_names', (SELECT count(*) FROM snames)
           UNION ALL SELECT 'excluded_rows', (SELECT count(*) FROM keyed) - (SELECT count(*) FROM kept)
           UNION ALL SELECT 'relabelled_rows', (SELECT count(*) FROM lab WHERE relabelled)
           UNION ALL SELECT 'summary_rows', (SELECT count(*) FROM summary)
           UNION ALL SELECT 'report_rows', (SELECT count(*) FROM report)
           UNION ALL SELECT 'outlier_rows', (SELECT count(*) FROM summary WHERE direct_hours > 200)"""
    )
)

LEDGER_TO_REPORT_RECONCILIATION_SQL = (
    chain_sql(
        """SELECT l.provider_id, l.ld AS ledger_direct_hours, l.ls AS ledger_supervision_hours,
                  r.rd AS report_direct_hours, r.rs AS report_supervision_hours,
                  CASE WHEN r.provider_id IS NULL THEN 'absent'
                       WHEN l.ld = r.rd AND l.ls = r.rs THEN 'match' ELSE 'differs' END AS status
           FROM (SELECT provider_id, CAST(sum(direct_hours) AS DECIMAL(20,2)) AS ld,
                        CAST(coalesce(sum(supervision_hours) FILTER (WHERE row_type = 'Direct overlapped with supervision'), 0)
                             AS DECIMAL(20,2)) AS ls
                 FROM ledger WHERE provider_id IS NOT NULL GROUP BY provider_id) l
           LEFT JOIN (SELECT provider_id, CAST(sum(direct_hours) AS DECIMAL(20,2)) AS rd,
                             CAST(sum(supervision_hours) AS DECIMAL(20,2)) AS rs
                      FROM report GROUP BY provider_id) r ON r.provider_id = l.provider_id"""
    )
)

LEAST_SUPERVISED_FIRST_SQL = (
    chain_sql(
        """SELECT clinic, provider_id, direct_hours, supervision_percent,
                  CAST(row_number() OVER (PARTITION BY clinic ORDER BY supervision_percent ASC NULLS LAST,
                       provider_id ASC, direct_hours ASC) AS INTEGER) AS rank_in_clinic
           FROM report"""
    )
)


UNMATCHED_PROVIDER_CANDIDATES_SQL = chain_sql(
    """SELECT p.contact_id, e.employee_id, CAST(levenshtein(p.n, e.n) AS INTEGER) AS edits, e.position,
              coalesce(lower(rtrim(e.position, ' ')) IN ('bcba', 'board certified behavior analyst'), false) AS would_exclude
       FROM people p JOIN records e ON levenshtein(p.n, e.n) <= 2
       WHERE p.contact_id IN (SELECT provider_id FROM cur)
         AND NOT EXISTS (SELECT 1 FROM records x WHERE x.f = p.f AND x.l = p.l)""",
    extra={
        name: f"""SELECT *, lower(rtrim(first_name, ' ')) AS f, lower(rtrim(last_name, ' ')) AS l,
                         regexp_replace(lower(first_name), '^{_WS}+|{_WS}+$', '', 'g') || ' ' ||
                         regexp_replace(lower(last_name), '^{_WS}+|{_WS}+$', '', 'g') AS n
                  FROM {table} WHERE first_name IS NOT NULL AND last_name IS NOT NULL"""
        for name, table in (("people", "contacts"), ("records", "employees"))
    },
)

LAST_SUPERVISED_VISIT_SQL = chain_sql(
    """SELECT b.entry_id, b.client_id, b.provider_id, b.end_ts, v.visit_entry_id, v.supervisor_id, v.visit_start,
              CAST(CAST(b.end_ts AS DATE) - CAST(v.visit_start AS DATE) AS INTEGER) AS days_since
       FROM base b LEFT JOIN LATERAL (
            SELECT c.entry_id AS visit_entry_id, c.provider_id AS supervisor_id, c.start_ts AS visit_start
            FROM visits c WHERE c.client_id = b.client_id AND c.start_ts < b.end_ts
            ORDER BY c.start_ts DESC, c.entry_id DESC LIMIT 1) v ON true
       WHERE b.role = 'direct' AND b.start_ts < b.end_ts""",
    extra={
        "visits": """SELECT c.entry_id, c.client_id, c.provider_id, c.start_ts
                     FROM cur c JOIN codes k ON k.service_code_id = c.service_code_id
                                JOIN client_roster r ON r.client_id = c.client_id
                     WHERE k.role = 'supervision' AND c.start_ts < c.end_ts"""
    },
)

SESSION_REPORT_TRACE_SQL = chain_sql(
    f"""SELECT c.entry_id, c.provider_id, c.client_id, {minutes_sql('c.start_ts', 'c.end_ts')} AS minutes,
               CASE WHEN k.service_code_id IS NULL THEN 'unknown_code'
                    WHEN c.provider_id IS NULL THEN 'no_provider'
                    WHEN k.is_bacb THEN 'bacb'
                    WHEN k.role IS NULL THEN 'other_code'
                    WHEN r.client_id IS NULL THEN 'unknown_client'
                    WHEN k.role = 'supervision' THEN 'supervision'
                    WHEN c.provider_id NOT IN (SELECT provider_id FROM eligible WHERE provider_id IS NOT NULL) THEN 'ineligible_provider'
                    WHEN r.office IS NULL THEN 'no_office'
                    WHEN EXISTS (SELECT 1 FROM contacts p JOIN snames s ON s.f = p.first_name AND s.l = p.last_name
                                 WHERE p.contact_id = c.provider_id) THEN 'supervisor_name'
                    WHEN NOT EXISTS (SELECT 1 FROM rollup o WHERE o.provider_id = c.provider_id AND o.office = r.office) THEN 'no_hours'
                    ELSE 'reported' END AS outcome
        FROM cur c LEFT JOIN codes k ON k.service_code_id = c.service_code_id
                   LEFT JOIN client_roster r ON r.client_id = c.client_id
        WHERE c.{_window(WINDOW_START, WINDOW_END)}"""
)

_HOURS = "unnest(generate_series(date_trunc('hour', s), date_trunc('hour', e), INTERVAL 1 HOUR))"

SUPERVISION_BY_WEEKDAY_HOUR_SQL = chain_sql(
    f""",{_UNION_SPANS},
    times AS (SELECT office, start_ts AS s, end_ts AS e, 1 AS direct FROM base WHERE role = 'direct' AND start_ts < end_ts
              UNION ALL SELECT office, ps, pe, 0 FROM pieces JOIN base USING (entry_id)),
    hours AS (SELECT *, {_HOURS} AS h FROM times),
    parts AS (SELECT {clean_sql('office')} AS clinic, h, direct,
                     {minutes_sql('greatest(s, h)', 'least(e, h + INTERVAL 1 HOUR)')} AS m FROM hours)
    SELECT clinic, isodow(h) AS weekday, hour(h) AS hour, sum(m * direct) AS direct_minutes, sum(m * (1 - direct)) AS supervised_minutes
    FROM parts GROUP BY ALL HAVING sum(m * direct) > 0"""
)

PROVIDER_PERCENT_AUDIT_SQL = chain_sql(
    f""",{_UNION_SPANS},
    single AS (SELECT d.provider_id, any_value({_MINUTES}) AS m, any_value(coalesce(mins, 0)) AS covered
               FROM base d LEFT JOIN cov USING (entry_id) WHERE role = 'direct' AND start_ts < end_ts
               GROUP BY d.provider_id, client_id, start_ts, end_ts, location),
    worked AS (SELECT provider_id, sum(m) AS m, sum(covered) AS covered FROM single GROUP BY provider_id),
    reported AS (SELECT provider_id, sum(direct_hours) AS direct, coalesce(sum(supervision_hours), 0) AS supervision FROM report GROUP BY provider_id),
    audit AS (SELECT r.provider_id, coalesce(w.m, 0) AS direct_minutes, coalesce(w.covered, 0) AS supervised_minutes, coalesce(b.bacb_hours, 0) AS bacb_hours,
                     {_pct('(coalesce(w.covered, 0) + 60 * coalesce(b.bacb_hours, 0))', 'coalesce(w.m, 0)')} AS audited_percent,
                     {_pct('(r.supervision + coalesce(b.bacb_hours, 0))', 'r.direct')} AS reported_percent
              FROM reported r LEFT JOIN worked w USING (provider_id) LEFT JOIN bacb b USING (provider_id))
    SELECT *, {_band('audited_percent')} AS audited_band, {_band('reported_percent')} AS reported_band,
           {_band('audited_percent')} IS DISTINCT FROM {_band('reported_percent')} AS band_changed FROM audit"""
)


def oracle_queries() -> dict[str, str]:
    """DuckDB SQL per job name, for the jobs whose whole result it can state."""
    return {
        "billing_current_versions": BILLING_CURRENT_VERSIONS_SQL,
        "session_minutes": SESSION_MINUTES_SQL,
        "month_to_date_entries": MONTH_TO_DATE_ENTRIES_SQL,
        "bacb_code_matches": BACB_CODE_MATCHES_SQL,
        "window_base_rows": WINDOW_BASE_ROWS_SQL,
        "direct_supervision_overlap_pairs": DIRECT_SUPERVISION_OVERLAP_PAIRS_SQL,
        "overlap_hours_by_pair": OVERLAP_HOURS_BY_PAIR_SQL,
        "eligible_direct_providers": ELIGIBLE_DIRECT_PROVIDERS_SQL,
        "direct_hours_totals": DIRECT_HOURS_TOTALS_SQL,
        "supervision_hours_totals": SUPERVISION_HOURS_TOTALS_SQL,
        "direct_only_hours": DIRECT_ONLY_HOURS_SQL,
        "supervision_only_hours": SUPERVISION_ONLY_HOURS_SQL,
        "supervision_ledger": SUPERVISION_LEDGER_SQL,
        "bacb_supervision_hours": BACB_SUPERVISION_HOURS_SQL,
        "ledger_exact_dedup": LEDGER_EXACT_DEDUP_SQL,
        "ledger_keyed_dedup": LEDGER_KEYED_DEDUP_SQL,
        "supervisor_name_exclusion": SUPERVISOR_NAME_EXCLUSION_SQL,
        "overlap_collapse": OVERLAP_COLLAPSE_SQL,
        "provider_office_rollup": PROVIDER_OFFICE_ROLLUP_SQL,
        "provider_display_names": PROVIDER_DISPLAY_NAMES_SQL,
        "provider_supervision_summary": PROVIDER_SUPERVISION_SUMMARY_SQL,
        "supervision_compliance_report": SUPERVISION_COMPLIANCE_REPORT_SQL,
        "high_direct_hours_outliers": HIGH_DIRECT_HOURS_OUTLIERS_SQL,
        "diagnostics_relabelled_rows": DIAGNOSTICS_RELABELLED_ROWS_SQL,
        "supervision_percent_bands": SUPERVISION_PERCENT_BANDS_SQL,
        "clinic_sheet_key": CLINIC_SHEET_KEY_SQL,
        "bacb_only_providers": BACB_ONLY_PROVIDERS_SQL,
        "provider_caseload": PROVIDER_CASELOAD_SQL,
        "daily_hours_by_clinic": DAILY_HOURS_BY_CLINIC_SQL,
        "client_supervision_coverage": CLIENT_SUPERVISION_COVERAGE_SQL,
        "supervisor_workload": SUPERVISOR_WORKLOAD_SQL,
        "daily_supervision_report": DAILY_SUPERVISION_REPORT_SQL,
        "closed_month_report": CLOSED_MONTH_REPORT_SQL,
        "location_mapping_cleanup": LOCATION_MAPPING_CLEANUP_SQL,
        "clinic_name_cleanup": CLINIC_NAME_CLEANUP_SQL,
        "orphan_reference_check": ORPHAN_REFERENCE_CHECK_SQL,
        "duplicate_session_report": DUPLICATE_SESSION_REPORT_SQL,
        "billing_entry_validation": BILLING_ENTRY_VALIDATION_SQL,
        "late_entries_after_publish": LATE_ENTRIES_AFTER_PUBLISH_SQL,
        "data_freshness_check": DATA_FRESHNESS_CHECK_SQL,
        "employee_position_conflicts": EMPLOYEE_POSITION_CONFLICTS_SQL,
        "streaming_current_entries": STREAMING_CURRENT_ENTRIES_SQL,
        "streaming_validation_quarantine": STREAMING_VALIDATION_QUARANTINE_SQL,
        "streaming_bacb_hours": STREAMING_BACB_HOURS_SQL,
        "streaming_month_to_date_report": STREAMING_MONTH_TO_DATE_REPORT_SQL,
        "provider_double_booking": PROVIDER_DOUBLE_BOOKING_SQL,
        "supervised_minutes_union": SUPERVISED_MINUTES_UNION_SQL,
        "clinic_compliance_rollup": CLINIC_COMPLIANCE_ROLLUP_SQL,
        "clinic_report_split": CLINIC_REPORT_SPLIT_SQL,
        "month_over_month_provider_change": MONTH_OVER_MONTH_PROVIDER_CHANGE_SQL,
        "late_entry_impact": LATE_ENTRY_IMPACT_SQL,
        "report_history_backfill": REPORT_HISTORY_BACKFILL_SQL,
        "report_snapshot_publish": REPORT_SNAPSHOT_PUBLISH_SQL,
        "resumed_ledger_extract": RESUMED_LEDGER_EXTRACT_SQL,
        "plain_ledger_rollup": PLAIN_LEDGER_ROLLUP_SQL,
        "stage_audit_metrics": STAGE_AUDIT_METRICS_SQL,
        "ledger_to_report_reconciliation": LEDGER_TO_REPORT_RECONCILIATION_SQL,
        "least_supervised_first": LEAST_SUPERVISED_FIRST_SQL,
        "unmatched_provider_candidates": UNMATCHED_PROVIDER_CANDIDATES_SQL,
        "last_supervised_visit": LAST_SUPERVISED_VISIT_SQL,
        "session_report_trace": SESSION_REPORT_TRACE_SQL,
        "streaming_late_entry_alerts": LATE_ENTRIES_AFTER_PUBLISH_SQL,
        "supervision_by_weekday_hour": SUPERVISION_BY_WEEKDAY_HOUR_SQL,
        "provider_percent_audit": PROVIDER_PERCENT_AUDIT_SQL,
    }
