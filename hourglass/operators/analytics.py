"""Operational views built on the ledger, the report and the window's base rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.config import DEFAULT_CONFIG, ROW_DIRECT, ROW_OVERLAP, ROW_SUPERVISION, ReportConfig
from hourglass.functions.percent import exact_percent
from hourglass.functions.text import clean_clinic_name, is_relabel_clinic
from hourglass.functions.timecalc import minutes_between, overlap_minutes
from hourglass.operators.intervals import interval_overlap_join
from hourglass.operators.ledger import direct_rows, supervision_rows

def _zero():
    return F.lit(0).cast("decimal(20,2)")


def _sum_or_zero(c) -> F.Column:
    return F.coalesce(F.sum(c), _zero()).cast("decimal(20,2)")


def supervisor_workload(overlap: DataFrame, supervision_only: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per supervisor and cleaned clinic: overlapped and unoverlapped hours, clients and technicians covered."""
    ov = overlap.select(
        "supervisor_id",
        clean_clinic_name("office", config).alias("clinic"),
        F.col("overlap_hours").cast("decimal(20,2)").alias("_ov"),
        _zero().alias("_un"),
        "client_id",
        F.col("direct_provider_id").alias("_tech"),
    )
    so = supervision_only.select(
        "supervisor_id",
        clean_clinic_name("office", config).alias("clinic"),
        _zero().alias("_ov"),
        F.col("supervision_only_hours").cast("decimal(20,2)").alias("_un"),
        "client_id",
        F.lit(None).cast("bigint").alias("_tech"),
    )
    return (
        ov.unionByName(so)
        .groupBy("supervisor_id", "clinic")
        .agg(
            _sum_or_zero("_ov").alias("overlapped_hours"),
            _sum_or_zero("_un").alias("unoverlapped_hours"),
            F.countDistinct("client_id").alias("clients"),
            F.countDistinct("_tech").alias("technicians"),
        )
    )


def client_supervision_coverage(ledger: DataFrame) -> DataFrame:
    """Per client: direct-only, overlapped and supervision-only hours and the supervised share of direct time."""
    kind = F.col("row_type")
    out = ledger.groupBy("client_id").agg(
        F.max("client_name").alias("client_name"),
        F.max("office").alias("office"),
        _sum_or_zero(F.when(kind == ROW_DIRECT, F.col("direct_hours"))).alias("direct_only_hours"),
        _sum_or_zero(F.when(kind == ROW_OVERLAP, F.col("direct_hours"))).alias("overlapped_hours"),
        _sum_or_zero(F.when(kind == ROW_SUPERVISION, F.col("supervision_hours"))).alias("supervision_only_hours"),
    )
    return out.withColumn(
        "supervised_percent",
        exact_percent("overlapped_hours", F.col("direct_only_hours") + F.col("overlapped_hours")),
    )


def clinic_compliance_rollup(daily: DataFrame) -> DataFrame:
    """Per clinic of a daily report: rows per status band and the clinic-wide supervision percent."""
    band = F.col("status_band")
    out = daily.groupBy("clinic").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(band == "red", 1)).alias("red"),
        F.count(F.when(band == "yellow", 1)).alias("yellow"),
        F.count(F.when(band == "green", 1)).alias("green"),
        F.count(F.when(band.isNull(), 1)).alias("unbanded"),
        _sum_or_zero("direct_hours").alias("direct_hours"),
        _sum_or_zero("total_supervision_hours").alias("total_supervision_hours"),
    )
    return out.withColumn("clinic_percent", exact_percent("total_supervision_hours", "direct_hours"))


def well_formed_sessions(base: DataFrame) -> DataFrame:
    """Direct rows with both times, the start before the end."""
    return direct_rows(base).where(F.col("start_ts") < F.col("end_ts"))


def supervision_spans(base: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every direct session's intersections with the supervision rows that overlap it."""
    d = well_formed_sessions(base).select("entry_id", "client_id", F.col("start_ts").alias("d_start"), F.col("end_ts").alias("d_end"))
    s = supervision_rows(base).select(
        F.col("client_id").alias("s_client_id"),
        F.col("provider_id").alias("s_provider_id"),
        F.col("start_ts").alias("s_start"),
        F.col("end_ts").alias("s_end"),
    )
    return interval_overlap_join(
        d,
        s,
        keys=[("client_id", "s_client_id")],
        left_interval=("d_start", "d_end"),
        right_interval=("s_start", "s_end"),
        bucket_hours=config.overlap_bucket_hours,
    ).select(
        "entry_id",
        "s_provider_id",
        F.greatest("d_start", "s_start").alias("span_start"),
        F.least("d_end", "s_end").alias("span_end"),
    )


def supervised_pieces(spans: DataFrame) -> DataFrame:
    """Each session's ``supervision_spans`` merged into disjoint pieces: entry_id, piece_start, piece_end.

    Spans that overlap or touch join, found by a running maximum in start order.
    """
    w = Window.partitionBy("entry_id").orderBy("span_start", "span_end")
    reach = F.max("span_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    islands = (
        spans.where(F.col("span_start") <= F.col("span_end"))
        .withColumn("_new", F.when(reach.isNull() | (F.col("span_start") > reach), 1).otherwise(0))
        .withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    )
    pieces = islands.groupBy("entry_id", "_island").agg(F.min("span_start").alias("piece_start"), F.max("span_end").alias("piece_end"))
    return pieces.drop("_island")


def supervised_minutes_union(base: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per well-formed direct session: minutes during which at least one supervisor was present.

    Concurrent supervision counts once.
    """
    spans = supervision_spans(base, config)
    supervisors = spans.groupBy("entry_id").agg(F.countDistinct("s_provider_id").alias("supervisors"))
    covered = supervised_pieces(spans).groupBy("entry_id").agg(F.sum(minutes_between("piece_start", "piece_end")).alias("supervised_minutes"))
    return (
        well_formed_sessions(base)
        .join(covered, "entry_id", "left")
        .join(supervisors, "entry_id", "left")
        .select(
            "entry_id",
            "client_id",
            "provider_id",
            minutes_between("start_ts", "end_ts").alias("session_minutes"),
            F.coalesce(F.col("supervised_minutes"), F.lit(0)).cast("bigint").alias("supervised_minutes"),
            F.coalesce(F.col("supervisors"), F.lit(0)).cast("bigint").alias("supervisors"),
        )
    )


def provider_double_booking(base: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Unordered pairs of one provider's sessions for two different clients that overlap in time."""
    rows = base.where(F.col("provider_id").isNotNull())
    a = rows.select(
        F.col("provider_id").alias("provider_id"),
        F.col("entry_id").alias("first_entry_id"),
        F.col("client_id").alias("first_client_id"),
        F.col("start_ts").alias("a_start"),
        F.col("end_ts").alias("a_end"),
    )
    b = rows.select(
        F.col("provider_id").alias("b_provider_id"),
        F.col("entry_id").alias("second_entry_id"),
        F.col("client_id").alias("second_client_id"),
        F.col("start_ts").alias("b_start"),
        F.col("end_ts").alias("b_end"),
    )
    pairs = interval_overlap_join(
        a,
        b,
        keys=[("provider_id", "b_provider_id")],
        left_interval=("a_start", "a_end"),
        right_interval=("b_start", "b_end"),
        bucket_hours=config.overlap_bucket_hours,
        extra_condition=lambda l, r: (l["first_entry_id"] < r["second_entry_id"])
        & (l["first_client_id"] != r["second_client_id"]),
    )
    return pairs.select(
        "provider_id",
        "first_entry_id",
        "second_entry_id",
        "first_client_id",
        "second_client_id",
        overlap_minutes("a_start", "a_end", "b_start", "b_end").alias("overlap_minutes"),
    )


def daily_hours_by_clinic(base: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Direct and supervision minutes and entries per service day (date of the end time) and cleaned clinic."""
    m = minutes_between("start_ts", "end_ts")
    return base.groupBy(
        F.to_date("end_ts").alias("service_date"), clean_clinic_name("office", config).alias("clinic")
    ).agg(
        F.coalesce(F.sum(F.when(F.col("role") == "direct", m)), F.lit(0)).cast("bigint").alias("direct_minutes"),
        F.coalesce(F.sum(F.when(F.col("role") == "supervision", m)), F.lit(0)).cast("bigint").alias("supervision_minutes"),
        F.count(F.lit(1)).alias("entries"),
    )


def provider_caseload(base: DataFrame) -> DataFrame:
    """Per direct provider: distinct clients, sessions (double entries each counted) and direct minutes."""
    return (
        direct_rows(base)
        .where(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(
            F.countDistinct("client_id").alias("clients"),
            F.count(F.lit(1)).alias("sessions"),
            F.sum(minutes_between("start_ts", "end_ts")).alias("direct_minutes"),
        )
    )


def provider_month_percent(closed: DataFrame) -> DataFrame:
    """Per provider of a closed month's report: direct hours and supervision percent with BACB hours once."""
    per = closed.groupBy("provider_id").agg(
        F.sum("direct_hours").cast("decimal(20,2)").alias("direct"),
        (F.sum("supervision_hours") + F.max("bacb_hours")).cast("decimal(20,2)").alias("supervision"),
    )
    return per.withColumn("percent", exact_percent("supervision", "direct"))


def month_over_month_change(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Each provider's direct hours and supervision percent in two months, and the change in percent."""
    p = provider_month_percent(previous).select(
        F.col("provider_id").alias("_pid"),
        F.col("direct").alias("previous_direct_hours"),
        F.col("percent").alias("previous_percent"),
    )
    c = provider_month_percent(current).select(
        F.col("provider_id").alias("_cid"),
        F.col("direct").alias("current_direct_hours"),
        F.col("percent").alias("current_percent"),
    )
    joined = p.join(c, p["_pid"] == c["_cid"], "full_outer")
    return joined.select(
        F.coalesce(F.col("_cid"), F.col("_pid")).alias("provider_id"),
        "previous_direct_hours",
        "previous_percent",
        "current_direct_hours",
        "current_percent",
        (F.col("current_percent") - F.col("previous_percent")).alias("change"),
    )


def approx_distinct_clients(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of each provider's distinct clients; repeats never change it.

    ``rsd`` is the largest relative standard deviation. A sketch grows with the clients it has
    seen, and a task holds few of them at once, so memory does not grow with the providers.
    """
    log2_registers = math.ceil(2 * math.log2(1.04 / rsd))
    return (
        current.where(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("client_id", log2_registers)).alias("approx_clients"))
    )


def approx_percent_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per clinic: row count and approximate 10th, 50th and 90th percentiles of the supervision percent."""
    q = F.percentile_approx("supervision_percent", [0.1, 0.5, 0.9], accuracy)
    return (
        daily.where(F.col("supervision_percent").isNotNull())
        .groupBy("clinic")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("clinic", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))
    )


def diagnostics_relabelled_rows(labelled: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rollup rows of diagnostics offices, with the cleaned location and the clinic they were shown under."""
    return labelled.where(F.coalesce(is_relabel_clinic("office_clinic", config), F.lit(False))).select(
        "provider_id", "office", "cleaned_location", "clinic", "relabelled"
    )


def clinic_names(client_roster: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each distinct office string with its cleaned clinic name and whether it is a diagnostics office."""
    offices = client_roster.select("office").distinct()
    clinic = clean_clinic_name("office", config)
    return offices.select("office", clinic.alias("clinic"), is_relabel_clinic(clinic, config).alias("is_diagnostics"))


def supervisor_location_mismatch(pairs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per supervisor and clinic: overlapped sessions billed at another place than the direct session.

    Places are compared by their cleaned names, ignoring case. An unknown place agrees with
    every other. Only supervisors and clinics with a mismatch have a row.
    """

    def place(column: str):
        cleaned = clean_clinic_name(column, config)
        return F.when((F.col(column) != config.unknown_location) & ~cleaned.isin(*config.blank_locations), F.lower(cleaned))

    differs = F.coalesce(place("direct_location") != place("supervisor_location"), F.lit(False))
    return (
        pairs.where(F.col("overlap_minutes") > 0)
        .groupBy("supervisor_id", clean_clinic_name("office", config).alias("clinic"))
        .agg(
            F.count(F.lit(1)).alias("overlapped_pairs"),
            F.count_if(differs).alias("mismatched_pairs"),
            F.sum(F.when(differs, F.col("overlap_minutes"))).cast("long").alias("mismatched_minutes"),
        )
        .where(F.col("mismatched_pairs") > 0)
    )


def hours_by_service_clinic(base: DataFrame, location_mapping: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Direct and supervision minutes by the client's home clinic and the clinic where the service took place.

    The place of service is looked up by its cleaned name, ignoring case. A place that is
    not in the lookup, or stands there for several clinics, has no service clinic.
    """
    name = F.lower(clean_clinic_name("location_name", config))
    places = (
        location_mapping.groupBy(name.alias("_place"))
        .agg(F.min("clinic_name").alias("service_clinic"), F.max("clinic_name").alias("_other"))
        .where((F.col("_place") != "") & (F.col("service_clinic") == F.col("_other")))
    )
    minutes = minutes_between("start_ts", "end_ts")

    def total(role: str):
        return F.coalesce(F.sum(F.when(F.col("role") == role, minutes)), F.lit(0)).cast("long").alias(f"{role}_minutes")

    placed = base.join(places, F.lower(clean_clinic_name("location", config)) == F.col("_place"), "left")
    return placed.groupBy(clean_clinic_name("office", config).alias("home_clinic"), "service_clinic").agg(
        total("direct"), total("supervision"), F.count(F.lit(1)).alias("entries")
    )
