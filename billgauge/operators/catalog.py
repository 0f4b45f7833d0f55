"""Bucket inventory and report validation.

``objects`` has one row per upload: ``bucket_name``, ``object_key``, ``object_id``, ``modified_at``
and ``body``. A key may be uploaded many times. Rows with the same ``object_id`` are duplicates.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billgauge.functions.periods import (
    is_period,
    period_end,
    period_from_key,
    period_start,
    report_key,
    period_start_day,
)
from billgauge.functions.times import seconds_between
from billgauge.operators.joins import lookup
from billgauge.operators.ordered import (
    RunningAggregate,
    last_known,
    with_preceding_aggregates,
)
from billgauge.operators.rows import (
    with_columns_evaluated_once,
    last_per_key,
    top_per_key,
)
from billgauge.scratch import stage
from billgauge.sources.report_kinds import ALLOCATION, USAGE
from billgauge.sources.report_text import with_header, with_record_counts
from billgauge.sources.sync_states import fetch_time

REPORT_KEY_COLUMNS = ["bucket_name", "period"]
UPLOAD_KEY_COLUMNS = [*REPORT_KEY_COLUMNS, "object_id"]
UPLOAD_ORDER = ["modified_at", "object_id"]

# A deployment lists and fetches its three most recent billing periods.
RECENT_PERIODS = 3


def get_report_uploads(objects: DataFrame) -> DataFrame:
    """Return uploads whose key encodes a billing period, replacing the key with ``period``."""
    parsed = with_columns_evaluated_once(
        objects, period=period_from_key(F.col("object_key"))
    )
    return parsed.filter(is_period(F.col("period"))).drop("object_key")


def get_first_and_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the ``first_id`` and ``latest_id`` of each report's uploads without reading bodies."""
    sort_key = F.struct(*UPLOAD_ORDER)
    return uploads.groupBy(*REPORT_KEY_COLUMNS).agg(
        F.min(sort_key)["object_id"].alias("first_id"),
        F.max(sort_key)["object_id"].alias("latest_id"),
    )


def get_recent_reports(
    reports: DataFrame, num_periods: int = RECENT_PERIODS
) -> DataFrame:
    """Return the reports for each bucket's latest periods. Expects one row per report."""
    return top_per_key(reports, ["bucket_name"], [F.desc("period")], num_periods).drop(
        "position"
    )


def join_upload_bodies(upload_keys: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the deduplicated uploads that match ``upload_keys``, including their bodies.

    If ``upload_keys`` is small, it filters the scan. Otherwise the deduplication and the join share
    a single shuffle of the bodies.
    """
    return uploads.dropDuplicates(UPLOAD_KEY_COLUMNS).join(
        upload_keys.select(*UPLOAD_KEY_COLUMNS), UPLOAD_KEY_COLUMNS, "left_semi"
    )


def build_catalog(objects: DataFrame, now: datetime) -> DataFrame:
    """List each ``.csv`` key with its period, recent and past-due flags, and latest upload."""
    period = F.col("period")
    well_formed = F.col("well_formed")
    size = F.octet_length("body").cast("long").alias("size_bytes")
    csv_objects = objects.withColumn(
        "period", period_from_key(F.col("object_key"))
    ).filter(period.isNotNull())
    uploads = csv_objects.select(*REPORT_KEY_COLUMNS, *UPLOAD_ORDER, size).distinct()
    latest_uploads = last_per_key(
        uploads, REPORT_KEY_COLUMNS, UPLOAD_ORDER, uploads=F.count("*")
    )
    recent = get_recent_reports(
        get_report_uploads(objects).select(*REPORT_KEY_COLUMNS).distinct()
    )
    flagged = latest_uploads.join(
        recent.withColumn("recent", F.lit(True)), REPORT_KEY_COLUMNS, "left"
    )
    return flagged.withColumn("well_formed", is_period(period)).select(
        *REPORT_KEY_COLUMNS,
        well_formed,
        F.when(well_formed, period_start(period)).alias("period_start"),
        F.when(well_formed, period_end(period)).alias("period_end"),
        F.when(well_formed, period_end(period) < F.lit(now)).alias("past_due"),
        F.col("recent").isNotNull().alias("recent"),
        "uploads",
        "modified_at",
        "size_bytes",
    )


def find_coverage_gaps(objects: DataFrame) -> DataFrame:
    """Find time ranges a bucket's reports leave unbilled (``gap``) or double-bill (``overlap``)."""
    period, start, end, covered_until = (
        F.col(name) for name in ("period", "start", "end", "covered")
    )
    periods = get_report_uploads(objects).select(*REPORT_KEY_COLUMNS).distinct()
    intervals = with_columns_evaluated_once(
        periods, start=period_start(period), end=period_end(period)
    )
    coverage = with_preceding_aggregates(
        intervals.filter(end > start),
        ["bucket_name"],
        ["period"],
        period_start_day(period),
        covered=RunningAggregate(end, F.max),
    )
    from_time = F.least(start, covered_until)
    to_time = F.when(start > covered_until, start).otherwise(
        F.least(end, covered_until)
    )
    return coverage.filter(start != covered_until).select(
        "bucket_name",
        report_key(period).alias("object_key"),
        F.when(start > covered_until, "gap").otherwise("overlap").alias("issue"),
        from_time.alias("from_time"),
        to_time.alias("to_time"),
        seconds_between(from_time, to_time).alias("seconds"),
    )


def infer_report_kind(header: Column) -> Column:
    """Return the report kind that matches the most header columns, or ``unknown`` on a tie."""
    allocation, usage = (
        F.lit(list(kind.headers.values())) for kind in (ALLOCATION, USAGE)
    )
    match_diff = F.size(F.array_intersect(allocation, header)) - F.size(
        F.array_intersect(usage, header)
    )
    return (
        F.when(match_diff > 0, ALLOCATION.name)
        .when(match_diff < 0, USAGE.name)
        .otherwise("unknown")
    )


def detect_header_drift(objects: DataFrame) -> DataFrame:
    """Compare each report's header with its expected schema and the previous report's header.

    Headers and record counts are extracted map-side, so bodies are never shuffled.
    """
    period, header = F.col("period"), F.col("header")
    summaries = with_record_counts(with_header(get_report_uploads(objects)))
    reports = stage(
        last_per_key(summaries, REPORT_KEY_COLUMNS, UPLOAD_ORDER), "headers"
    )
    with_prior_header = with_preceding_aggregates(
        reports,
        ["bucket_name"],
        ["period"],
        period_start_day(period),
        before=RunningAggregate(header, last_known),
    )
    allocation, usage = (
        F.lit(list(kind.headers.values())) for kind in (ALLOCATION, USAGE)
    )
    kind = infer_report_kind(header)
    schema = F.when(kind == ALLOCATION.name, allocation).when(kind == USAGE.name, usage)
    return with_prior_header.select(
        "bucket_name",
        report_key(period).alias("object_key"),
        kind.alias("report_kind"),
        _to_sorted_csv(F.array_except(schema, header)).alias("missing_columns"),
        _to_sorted_csv(F.array_except(F.array_remove(header, ""), schema)).alias(
            "extra_columns"
        ),
        (header != F.col("before")).alias("header_changed"),
        "records",
        "malformed_records",
    )


def audit_sync_states(states: DataFrame, objects: DataFrame) -> DataFrame:
    """Reconcile parsed sync states with bucket contents for each period.

    The status is ``vanished`` (no longer in the bucket), ``republished`` (uploaded again after its
    fetch), ``in_sync``, ``missed`` (not fetched, although a later period was) or ``pending``.
    """
    readable_states = states.filter("readable")
    fetched = readable_states.select(
        "bucket_name", F.explode("fetched").alias("period", "time")
    ).select(
        *REPORT_KEY_COLUMNS,
        fetch_time(F.col("time")).alias("fetched_at"),
        F.lit(True).alias("known"),
    )
    uploaded = (
        get_report_uploads(objects)
        .groupBy(*REPORT_KEY_COLUMNS)
        .agg(F.max("modified_at").alias("uploaded_at"))
        .join(readable_states, "bucket_name", "left_semi")
    )
    latest_synced = (
        fetched.join(uploaded, REPORT_KEY_COLUMNS)
        .groupBy("bucket_name")
        .agg(F.max("period").alias("synced"))
    )
    status = (
        F.when(F.col("uploaded_at").isNull(), "vanished")
        .when(F.col("uploaded_at") > F.col("fetched_at"), "republished")
        .when(F.col("known"), "in_sync")
        .when(F.col("period") < F.col("synced"), "missed")
        .otherwise("pending")
    )
    return lookup(
        fetched.join(uploaded, REPORT_KEY_COLUMNS, "full"),
        latest_synced,
        ["bucket_name"],
    ).select(*REPORT_KEY_COLUMNS, "fetched_at", "uploaded_at", status.alias("status"))


def _to_sorted_csv(names: Column) -> Column:
    return F.array_join(F.sort_array(names), ",")
