"""Start and refresh deployments in bulk, fetching their reports and publishing their gauges."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billgauge.concurrency import run_concurrently
from billgauge.functions.periods import is_period, period_end
from billgauge.jobs.stores import Stores
from billgauge.jobs.sync import lacks_time, listings, plan_sync, planned_states
from billgauge.operators.catalog import (
    REPORT_KEY_COLUMNS,
    UPLOAD_KEY_COLUMNS,
    get_report_uploads,
    get_first_and_latest_uploads,
)
from billgauge.operators.joins import matching, without
from billgauge.operators.rollups import compute_builtin_gauges
from billgauge.operators.rows import with_columns_evaluated_once
from billgauge.scratch import stage
from billgauge.sinks.quarantine import as_malformed, malformed_keys, unreadable_states
from billgauge.sources.report_kinds import ALLOCATION, USAGE, ReportKind
from billgauge.sources.report_text import cost_headers, read_records, record_totals
from billgauge.sources.sync_states import mark_fetched, read_states, state_document

ALL_KINDS = (ALLOCATION, USAGE)


def start_up(
    objects_df: DataFrame,
    stores: Stores,
    now: datetime,
    kinds: Sequence[ReportKind] = ALL_KINDS,
) -> DataFrame:
    """List the buckets, cache their latest reports, save the sync states and publish the gauges.

    Cached reports are never refetched, so a restart publishes the same values. A listed report
    that is in the sync state but missing from the cache is refetched. The snapshot is overwritten,
    dropping any series from earlier runs, and returned.
    """
    uploads_df = get_report_uploads(objects_df)
    plan_df = plan_sync(uploads_df, stores.states.read(), now)
    stores.cache.fetch(
        plan_df.filter("readable").select("bucket_name", F.inline("listed")), uploads_df
    )

    cached_df = stores.cache.read()
    latest_periods_df = cached_df.groupBy("bucket_name").agg(
        F.max("period").alias("period")
    )
    records_df = _parse_and_stage_reports(
        matching(cached_df, stage(latest_periods_df, "current"), REPORT_KEY_COLUMNS),
        kinds,
    )
    run_concurrently(
        objects_df.sparkSession,
        lambda: stores.snapshot.replace(_build_gauges(records_df, stores, kinds)),
        lambda: stores.states.write(planned_states(plan_df)),
        lambda: stores.quarantine.add(
            malformed_keys(objects_df),
            unreadable_states(plan_df),
            _get_malformed_records(records_df),
        ),
    )
    return stores.snapshot.read()


def refresh_fleet(
    objects_df: DataFrame,
    stores: Stores,
    now: datetime,
    kinds: Sequence[ReportKind] = ALL_KINDS,
) -> DataFrame:
    """Refresh every active deployment and return the action taken and report cost for each.

    A deployment whose saved period has ended advances to its bucket's latest report. Gauges from
    the current report are upserted: series missing from the report keep their values, and only
    changed values are written. Unreadable states and malformed saved periods are quarantined
    without blocking other buckets.
    """
    uploads_df = get_report_uploads(objects_df)
    plan_df = _plan_refresh(uploads_df, read_states(stores.states.read()), now)
    active_df = plan_df.filter(F.col("readable") & (F.size("periods") > 0))
    malformed_periods_df = active_df.filter(F.col("action") == "malformed").select(
        "bucket_name",
        F.lit("malformed_period").alias("reason"),
        F.col("saved_period").alias("content"),
    )
    stores.cache.fetch(active_df, uploads_df)
    records_df = _parse_and_stage_reports(
        matching(stores.cache.read(), active_df, REPORT_KEY_COLUMNS),
        kinds,
        cost_headers(),
    )
    fetched_df = matching(
        active_df, records_df.filter("status = 'header'"), REPORT_KEY_COLUMNS
    )
    snapshot_df = stores.snapshot.read()
    changed_gauges_df = without(
        _build_gauges(records_df, stores, kinds), snapshot_df, snapshot_df.columns
    )
    run_concurrently(
        objects_df.sparkSession,
        lambda: stores.snapshot.write(changed_gauges_df),
        lambda: stores.states.write(_build_updated_states(fetched_df, now)),
        lambda: stores.quarantine.add(
            unreadable_states(plan_df),
            malformed_periods_df,
            _get_malformed_records(records_df),
        ),
    )
    return (
        active_df.drop("object_id")
        .join(record_totals(records_df, UPLOAD_KEY_COLUMNS), REPORT_KEY_COLUMNS, "left")
        .select(
            "bucket_name",
            "saved_period",
            "action",
            "past_due",
            F.col("period").alias("current_period"),
            "object_id",
            "cost",
        )
    )


def _plan_refresh(
    uploads_df: DataFrame, states_df: DataFrame, now: datetime
) -> DataFrame:
    """Add the current ``period``, the ``action`` and the ``object_id`` to cache to each state.

    A previously fetched period falls back to its first upload on a cache miss.
    """
    saved_period = F.col("saved_period")
    period = F.col("period")
    action = F.col("action")
    reports_df = get_first_and_latest_uploads(uploads_df)
    last_saved = F.try_element_at("periods", F.lit(-1))
    last_listed = F.try_element_at("listed.period", F.lit(-1))
    is_past_due = F.when(is_period(saved_period), period_end(saved_period) < F.lit(now))
    current_period = F.when(is_past_due, F.coalesce(last_listed, saved_period)).when(
        ~is_past_due, saved_period
    )
    is_fetched = F.map_contains_key("fetched", period)
    plan_df = (
        with_columns_evaluated_once(states_df, saved_period=last_saved)
        .join(listings(reports_df), "bucket_name", "left")
        .withColumns({"past_due": is_past_due, "period": current_period})
        .withColumn(
            "action",
            F.when(is_fetched, "keep")
            .when(~is_fetched, "fetch")
            .otherwise("malformed"),
        )
        .join(reports_df, REPORT_KEY_COLUMNS, "left")
        .withColumn(
            "object_id",
            F.when(action == "keep", F.col("first_id")).otherwise(F.col("latest_id")),
        )
    )
    return stage(plan_df, "plan")


def _build_updated_states(plan_df: DataFrame, now: datetime) -> DataFrame:
    fetch_times = F.col("fetched")
    periods_to_mark = F.filter(
        F.array("period"), lambda period: lacks_time(fetch_times, period)
    )
    periods = F.coalesce(F.when(F.col("past_due"), F.col("listed.period")), "periods")
    document = state_document(mark_fetched(fetch_times, F.col("stamped"), now), periods)
    return (
        with_columns_evaluated_once(plan_df, stamped=periods_to_mark)
        .filter((F.size("stamped") > 0) | (periods != F.col("periods")))
        .select("bucket_name", document.alias("body"))
    )


def _parse_and_stage_reports(
    reports_df: DataFrame,
    kinds: Sequence[ReportKind],
    extra_headers: Column | None = None,
) -> DataFrame:
    """Parse the columns of all report kinds, staging the records so each body is parsed once."""
    headers = {
        f"{k.name}_{name}": header for k in kinds for name, header in k.headers.items()
    }
    records_df = read_records(
        reports_df.select(*UPLOAD_KEY_COLUMNS, "body"), headers, extra_headers
    )
    raw_record = F.when(F.col("status") == "malformed", F.col("record"))
    return stage(records_df.withColumn("record", raw_record), "records")


def _get_malformed_records(records_df: DataFrame) -> DataFrame:
    return as_malformed(records_df.filter("status = 'malformed'"))


def _build_gauges(
    records_df: DataFrame, stores: Stores, kinds: Sequence[ReportKind]
) -> DataFrame:
    def select_lines(kind: ReportKind) -> DataFrame:
        columns = (F.col(f"{kind.name}_{name}").alias(name) for name in kind.headers)
        return records_df.select("bucket_name", *columns)

    return stores.snapshot.gather(
        *(compute_builtin_gauges(select_lines(k), k, ["bucket_name"]) for k in kinds)
    )
