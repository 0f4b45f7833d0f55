"""Queries over the reports, sync states and manifests in the buckets of multiple deployments."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billgauge.functions.periods import report_key
from billgauge.jobs import fleet
from billgauge.jobs.ingest import AllocationRecords
from billgauge.jobs.manifests import ManifestReports, validate_manifests
from billgauge.jobs.reload import (
    open_reload_log,
    reload_reports,
    find_republished_reports,
)
from billgauge.jobs.stores import ReportCache, Stores
from billgauge.jobs.sync import sync_reports
from billgauge.operators import catalog
from billgauge.plans.defaults import NOW, resolve_output_folder
from billgauge.scratch import stage
from billgauge.sinks.quarantine import Quarantine, malformed_keys, unreadable_states
from billgauge.sinks.tables import publish
from billgauge.sources.report_kinds import ALLOCATION, USAGE
from billgauge.sources.sync_states import read_states
from billgauge.sources.tables import read_table


def _read_bucket_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bucket_objects")


def _restore_stores(spark: SparkSession, data_dir: str, output: str | None) -> Stores:
    """Open the stores in ``output``, seeding a new state table from ``sync_states``."""
    stores = Stores.under(spark, resolve_output_folder(spark, output))
    if not stores.states.commits():
        stores.states.write(read_table(spark, data_dir, "sync_states"))
    return stores


def alloc_startup_export(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Run startup for all buckets and publish gauges from their current allocation reports."""
    stores = Stores.under(spark, resolve_output_folder(spark, output))
    snapshot_df = fleet.start_up(
        _read_bucket_objects(spark, data_dir), stores, now, [ALLOCATION]
    )
    return snapshot_df.filter(F.col("resource_id").isNotNull())


def usage_startup_export(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Run startup for all buckets and publish gauges from their current usage reports."""
    stores = Stores.under(spark, resolve_output_folder(spark, output))
    snapshot_df = fleet.start_up(
        _read_bucket_objects(spark, data_dir), stores, now, [USAGE]
    )
    return snapshot_df.filter(F.col("resource_id").isNull()).drop(
        "resource_id", "item_description"
    )


def report_sync(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Resume from the saved states and fetch any of the latest three reports not yet synced."""
    return sync_reports(
        _read_bucket_objects(spark, data_dir),
        _restore_stores(spark, data_dir, output),
        now,
    )


def scrape_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Refresh each running deployment once, advancing to a new report if its period has ended."""
    return fleet.refresh_fleet(
        _read_bucket_objects(spark, data_dir),
        _restore_stores(spark, data_dir, output),
        now,
    )


def alloc_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest all allocation reports into one typed table and quarantine malformed records."""
    table = AllocationRecords(spark, resolve_output_folder(spark, output))
    table.ingest(_read_bucket_objects(spark, data_dir))
    return table.records()


def report_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Catalog each bucket's CSV objects with their periods and quarantine malformed keys."""
    objects_df = _read_bucket_objects(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    Quarantine(spark, f"{output_dir}/quarantine").add(malformed_keys(objects_df))
    return publish(catalog.build_catalog(objects_df, now), f"{output_dir}/catalog")


def sync_state_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find reports that a deployment missed, or that were republished or deleted after syncing."""
    states_df = stage(read_states(read_table(spark, data_dir, "sync_states")), "states")
    Quarantine(spark, f"{resolve_output_folder(spark, output)}/quarantine").add(
        unreadable_states(states_df)
    )
    return catalog.audit_sync_states(states_df, _read_bucket_objects(spark, data_dir))


def republished_reload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reload republished reports and return the changes a load-once cache would have missed.

    Republished reports missing from the cache in ``output`` are seeded from their first upload.
    """
    objects_df = _read_bucket_objects(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    cache = ReportCache(spark, f"{output_dir}/cache")
    reload_log = open_reload_log(spark, f"{output_dir}/reloads")
    republished_df = find_republished_reports(objects_df)
    first_uploads_df = republished_df.withColumnRenamed("first_object_id", "object_id")
    cache.fetch(first_uploads_df, catalog.get_report_uploads(objects_df))
    reload_reports(objects_df, cache, reload_log, republished_df)
    reloads_df = reload_log.read().withColumn("period", report_key(F.col("period")))
    return reloads_df.withColumnRenamed("period", "object_key")


def report_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing each report's header to its schema and the prior header."""
    return catalog.detect_header_drift(_read_bucket_objects(spark, data_dir))


def period_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps in the billing periods covered by each bucket's reports."""
    return catalog.find_coverage_gaps(_read_bucket_objects(spark, data_dir))


def manifest_checks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each manifest, report missing chunks and write the list of chunks to load."""
    return validate_manifests(
        read_table(spark, data_dir, "report_manifests"),
        read_table(spark, data_dir, "report_chunks"),
        f"{resolve_output_folder(spark, output)}/load_list",
    )


def manifest_report_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each report from its latest manifest and sum its cost by product."""
    reports = ManifestReports(spark, resolve_output_folder(spark, output))
    manifests_df = read_table(spark, data_dir, "report_manifests")
    reports.load(manifests_df, read_table(spark, data_dir, "report_chunks"))
    return reports.costs()
