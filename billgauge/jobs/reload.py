"""Reload reports that were republished under the same name after they were cached."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billgauge.jobs.stores import ReportCache
from billgauge.operators.catalog import (
    REPORT_KEY_COLUMNS,
    UPLOAD_ORDER,
    get_report_uploads,
    join_upload_bodies,
)
from billgauge.operators.joins import without
from billgauge.scratch import stage
from billgauge.sinks.tables import Table
from billgauge.sources.report_text import report_totals

_COMPARED_VERSIONS = ["first", "latest"]


def open_reload_log(spark: SparkSession, path: str) -> Table:
    """Open the log that compares each report's ``first`` and ``latest`` uploads.

    The first upload is the version that a load-once cache holds.
    """
    schema = (
        "bucket_name string, period string, uploads long, first_object_id long, "
        "latest_object_id long, changed boolean, first_records long, latest_records long, "
        "first_cost double, latest_cost double"
    )
    return Table(spark, path, schema, REPORT_KEY_COLUMNS)


def find_republished_reports(objects: DataFrame) -> DataFrame:
    """Stage and return reports with multiple ``uploads``, with the first and latest object ids."""
    upload_order = F.struct(*UPLOAD_ORDER)
    reports = (
        get_report_uploads(objects)
        .select(*REPORT_KEY_COLUMNS, *UPLOAD_ORDER)
        .distinct()
        .groupBy(*REPORT_KEY_COLUMNS)
        .agg(
            F.count("*").alias("uploads"),
            F.min(upload_order)["object_id"].alias("first_object_id"),
            F.max(upload_order)["object_id"].alias("latest_object_id"),
        )
    )
    return stage(reports.filter(F.col("uploads") > 1), "republished")


def reload_reports(
    objects: DataFrame,
    cache: ReportCache,
    log: Table,
    republished: DataFrame | None = None,
) -> DataFrame:
    """Compare the reports that have new uploads and replace stale cache entries.

    The log is written last, so the work of an interrupted run is retried. A logged report is not
    read again until it has another upload. Returns this run's comparisons.
    """
    republished = (
        find_republished_reports(objects) if republished is None else republished
    )
    pairs = pending = stage(
        without(republished, log.read(), republished.columns), "due"
    )
    for version in _COMPARED_VERSIONS:
        requested = pending.withColumnRenamed(f"{version}_object_id", "object_id")
        uploads = join_upload_bodies(requested, get_report_uploads(objects))
        upload_struct = F.struct(*UPLOAD_ORDER, "body").alias(version)
        pairs = pairs.join(
            uploads.select(*REPORT_KEY_COLUMNS, upload_struct), REPORT_KEY_COLUMNS
        )
    pairs = stage(pairs, "pairs")

    cached_hashes = cache.read().select(
        *REPORT_KEY_COLUMNS, F.sha2("body", 256).alias("cached")
    )
    latest = pairs.select(*REPORT_KEY_COLUMNS, "latest.*").join(
        cached_hashes, REPORT_KEY_COLUMNS
    )
    cache.write(latest.filter(~F.sha2("body", 256).eqNullSafe(F.col("cached"))))
    return log.rows_of(log.write(_compare_uploads(pairs)))


def _compare_uploads(pairs: DataFrame) -> DataFrame:
    report_columns = [*REPORT_KEY_COLUMNS, "uploads", "changed"]
    flagged = pairs.withColumn(
        "changed", ~F.col("first.body").eqNullSafe(F.col("latest.body"))
    )
    uploads = flagged.unpivot(
        report_columns, _COMPARED_VERSIONS, "side", "copy"
    ).select(*report_columns, "side", "copy.*")
    return (
        report_totals(uploads, [*report_columns, "side", "object_id"])
        .groupBy(*report_columns)
        .agg(
            *(
                F.max(F.when(F.col("side") == version, F.col(name))).alias(
                    f"{version}_{name}"
                )
                for version in _COMPARED_VERSIONS
                for name in ("object_id", "records", "cost")
            )
        )
    )
