"""Streaming queries that process all available input and return the stored result.

To run one of these jobs continuously, call its ``start`` method instead.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from billgauge.plans.defaults import FIRST_REFRESH, NOW, resolve_output_folder
from billgauge.sources.tables import stream_table, table_path
from billgauge.streaming.deployments import QueryRefresh, events
from billgauge.streaming.reports import IngestOnce, ReportRefresh
from billgauge.streaming.series import Downsample, SeriesUpsert
from billgauge.streaming.usage import HourlyCost, RepeatedLines, SpendAlerts


def stream_report_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll up each new allocation report once and upsert its gauges into a persistent snapshot."""
    job = ReportRefresh(spark, resolve_output_folder(spark, output))
    return job.catch_up(stream_table(spark, data_dir, "bucket_objects"))


def stream_query_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Refresh deployments every ten minutes as reports arrive and users edit their queries."""
    blocks_path = table_path(data_dir, "report_file_blocks")
    job = QueryRefresh(
        spark, resolve_output_folder(spark, output), blocks_path, FIRST_REFRESH, now
    )
    files_df = stream_table(spark, data_dir, "report_files")
    return job.catch_up(
        events(files_df, stream_table(spark, data_dir, "query_versions"))
    )


def stream_ingest_once(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each report exactly once, despite duplicate notifications or republishing."""
    job = IngestOnce(spark, resolve_output_folder(spark, output))
    return job.catch_up(stream_table(spark, data_dir, "bucket_objects"))


def stream_series_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert series into the gauge snapshot and flag stale series from earlier refreshes."""
    job = SeriesUpsert(spark, resolve_output_folder(spark, output))
    return job.catch_up(stream_table(spark, data_dir, "gauge_rows"))


def stream_series_downsample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Downsample the scraped gauges to hourly resolution for long-term storage."""
    job = Downsample(spark, resolve_output_folder(spark, output))
    return job.catch_up(stream_table(spark, data_dir, "scrape_samples"))


def stream_hourly_cost(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally aggregate cost by product and usage hour, including late-arriving lines."""
    job = HourlyCost(spark, resolve_output_folder(spark, output))
    return job.catch_up(stream_table(spark, data_dir, "usage_lines"))


def stream_repeated_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect duplicate usage lines and report the cost they add."""
    job = RepeatedLines(spark, resolve_output_folder(spark, output))
    return job.catch_up(stream_table(spark, data_dir, "usage_lines"))


def stream_spend_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert when an account's monthly cost reaches 100, 1,000 and 10,000."""
    job = SpendAlerts(spark, resolve_output_folder(spark, output))
    return job.catch_up(stream_table(spark, data_dir, "usage_lines"))
