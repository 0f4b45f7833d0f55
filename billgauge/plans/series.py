"""Queries over the series builder's wide-format input rows and the scraped gauges."""

from pyspark.sql import DataFrame, SparkSession

from billgauge.jobs.registry import GaugeRegistry
from billgauge.operators import gauges, scrapes
from billgauge.plans.defaults import resolve_output_folder
from billgauge.sinks.exposition import exposition_lines, write_and_number
from billgauge.sinks.tables import publish
from billgauge.sources.tables import read_table


def _read_gauge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gauge_rows")


def _read_scrape_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scrape_series")


def _read_scrape_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scrape_samples")


def series_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply all refreshes and return the gauge registry snapshot (last-write-wins, no expiry)."""
    registry = GaugeRegistry(spark, resolve_output_folder(spark, output))
    registry.apply(_read_gauge_rows(spark, data_dir))
    return registry.snapshot.read().drop("row_id")


def series_long(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the full history for a time-series store, one labelled sample per row and metric."""
    return publish(
        gauges.build_sample_history(_read_gauge_rows(spark, data_dir)),
        resolve_output_folder(spark, output),
    )


def rejected_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine gauge rows rejected for null or non-numeric values, with the rejection reason."""
    return publish(
        gauges.find_rejected_rows(_read_gauge_rows(spark, data_dir)),
        resolve_output_folder(spark, output),
    )


def result_shape_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each query's output schema and identify its metric and label columns."""
    return gauges.validate_result_schemas(_read_gauge_rows(spark, data_dir))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find queries that publish nothing because they reuse a metric with different label names."""
    return gauges.find_label_conflicts(_read_gauge_rows(spark, data_dir))


def query_merge_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series written by multiple files in one refresh and report which value is retained."""
    return gauges.find_series_overwrites(_read_gauge_rows(spark, data_dir))


def snapshot_exposition(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each deployment's latest gauge values in the text exposition format."""
    latest_df = scrapes.latest_gauges(
        _read_scrape_series(spark, data_dir), _read_scrape_samples(spark, data_dir)
    )
    return write_and_number(
        exposition_lines(latest_df), resolve_output_folder(spark, output)
    )


def series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the labels that drive the cardinality of published series."""
    return scrapes.label_cardinality(_read_scrape_series(spark, data_dir))


def series_max_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' rolling maximum at five-minute steps to fill gaps between scrapes."""
    return scrapes.max_over_time(_read_scrape_samples(spark, data_dir))


def series_stale_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages in each series' scrape history."""
    return scrapes.find_stale_gaps(_read_scrape_samples(spark, data_dir))


def series_value_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the validity interval of each gauge value for point-in-time lookups."""
    return publish(
        scrapes.value_history(_read_scrape_samples(spark, data_dir)),
        resolve_output_folder(spark, output),
    )


def gauge_daily_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily spend from cumulative gauges that reset after each billing period."""
    return scrapes.daily_increase(_read_scrape_samples(spark, data_dir))


def series_sum_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all series of each metric by product and hour for dashboards."""
    return scrapes.sum_by_label(
        _read_scrape_series(spark, data_dir), _read_scrape_samples(spark, data_dir)
    )
