"""Queries over the cached allocation reports in ``alloc_lines``."""

from pyspark.sql import DataFrame, SparkSession

from billgauge.jobs.archive import archive_components
from billgauge.models.profiles import cluster_workloads
from billgauge.operators import allocation, rollups
from billgauge.operators.line_gauges import replay_allocation_series
from billgauge.operators.versions import current_report
from billgauge.plans.defaults import resolve_output_folder
from billgauge.sinks.tables import publish
from billgauge.sources.tables import read_table


def _read_alloc_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alloc_lines")


def alloc_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the current report's cost and efficiency by workload, window and component."""
    rollup_df = rollups.allocation_rollup(
        current_report(_read_alloc_lines(spark, data_dir)), sort=True
    )
    return publish(rollup_df, resolve_output_folder(spark, output))


def cost_unpivot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Unpivot all reports to one row per line and cost component, and archive them by report."""
    return archive_components(
        _read_alloc_lines(spark, data_dir), resolve_output_folder(spark, output)
    )


def alloc_history_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the gauge snapshot by replaying all reports in order."""
    series_df = replay_allocation_series(_read_alloc_lines(spark, data_dir))
    return publish(series_df, resolve_output_folder(spark, output))


def alloc_period_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each workload's component costs between the current and prior reports."""
    return allocation.compute_period_delta(_read_alloc_lines(spark, data_dir))


def alloc_efficiency_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of CPU and memory that workloads request but do not use."""
    return allocation.compute_efficiency_waste(_read_alloc_lines(spark, data_dir))


def alloc_idle_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate idle capacity cost to workloads in proportion to their own cost."""
    return allocation.allocate_idle_cost(_read_alloc_lines(spark, data_dir))


def alloc_daily_proration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Prorate workload costs by calendar day and quarantine lines with invalid windows."""
    lines_df = _read_alloc_lines(spark, data_dir)
    publish(
        allocation.find_invalid_windows(lines_df),
        f"{resolve_output_folder(spark, output)}/quarantine",
    )
    return allocation.prorate_daily_costs(lines_df)


def alloc_workload_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and churned workloads per report."""
    return allocation.compute_workload_churn(_read_alloc_lines(spark, data_dir))


def alloc_window_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workloads with overlapping windows, which may indicate double billing."""
    return allocation.find_window_overlaps(_read_alloc_lines(spark, data_dir))


def cost_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-numeric and non-positive values per report and numeric column."""
    return allocation.audit_numeric_cells(_read_alloc_lines(spark, data_dir))


def workload_cost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster workloads into five profiles by their cost share per component."""
    return cluster_workloads(_read_alloc_lines(spark, data_dir))
