"""Queries over the cached usage reports in ``usage_lines``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from billgauge.jobs.archive import archive_usage, compute_control_totals
from billgauge.jobs.registry import upsert_values
from billgauge.models.anomalies import compute_anomaly_scores
from billgauge.models.baseline import compute_clipped_baseline
from billgauge.models.forecast import forecast_costs
from billgauge.models.owners import predict_teams
from billgauge.operators import (
    bills,
    line_gauges,
    resources,
    rollups,
    sketches,
    spellings,
)
from billgauge.operators.hierarchy import roll_up_account_costs
from billgauge.operators.versions import current_and_prior, current_report
from billgauge.plans.defaults import (
    FORECAST_FROM,
    TRAIN_TEAMS_BEFORE,
    resolve_output_folder,
)
from billgauge.scratch import stage
from billgauge.sinks.tables import Table, publish
from billgauge.sources.tables import read_table


def _read_usage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "usage_lines")


def usage_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sum the current report's amount and cost by period, product, operation and usage type."""
    lines_df = current_report(_read_usage_lines(spark, data_dir))
    rollup_df = rollups.usage_rollup(
        lines_df, per=["bill_start", "bill_end"], sort=True
    )
    return publish(rollup_df, resolve_output_folder(spark, output))


def usage_archive_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all reports by billing period and return control totals from the archive."""
    return compute_control_totals(
        archive_usage(
            _read_usage_lines(spark, data_dir), resolve_output_folder(spark, output)
        )
    )


def last_write_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last unaggregated usage line per label set and the count of overwritten lines."""
    return line_gauges.get_last_line_per_label_set(_read_usage_lines(spark, data_dir))


def snapshot_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the current report's resource costs into a snapshot seeded from the prior report."""
    lines_df, is_current = current_and_prior(_read_usage_lines(spark, data_dir))
    series_df = line_gauges.build_resource_cost_series(lines_df.filter(is_current))
    label_cols = line_gauges.RESOURCE_LABELS
    snapshot = Table(
        spark, resolve_output_folder(spark, output), series_df.schema, label_cols
    )
    if not snapshot.commits():
        snapshot.write(
            line_gauges.build_resource_cost_series(lines_df.filter(~is_current))
        )
    return upsert_values(snapshot, series_df)


def usage_alloc_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily billed container host costs with the costs allocated to workloads."""
    allocation_df = read_table(spark, data_dir, "alloc_lines")
    return bills.reconcile_host_costs(_read_usage_lines(spark, data_dir), allocation_df)


def usage_export_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between each report's bill and its published cost gauges."""
    return bills.reconcile_exported_costs(_read_usage_lines(spark, data_dir))


def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find label values whose case or whitespace variants split one series into several."""
    return spellings.find_spelling_variants(_read_usage_lines(spark, data_dir))


def label_fold_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the cost gauges with canonical label values and report the merged variants."""
    output_dir = resolve_output_folder(spark, output)
    label_cols = spellings.GAUGE_LABELS
    labelled_df = _read_usage_lines(spark, data_dir).dropna(subset=label_cols)
    series_df = stage(
        spellings.aggregate_raw_series(labelled_df, ["report_file", *label_cols]),
        "series",
    )
    mapping_df = publish(
        spellings.build_spelling_mapping(series_df), f"{output_dir}/spellings"
    )
    return publish(
        spellings.merge_series_variants(series_df, mapping_df), f"{output_dir}/gauges"
    )


def usage_net_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net cost by product and usage type, with subtotals and a total per report."""
    return bills.compute_net_subtotals(_read_usage_lines(spark, data_dir))


def usage_price_volume_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose cost changes since the prior report into price and volume effects."""
    return bills.compute_price_volume_delta(_read_usage_lines(spark, data_dir))


def usage_month_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and month-to-date cost per account, versus the same point a month earlier."""
    return bills.compute_month_to_date(_read_usage_lines(spark, data_dir))


def usage_late_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how late-arriving lines in subsequent reports change each month's cost."""
    return bills.track_late_charges(_read_usage_lines(spark, data_dir))


def daily_cost_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily cost spikes per account and product, relative to recent spend."""
    return bills.detect_daily_spikes(_read_usage_lines(spark, data_dir))


def usage_top_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten resources by cost for each report and product."""
    return resources.top_resources(_read_usage_lines(spark, data_dir))


def usage_team_showback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost per team, forward-filling missing team tags within each resource."""
    return resources.team_showback(_read_usage_lines(spark, data_dir))


def resource_active_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each resource was running."""
    return resources.active_spans(_read_usage_lines(spark, data_dir))


def resource_cost_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all resources by cost, with cumulative shares to measure cost concentration."""
    return resources.cost_concentration(_read_usage_lines(spark, data_dir))


def account_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up cost through the billing hierarchy so each account includes its descendants."""
    accounts_df = read_table(spark, data_dir, "billing_accounts")
    return roll_up_account_costs(accounts_df, _read_usage_lines(spark, data_dir))


def approx_series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate series cardinality for each candidate label set."""
    return sketches.estimate_series_cardinality(_read_usage_lines(spark, data_dir))


def approx_line_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line cost quantiles per product as a basis for alert thresholds."""
    return sketches.line_cost_quantiles(_read_usage_lines(spark, data_dir))


def approx_heavy_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter resources whose cost share justifies a dedicated series."""
    return sketches.find_heavy_hitters(_read_usage_lines(spark, data_dir))


def approx_active_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's distinct resource count per day and over the trailing 30 days."""
    return sketches.estimate_active_resources(_read_usage_lines(spark, data_dir))


def clipped_cost_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline daily cost per account and product, excluding outlier days."""
    return compute_clipped_baseline(_read_usage_lines(spark, data_dir))


def product_cost_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_FROM
) -> DataFrame:
    """Forecast each product's daily cost for two weeks and return it alongside actuals."""
    return forecast_costs(_read_usage_lines(spark, data_dir), first_day)


def team_tag_prediction(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_TEAMS_BEFORE
) -> DataFrame:
    """Predict each resource's team with a model trained on older tagged resources."""
    return predict_teams(_read_usage_lines(spark, data_dir), train_before)


def cost_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each resource's daily cost deviates from its trend and weekly seasonality."""
    return compute_anomaly_scores(_read_usage_lines(spark, data_dir))
