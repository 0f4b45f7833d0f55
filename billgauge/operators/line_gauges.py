"""Gauges published directly from cached report lines. Gauges are set, never incremented."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billgauge.functions.numbers import number, exact_sum_as_double
from billgauge.operators.costs import unpivot_components, filter_positive_charges
from billgauge.operators.rollups import (
    ALLOCATION_GROUP_COLUMNS,
    WORKLOAD_WINDOW_COLUMNS,
    aggregate_allocations,
    component_values,
)
from billgauge.operators.rows import with_columns_evaluated_once

RESOURCE_LABELS = ["account_id", "resource_id", "usage_type", "currency_code"]


def get_last_line_per_label_set(lines: DataFrame) -> DataFrame:
    """Return each report's last usage line per label set, with the count of lines it overwrites."""
    keys = ["report_file", "resource_id", "operation", "usage_type"]
    value_cols = {
        "amount": number(F.col("usage_amount")),
        "cost": number(F.col("unblended_cost")),
    }
    return (
        with_columns_evaluated_once(lines.dropna(subset=keys), **value_cols)
        .dropna(subset=list(value_cols))
        .groupBy(*keys)
        .agg(
            F.max("line_id").alias("line_id"),
            *(F.max_by(name, "line_id").alias(name) for name in value_cols),
            (F.count("*") - 1).alias("overwritten"),
        )
    )


def build_resource_cost_series(report: DataFrame) -> DataFrame:
    """Sum one usage report's charges into ``value`` per account, resource, usage type and currency."""
    charges = filter_positive_charges(report.dropna(subset=RESOURCE_LABELS))
    return charges.groupBy(*RESOURCE_LABELS).agg(
        exact_sum_as_double("exact_cost").alias("value")
    )


def replay_allocation_series(lines: DataFrame) -> DataFrame:
    """Replay allocation reports in ``report_file`` order, keeping each series' last version.

    The window runs after aggregation, so each partition has at most one row per report.
    """
    amounts, costs = component_values()
    workload_window = Window.partitionBy(*WORKLOAD_WINDOW_COLUMNS)
    source_files = {
        usage_type: F.when(
            cost.isNotNull() & amounts[usage_type].isNotNull(), F.col("report_file")
        )
        for usage_type, cost in costs.items()
    }
    version_stats = {
        usage_type: F.struct(
            F.max(source_file).over(workload_window).alias("winner"),
            F.count(source_file).over(workload_window).alias("versions"),
        )
        for usage_type, source_file in source_files.items()
    }
    report_sums = aggregate_allocations(lines, ["report_file"]).dropna(
        subset=WORKLOAD_WINDOW_COLUMNS
    )
    series = unpivot_components(
        report_sums.withColumns(version_stats),
        [*WORKLOAD_WINDOW_COLUMNS, "report_file"],
        amount=amounts,
        cost=costs,
        contest={usage_type: F.col(usage_type) for usage_type in version_stats},
    )
    return series.filter(F.col("report_file") == F.col("contest.winner")).select(
        *ALLOCATION_GROUP_COLUMNS, "report_file", "amount", "cost", "contest.versions"
    )
