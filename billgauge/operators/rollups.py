"""The built-in allocation and usage roll-ups, and the gauges published from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billgauge.functions.labels import VALUE_COLUMN_MARKER, metric_name
from billgauge.functions.numbers import to_exact, number, exact_sum_as_double
from billgauge.functions.periods import period_label
from billgauge.operators.costs import (
    COMPONENTS,
    unpivot_components,
    filter_positive_charges,
    parse_allocation_costs,
)
from billgauge.operators.rows import last_per_key
from billgauge.sources.report_kinds import (
    ALLOCATION,
    USAGE,
    ReportKind,
    require_columns,
)

# Allocation reports have no unit or currency, so their gauges use these label values.
ALLOCATION_UNIT = "0"
ALLOCATION_CURRENCY = "USD"

WORKLOAD_WINDOW_COLUMNS = ("period", "resource_id", "operation", "item_type")
ALLOCATION_GROUP_COLUMNS = (*WORKLOAD_WINDOW_COLUMNS, "usage_type")
USAGE_LABELS = {
    "product_name": "product",
    "operation": "operation",
    "item_type": "item_type",
    "usage_type": "usage_type",
    "pricing_unit": "usage_unit",
}


def explode_allocation_components(
    lines: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one labelled row per allocation line and positive cost component, in a single scan."""
    return _unpivot(_with_allocation_labels(lines), extra_cols)


def aggregate_allocations(lines: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Sum all costs and efficiencies by the ``per`` columns, window and workload, in wide format."""
    sums = (
        exact_sum_as_double(to_exact(name, f"{name}_cell")).alias(name)
        for name in ALLOCATION.numeric
    )
    return (
        _with_allocation_labels(lines)
        .groupBy(*per, *WORKLOAD_WINDOW_COLUMNS)
        .agg(*sums)
    )


def allocation_rollup(
    lines: DataFrame, per: Sequence[str] = (), sort: bool = False
) -> DataFrame:
    """Sum cost and efficiency by the ``per`` columns, window, workload and component.

    If ``sort`` is true, rows are ordered by period, product and operation.
    """
    sums = aggregate_allocations(lines, per)
    if sort:
        sums = sums.orderBy("period", "resource_id", "operation")
    return _unpivot(sums, per).select(
        *per,
        "period",
        "resource_id",
        F.col("resource_id").alias("product"),
        "operation",
        "item_type",
        F.col("resource_id").alias("item_description"),
        "usage_type",
        F.lit(ALLOCATION_UNIT).alias("usage_unit"),
        "metric_amount",
        "metric_cost",
        F.lit(ALLOCATION_CURRENCY).alias("currency"),
    )


def component_values() -> tuple[dict[str, Column], dict[str, Column]]:
    """Return amount and cost columns by usage type. The amount is the efficiency, if any, or zero."""
    amounts = {
        usage_type: F.col(efficiency) if efficiency else F.lit(0.0)
        for usage_type, (_, efficiency) in COMPONENTS.items()
    }
    return amounts, {
        usage_type: F.col(cost) for usage_type, (cost, _) in COMPONENTS.items()
    }


def build_allocation_series(lines: DataFrame, per: Sequence[str]) -> DataFrame:
    """Return ``amount`` and ``cost`` for the publishable allocation groups (those without nulls)."""
    amount = F.col("metric_amount").alias("amount")
    cost = F.col("metric_cost").alias("cost")
    return (
        allocation_rollup(lines, per)
        .select(*per, *ALLOCATION_GROUP_COLUMNS, amount, cost)
        .dropna()
    )


def usage_rollup(
    lines: DataFrame, per: Sequence[str] = (), sort: bool = False
) -> DataFrame:
    """Sum amount and cost by the ``per`` columns, billing period, usage labels and currency.

    If ``sort`` is true, rows are ordered by period, product and operation.
    """
    require_columns(lines, USAGE.headers)
    period = period_label(F.col("bill_start"), F.col("bill_end")).alias("period")
    label_cols = [F.col(name).alias(label) for name, label in USAGE_LABELS.items()]
    report = (
        filter_positive_charges(lines)
        .withColumn("amount", number(F.col("usage_amount")))
        .groupBy(*per, period, *label_cols, F.col("currency_code").alias("currency"))
        .agg(
            exact_sum_as_double(to_exact("amount", "usage_amount")).alias(
                "metric_amount"
            ),
            exact_sum_as_double("exact_cost").alias("metric_cost"),
        )
        .select(
            *per,
            "period",
            *USAGE_LABELS.values(),
            "metric_amount",
            "metric_cost",
            "currency",
        )
    )
    return report.orderBy("period", "product", "operation") if sort else report


def compute_builtin_gauges(
    lines: DataFrame, kind: ReportKind, per: Sequence[str]
) -> DataFrame:
    """Unpivot the roll-up for ``kind`` into ``metric``, ``value`` and labels; drop rows with nulls.

    Usage is summed per billing start and end. If two periods share a label, the latest start wins.
    """
    if kind is ALLOCATION:
        rollup = allocation_rollup(lines, per).dropna()
    else:
        period_sums = usage_rollup(lines, [*per, "bill_start"]).dropna()
        series_keys = [*per, "period", *USAGE_LABELS.values(), "currency"]
        rollup = last_per_key(period_sums, series_keys, ["bill_start"]).drop(
            "bill_start"
        )
    value_cols = [
        name for name in rollup.columns if name.startswith(VALUE_COLUMN_MARKER)
    ]
    label_cols = [name for name in rollup.columns if name not in value_cols]
    samples = rollup.unpivot(label_cols, value_cols, "metric", "value")
    return samples.withColumn("metric", metric_name(F.col("metric")))


def _with_allocation_labels(lines: DataFrame) -> DataFrame:
    require_columns(lines, ALLOCATION.headers)
    label_cols = {
        "period": period_label(F.col("window_start"), F.col("window_end")),
        "resource_id": F.col("alloc_name"),
        "item_type": F.col("alloc_type"),
    }
    raw_cols = {f"{name}_cell": F.col(name) for name in ALLOCATION.numeric}
    return parse_allocation_costs(lines.withColumns(raw_cols | label_cols))


def _unpivot(wide_df: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    amounts, costs = component_values()
    long_df = unpivot_components(
        wide_df,
        [*extra_cols, *WORKLOAD_WINDOW_COLUMNS],
        metric_amount=amounts,
        metric_cost=costs,
    )
    return long_df.filter(F.col("metric_cost").isNotNull())
