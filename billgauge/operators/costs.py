"""Cost parsing and aggregation of allocation and usage lines, used by all reports and analyses."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billgauge.functions.numbers import (
    linear_combination,
    to_exact,
    exact_sum,
    number,
    positive_or_null,
    exact_to_double,
)
from billgauge.functions.times import utc_day
from billgauge.operators.rows import with_columns_evaluated_once

# Cost components of an allocation line: usage type -> (cost column, efficiency column).
COMPONENTS = {
    "cpu": ("cpu_cost", "cpu_efficiency"),
    "ram": ("ram_cost", "ram_efficiency"),
    "network": ("network_cost", None),
    "load_balancer": ("load_balancer_cost", None),
    "pv": ("pv_cost", None),
}
COST_COLUMNS = [cost for cost, _ in COMPONENTS.values()]


def parse_allocation_costs(lines: DataFrame) -> DataFrame:
    """Parse the cost and efficiency columns of allocation lines as numbers.

    If a cost is not positive, both it and the corresponding efficiency are set to null.
    """
    parsed = lines.withColumns({cost: number(F.col(cost)) for cost in COST_COLUMNS})
    costs = {cost: positive_or_null(F.col(cost)) for cost in COST_COLUMNS}
    efficiencies = {
        efficiency: F.when(F.col(cost) > 0, number(F.col(efficiency)))
        for cost, efficiency in COMPONENTS.values()
        if efficiency
    }
    return parsed.withColumns(costs | efficiencies)


def unpivot_components(
    df: DataFrame, id_columns: Sequence[Column | str], **measures: Mapping[str, Column]
) -> DataFrame:
    """Unpivot each row into one row per ``usage_type``. Each measure maps usage types to columns.

    Callers aggregate the wide rows first, so a line's labels are hashed and shuffled once rather
    than once per component.
    """
    usage_types = next(iter(measures.values()))
    stack_args = [
        expr
        for usage_type in usage_types
        for expr in (
            F.lit(usage_type),
            *(columns[usage_type] for columns in measures.values()),
        )
    ]
    stacked = F.stack(F.lit(len(usage_types)), *stack_args)
    return df.select(*id_columns, stacked.alias("usage_type", *measures))


def aggregate_component_costs(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum allocation ``cost`` and ``exact_cost`` per key and ``usage_type``, dropping zero sums."""
    totals = (
        _with_exact_costs(lines)
        .groupBy(*keys)
        .agg(*(exact_sum(cost).alias(cost) for cost in COST_COLUMNS))
    )
    costs = {usage_type: F.col(cost) for usage_type, (cost, _) in COMPONENTS.items()}
    components = unpivot_components(totals, keys, exact_cost=costs)
    return components.withColumn("cost", exact_to_double("exact_cost")).filter(
        F.col("cost") > 0
    )


def has_cost() -> Column:
    """Check whether an allocation line has a positive cost, short-circuiting on the first match."""
    return reduce(operator.or_, (number(F.col(cost)) > 0 for cost in COST_COLUMNS))


def with_line_cost(lines: DataFrame) -> DataFrame:
    """Add ``cost`` and ``exact_cost``, the sum of an allocation line's positive components."""
    total_cost = linear_combination(*((1, F.col(cost)) for cost in COST_COLUMNS))
    with_total = with_columns_evaluated_once(
        _with_exact_costs(lines), exact_cost=total_cost
    )
    return with_total.withColumn("cost", exact_to_double("exact_cost"))


def _with_exact_costs(lines: DataFrame) -> DataFrame:
    """Convert allocation costs to exact numbers, using zero for any value that is not positive."""
    clamped = {
        f"_{cost}": F.greatest(number(F.col(cost)), F.lit(0.0)) for cost in COST_COLUMNS
    }
    exact_costs = {cost: to_exact(f"_{cost}", cost) for cost in COST_COLUMNS}
    return lines.withColumns(clamped).withColumns(exact_costs).drop(*clamped)


def with_usage_cost(lines: DataFrame) -> DataFrame:
    """Add a signed ``cost`` to usage lines, which is null if the cell is not numeric.

    ``exact_cost`` holds the same value as an exact number.
    """
    parsed = with_columns_evaluated_once(lines, cost=number(F.col("unblended_cost")))
    return parsed.withColumn("exact_cost", to_exact("cost", "unblended_cost"))


def filter_positive_charges(lines: DataFrame) -> DataFrame:
    """Return usage lines with a positive ``cost``."""
    return with_usage_cost(lines).filter(F.col("cost") > 0)


def with_usage_day(lines: DataFrame) -> DataFrame:
    """Add the UTC ``day`` of ``usage_start``, dropping lines where it is null."""
    start = F.col("usage_start")
    return lines.filter(start.isNotNull()).withColumn("day", utc_day(start))


def aggregate_daily_charges(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum positive charges into ``day_cost`` per key and ``day``.

    Each key has at most one output row per calendar day regardless of its line count, so it is
    safe to run a window function over an entire key afterwards.
    """
    return aggregate_exact_daily_charges(lines, keys).drop("exact_cost")


def aggregate_exact_daily_charges(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`aggregate_daily_charges`, but keep ``exact_cost`` to sum and compare days."""
    grouped = filter_positive_charges(with_usage_day(lines)).groupBy(*keys, "day")
    totals = grouped.agg(exact_sum("exact_cost").alias("exact_cost"))
    return totals.withColumn("day_cost", exact_to_double("exact_cost"))


def has_resource_id() -> Column:
    """Check whether a usage line's ``resource_id`` is neither null nor empty."""
    return F.col("resource_id").isNotNull() & (F.col("resource_id") != "")
