"""Baseline daily cost per account and product, using iterative sigma clipping."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billgauge.operators.costs import aggregate_daily_charges
from billgauge.operators.rows import with_columns_evaluated_once

# The threshold is inclusive. This tolerance stops rounding errors from clipping values right on it.
_TIE_TOLERANCE_FACTOR = 1 + 1e-11


def compute_clipped_baseline(lines: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute the mean daily cost after iteratively removing outlier days.

    Each group has one cost per calendar day, so it fits in one row and is clipped to convergence
    there. A slowly converging group does not force extra passes over the others.
    """
    if num_stddevs < 1:
        raise ValueError("a limit below one deviation could remove every day")
    keys = ["account_id", "product_name", "currency_code"]
    groups = (
        aggregate_daily_charges(lines, keys)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("day_cost")).alias("costs"))
    )
    inliers = F.col("clipped.kept")
    outliers = F.filter(
        "costs", lambda cost: ~cost.between(inliers[0], F.element_at(inliers, -1))
    )
    return with_columns_evaluated_once(
        groups, clipped=_sigma_clip(F.col("costs"), num_stddevs)
    ).select(
        *keys,
        F.size("costs").alias("days"),
        F.size(inliers).alias("kept_days"),
        (_array_sum(inliers) / F.size(inliers)).alias("baseline"),
        _array_sum(outliers).alias("removed_cost"),
        (F.col("clipped.passes") - 1).alias("rounds"),
    )


def _sigma_clip(costs: Column, num_stddevs: float) -> Column:
    """Sigma-clip to convergence, returning the inliers (``kept``) and the number of ``passes``.

    The count includes the final pass, which removes nothing. Each earlier pass removes at least one
    day, so folding over the array provides enough iterations.
    """

    def make_state(inliers: Column, passes: Column, converged: Column) -> Column:
        return F.struct(
            inliers.alias("kept"), passes.alias("passes"), converged.alias("done")
        )

    def clip_once(state: Column, _cost: Column) -> Column:
        next_state = _bind_once(
            _filter_inliers(state["kept"], num_stddevs),
            lambda inliers: make_state(
                inliers, state["passes"] + 1, F.size(inliers) == F.size(state["kept"])
            ),
        )
        return F.when(state["done"], state).otherwise(next_state)

    return F.aggregate(costs, make_state(costs, F.lit(0), F.lit(False)), clip_once)


def _filter_inliers(costs: Column, num_stddevs: float) -> Column:
    """Return the costs within ``num_stddevs`` sample standard deviations of their mean."""

    def filter_around_mean(mean: Column) -> Column:
        sum_of_squares = _array_sum(F.transform(costs, lambda cost: (cost - mean) ** 2))
        stddev = F.sqrt(sum_of_squares / F.greatest(F.size(costs) - 1, F.lit(1)))
        return _bind_once(
            stddev * num_stddevs * _TIE_TOLERANCE_FACTOR,
            lambda threshold: F.filter(
                costs, lambda cost: F.abs(cost - mean) <= threshold
            ),
        )

    return _bind_once(_array_sum(costs) / F.size(costs), filter_around_mean)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of once per array element."""
    return F.transform(F.array(value), func)[0]
