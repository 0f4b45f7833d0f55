"""Approximate aggregates over usage lines, using mergeable sketches of bounded size."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billgauge.functions.numbers import sum_doubles
from billgauge.operators.costs import (
    filter_positive_charges,
    has_resource_id,
    with_usage_day,
)
from billgauge.operators.joins import lookup
from billgauge.operators.resources import resource_costs
from billgauge.operators.rows import all_not_null, top_per_key

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
LOG_BUCKETS = 14
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

_PRODUCT_LABELS = ("product_name", "operation", "usage_type")
LABEL_SETS = {
    "product": _PRODUCT_LABELS,
    "account": (*_PRODUCT_LABELS, "account_id"),
    "resource": (*_PRODUCT_LABELS, "account_id", "resource_id"),
    "hourly": (*_PRODUCT_LABELS, "account_id", "resource_id", "usage_start"),
}


def estimate_series_cardinality(
    lines: DataFrame, label_sets: Mapping[str, Sequence[str]] = LABEL_SETS
) -> DataFrame:
    """Estimate how many series each label set would publish per report, in a single pass."""

    def estimate_label_set(name: str, labels: Sequence[str]):
        has_all_labels = all_not_null(labels)
        sketch = F.hll_sketch_agg(
            F.when(has_all_labels, F.xxhash64(*labels)), LOG_BUCKETS
        )
        return F.struct(
            F.lit(name).alias("label_set"),
            F.count_if(has_all_labels).alias("line_count"),
            F.hll_sketch_estimate(sketch).alias("series_estimate"),
        )

    return (
        filter_positive_charges(lines)
        .groupBy("report_file")
        .agg(
            F.array(*(estimate_label_set(*item) for item in label_sets.items())).alias(
                "choices"
            )
        )
        .select("report_file", F.inline("choices"))
        .filter(F.col("line_count") > 0)
    )


def line_cost_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of line item cost per product and currency."""
    keys = ["product_name", "currency_code"]
    estimates = F.percentile_approx(
        "cost", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        filter_positive_charges(lines)
        .groupBy(*keys)
        .agg(F.count("*").alias("line_count"), estimates.alias("cost_estimate"))
        .withColumn("percent", F.lit(list(percentiles)))
        .select(*keys, "line_count", F.inline(F.arrays_zip("percent", "cost_estimate")))
        .select(*keys, "percent", "line_count", "cost_estimate")
    )


def find_heavy_hitters(lines: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return the resources that account for at least ``min_share`` of their currency's total cost.

    Map-side aggregation already reduces the shuffle to one row per resource and task, so the costs
    are exact and no sketch is needed. The default leaves a margin below 0.5%. At most
    ``1 / min_share`` resources per currency can qualify, so only those are joined to the totals.
    """
    keys = ["currency_code"]
    resources = resource_costs(lines.dropna(subset=keys), keys)
    totals = resources.groupBy(*keys).agg(sum_doubles("cost").alias("total_cost"))
    candidates = top_per_key(
        resources, keys, [F.desc("cost")], math.ceil(1 / min_share)
    )
    return (
        lookup(candidates.drop("position"), totals, keys)
        .filter(F.col("cost") >= F.col("total_cost") * min_share)
        .withColumnRenamed("cost", "cost_estimate")
    )


def estimate_active_resources(lines: DataFrame, trailing_days: int = 30) -> DataFrame:
    """Estimate distinct resources per product and day, merging sketches for the trailing window."""
    trailing_window = (
        Window.partitionBy("product_name")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - trailing_days, 0)
    )
    return (
        with_usage_day(lines.filter(has_resource_id()))
        .groupBy("product_name", "day")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("resource_id", LOG_BUCKETS).alias("sketch"),
        )
        .withColumn("day_resources", F.hll_sketch_estimate("sketch"))
        .withColumn("merged", F.hll_union_agg("sketch").over(trailing_window))
        .withColumn("trailing_resources", F.hll_sketch_estimate("merged"))
        .drop("sketch", "merged")
    )
