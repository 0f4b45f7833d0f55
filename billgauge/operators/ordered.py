"""Skew-tolerant running aggregates and interval merging.

A window partitioned by key alone sorts a hot key in one task. Here each key's rows are split into
blocks that follow the sort order. Blocks are processed in parallel, then combined per key using
only one summary row per block.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billgauge.functions.times import MICROS_PER_SECOND, micros_between, week_number
from billgauge.operators.joins import matching, without
from billgauge.scratch import stage

# Maximum number of rows of one key that a single task should sort as a block.
ROWS_PER_BLOCK = 250_000


class RunningAggregate(NamedTuple):
    """A value expression and the aggregate function applied to it in row order."""

    value: Column
    fold: Callable[[Column], Column]


def last_known(value: Column) -> Column:
    """Aggregate to the last non-null value."""
    return F.last(value, ignorenulls=True)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add each measure, aggregated over the key's strictly preceding rows; null for the first row.

    ``order`` must be unique within a block, and ``block`` must be non-decreasing in ``order``.
    Supports ``F.sum``, ``F.min``, ``F.max`` and :func:`last_known`. The carry-over from earlier
    blocks is prepended to each block's window as an extra row, so no join is needed.
    """
    df = df.withColumns({"_block": block, **{n: m.value for n, m in measures.items()}})

    def aggregate_block(name: str) -> Column:
        value, agg_func = F.col(name), measures[name].fold
        if agg_func is last_known:
            # Avoid a struct where possible: it turns the hash aggregate into a sort aggregate.
            sort_key = F.struct(*order) if len(order) > 1 else F.col(order[0])
            return F.max_by(value, F.when(value.isNotNull(), sort_key))
        return agg_func(value)

    def aggregate_preceding(window) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: m.fold(F.col(name)).over(preceding) for name, m in measures.items()
        }

    carry_over = (
        df.groupBy(*keys, "_block")
        .agg(*(aggregate_block(name).alias(name) for name in measures))
        .withColumns(aggregate_preceding(Window.partitionBy(*keys).orderBy("_block")))
    )
    return (
        df.withColumn("_own", F.lit(True))
        .unionByName(carry_over, allowMissingColumns=True)
        .withColumns(
            aggregate_preceding(
                Window.partitionBy(*keys, "_block").orderBy("_own", *order)
            )
        )
        .filter("_own")
        .drop("_own", "_block")
    )


def assign_range_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a ``block`` column for :func:`with_preceding_aggregates` when no time bucket applies.

    Blocks are range partitions, evenly sized regardless of skew. Spark recomputes their bounds on
    every evaluation, so the rows are staged to give all readers and retries the same blocks.
    """
    partitioned = df.repartitionByRange(*keys, *order)
    return stage(partitioned.withColumn("block", F.spark_partition_id()), "blocks")


def assign_bounded_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    time_bucket: Column,
    source: DataFrame,
) -> DataFrame:
    """Add a ``block`` column from ``time_bucket``, splitting a key's oversized buckets evenly.

    Only oversized buckets incur a range shuffle. They are detected in ``source``, the DataFrame
    that ``df`` was reduced from, to avoid computing ``df`` an extra time.
    """
    bucket_keys = [*keys, "unit"]
    bucket_sizes = source.groupBy(*keys, time_bucket.alias("unit")).count()
    oversized = stage(bucket_sizes.filter(F.col("count") > ROWS_PER_BLOCK), "crowded")
    bucketed = df.withColumn("unit", time_bucket)
    if oversized.isEmpty():
        return bucketed.withColumnRenamed("unit", "block")
    split_df = assign_range_blocks(
        matching(bucketed, oversized, bucket_keys), keys, order
    )
    unsplit_df = without(bucketed, oversized, bucket_keys).withColumn("block", F.lit(0))
    return (
        unsplit_df.unionByName(split_df)
        .withColumn("block", F.struct("unit", "block"))
        .drop("unit")
    )


def merge_intervals(intervals: DataFrame, key: str) -> DataFrame:
    """Merge each key's overlapping or adjacent intervals. ``end`` must be later than ``start``.

    Returns the key, ``span_no`` (1-based, in time order), ``start``, ``end`` and the number of
    ``intervals``. Identical intervals are combined before the shuffle, and a session window merges
    those that start in the same week. The much smaller result is then merged across weeks.
    """
    start = F.col("start")
    end = F.col("end")
    prev_max_end = F.col("reach")
    duration = F.make_interval(
        secs=micros_between(start, end).cast("decimal(18,0)") / MICROS_PER_SECOND
    )
    week = week_number(start)
    bounds = [F.min(start).alias("start"), F.max(end).alias("end")]
    weekly_spans = stage(
        intervals.groupBy(key, week.alias("week"), F.session_window(start, duration))
        .agg(*bounds, F.count("*").alias("intervals"))
        .drop("week", "session_window"),
        "pieces",
    )
    is_new_span = (prev_max_end.isNull() | (start > prev_max_end)).cast("long")
    with_max_end = with_preceding_aggregates(
        weekly_spans, [key], ["start"], week, reach=RunningAggregate(end, F.max)
    )
    counted = with_preceding_aggregates(
        with_max_end,
        [key],
        ["start"],
        week,
        opened=RunningAggregate(is_new_span, F.sum),
    )
    span_no = (F.coalesce("opened", F.lit(0)) + is_new_span).alias("span_no")
    return counted.groupBy(key, span_no).agg(
        *bounds, F.sum("intervals").alias("intervals")
    )
