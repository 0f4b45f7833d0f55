"""Analyses of allocation lines: what workloads cost, waste and owe, and how sound the lines are."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billgauge.functions.numbers import (
    linear_combination,
    exact_sum,
    number,
    exact_to_double,
    sum_doubles,
    sum_doubles_where,
)
from billgauge.functions.times import (
    MICROS_PER_DAY,
    floor_micros,
    parse_iso_timestamp,
    seconds_between,
    week_number,
)
from billgauge.operators.costs import (
    COMPONENTS,
    unpivot_components,
    aggregate_component_costs,
    has_cost,
    parse_allocation_costs,
    with_line_cost,
)
from billgauge.operators.joins import lookup
from billgauge.operators.ordered import (
    RunningAggregate,
    assign_bounded_blocks,
    last_known,
    with_preceding_aggregates,
)
from billgauge.operators.rows import with_columns_evaluated_once
from billgauge.operators.versions import current_and_prior
from billgauge.scratch import stage
from billgauge.sources.report_kinds import ALLOCATION

IDLE_TYPE = "idle"


def compute_period_delta(lines: DataFrame) -> DataFrame:
    """Each workload's component costs in the current report against the one before.

    Both reports are summed in one aggregate, so there is no join and null names match.
    """
    both, is_current = current_and_prior(lines)
    current = F.col("current_cost")
    prior = F.col("prior_cost")
    now, before = (
        exact_sum("exact_cost", where=side) for side in (is_current, ~is_current)
    )
    status = F.when(prior == 0, "new").when(current == 0, "gone").otherwise("both")
    return (
        aggregate_component_costs(both, ["report_file", "alloc_name"])
        .groupBy("alloc_name", "usage_type")
        .agg(
            exact_to_double(now).alias("current_cost"),
            exact_to_double(before).alias("prior_cost"),
            exact_to_double(linear_combination((1, now), (-1, before))).alias("delta"),
        )
        .withColumns({"ratio": F.try_divide(current, prior), "status": status})
    )


def compute_efficiency_waste(lines: DataFrame) -> DataFrame:
    """The cost of the CPU and memory that each workload requests but does not use."""
    keys = ["report_file", "alloc_name"]

    def sums(cost: Column, efficiency: Column) -> Column:
        cost = F.when(efficiency >= 0, cost)
        return F.struct(
            sum_doubles(cost).alias("cost"),
            (sum_doubles(cost * efficiency) / sum_doubles(cost)).alias("efficiency"),
            sum_doubles_where(efficiency < 1, cost * (1 - efficiency)).alias(
                "wasted_cost"
            ),
        )

    measured = {
        usage_type: sums(F.col(cost), F.col(efficiency)).alias(usage_type)
        for usage_type, (cost, efficiency) in COMPONENTS.items()
        if efficiency
    }
    workloads = parse_allocation_costs(lines).groupBy(*keys).agg(*measured.values())
    return (
        unpivot_components(
            workloads, keys, sums={name: F.col(name) for name in measured}
        )
        .select(*keys, "usage_type", "sums.*")
        .filter(F.col("cost").isNotNull())
    )


def allocate_idle_cost(lines: DataFrame) -> DataFrame:
    """Charge each report's idle cost to its workloads, in proportion to their own cost."""
    pool = ["report_file", "usage_type"]
    idle = F.col("idle")
    cost = F.col("cost")
    own = F.col("own_cost")
    marked = lines.withColumn("idle", F.col("alloc_type").eqNullSafe(IDLE_TYPE))
    workloads = stage(
        aggregate_component_costs(marked, ["report_file", "alloc_name", "idle"]),
        "workloads",
    )
    pools = workloads.groupBy(*pool).agg(
        F.try_divide(
            sum_doubles_where(idle, cost), sum_doubles_where(~idle, cost)
        ).alias("markup")
    )
    payers = workloads.filter(~idle).withColumnRenamed("cost", "own_cost")
    share = own * F.col("markup")
    return lookup(payers, pools, pool).select(
        *pool,
        "alloc_name",
        own,
        share.alias("idle_share"),
        (own + share).alias("total_cost"),
    )


def find_invalid_windows(lines: DataFrame) -> DataFrame:
    """The lines whose window is ``unreadable`` or ``not_forward``, with that ``reason``."""
    forward = F.col("end") > F.col("start")
    reason = F.when(forward.isNull(), "unreadable").when(~forward, "not_forward")
    judged = _with_window_bounds(lines).withColumn("reason", reason)
    return judged.filter(F.col("reason").isNotNull()).drop("start", "end")


def prorate_daily_costs(lines: DataFrame) -> DataFrame:
    """Spread each line's cost evenly over its window, and sum it per workload and UTC day."""
    start = F.unix_micros("start")
    end = F.unix_micros("end")
    midnight = F.col("midnight")
    on_day = F.least(end, midnight + MICROS_PER_DAY) - F.greatest(start, midnight)
    midnights = F.sequence(
        floor_micros(start, MICROS_PER_DAY), end - 1, F.lit(MICROS_PER_DAY)
    )
    return (
        with_line_cost(_filter_valid_windows(lines))
        .filter(F.col("cost") > 0)
        .withColumn("midnight", F.explode(midnights))
        .groupBy(
            "alloc_name",
            F.date_from_unix_date((midnight / MICROS_PER_DAY).cast("int")).alias("day"),
        )
        .agg(
            sum_doubles(F.col("cost") * (on_day / (end - start))).alias("cost"),
            F.count("*").alias("line_count"),
        )
    )


def find_window_overlaps(lines: DataFrame) -> DataFrame:
    """The workloads whose distinct windows share time, which may thus be billed twice.

    No pairs are formed. A sweep over the moments at which windows start or end keeps the number of
    open ones. A window overlaps no other if it is the only one open from one moment to the next.
    """
    name = ["alloc_name"]
    at = F.col("at")
    open_windows = F.col("open")
    starts, ends = F.col("starts"), F.col("ends")
    windows = _filter_valid_windows(
        lines.select(*name, "window_start", "window_end").dropna().distinct()
    )
    moments = stage(
        windows.selectExpr(
            *name, "stack(2, `start`, 1, 0, `end`, 0, 1) AS (at, starts, ends)"
        )
        .groupBy(*name, at)
        .agg(F.sum(starts).alias("starts"), F.sum(ends).alias("ends")),
        "moments",
    )
    swept = with_preceding_aggregates(
        assign_bounded_blocks(moments, name, ["at"], week_number(at), source=moments),
        name,
        ["at"],
        F.col("block"),
        open=RunningAggregate(starts - ends, F.sum),
        since=RunningAggregate(at, F.max),
        started_then=RunningAggregate(starts, last_known),
    )
    seconds = seconds_between(F.col("since"), at)
    alone = (open_windows == 1) & (F.col("started_then") == 1) & (ends == 1)
    return (
        swept.groupBy(*name)
        .agg(
            F.sum(starts).alias("windows"),
            (F.sum(starts) - F.count_if(alone)).alias("overlapping_windows"),
            F.sum(open_windows * seconds).alias("claimed_seconds"),
            F.sum(F.when(open_windows > 0, seconds)).alias("covered_seconds"),
        )
        .filter(F.col("overlapping_windows") > 0)
    )


def compute_workload_churn(lines: DataFrame) -> DataFrame:
    """Count the workloads that are new, stay, return and are gone, from report to report.

    Every window here sees one row per report at most, however many lines there are.
    """
    name, previous = F.col("name"), F.col("previous")
    active_name = F.when(has_cost(), F.col("alloc_name"))
    appearances = lines.select("report_file", active_name.alias("name")).distinct()
    last_active = F.lag("report_file").over(
        Window.partitionBy(name).orderBy("report_file")
    )
    reports = (
        appearances.withColumn("previous", last_active)
        .groupBy("report_file", previous)
        .agg(F.count(name).alias("names"))
        .groupBy("report_file")
        .agg(
            F.sum("names").alias("active"),
            F.sum(F.when(previous.isNull(), F.col("names")).otherwise(0)).alias(
                "new_names"
            ),
            F.max(F.struct(previous, "names")).alias("nearest"),
        )
    )
    in_turn = Window.orderBy("report_file")
    adjacent = F.col("nearest.previous") == F.lag("report_file").over(in_turn)
    staying = F.when(adjacent, F.col("nearest.names")).otherwise(0)
    return reports.select(
        "report_file",
        "new_names",
        staying.alias("staying_names"),
        (F.col("active") - F.col("new_names") - staying).alias("returned_names"),
        (F.lag("active", default=0).over(in_turn) - staying).alias("gone_names"),
        F.sum("new_names").over(in_turn).alias("names_so_far"),
    )


def audit_numeric_cells(lines: DataFrame) -> DataFrame:
    """Count each numeric column's null, invalid, negative, zero and positive cells per report.

    The first aggregate groups by the invalid text instead of keeping it in a buffer. That leaves
    it a hash aggregate, where otherwise every cell would be sorted.
    """
    cell = F.col("cell")
    value = F.col("value")
    invalid = F.col("invalid")
    cells = lines.unpivot(
        ["report_file", "line_id"], ALLOCATION.numeric, "column_name", "cell"
    )
    counts: dict[str, Column] = {
        "null_cells": cell.isNull(),
        "invalid_cells": cell.isNotNull() & value.isNull(),
        "negative_cells": value < 0,
        "zero_cells": value == 0,
        "positive_cells": value > 0,
    }
    return (
        with_columns_evaluated_once(cells, value=number(cell))
        .groupBy(
            "report_file", "column_name", F.when(value.isNull(), cell).alias("invalid")
        )
        .agg(
            *(F.count_if(condition).alias(name) for name, condition in counts.items()),
            sum_doubles_where(value > 0, value).alias("positive_sum"),
            F.min("line_id").alias("line_id"),
        )
        .groupBy("report_file", "column_name")
        .agg(
            *(F.sum(name).alias(name) for name in (*counts, "positive_sum")),
            F.min_by(invalid, F.when(invalid.isNotNull(), F.col("line_id"))).alias(
                "first_invalid"
            ),
        )
    )


def _with_window_bounds(lines: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        lines,
        start=parse_iso_timestamp(F.col("window_start")),
        end=parse_iso_timestamp(F.col("window_end")),
    )


def _filter_valid_windows(lines: DataFrame) -> DataFrame:
    return _with_window_bounds(lines).filter(F.col("end") > F.col("start"))
