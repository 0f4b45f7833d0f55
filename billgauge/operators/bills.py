"""Billing analyses of usage lines: totals, changes over time and reconciliations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billgauge.functions.numbers import (
    linear_combination,
    to_exact,
    exact_sum,
    number,
    exact_to_double,
    exact_sum_as_double,
)
from billgauge.functions.times import parse_iso_timestamp, utc_day
from billgauge.operators.costs import (
    filter_positive_charges,
    aggregate_exact_daily_charges,
    with_line_cost,
    with_usage_cost,
    with_usage_day,
)
from billgauge.operators.rows import all_not_null, with_columns_evaluated_once
from billgauge.operators.versions import current_and_prior
from billgauge.sources.report_kinds import USAGE

HOST_PRODUCT = "Container Hosts"
METERED_ITEM_TYPE = "Usage"
_SLOTS_PER_MONTH = 31


def compute_net_subtotals(lines: DataFrame) -> DataFrame:
    """Roll up net cost by report and currency (``depth`` 0), product (1) and usage type (2).

    Lines are pre-aggregated at the finest grain, so only those sums are expanded to three levels.
    """
    bill_keys = ["report_file", "currency_code"]
    cost = F.col("cost")
    levels = [
        bill_keys,
        [*bill_keys, "product_name"],
        [*bill_keys, "product_name", "usage_type"],
    ]
    aggregates = {
        "charges": exact_sum("exact_cost", where=cost > 0),
        "credits": exact_sum("exact_cost", where=cost < 0),
        "net_cost": exact_sum("exact_cost"),
    }
    return (
        with_usage_cost(lines)
        .filter(cost.isNotNull())
        .groupBy(*levels[-1])
        .agg(
            *(expr.alias(name) for name, expr in aggregates.items()),
            F.count("*").alias("lines"),
        )
        .groupingSets(levels, *levels[-1])
        .agg(
            (2 - F.bit_count(F.grouping_id())).alias("depth"),
            *(exact_sum_as_double(name).alias(name) for name in aggregates),
            F.sum("lines").alias("line_count"),
        )
        .select(
            *bill_keys, "depth", "product_name", "usage_type", *aggregates, "line_count"
        )
    )


def reconcile_exported_costs(lines: DataFrame) -> DataFrame:
    """Break down each report's bill into cost exported to gauges and cost dropped, by reason."""
    cost, drop_reason = F.col("cost"), F.col("loss")
    labels = [name for name in USAGE.headers if name not in USAGE.numeric]
    line_drop_reason = (
        F.when(cost.isNull(), "bad_cost")
        .when(cost == 0, "zero_cost")
        .when(cost < 0, "negative_cost")
        .when(~all_not_null(labels), "null_label")
    )
    outcome = F.coalesce(
        drop_reason, F.when(F.col("amounts") == 0, "no_amount").otherwise("exported")
    )
    return (
        with_usage_cost(lines)
        .groupBy("report_file", *labels, line_drop_reason.alias("loss"))
        .agg(
            F.count("*").alias("line_count"),
            exact_sum("exact_cost").alias("exact_cost"),
            F.count(number(F.col("usage_amount"))).alias("amounts"),
        )
        .groupBy("report_file", "currency_code", outcome.alias("outcome"))
        .agg(
            F.sum("line_count").alias("line_count"),
            exact_sum_as_double("exact_cost").alias("cost"),
        )
    )


def reconcile_host_costs(
    usage: DataFrame, allocation: DataFrame, product: str = HOST_PRODUCT
) -> DataFrame:
    """Compare USD billed for container hosts with the cost allocated to workloads per UTC day."""
    hosts = usage.filter(
        (F.col("product_name") == product) & (F.col("currency_code") == "USD")
    )
    billed = filter_positive_charges(with_usage_day(hosts)).selectExpr(
        "day", "exact_cost", "true AS billed"
    )
    parsed = with_columns_evaluated_once(
        allocation, start=parse_iso_timestamp(F.col("window_start"))
    )
    allocated = (
        with_line_cost(parsed.filter(F.col("start").isNotNull()))
        .filter(F.col("cost") > 0)
        .select(
            utc_day(F.col("start")).alias("day"),
            "exact_cost",
            F.lit(False).alias("billed"),
        )
    )
    billed_sum, allocated_sum = (
        exact_sum("exact_cost", where=F.col("billed") == b) for b in (True, False)
    )
    return (
        billed.unionByName(allocated)
        .groupBy("day")
        .agg(
            exact_to_double(billed_sum).alias("billed"),
            exact_to_double(allocated_sum).alias("allocated"),
            exact_to_double(
                linear_combination((1, billed_sum), (-1, allocated_sum))
            ).alias("unallocated"),
        )
        .withColumn("coverage", F.try_divide("allocated", "billed"))
    )


def compute_price_volume_delta(lines: DataFrame) -> DataFrame:
    """Compare usage amounts, costs and unit prices between the prior and current reports.

    The volume effect is ``cost_at_old_price - old_cost`` and the price effect is
    ``new_cost - cost_at_old_price``.
    """
    report_lines, is_current = current_and_prior(lines)
    metered = filter_positive_charges(
        report_lines.filter(F.col("item_type") == METERED_ITEM_TYPE)
    )
    amount = to_exact("amount", "usage_amount")
    cost = F.col("exact_cost")
    return (
        with_columns_evaluated_once(metered, amount=number(F.col("usage_amount")))
        .filter(F.col("amount") > 0)
        .groupBy(
            "account_id", "product_name", "usage_type", "pricing_unit", "currency_code"
        )
        .agg(
            exact_sum_as_double(amount, where=~is_current).alias("old_amount"),
            exact_sum_as_double(amount, where=is_current).alias("new_amount"),
            exact_sum_as_double(cost, where=~is_current).alias("old_cost"),
            exact_sum_as_double(cost, where=is_current).alias("new_cost"),
        )
        .withColumn("old_price", F.try_divide("old_cost", "old_amount"))
        .withColumn("new_price", F.try_divide("new_cost", "new_amount"))
        .withColumn("cost_at_old_price", F.col("new_amount") * F.col("old_price"))
    )


def compute_month_to_date(lines: DataFrame) -> DataFrame:
    """Compute each account's daily, month-to-date and prior month-to-date cost.

    Days are indexed as if every month had 31, so the same day of the prior month is at a fixed
    offset and both running values share one sort per account.
    """
    account_keys = ["account_id", "currency_code"]
    month = F.year("day") * 12 + F.month("day")
    slot = month * _SLOTS_PER_MONTH + F.dayofmonth("day")
    month_window = Window.partitionBy(*account_keys, "month").orderBy("slot")
    prior_window = (
        Window.partitionBy(*account_keys)
        .orderBy("slot")
        .rangeBetween(Window.unboundedPreceding, -_SLOTS_PER_MONTH)
    )
    prior_row = F.last(F.struct("month", "month_to_date")).over(prior_window)
    prior_cost = F.when(
        F.col("then.month") == F.col("month") - 1, F.col("then.month_to_date")
    )
    return (
        aggregate_exact_daily_charges(lines, account_keys)
        .withColumns({"month": month, "slot": slot})
        .repartition(*account_keys)
        .withColumn(
            "month_to_date", exact_sum_as_double("exact_cost", over=month_window)
        )
        .withColumn("then", prior_row)
        .withColumn("prior_month_to_date", prior_cost.otherwise(0.0))
        .drop("month", "slot", "then", "exact_cost")
    )


def track_late_charges(lines: DataFrame) -> DataFrame:
    """Track each month's cumulative net cost across reports and flag late-arriving charges."""
    month_keys = ["usage_month", "currency_code"]
    cumulative_window = Window.partitionBy(*month_keys).orderBy("report_file")
    year_and_month = F.format_string(
        "%04d%02d", F.year("usage_month"), F.month("usage_month")
    )
    return (
        with_usage_cost(with_usage_day(lines))
        .filter(F.col("cost").isNotNull())
        .withColumn("usage_month", F.trunc("day", "month"))
        .groupBy(*month_keys, "report_file")
        .agg(
            F.count("*").alias("line_count"), exact_sum("exact_cost").alias("net_cost")
        )
        .withColumn(
            "known_cost", exact_sum_as_double("net_cost", over=cumulative_window)
        )
        .withColumn("net_cost", exact_to_double("net_cost"))
        .withColumn("late", F.substring("report_file", 1, 6) > year_and_month)
    )


def detect_daily_spikes(
    lines: DataFrame,
    lookback_days: int = 14,
    min_history_days: int = 7,
    factor: int = 3,
) -> DataFrame:
    """Find days when an account's spend on a product exceeds ``factor`` times its rolling median."""
    keys = ["account_id", "product_name", "currency_code"]
    lookback_window = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    history_days = F.size("history")
    cost = F.col("exact_cost")
    lower = _middle_element("history", history_days - 1)
    upper = _middle_element("history", history_days)
    baseline = exact_to_double(linear_combination((1, lower), (1, upper))) / 2
    daily_costs = (
        aggregate_exact_daily_charges(lines, keys)
        .withColumn("history", F.collect_list(cost).over(lookback_window))
        .filter(history_days >= min_history_days)
    )
    return (
        with_columns_evaluated_once(daily_costs, history=F.sort_array("history"))
        .filter(
            exact_to_double(
                linear_combination((2, cost), (-factor, lower), (-factor, upper))
            )
            > 0
        )
        .select(
            *keys,
            "day",
            "day_cost",
            baseline.alias("baseline"),
            history_days.alias("history_days"),
            (F.col("day_cost") / baseline).alias("ratio"),
        )
    )


def _middle_element(array: str, length: Column) -> Column:
    return F.get(array, F.shiftright(length, 1))
