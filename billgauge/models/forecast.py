"""Daily cost forecast: a recent level multiplied by a weekday seasonal factor.

Both are estimated with medians, which minimise absolute error and are robust to one-day billing
spikes that have no predictive value. There is no trend term: over a two-week horizon,
extrapolating one made backtests worse.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billgauge.operators.costs import aggregate_daily_charges

SERIES_KEY_COLUMNS = ["product_name", "currency_code"]
SEASONALITY_WEEKS = 12
# The level is the mean of the medians over these lookback windows: one responsive, one stable.
LEVEL_WINDOW_DAYS = (7, 21)
# Shrink weekday factors towards 1 with a prior worth this many weeks, which also keeps them nonzero.
SEASONALITY_PRIOR_WEEKS = 0.25


def forecast_costs(
    lines: DataFrame,
    start_date: date,
    horizon_days: int = 14,
    min_history_days: int = 28,
) -> DataFrame:
    """Return daily ``forecast`` and ``actual`` cost per product and currency from ``start_date``.

    The model is fitted only on earlier days. A series must have charges on at least
    ``min_history_days`` of them to be included.
    """
    offset = F.col("offset")
    cost = F.col("actual")
    is_history = F.col("offset") < 0
    series_window = Window.partitionBy(*SERIES_KEY_COLUMNS)
    week_window = Window.partitionBy(*SERIES_KEY_COLUMNS, F.floor(offset / 7))
    weekday_window = Window.partitionBy(*SERIES_KEY_COLUMNS, F.pmod(offset, F.lit(7)))

    observed_weeks = F.count("in_week").over(weekday_window)
    median_ratio = F.coalesce(F.median("in_week").over(weekday_window), F.lit(1.0))
    factor = (median_ratio * observed_weeks + SEASONALITY_PRIOR_WEEKS) / (
        observed_weeks + SEASONALITY_PRIOR_WEEKS
    )
    levels = [
        F.median(
            F.when(offset.between(-lookback_days, -1), cost / F.col("factor"))
        ).over(series_window)
        for lookback_days in LEVEL_WINDOW_DAYS
    ]
    return (
        aggregate_daily_charges(
            lines.dropna(subset=SERIES_KEY_COLUMNS), SERIES_KEY_COLUMNS
        )
        .withColumn("offset", F.datediff("day", F.lit(start_date)))
        .groupBy(*SERIES_KEY_COLUMNS)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(offset, "day_cost"))).alias(
                "calendar"
            ),
            F.count_if(is_history).alias("history"),
        )
        .filter(F.col("history") >= min_history_days)
        .withColumn(
            "offset",
            F.explode(
                F.sequence(F.lit(-7 * SEASONALITY_WEEKS), F.lit(horizon_days - 1))
            ),
        )
        .select(
            *SERIES_KEY_COLUMNS,
            offset,
            F.try_element_at("calendar", offset).alias("actual")
        )
        .fillna({"actual": 0.0})
        .withColumn(
            "in_week",
            F.when(is_history, F.try_divide(cost, F.avg(cost).over(week_window))),
        )
        .withColumn("factor", factor)
        .withColumn("forecast", sum(levels) / len(levels) * F.col("factor"))
        .filter(~is_history)
        .select(
            *SERIES_KEY_COLUMNS,
            F.date_add(F.lit(start_date), offset).alias("day"),
            cost,
            "forecast"
        )
    )
