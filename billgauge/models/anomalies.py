"""Anomaly detection for daily resource costs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billgauge.operators.costs import aggregate_daily_charges, has_resource_id

SERIES_KEY_COLUMNS = ["resource_id", "currency_code"]
MIN_DAYS_FOR_SCORE = 7
MIN_DAYS_FOR_TREND = 21
MIN_DAYS_PER_WEEKDAY = 3
# Converts the median absolute deviation (MAD) to a standard deviation, assuming normality.
MAD_TO_STDDEV = 1.4826
# The estimated deviation is doubled at this many days, and inflated by 10% at ten times as many.
SMALL_SAMPLE_CORRECTION_DAYS = 3
# Assume at least about 5% variation, so a one-cent change in a constant cost is not an anomaly.
MIN_DEVIATION = 0.05


def compute_anomaly_scores(lines: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Compute the ``expected`` cost and a signed ``score`` for each resource and day with charges.

    Log cost is modelled as a level per weekday plus a linear trend through the medians of the
    earlier and later halves of the series. The score is the residual's robust z-score. The fit uses
    medians so that a spike cannot mask itself by distorting it. Resources with too few days get a
    null score and are never flagged.

    In-sample residuals underestimate the spread when a level is fitted on few days, so the deviation
    is estimated from leave-one-out residuals, with a small-sample correction.
    """
    log_cost, time = F.log("day_cost"), F.col("time")
    series_window = Window.partitionBy(*SERIES_KEY_COLUMNS)
    weekday_window = Window.partitionBy(*SERIES_KEY_COLUMNS, "weekday")

    def aggregate_over_peers(aggregate: Column) -> Column:
        has_enough_days = F.count("*").over(weekday_window) >= MIN_DAYS_PER_WEEKDAY
        return F.when(has_enough_days, aggregate.over(weekday_window)).otherwise(
            aggregate.over(series_window)
        )

    def leave_one_out_median(value: Column) -> Column:
        def get_other_peer(index: Column) -> Column:
            skip_current = index >= F.array_position("peers", value) - 1
            return F.get("peers", index + skip_current.cast("int"))

        count = F.size("peers") - 1
        return (
            get_other_peer(F.shiftright(count - 1, 1))
            + get_other_peer(F.shiftright(count, 1))
        ) / 2

    def median_shift(value: Column) -> Column:
        later, earlier = (
            F.median(F.when(half, value)) for half in (time > 0, time < 0)
        )
        return later.over(series_window) - earlier.over(series_window)

    days = F.col("days")
    residual = log_cost - F.col("fitted")
    slope = F.when(days < MIN_DAYS_FOR_TREND, 0.0).otherwise(
        median_shift(F.col("without_rhythm")) / median_shift(time)
    )
    detrended = F.col("without_trend")
    mad = F.median(F.abs(detrended - leave_one_out_median(detrended))).over(
        series_window
    )
    stddev = mad * MAD_TO_STDDEV * (1 + SMALL_SAMPLE_CORRECTION_DAYS / days)
    score = F.when(
        days >= MIN_DAYS_FOR_SCORE, residual / F.greatest(stddev, F.lit(MIN_DEVIATION))
    )
    day_number = F.unix_date("day")
    return (
        aggregate_daily_charges(lines.filter(has_resource_id()), SERIES_KEY_COLUMNS)
        .withColumns(
            {
                "weekday": F.weekday("day"),
                "days": F.count("*").over(series_window),
                "time": day_number - F.avg(day_number).over(series_window),
            }
        )
        .withColumn(
            "without_rhythm", log_cost - aggregate_over_peers(F.median(log_cost))
        )
        .withColumn("trend", slope * time)
        .withColumn("without_trend", log_cost - F.col("trend"))
        .withColumns(
            {
                "fitted": F.col("trend") + aggregate_over_peers(F.median(detrended)),
                "peers": F.sort_array(aggregate_over_peers(F.collect_list(detrended))),
            }
        )
        .select(
            *SERIES_KEY_COLUMNS,
            "day",
            "day_cost",
            F.exp("fitted").alias("expected"),
            score.alias("score")
        )
        .withColumn("is_anomaly", F.coalesce(F.abs("score") > threshold, F.lit(False)))
    )
