"""Time series operations on published gauges, stored as series and their scraped samples.

Samples whose value is null, NaN or infinite are ignored. Duplicates for a series and scrape time
resolve to the earliest received, with ties broken by the highest value.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from billgauge.functions.labels import label_set_from_pairs
from billgauge.functions.numbers import (
    linear_combination,
    to_exact,
    is_finite,
    exact_sum_as_double,
    sum_doubles,
    sum_doubles_where,
)
from billgauge.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    floor_micros,
    micros_between,
    utc_day,
    utc_hour,
)
from billgauge.operators.joins import lookup
from billgauge.operators.ordered import assign_bounded_blocks
from billgauge.operators.rows import with_columns_evaluated_once

# Gauges are scraped every ten minutes, and a sample goes stale after two minutes.
SCRAPE_INTERVAL = 10 * MICROS_PER_MINUTE
STALE_AFTER = 2 * MICROS_PER_MINUTE


def deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Keep one finite sample per series and scrape time, with the same columns."""
    earliest = F.min(F.struct("received_at", (-F.col("sample_value")).alias("negated")))
    return (
        samples.filter(is_finite(F.col("sample_value")))
        .groupBy("series_id", "scraped_at")
        .agg(
            (-earliest["negated"]).alias("sample_value"),
            earliest["received_at"].alias("received_at"),
        )
    )


def latest_values(samples: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Return the ``value`` of each key's latest scrape. The sort key also resolves duplicates."""
    sort_key = F.struct("scraped_at", -F.unix_micros("received_at"), "sample_value")
    finite_samples = samples.filter(is_finite(F.col("sample_value")))
    return finite_samples.groupBy(*keys).agg(
        F.max(sort_key)["sample_value"].alias("value")
    )


def latest_gauges(series: DataFrame, samples: DataFrame) -> DataFrame:
    """Return each series' latest ``value``, with its ``metric`` and its labels as a string."""
    pairs = F.transform("labels", _fill_null_fields)
    return series.join(latest_values(samples, ["series_id"]), "series_id").select(
        "bucket_name",
        F.col("metric_name").alias("metric"),
        label_set_from_pairs(pairs, "label_name", "label_value").alias("labels"),
        "value",
        "series_id",
    )


def max_over_time(
    samples: DataFrame,
    step: int = 5 * MICROS_PER_MINUTE,
    look_back: int = 2 * SCRAPE_INTERVAL,
) -> DataFrame:
    """Return each series' maximum over ``look_back`` at every multiple of ``step`` (microseconds).

    Samples are shuffled once per hour they affect, and only then exploded to evaluation instants.
    """
    if MICROS_PER_HOUR % step or look_back < step:
        raise ValueError(
            "the step must divide an hour, and must not exceed the look-back"
        )
    ts = F.col("at")
    instant = F.col("instant")
    hour = F.col("hour")
    first = floor_micros(ts + (step - 1), step)
    last = floor_micros(ts + (look_back - 1), step)
    return (
        deduplicate_samples(samples)
        .select("series_id", "sample_value", F.unix_micros("scraped_at").alias("at"))
        .withColumn(
            "hour",
            F.explode(
                F.sequence(
                    floor_micros(first, MICROS_PER_HOUR), last, F.lit(MICROS_PER_HOUR)
                )
            ),
        )
        .repartition("series_id", hour)
        .withColumn(
            "instant", F.explode(F.sequence(first, last, F.lit(step).cast("long")))
        )
        .filter(floor_micros(instant, MICROS_PER_HOUR) == hour)
        .groupBy("series_id", hour, instant)
        .agg(
            F.max("sample_value").alias("max_value"),
            F.count("*").alias("samples"),
            (instant - F.max(ts) > STALE_AFTER).alias("stale"),
        )
        .withColumn("instant", F.timestamp_micros(instant))
        .drop("hour")
    )


def split_into_runs(
    samples: DataFrame, is_boundary: Callable[[Column, Column], Column]
) -> DataFrame:
    """Split each series into runs wherever ``is_boundary(prev, curr)`` holds for adjacent samples.

    Returns ``series_id``, the number of ``samples``, and the run's ``first`` and ``last`` sample
    and the ``next`` after it (null for the final run), each a struct of ``at`` and ``value``.

    Each block of a series (at most a day) is split into segments independently. Only its first and
    last segments can continue into another block, so only those are merged across blocks. Every
    other segment is a complete run and gets its own partition (``lane``) in the second window.
    """
    ts = F.col("at")
    value = F.col("value")
    sample = F.struct("at", "value")
    segment_no = F.col("piece")
    block_window = Window.partitionBy("series_id", "block").orderBy(ts)
    is_new_segment = F.coalesce(
        is_boundary(F.lag(sample).over(block_window), sample), F.lit(True)
    )
    next_ts = F.max_by("next.at", ts)
    segments = (
        _assign_blocks(samples)
        .withColumns(
            {"opens": is_new_segment, "next": F.lead(sample).over(block_window)}
        )
        .withColumn("piece", F.count_if("opens").over(_cumulative_window(block_window)))
        .groupBy("series_id", "block", segment_no)
        .agg(
            F.count("*").alias("samples"),
            _sample_struct(F.min(ts), F.min_by(value, ts)).alias("first"),
            _sample_struct(F.max(ts), F.max_by(value, ts)).alias("last"),
            F.when(
                next_ts.isNotNull(), _sample_struct(next_ts, F.max_by("next.value", ts))
            ).alias("next"),
        )
    )
    start_ts = F.col("first.at")
    merge_key = F.when((segment_no > 1) & F.col("next").isNotNull(), start_ts)
    merge_window = Window.partitionBy("series_id", "lane").orderBy(start_ts)
    is_new_run = F.coalesce(
        is_boundary(F.lag("last").over(merge_window), F.col("first")), F.lit(True)
    )
    next_sample = F.coalesce("next", F.lead("first").over(merge_window))
    return (
        segments.withColumn("lane", merge_key)
        .withColumns({"opens": (segment_no > 1) | is_new_run, "next": next_sample})
        .withColumn("run", F.count_if("opens").over(_cumulative_window(merge_window)))
        .groupBy("series_id", "lane", "run")
        .agg(
            F.sum("samples").alias("samples"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max_by("next", start_ts).alias("next"),
        )
        .drop("lane", "run")
    )


def find_stale_gaps(samples: DataFrame) -> DataFrame:
    """Find each series' outages: consecutive samples more than 1.5 scrape intervals apart."""

    def is_gap(prev: Column, curr: Column) -> Column:
        return micros_between(prev["at"], curr["at"]) > SCRAPE_INTERVAL * 3 // 2

    gap_micros = micros_between(F.col("last.at"), F.col("next.at"))
    num_intervals = (
        floor_micros(gap_micros + SCRAPE_INTERVAL // 2, SCRAPE_INTERVAL)
        / SCRAPE_INTERVAL
    )
    return (
        split_into_runs(samples, is_gap)
        .filter(F.col("next").isNotNull())
        .select(
            "series_id",
            F.col("last.at").alias("last_seen"),
            F.col("next.at").alias("next_seen"),
            F.col("last.value").alias("value_before"),
            F.col("next.value").alias("value_after"),
            (num_intervals.cast("long") - 1).alias("missed_scrapes"),
        )
    )


def value_history(samples: DataFrame) -> DataFrame:
    """Return each series' constant-value intervals (SCD Type 2); the last has a null ``valid_to``."""
    return split_into_runs(
        samples, lambda prev, curr: prev["value"] != curr["value"]
    ).select(
        "series_id",
        F.col("first.at").alias("valid_from"),
        F.col("next.at").alias("valid_to"),
        F.col("last.at").alias("last_seen"),
        F.col("first.value").alias("value"),
        "samples",
    )


def daily_increase(samples: DataFrame) -> DataFrame:
    """Compute each gauge's increase per UTC day, treating a decrease as a reset to zero.

    The deltas in a block form a telescoping sum: the closing value, minus the starting value, plus
    the value before each reset. Blocks can therefore be aggregated independently and then combined.
    """
    ts = F.col("at")
    value = F.col("value")
    prev_value = F.col("before")
    is_reset = F.coalesce(value < prev_value, F.lit(False))
    block_window = Window.partitionBy("series_id", "block").orderBy(ts)
    blocks = (
        _assign_blocks(samples)
        .withColumn("before", F.lag(value).over(block_window))
        .groupBy("series_id", "block")
        .agg(
            F.min(ts).alias("at"),
            F.min_by(value, ts).alias("value"),
            F.max_by(value, ts).alias("closing_value"),
            sum_doubles_where(is_reset, prev_value).alias("peaks"),
            F.count_if(is_reset).alias("resets"),
        )
    )
    prev_closing_value = F.lag("closing_value").over(
        Window.partitionBy("series_id").orderBy(ts)
    )
    baseline = F.when(is_reset, 0.0).otherwise(F.coalesce(prev_value, value))
    return (
        blocks.withColumn("before", prev_closing_value)
        .withColumn(
            "gain",
            linear_combination(
                (1, to_exact("closing_value")),
                (-1, to_exact(baseline)),
                (1, to_exact("peaks")),
            ),
        )
        .groupBy("series_id", utc_day(ts).alias("day"))
        .agg(
            exact_sum_as_double("gain").alias("increase"),
            F.sum(F.col("resets") + is_reset.cast("long")).alias("resets"),
            F.max_by("closing_value", ts).alias("closing_value"),
        )
    )


def hourly_summary(samples: DataFrame) -> DataFrame:
    """Return the sample count and the min, max, mean and last value per series and UTC hour."""
    return (
        deduplicate_samples(samples)
        .groupBy("series_id", utc_hour(F.col("scraped_at")).alias("hour_start"))
        .agg(
            F.count("*").alias("samples"),
            F.min("sample_value").alias("min_value"),
            F.max("sample_value").alias("max_value"),
            (sum_doubles("sample_value") / F.count("*")).alias("mean_value"),
            F.max_by("sample_value", "scraped_at").alias("last_value"),
        )
    )


def sum_by_label(
    series: DataFrame, samples: DataFrame, label: str = "product"
) -> DataFrame:
    """Sum each series' last value of the hour, grouped by hour, metric and value of ``label``."""
    matching_pairs = F.filter("labels", lambda pair: pair["label_name"] == label)
    series_labels = series.select(
        "series_id",
        "bucket_name",
        "metric_name",
        F.get(matching_pairs, 0)["label_value"].alias(label),
    )
    return (
        latest_values(
            samples, ["series_id", utc_hour(F.col("scraped_at")).alias("hour_start")]
        )
        .join(series_labels, "series_id")
        .groupBy("bucket_name", "metric_name", label, "hour_start")
        .agg(sum_doubles("value").alias("total"), F.count("*").alias("series_count"))
    )


def label_cardinality(series: DataFrame) -> DataFrame:
    """Return the series count, distinct value count and top value per metric and label name."""
    metric_keys = ["bucket_name", "metric_name"]
    named_pairs = F.filter("labels", lambda pair: pair["label_name"].isNotNull())
    with_pairs = with_columns_evaluated_once(
        series, pairs=F.array_distinct(F.transform(named_pairs, _fill_null_fields))
    )
    # A series may have several values for one label name; count it once, at the first occurrence.
    is_first = (
        F.array_position("pairs.label_name", F.col("pair.label_name"))
        == F.col("index") + 1
    )
    label_stats = (
        with_pairs.select(
            *metric_keys, "pairs", F.posexplode("pairs").alias("index", "pair")
        )
        .groupBy(*metric_keys, "pair.label_name", "pair.label_value")
        .agg(
            F.count("*").alias("carriers"), F.count_if(is_first).alias("first_carriers")
        )
        .groupBy(*metric_keys, "label_name")
        .agg(
            F.sum("first_carriers").alias("series_count"),
            F.count("*").alias("distinct_values"),
            F.min_by("label_value", F.struct(-F.col("carriers"), "label_value")).alias(
                "top_value"
            ),
            F.max("carriers").alias("top_series"),
        )
    )
    return lookup(
        label_stats,
        series.groupBy(*metric_keys).agg(F.count("*").alias("metric_series")),
        metric_keys,
    )


def _fill_null_fields(pair: Column) -> Column:
    fields = ("label_name", "label_value")
    return F.struct(*(F.coalesce(pair[name], F.lit("")).alias(name) for name in fields))


def _assign_blocks(samples: DataFrame) -> DataFrame:
    """Return deduplicated samples as ``at`` and ``value``, with each ``block`` within one UTC day."""
    ts = F.col("scraped_at")
    value = F.col("sample_value")
    with_blocks = assign_bounded_blocks(
        deduplicate_samples(samples),
        ["series_id"],
        ["scraped_at"],
        utc_day(ts),
        source=samples,
    )
    return with_blocks.select(
        "series_id", "block", ts.alias("at"), value.alias("value")
    )


def _sample_struct(ts: Column, value: Column) -> Column:
    return F.struct(ts.alias("at"), value.alias("value"))


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
