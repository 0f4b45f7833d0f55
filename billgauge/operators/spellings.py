"""Find and merge label values that split a series by differing only in case or surrounding spaces."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billgauge.functions.labels import normalize_label
from billgauge.functions.numbers import exact_sum, exact_sum_as_double
from billgauge.operators.costs import filter_positive_charges
from billgauge.operators.joins import lookup
from billgauge.operators.rollups import USAGE_LABELS

GAUGE_LABELS = (*USAGE_LABELS, "currency_code")


def aggregate_raw_series(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count positively charged ``lines`` and sum their ``exact_cost`` by raw key values."""
    aggregates = F.count("*").alias("lines"), exact_sum("exact_cost").alias(
        "exact_cost"
    )
    return filter_positive_charges(lines).groupBy(*keys).agg(*aggregates)


def find_spelling_variants(
    lines: DataFrame, labels: Sequence[str] = GAUGE_LABELS
) -> DataFrame:
    """Find label values with multiple spellings, returning one row per value and billing currency.

    Each spelling creates separate series. ``other_lines`` and ``other_cost`` are the charges in
    the normalized ``currency`` that a dashboard misses if it filters on the most frequent spelling.
    """
    label_keys = ["label_name", "folded"]
    line_count = F.col("lines")
    occurrences = (
        aggregate_raw_series(lines, sorted({*labels, "currency_code"}))
        .withColumn("currency", normalize_label(F.col("currency_code")))
        .unpivot(
            ["currency", "lines", "exact_cost"], list(labels), "label_name", "spelling"
        )
        .withColumn("folded", normalize_label(F.col("spelling")))
    )
    spelling_stats = (
        occurrences.groupBy(*label_keys, "spelling")
        .agg(F.sum(line_count).alias("lines"))
        .groupBy(*label_keys)
        .agg(
            F.count("*").alias("spellings"),
            _most_frequent_spelling().alias("usual_spelling"),
        )
    )
    is_variant = F.col("spelling") != F.col("usual_spelling")
    return (
        occurrences.join(spelling_stats.filter("spellings > 1"), label_keys)
        .groupBy(*label_keys, "spellings", "usual_spelling", "currency")
        .agg(
            F.sum(F.when(is_variant, line_count).otherwise(0)).alias("other_lines"),
            exact_sum_as_double("exact_cost", where=is_variant).alias("other_cost"),
        )
    )


def build_spelling_mapping(
    series: DataFrame, labels: Sequence[str] = GAUGE_LABELS
) -> DataFrame:
    """Map each ``label_name`` and non-canonical ``spelling`` to its canonical form, ``standard``.

    ``series`` comes from :func:`aggregate_raw_series`. Among spellings that are equal after
    lowercasing and trimming, the one on the most lines is canonical.
    """
    label_keys = ["label_name", "folded"]
    spellings = (
        series.unpivot("lines", list(labels), "label_name", "spelling")
        .groupBy("label_name", F.lower(F.trim("spelling")).alias("folded"), "spelling")
        .agg(F.sum("lines").alias("lines"))
    )
    canonical = spellings.groupBy(*label_keys).agg(
        _most_frequent_spelling().alias("standard")
    )
    mapping = lookup(spellings, canonical, label_keys).filter("spelling != standard")
    return mapping.select("label_name", "spelling", "standard")


def merge_series_variants(
    series: DataFrame, mapping: DataFrame, labels: Sequence[str] = GAUGE_LABELS
) -> DataFrame:
    """Merge each ``report_file``'s series under their canonical spellings, with merge statistics."""
    for label in labels:
        label_mapping = mapping.filter(F.col("label_name") == label)
        replacements = label_mapping.selectExpr(
            f"spelling AS {label}", f"standard AS new_{label}"
        )
        series = lookup(series, replacements, [label])
    is_remapped = reduce(
        operator.or_, (F.col(f"new_{label}").isNotNull() for label in labels)
    )
    canonical_labels = (
        F.coalesce(f"new_{label}", label).alias(label) for label in labels
    )
    return series.groupBy("report_file", *canonical_labels).agg(
        exact_sum_as_double("exact_cost").alias("cost"),
        F.sum("lines").alias("line_count"),
        F.count("*").alias("source_series"),
        exact_sum_as_double("exact_cost", where=is_remapped).alias("respelled_cost"),
    )


def _most_frequent_spelling() -> Column:
    return F.min(F.struct(-F.col("lines"), "spelling"))["spelling"]
