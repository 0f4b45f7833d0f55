"""Expressions for identifying value columns, naming metrics and serializing label sets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A result column named VALUE_COLUMN_MARKER + suffix is published as METRIC_PREFIX + suffix.
VALUE_COLUMN_MARKER = "metric_"
METRIC_PREFIX = "billing_report_"
NAME_PATTERN = "[A-Za-z_][A-Za-z0-9_]*"

# Escape sequences for label values in the text exposition format. The backslash must come first.
_ESCAPES = (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"))


def is_value_name(name: Column) -> Column:
    """Check whether a column name denotes a metric value rather than a label. Never null."""
    return name.isNotNull() & name.startswith(VALUE_COLUMN_MARKER)


def are_valid_names(names: Column) -> Column:
    """Check whether all names in the array match :data:`NAME_PATTERN`, using one regex match.

    Among names with only valid characters, just the empty string and names with a leading digit
    sort before ``A``, so checking the minimum rules out both.
    """
    joined_names = F.array_join(names, "", null_replacement="?")
    return joined_names.rlike(r"\A[A-Za-z0-9_]*\z") & (
        F.nvl(F.array_min(names), F.lit("A")) >= "A"
    )


def metric_name(value_name: Column) -> Column:
    """Derive the published metric name from a value column's name."""
    return F.concat(
        F.lit(METRIC_PREFIX), F.substr(value_name, F.lit(len(VALUE_COLUMN_MARKER) + 1))
    )


def normalize_label(label: Column) -> Column:
    """Trim surrounding spaces from a label and convert it to uppercase."""
    return F.upper(F.trim(label))


def format_label_pair(name: Column, value: Column) -> Column:
    """Format a label as ``name="value"``, escaping the value."""
    for char, escaped in _ESCAPES:
        value = F.replace(value, F.lit(char), F.lit(escaped))
    return F.concat(name, F.lit('="'), value, F.lit('"'))


def label_set_from_pairs(pairs: Column, name: str, value: str) -> Column:
    """Serialize a label set from an array of structs.

    ``name`` and ``value`` identify the struct fields, which must appear in that order. Pairs are
    sorted, so equal sets produce the same string and it can be used as a series key.
    """
    formatted_pairs = F.transform(
        F.sort_array(pairs), lambda pair: format_label_pair(pair[name], pair[value])
    )
    return F.array_join(formatted_pairs, ",")


def label_set_from_columns(labels: dict[str, Column]) -> Column:
    """Serialize a label set from a mapping of names to string columns, omitting null labels."""
    return F.concat_ws(
        ",", *(format_label_pair(F.lit(name), labels[name]) for name in sorted(labels))
    )
