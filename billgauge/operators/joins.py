"""Null-safe equi-joins.

Null-safe keys also give each side its own shuffle, even when one is an aggregate over the same
columns. Adaptive query execution (AQE) needs that plan shape to split a skewed key across tasks.
AQE switches to a broadcast join if the other side is small; nothing here forces a broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(other.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def lookup(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``table``, which must have one row per key. Unmatched rows get nulls."""
    return _join(rows, table, keys, "left")


def matching(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other`` (left semi join)."""
    return _join(rows, other.select(*keys), keys, "left_semi")


def without(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other`` (left anti join)."""
    return _join(rows, other.select(*keys), keys, "left_anti")
