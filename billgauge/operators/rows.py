"""General DataFrame helpers: evaluating expensive columns once, deduplication and top-N per key."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`{}`".format(name.replace("`", "``")))


def all_not_null(names: Sequence[str]) -> Column:
    """Return a predicate that is true when all the named columns are non-null."""
    return reduce(
        operator.and_, (F.col(name).isNotNull() for name in names), F.lit(True)
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but each expression is evaluated once per row.

    Catalyst inlines a projected expression into every filter that references it, which repeats
    parsing. A generator prevents that. Filters on other columns are still pushed down to the scan.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    replaced_cols = ", ".join(name for name in df.columns if name in columns)
    other_cols = F.expr(f"* EXCEPT ({replaced_cols})" if replaced_cols else "*")
    return df.select(other_cols, F.inline(F.array(values)))


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: Column
) -> DataFrame:
    """Return each key's last row by ``order``, plus any per-key aggregates in ``measures``.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per map task.
    """
    return _pick_row_per_key(F.max_by, df, keys, order, measures)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: Column
) -> DataFrame:
    """Return each key's first row by ``order``; see :func:`last_per_key`."""
    return _pick_row_per_key(F.min_by, df, keys, order, measures)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return each key's first ``limit`` rows, with their 1-based ``position``.

    Spark applies the limit in every map task before the shuffle, so hot keys stay small.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def _pick_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: dict[str, Column],
) -> DataFrame:
    non_key_cols = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(
            agg_func(non_key_cols, F.struct(*order)).alias("_row"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select(*keys, "_row.*", *measures)
    )
