"""Archive report line items permanently, partitioned by billing period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billgauge.functions.hashes import row_hash
from billgauge.functions.numbers import to_exact, number, exact_sum_as_double
from billgauge.functions.periods import period_partition_value
from billgauge.operators.rollups import explode_allocation_components
from billgauge.sinks.tables import Table

PARTITION_COLUMN = "billing_period"


def with_period_partition(lines_df: DataFrame) -> DataFrame:
    """Add the partition column used by :func:`overwrite_changed_periods`."""
    return lines_df.withColumn(
        PARTITION_COLUMN, period_partition_value(F.col("report_file"))
    )


def overwrite_changed_periods(df: DataFrame, path: str) -> DataFrame:
    """Write new or changed billing period partitions and return the full table.

    Changed partitions are overwritten in full. Other partitions are left untouched, so a rerun
    writes no rows. The write needs no shuffle: each task writes the periods it has read.
    """
    table = Table(
        df.sparkSession, path, df.schema, [PARTITION_COLUMN], [PARTITION_COLUMN]
    )
    if table.commits():
        incoming = _compute_period_fingerprints(df)
        existing = _compute_period_fingerprints(
            table.read().filter(F.col(PARTITION_COLUMN).isin(list(incoming)))
        )
        changed_periods = [
            period for period in incoming if incoming[period] != existing.get(period)
        ]
        df = df.filter(F.col(PARTITION_COLUMN).isin(changed_periods))
    table.write(df)
    return table.read().drop(PARTITION_COLUMN)


def archive_usage(lines_df: DataFrame, path: str) -> DataFrame:
    """Archive usage lines with their raw values, adding numeric ``amount`` and ``cost`` columns."""
    numeric_columns = {
        "amount": number(F.col("usage_amount")),
        "cost": number(F.col("unblended_cost")),
    }
    return overwrite_changed_periods(
        with_period_partition(lines_df).withColumns(numeric_columns), path
    )


def archive_components(lines_df: DataFrame, path: str) -> DataFrame:
    """Archive allocation lines as one row per ``line_id`` and ``usage_type`` that has a cost."""
    passthrough_columns = ["line_id", "report_file", PARTITION_COLUMN]
    components_df = explode_allocation_components(
        with_period_partition(lines_df), passthrough_columns
    )
    key_columns = ["line_id", "usage_type"]
    other_columns = [name for name in components_df.columns if name not in key_columns]
    return overwrite_changed_periods(
        components_df.select(*key_columns, *other_columns), path
    )


def compute_control_totals(archive_df: DataFrame) -> DataFrame:
    """Compute counts and sums per report and currency to reconcile the archive with its source."""
    return archive_df.groupBy("report_file", "currency_code").agg(
        F.count("*").alias("line_count"),
        F.count("cost").alias("cost_lines"),
        F.count("amount").alias("amount_lines"),
        exact_sum_as_double(to_exact("cost", "unblended_cost")).alias("net_cost"),
        F.min("usage_start").alias("first_usage"),
        F.max("usage_start").alias("last_usage"),
    )


def _compute_period_fingerprints(df: DataFrame) -> dict[str, tuple]:
    """Return an order-independent fingerprint (row count, sum of row hashes) for each period."""
    hash_expr = row_hash([F.col(name) for name in df.columns]).cast("decimal(20,0)")
    fingerprints_df = df.groupBy(PARTITION_COLUMN).agg(F.count("*"), F.sum(hash_expr))
    return {
        period: tuple(fingerprint) for period, *fingerprint in fingerprints_df.collect()
    }
