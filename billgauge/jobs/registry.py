"""Persistent gauge snapshots: values are overwritten, not accumulated, and series never expire."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billgauge.concurrency import run_concurrently
from billgauge.operators import gauges
from billgauge.operators.gauges import SERIES_KEY_COLUMNS, WRITE_ORDER
from billgauge.operators.joins import lookup, without
from billgauge.operators.rows import (
    with_columns_evaluated_once,
    first_per_key,
    last_per_key,
)
from billgauge.scratch import stage
from billgauge.sinks.tables import Table

_METRIC_KEY_COLUMNS = ["bucket_name", "metric"]
_SCHEMA_KEY_COLUMNS = ["bucket_name", "names"]
_WRITE_ORDER_SCHEMA = "refreshed_at timestamp, query_file string, row_id long"


class GaugeRegistry:
    """Persistent registry of the gauges set by wide rows, for any number of deployments.

    ``families`` holds the label names defined by each metric's first row, ``snapshot`` each
    series' latest value, and ``dropped`` the rows that produced no samples, with the reason.
    Applying refreshes incrementally, in time order, gives the same tables as a single batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        metric_schema = "bucket_name string, metric string"
        self.families = Table(
            spark,
            f"{path}/families",
            f"{metric_schema}, expected string",
            _METRIC_KEY_COLUMNS,
        )
        series_schema = (
            f"{metric_schema}, labels string, value double, {_WRITE_ORDER_SCHEMA}"
        )
        self.snapshot = Table(
            spark, f"{path}/snapshot", series_schema, SERIES_KEY_COLUMNS
        )
        self.dropped = Table(
            spark,
            f"{path}/dropped",
            f"bucket_name string, {_WRITE_ORDER_SCHEMA}, reason string, "
            "cells array<struct<column_name: string, cell_text: string>>",
            ["row_id"],
        )

    def apply(self, df: DataFrame) -> None:
        """Upsert gauge values from wide rows. An older row never overwrites a newer value.

        Cell texts are read once and reduced to the latest sample per series plus the dropped rows.
        """
        with_names = df.withColumn("names", gauges.column_names())
        is_accepted = F.col("refusal").isNull()
        is_dropped = F.col("metric").isNull()
        samples = gauges.with_samples(
            lookup(with_names, self._refused(df), _SCHEMA_KEY_COLUMNS),
            is_accepted,
            True,
        )
        dropped = F.when(is_dropped, F.struct("row_id", "refusal", "cells")).alias(
            "dropped"
        )
        projected = samples.select(*SERIES_KEY_COLUMNS, *WRITE_ORDER, "value", dropped)
        latest = stage(
            last_per_key(projected, [*SERIES_KEY_COLUMNS, "dropped"], WRITE_ORDER),
            "judged",
        )
        run_concurrently(
            df.sparkSession,
            lambda: self._set(latest.filter(~is_dropped)),
            lambda: self._drop(latest.filter(is_dropped)),
        )

    def _set(self, samples: DataFrame) -> None:
        write_order = F.struct(*WRITE_ORDER)
        stored = self.snapshot.read().select(
            *SERIES_KEY_COLUMNS, write_order.alias("stored")
        )
        joined = lookup(samples, stored, SERIES_KEY_COLUMNS)
        self.snapshot.write(
            joined.filter(F.col("stored").isNull() | (write_order > F.col("stored")))
        )

    def _drop(self, dropped_rows: DataFrame) -> None:
        reason = F.coalesce(
            "refusal", gauges.get_cell_error(F.get(gauges.get_invalid_cells(), 0))
        )
        flattened = dropped_rows.select(
            "bucket_name", *WRITE_ORDER, "dropped.refusal", "dropped.cells"
        )
        self.dropped.write(
            with_columns_evaluated_once(flattened, reason=reason).dropna(
                subset="reason"
            )
        )

    def _refused(self, df: DataFrame) -> DataFrame:
        """Register new metrics and return the rejected schemas, with the reason in ``refusal``."""
        schemas = stage(
            gauges.get_result_schemas(df, count_copies_once=False), "shapes"
        )
        definitions = gauges.get_metric_definitions(schemas)
        unregistered = without(definitions, self.families.read(), _METRIC_KEY_COLUMNS)
        candidates = unregistered.select(
            *_METRIC_KEY_COLUMNS, "first_write", F.col("label_names").alias("expected")
        )
        self.families.write(
            first_per_key(candidates, _METRIC_KEY_COLUMNS, ["first_write"])
        )
        label_conflicts = (
            lookup(definitions, self.families.read(), _METRIC_KEY_COLUMNS)
            .filter(F.col("label_names") != F.col("expected"))
            .select(*_SCHEMA_KEY_COLUMNS, F.lit("label_conflict").alias("refusal"))
        )
        naming_errors = schemas.select(
            *_SCHEMA_KEY_COLUMNS, F.col("fault").alias("refusal")
        ).dropna()
        return stage(label_conflicts.unionByName(naming_errors).distinct(), "refused")


def upsert_values(snapshot: Table, series: DataFrame) -> DataFrame:
    """Upsert each series' ``value`` and return the change status of every series in the snapshot.

    ``status`` is ``added``, ``replaced`` or ``kept``, and ``old_value`` is the previous value.
    """
    stored = snapshot.read().withColumnRenamed("value", "old_value")
    upserted = snapshot.rows_of(snapshot.write(series))
    value = F.col("value")
    old_value = F.col("old_value")
    status = (
        F.when(old_value.isNull(), "added")
        .when(value.isNull(), "kept")
        .otherwise("replaced")
    )
    return stored.join(upserted, snapshot.key, "full").select(
        *snapshot.key,
        status.alias("status"),
        F.coalesce(value, old_value).alias("value"),
        old_value,
    )
