"""Persistent tables for a fleet of deployments: report cache, sync states and series snapshot."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billgauge.functions.labels import label_set_from_columns
from billgauge.operators.catalog import REPORT_KEY_COLUMNS, join_upload_bodies
from billgauge.operators.joins import without
from billgauge.sinks.quarantine import Quarantine
from billgauge.sinks.tables import Table

# Labels of the built-in reports. Usage gauges have no resource_id or item_description.
BUILTIN_LABELS = (
    "period",
    "resource_id",
    "product",
    "operation",
    "item_type",
    "item_description",
    "usage_type",
    "usage_unit",
    "currency",
)
CACHED_REPORT_SCHEMA = "bucket_name string, period string, object_id long, modified_at timestamp, body string"


class ReportCache(Table):
    """Cache of one upload per fetched report, keyed by bucket and period.

    Reports are stored as rows rather than files or directories because a fleet has millions of
    small ones. Files are sorted by bucket and period, so reading one bucket skips unrelated pages.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, CACHED_REPORT_SCHEMA, REPORT_KEY_COLUMNS)

    def fetch(self, requested: DataFrame, uploads: DataFrame) -> None:
        """Cache the requested uploads, skipping reports that are already cached."""
        new_reports = join_upload_bodies(
            without(requested, self.read(), REPORT_KEY_COLUMNS), uploads
        )
        self.write(new_reports.sortWithinPartitions(*REPORT_KEY_COLUMNS))


class StateTable(Table):
    """Each bucket's sync state, stored as a JSON document in ``body``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, "bucket_name string, body string", ["bucket_name"]
        )


class BuiltinGaugeSnapshot(Table):
    """Gauge snapshot for the built-in reports. A series keeps its value until overwritten."""

    def __init__(self, spark: SparkSession, path: str):
        key_columns = ["bucket_name", "metric", *BUILTIN_LABELS]
        schema = ", ".join(
            [*(f"{name} string" for name in key_columns), "value double"]
        )
        super().__init__(spark, path, schema, key_columns)

    def gauges(self) -> DataFrame:
        """Return the snapshot with its labels formatted as text for exposition."""
        labels = label_set_from_columns({name: F.col(name) for name in BUILTIN_LABELS})
        return self.read().select(
            "bucket_name", "metric", labels.alias("labels"), "value"
        )


@dataclass(frozen=True)
class Stores:
    """The state that the start-up, sync and refresh jobs persist between runs."""

    cache: ReportCache
    states: StateTable
    snapshot: BuiltinGaugeSnapshot
    quarantine: Quarantine

    @classmethod
    def at(
        cls, spark: SparkSession, cache_path: str, state_path: str, output_path: str
    ) -> "Stores":
        """Open the stores at separate cache, state and output paths."""
        return cls(
            ReportCache(spark, cache_path),
            StateTable(spark, state_path),
            BuiltinGaugeSnapshot(spark, f"{output_path}/snapshot"),
            Quarantine(spark, f"{output_path}/quarantine"),
        )

    @classmethod
    def under(cls, spark: SparkSession, base_path: str) -> "Stores":
        """Open the stores under a single base directory."""
        return cls.at(spark, f"{base_path}/cache", f"{base_path}/state", base_path)
