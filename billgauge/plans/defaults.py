"""Default values for query parameters."""

from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from billgauge.scratch import scratch_path

# A fixed timestamp keeps results reproducible. Scheduled runs pass their own.
NOW = datetime(2025, 6, 25, tzinfo=UTC)
FIRST_REFRESH = datetime(2025, 5, 1, tzinfo=UTC)
FORECAST_FROM = date(2025, 6, 11)
TRAIN_TEAMS_BEFORE = date(2025, 5, 15)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new scratch path."""
    return output or scratch_path(spark, "output")
