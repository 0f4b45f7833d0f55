"""Streaming jobs for wide-format rows and scraped samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billgauge.functions.numbers import is_finite
from billgauge.functions.times import utc_hour, week_number
from billgauge.operators.gauges import SERIES_KEY_COLUMNS, WRITE_ORDER, samples
from billgauge.operators.joins import lookup
from billgauge.operators.scrapes import hourly_summary
from billgauge.sinks.tables import Table
from billgauge.streaming.job import InputHistory, StreamJob


class SeriesUpsert(StreamJob):
    """Upsert a stream of wide-format rows into the gauge snapshot, with one state row per series.

    Rows that produce no samples still indicate that their bucket was refreshed. They are stored
    as one series with a null metric, so values and refresh times are written in a single commit.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.snapshot = Table(
            spark,
            f"{path}/snapshot",
            "bucket_name string, metric string, labels string, "
            "value double, first_seen timestamp, last_seen timestamp",
            SERIES_KEY_COLUMNS,
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return (
            samples(stream_df, keep_barren=True)
            .groupBy(*SERIES_KEY_COLUMNS)
            .agg(
                F.max_by("value", F.struct(*WRITE_ORDER)).alias("value"),
                F.min("refreshed_at").alias("first_seen"),
                F.max("refreshed_at").alias("last_seen"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.snapshot.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return all series; ``lingering`` flags those not set by their bucket's latest refresh."""
        snapshot_df = self.snapshot.read()
        refreshes_df = snapshot_df.groupBy("bucket_name").agg(
            F.max("last_seen").alias("refreshed_at")
        )
        return (
            lookup(snapshot_df.dropna(subset="metric"), refreshes_df, ["bucket_name"])
            .withColumn("lingering", F.col("last_seen") < F.col("refreshed_at"))
            .drop("refreshed_at")
        )


class Downsample(StreamJob):
    """Downsample a stream of scraped samples to hourly aggregates.

    A late sample may supersede one that was already aggregated, so all samples are retained and
    each batch recomputes the hours it affects.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        key_schema = "series_id long, hour_start timestamp"
        keys = ["series_id", "hour_start"]
        self.samples = InputHistory(
            spark,
            f"{path}/samples",
            f"{key_schema}, scraped_at timestamp, sample_value double, received_at timestamp",
            keys,
        )
        self.hours = Table(
            spark,
            f"{path}/hours",
            f"{key_schema}, samples long, "
            "min_value double, max_value double, mean_value double, last_value double",
            keys,
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        scraped_at = F.col("scraped_at")
        valid_df = stream_df.filter(is_finite(F.col("sample_value")))
        return valid_df.withColumns(
            {"hour_start": utc_hour(scraped_at), "week": week_number(scraped_at)}
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.write(
            hourly_summary(self.samples.extend(batch_df, batch_id)), batch_id
        )

    def result(self) -> DataFrame:
        return self.hours.read()
