"""Shared query lifecycle and input history for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from billgauge.operators.joins import matching
from billgauge.scratch import scratch_scope
from billgauge.session import default_settings
from billgauge.sinks.tables import Table

REFRESH_INTERVAL = "10 minutes"

# State is retained for the lifetime of a series, so keep it on executor disk instead of the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_trigger_options(every: str | None) -> dict[str, str | bool]:
    """Return options for a ``processingTime`` trigger, or ``availableNow`` for ``None``."""
    return {"processingTime": every} if every else {"availableNow": True}


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``path``.

    Each micro-batch reads the tables as of the previous batch and commits under its own batch ID.
    This makes retries idempotent: when Spark replays an unconfirmed batch, the retry overwrites
    the first attempt. Watermarks are not used, because bills are corrected weeks later and late
    data must never be dropped.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream. Each resulting micro-batch is passed to :meth:`apply`."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""

    def start(
        self, stream_df: DataFrame, every: str | None = REFRESH_INTERVAL
    ) -> StreamingQuery:
        """Start the query at the given interval; with ``None``, stop after all available input."""
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**build_trigger_options(every))
        )
        with default_settings(self.spark, STATE_SETTINGS):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process the input that has arrived since the last run, and return the result."""
        query = self.start(stream_df, every=None)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch_df, batch_id)


class InputHistory(Table):
    """A table of all input rows so far, for jobs whose state is too large for a state store.

    The table is partitioned by ``week``, which must be non-null and determined by the group keys.
    Rows arrive roughly in time order, and each batch reads only the partitions it affects.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, group_keys: Sequence[str]
    ):
        super().__init__(spark, path, f"{schema}, week long", folders=["week"])
        self.group = list(group_keys)

    def extend(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and return all existing and new rows of the affected groups."""
        new_df = self.rows_of(self.write(batch_df.hint("rebalance", "week"), batch_id))
        if batch_id == 0:
            return new_df
        weeks = [row.week for row in new_df.select("week").distinct().collect()]
        history_df = self.read(before=batch_id, within=F.col("week").isin(weeks))
        return new_df.unionByName(matching(history_df, new_df, self.group))
