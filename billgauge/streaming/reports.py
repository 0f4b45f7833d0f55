"""Streaming jobs that ingest reports from bucket uploads.

Uploads are deduplicated by report, keeping the earliest. If an earlier upload arrives after a
later one was ingested, it supersedes that upload, so results are independent of arrival order.

Tables are partitioned by month, and each batch reads only the partitions for its own months.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billgauge.concurrency import run_concurrently
from billgauge.functions.periods import report_key
from billgauge.jobs.stores import CACHED_REPORT_SCHEMA
from billgauge.operators.catalog import (
    REPORT_KEY_COLUMNS,
    UPLOAD_KEY_COLUMNS,
    UPLOAD_ORDER,
    get_report_uploads,
    join_upload_bodies,
)
from billgauge.operators.joins import lookup, matching, without
from billgauge.operators.rollups import (
    ALLOCATION_GROUP_COLUMNS,
    build_allocation_series,
)
from billgauge.operators.rows import first_per_key, last_per_key
from billgauge.scratch import stage
from billgauge.sinks.quarantine import Quarantine, malformed_keys, malformed_records
from billgauge.sinks.tables import MonthlyTable, month_partition_filter
from billgauge.sources.report_kinds import ALLOCATION
from billgauge.sources.report_text import read_lines, with_record_counts
from billgauge.streaming.job import StreamJob


class _IngestJob(StreamJob):
    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.cache = MonthlyTable(
            spark, f"{path}/cache", CACHED_REPORT_SCHEMA, REPORT_KEY_COLUMNS
        )
        self.quarantine = Quarantine(spark, f"{path}/quarantine")

    def announcements(
        self, batch_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, Column | None]:
        """Return the batch's upload metadata and month partition filter (``None`` for batch 0)."""
        uploads_df = get_report_uploads(batch_df).select(
            *REPORT_KEY_COLUMNS, *UPLOAD_ORDER
        )
        if batch_id == 0:
            return uploads_df, None
        uploads_df = stage(uploads_df, "uploads")
        return uploads_df, month_partition_filter(uploads_df)

    def to_land(
        self, uploads_df: DataFrame, month_filter: Column | None, batch_id: int
    ) -> DataFrame:
        """Select each report's earliest upload, if none is cached or it precedes the cached one.

        The ``held`` column identifies the previously cached upload, if any.
        """
        order = F.struct(*UPLOAD_ORDER)
        cached_order = F.col("held")
        cached_df = self.cache.read(batch_id, month_filter).select(
            *REPORT_KEY_COLUMNS, order.alias("held")
        )
        earliest_df = first_per_key(uploads_df, REPORT_KEY_COLUMNS, UPLOAD_ORDER).join(
            cached_df, REPORT_KEY_COLUMNS, "left"
        )
        return stage(
            earliest_df.filter(cached_order.isNull() | (order < cached_order)), "wanted"
        )

    def land(
        self, pending_df: DataFrame, batch_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Write the pending uploads and their bodies to the cache, and return the written rows."""
        reports_df = join_upload_bodies(pending_df, get_report_uploads(batch_df))
        return self.cache.rows_of(self.cache.write(reports_df, batch_id))


class IngestOnce(_IngestJob):
    """Ingest each report once and maintain a ledger of ingested and ignored uploads."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        key_schema = "bucket_name string, period string, object_id long"
        self.announced = MonthlyTable(spark, f"{path}/announced", key_schema)
        self.ledger = MonthlyTable(
            spark,
            f"{path}/ledger",
            f"{key_schema}, modified_at timestamp, uploads long, records long, malformed_records long",
            REPORT_KEY_COLUMNS,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        uploads_df, month_filter = self.announcements(batch_df, batch_id)
        ingested_df, new_counts_df, _ = run_concurrently(
            self.spark,
            lambda: self.land(
                self.to_land(uploads_df, month_filter, batch_id), batch_df, batch_id
            ),
            lambda: self._announce(uploads_df, month_filter, batch_id)
            .groupBy(*REPORT_KEY_COLUMNS)
            .count(),
            lambda: self.quarantine.add(malformed_keys(batch_df), number=batch_id),
        )
        existing_df = matching(
            self.ledger.read(batch_id, month_filter), new_counts_df, REPORT_KEY_COLUMNS
        )
        entries_df = self.ledger.gather(with_record_counts(ingested_df), existing_df)
        earliest_df = first_per_key(
            entries_df, REPORT_KEY_COLUMNS, UPLOAD_ORDER, before=F.max("uploads")
        )
        total_uploads = F.coalesce("before", F.lit(0)) + F.col("count")
        self.ledger.write(
            earliest_df.join(new_counts_df, REPORT_KEY_COLUMNS).withColumn(
                "uploads", total_uploads
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return the ledger, with ``is_current`` marking each bucket's latest report period."""
        ledger_df = self.ledger.read()
        latest_periods_df = ledger_df.groupBy("bucket_name").agg(
            F.max("period").alias("newest")
        )
        return lookup(ledger_df, latest_periods_df, ["bucket_name"]).select(
            "bucket_name",
            report_key(F.col("period")).alias("object_key"),
            "object_id",
            "modified_at",
            (F.col("uploads") - 1).alias("ignored_uploads"),
            "records",
            "malformed_records",
            (F.col("period") == F.col("newest")).alias("is_current"),
        )

    def _announce(
        self, uploads_df: DataFrame, month_filter: Column | None, batch_id: int
    ) -> DataFrame:
        """Record and return the uploads not seen in any earlier batch."""
        seen_df = self.announced.read(batch_id, month_filter)
        unseen_df = without(
            uploads_df.select(*UPLOAD_KEY_COLUMNS).distinct(),
            seen_df,
            UPLOAD_KEY_COLUMNS,
        )
        return self.announced.rows_of(self.announced.write(unseen_df, batch_id))


class ReportRefresh(_IngestJob):
    """Roll up each allocation report once, keeping each series' value from its highest report key.

    ``rollups`` stores the series of all reports; its history is read only when an upload is
    superseded. That upload's series then fall back to an older report's value, or are deleted
    from the snapshot with tombstones (rows with a null ``object_key``).
    """

    _SOURCE = ["bucket_name", "object_key", "object_id"]

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        keys = ["bucket_name", *ALLOCATION_GROUP_COLUMNS]
        key_schema = ", ".join(f"{name} string" for name in keys)
        series_schema = f"{key_schema}, amount double, cost double, object_key string"
        self.rollups = MonthlyTable(
            spark, f"{path}/rollups", f"{series_schema}, object_id long"
        )
        self.snapshot = MonthlyTable(spark, f"{path}/snapshot", series_schema, keys)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        pending_df = self.to_land(*self.announcements(batch_df, batch_id), batch_id)
        ingested_df = self.land(pending_df, batch_df, batch_id)
        has_replacements = (
            batch_id > 0 and not pending_df.dropna(subset="held").isEmpty()
        )
        run_concurrently(
            self.spark,
            lambda: self._upsert(
                _with_report_key(ingested_df), has_replacements, batch_id
            ),
            lambda: self.quarantine.add(
                malformed_keys(batch_df),
                malformed_records(ingested_df),
                number=batch_id,
            ),
        )

    def result(self) -> DataFrame:
        return self.snapshot.read().dropna(subset="object_key")

    def _upsert(
        self, reports_df: DataFrame, has_replacements: bool, batch_id: int
    ) -> None:
        keys = self.snapshot.key
        series_df = build_allocation_series(
            read_lines(reports_df, ALLOCATION.headers), self._SOURCE
        )
        updates_df = self.rollups.rows_of(self.rollups.write(series_df, batch_id))

        if has_replacements:
            existing_dfs = self._rivals_in_all_reports(reports_df, updates_df, batch_id)
        elif batch_id > 0:
            existing_dfs = [
                matching(
                    self.snapshot.read(batch_id, month_partition_filter(updates_df)),
                    updates_df,
                    keys,
                )
            ]
        else:
            existing_dfs = []
        candidates_df = self.rollups.gather(updates_df, *existing_dfs).drop("object_id")
        self.snapshot.write(last_per_key(candidates_df, keys, ["object_key"]), batch_id)

    def _rivals_in_all_reports(
        self, reports_df: DataFrame, updates_df: DataFrame, batch_id: int
    ) -> list[DataFrame]:
        """Return tombstones for superseded uploads' series, and candidates from other reports."""
        keys = self.snapshot.key
        buckets_df = stage(reports_df.select("bucket_name").distinct(), "buckets")
        history_df = matching(
            self.rollups.read(before=batch_id), buckets_df, ["bucket_name"]
        )
        tombstones_df = matching(
            history_df, reports_df, ["bucket_name", "object_key"]
        ).select(*keys)
        candidates_df = matching(
            history_df, updates_df.select(*keys).unionByName(tombstones_df), keys
        )
        return [
            tombstones_df,
            matching(candidates_df, _with_report_key(self.cache.read()), self._SOURCE),
        ]


def _with_report_key(reports_df: DataFrame) -> DataFrame:
    """Replace ``period`` with ``object_key`` to avoid a clash with the ``period`` series label."""
    return reports_df.withColumn("object_key", report_key(F.col("period"))).drop(
        "period"
    )
