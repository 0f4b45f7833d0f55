"""Refresh deployments from a stream of completed uploads and query file versions."""

import hashlib
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from billgauge.concurrency import run_concurrently
from billgauge.functions.periods import period_end
from billgauge.jobs.deployment import Deployment, block_deployments, gauges_of
from billgauge.operators.catalog import RECENT_PERIODS, get_report_uploads
from billgauge.sinks.quarantine import Quarantine, malformed_keys
from billgauge.sinks.tables import Table, create_literal_df
from billgauge.sources.query_files import QueryFile, latest_files
from billgauge.streaming.job import REFRESH_INTERVAL, StreamJob

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)
_EVENT_SCHEMA = (
    "bucket_name string, object_id long, modified_at timestamp, object_key string, "
    "file_name string, sql_text string"
)


class RefreshStep(NamedTuple):
    """A refresh whose reports or query files differ from those of the previous refresh.

    ``cached`` holds ``(upload, fetch time)`` pairs, latest period first. ``trail`` is a chained
    hash of this step and all earlier ones.
    """

    cached: tuple[tuple[Row, datetime], ...]
    files: list[QueryFile]
    trail: str


def events(files_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Union uploads and query versions into one batch or streaming DataFrame of events.

    Incomplete uploads have a null ``modified_at``.
    """
    upload_events_df = files_df.selectExpr(
        "bucket_name",
        "file_id AS object_id",
        "completed_at AS modified_at",
        "object_key",
    )
    version_events_df = versions_df.withColumnsRenamed(
        {
            "query_dir": "bucket_name",
            "version_id": "object_id",
            "saved_at": "modified_at",
        }
    )
    return upload_events_df.unionByName(version_events_df, allowMissingColumns=True)


class QueryRefresh(StreamJob):
    """Refresh each bucket's deployment once per ``interval``, from ``first`` through ``last``.

    ``last`` defaults to the current time. Refreshes with unchanged reports and query files are
    skipped because they would produce the same values. Each deployment checkpoints its last
    published refresh. If a late event changes earlier refreshes, the deployment replays them, so
    the result is independent of arrival order and batch boundaries.

    Events (one row per upload or query version) are collected to the driver; report data is not.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        blocks: str,
        first: datetime,
        last: datetime | None = None,
        interval: timedelta = timedelta(minutes=10),
    ):
        super().__init__(spark, path)
        self.blocks = blocks
        self.first = first
        self.last = last
        self.interval = interval
        self.events = Table(spark, f"{path}/events", _EVENT_SCHEMA)
        self.quarantine = Quarantine(spark, f"{path}/quarantine")

    def start(
        self, stream_df: DataFrame, every: str | None = REFRESH_INTERVAL
    ) -> StreamingQuery:
        """Start the query, adding a heartbeat stream when ``every`` is set.

        The heartbeat keeps batches firing, since a period can end while no events arrive.
        """
        if every:
            rate_df = self.spark.readStream.load(
                format="rate-micro-batch", rowsPerBatch=1
            )
            heartbeat_df = rate_df.selectExpr("timestamp AS modified_at")
            stream_df = stream_df.unionByName(heartbeat_df, allowMissingColumns=True)
        return super().start(stream_df, every)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events_df = self.events.rows_of(
            self.events.write(batch_df.dropna(subset="object_id"), batch_id)
        )
        events_df = self.events.read().dropna(subset="modified_at")
        events_df = events_df.withColumn("at", F.unix_micros("modified_at"))
        period_end_us = F.unix_micros(period_end(F.col("period")))
        malformed_keys_df = malformed_keys(new_events_df.dropna(subset="modified_at"))
        uploads, versions, deployments, _ = run_concurrently(
            self.spark,
            get_report_uploads(events_df).withColumn("ends", period_end_us).collect,
            events_df.dropna(subset="file_name").collect,
            self.deployments,
            lambda: self.quarantine.add(malformed_keys_df, number=batch_id),
        )
        run_concurrently(
            self.spark,
            *(partial(self._advance, d, uploads, versions) for d in deployments),
        )

    def result(self) -> DataFrame:
        return gauges_of(self.spark, self.deployments())

    def deployments(self) -> list[Deployment]:
        """Return the deployments for the buckets seen so far, each with its own tables."""
        uploads_df = self.events.read().dropna(subset="object_key")
        return block_deployments(uploads_df, self.blocks, f"{self.path}/deployments")

    def _advance(
        self, deployment: Deployment, uploads: list[Row], versions: list[Row]
    ) -> None:
        def get_bucket_events(rows: list[Row]) -> list[Row]:
            bucket_rows = (row for row in rows if row.bucket_name == deployment.name)
            return sorted(bucket_rows, key=lambda row: (row.at, row.object_id))

        def save_progress(digest: str) -> None:
            progress.replace(
                create_literal_df(self.spark, [(digest,)], progress.schema)
            )

        steps = list(
            self._steps(get_bucket_events(uploads), get_bucket_events(versions))
        )
        progress = Table(
            self.spark, f"{deployment.settings.home}/progress", "trail string"
        )
        last_digest = progress.read().first().trail if progress.commits() else None
        num_published = next(
            (n for n, step in enumerate(steps, 1) if step.trail == last_digest), 0
        )
        if num_published == len(steps):
            return
        if last_digest and not num_published:
            save_progress("")
        reports_by_period = {
            report.period: report for report in deployment.hold(steps[-1].cached)
        }
        pending_inputs = [
            ([reports_by_period[u.period] for u, _ in s.cached], s.files)
            for s in steps[num_published:]
        ]
        deployment.publish_in_turn(pending_inputs, anew=not num_published)
        save_progress(steps[-1].trail)

    def _steps(
        self, uploads: Sequence[Row], versions: Sequence[Row]
    ) -> Iterator[RefreshStep]:
        """Yield the initial refresh and those whose inputs change after an event or period end.

        Times are computed in epoch microseconds.
        """
        start_us, end_us = (
            (dt - _EPOCH) // _MICROSECOND
            for dt in (self.first, self.last or datetime.now(UTC))
        )
        event_times = {
            start_us,
            *(row.at for row in (*uploads, *versions)),
            *(u.ends + 1 for u in uploads),
        }
        refresh_times = {
            max(ts + (start_us - ts) % (self.interval // _MICROSECOND), start_us)
            for ts in event_times
        }
        cached, previous_inputs, digest = {}, None, ""
        for now_us in sorted(ts for ts in refresh_times if ts <= end_us):
            latest_uploads = {
                upload.period: upload for upload in uploads if upload.at <= now_us
            }
            num_periods = (
                RECENT_PERIODS
                if not cached
                else int(cached[max(cached)][0].ends < now_us)
            )
            for period in sorted(latest_uploads, reverse=True)[:num_periods]:
                cached.setdefault(
                    period, (latest_uploads[period], _EPOCH + now_us * _MICROSECOND)
                )
            newest_first = tuple(
                cached[period] for period in sorted(cached, reverse=True)
            )
            query_files = latest_files(
                version for version in versions if version.at <= now_us
            )
            inputs = ([upload.object_id for upload, _ in newest_first], query_files)
            if inputs != previous_inputs:
                previous_inputs = inputs
                digest = hashlib.sha256(repr((digest, inputs)).encode()).hexdigest()
                yield RefreshStep(newest_first, query_files, digest)
