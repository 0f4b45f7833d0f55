"""Tests that run each stream on three batches of edge-case rows, with a failure in the second."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from billgauge.plans import sql
from billgauge.plans.defaults import FIRST_REFRESH, NOW
from billgauge.sinks import tables
from billgauge.sources.tables import stream_table, table_path
from billgauge.streaming.deployments import QueryRefresh, events
from billgauge.streaming.reports import IngestOnce, ReportRefresh
from billgauge.streaming.series import Downsample, SeriesUpsert
from billgauge.streaming.usage import HourlyCost, RepeatedLines, SpendAlerts
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_rows, rows
from tests.odd_tables import EPOCH, REPORTS, make_arrow_table

JOBS = {
    "stream_report_refresh": (ReportRefresh, "bucket_objects"),
    "stream_query_refresh": (QueryRefresh, "report_files", "query_versions"),
    "stream_ingest_once": (IngestOnce, "bucket_objects"),
    "stream_series_upsert": (SeriesUpsert, "gauge_rows"),
    "stream_series_downsample": (Downsample, "scrape_samples"),
    "stream_hourly_cost": (HourlyCost, "usage_lines"),
    "stream_repeated_lines": (RepeatedLines, "usage_lines"),
    "stream_spend_alerts": (SpendAlerts, "usage_lines"),
}


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_batching_restarts_and_replays(
    spark, odd_tables, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(tables, "FOLD_EVERY", 2)
    job_cls, *input_tables = JOBS[name]
    job_args = [spark, str(tmp_path / "home")]
    if job_cls is QueryRefresh:
        job_args += [table_path(odd_tables, "report_file_blocks"), FIRST_REFRESH, NOW]

    class FailAfterWriteJob(job_cls):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise RuntimeError("stopped before the batch was confirmed")

    def feed_batch(batch_index: int):
        for table in input_tables:
            source_table = pq.read_table(table_path(odd_tables, table))
            batch_table = source_table.take(
                list(range(batch_index, len(source_table), 3))
            )
            (tmp_path / f"{table}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                batch_table, tmp_path / f"{table}.parquet" / f"{batch_index}.parquet"
            )
        streams = [stream_table(spark, str(tmp_path), table) for table in input_tables]
        return events(*streams) if job_cls is QueryRefresh else streams[0]

    job_cls(*job_args).catch_up(feed_batch(0))
    with pytest.raises(StreamingQueryException, match="stopped before"):
        FailAfterWriteJob(*job_args).catch_up(feed_batch(1))
    result_df = job_cls(*job_args).catch_up(feed_batch(2))

    if name in sql.list_sql_queries():
        assert_matches_sql(result_df, odd_tables, sql.load_statement(name))
    else:
        assert_rows(result_df, getattr(brute_force, name)(odd_tables))


def test_running_stream_processes_new_files(spark, tmp_path):
    source_dir = tmp_path / "usage_lines.parquet"
    source_dir.mkdir()
    usage_table = make_arrow_table(
        "usage_lines", [{"usage_start": EPOCH, "unblended_cost": "0.1"}]
    )
    pq.write_table(usage_table, source_dir / "first.parquet")
    job = HourlyCost(spark, str(tmp_path / "home"))
    query = job.start(
        stream_table(spark, str(tmp_path), "usage_lines"), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert rows(job.result(), "cost") == [(0.1,)]
        # Use a hard link so the file appears atomically, as it would in an object store.
        (source_dir / "second.parquet").hardlink_to(source_dir / "first.parquet")
        query.processAllAvailable()
        assert rows(job.result(), "cost") == [(0.2,)]
    finally:
        query.stop()


def test_late_arriving_earlier_upload_replaces_later_upload(spark, frame, tmp_path):
    def make_upload(object_id: int, key: str, *records: str):
        body = "\n".join(["name,pvCost,start,end,operation,type", *records])
        return object_id, "bucket", key, EPOCH, body

    job = ReportRefresh(spark, str(tmp_path))
    january_upload = make_upload(1, REPORTS[0], "both,1,s,e,o,t")
    february_upload = make_upload(3, REPORTS[1], "both,2,s,e,o,t", "only,3,s,e,o,t")
    job.apply(
        frame(
            "bucket_objects",
            [january_upload, february_upload, make_upload(4, "notes.csv")],
        ),
        0,
    )
    assert rows(job.result(), "resource_id", "cost") == [("both", 2.0), ("only", 3.0)]

    job.apply(frame("bucket_objects", [make_upload(2, REPORTS[1], "cut,off")]), 1)
    assert rows(job.result(), "resource_id", "cost") == [("both", 1.0)]
    assert rows(job.quarantine.read(), "object_key", "record_no", "reason") == [
        (REPORTS[1], 1, "malformed_record"),
        ("notes.csv", None, "malformed_key"),
    ]
