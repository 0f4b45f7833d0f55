"""Tests that incremental runs match a full run while processing only new data."""

import gzip
import json
from datetime import timedelta
from pathlib import Path

import pytest

from billgauge.jobs import fleet
from billgauge.jobs.stores import Stores
from billgauge.sources.report_kinds import USAGE
from billgauge.streaming.reports import IngestOnce, ReportRefresh
from billgauge.streaming.usage import RepeatedLines
from tests.comparing import rows
from tests.odd_tables import EPOCH, REPORTS

COST_PER_PRODUCT = (
    "SELECT `product/ProductName` AS product, sum(`lineItem/UnblendedCost`) AS metric_cost "
    "FROM `report-current.csv` GROUP BY product"
)


def make_allocation_report(name: str, month: int = 0) -> str:
    return f"name,pvCost,start,end,operation,type\n{name},1,2025-{month + 1:02}-01,e,run,pod"


def make_usage_report(fill_value: str) -> str:
    return (
        ",".join(USAGE.headers.values())
        + "\n"
        + ",".join([fill_value] * len(USAGE.headers))
    )


def make_upload(object_id: int, month: int, body: str) -> tuple:
    return object_id, "bucket", REPORTS[month], EPOCH + timedelta(object_id), body


def make_manifest(manifest_id: int, bucket: str, chunk_key: str) -> tuple:
    fields = {"assemblyId": chunk_key, "contentType": "text/csv", "bucket": bucket}
    return (
        manifest_id,
        bucket,
        "june",
        EPOCH,
        json.dumps(fields | {"reportKeys": [chunk_key]}),
    )


MANIFESTS = {
    "report_manifests": [
        make_manifest(1, "emptied", "one"),
        make_manifest(2, "changed", "one"),
    ],
    "report_chunks": [
        (bucket, key, gzip.compress(text.encode()))
        for bucket in ("emptied", "changed")
        for key, text in {
            "one": make_usage_report("1"),
            "two": make_usage_report("2"),
            "none": "a",
        }.items()
    ],
    "query_versions": [(1, "shared-usage", "costs.sql", EPOCH, COST_PER_PRODUCT)],
}
NEWER_MANIFESTS = [
    make_manifest(3, "emptied", "none"),
    make_manifest(4, "changed", "two"),
]


def test_noop_refresh_writes_no_series(spark, frame, tmp_path):
    stores = Stores.under(spark, str(tmp_path))
    objects_df = frame(
        "bucket_objects", [make_upload(1, 0, make_allocation_report("web"))]
    )
    published_rows = rows(fleet.start_up(objects_df, stores, EPOCH))
    fleet.refresh_fleet(objects_df, stores, EPOCH)
    assert stores.snapshot.rows_of(stores.snapshot.commits()[-1]).isEmpty()
    assert rows(stores.snapshot.read()) == published_rows != []


def corrupt_files(directory: Path) -> None:
    """Corrupt every Parquet part file so that any batch that scans one fails."""
    files = list(directory.rglob("part-*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"no longer Parquet")


@pytest.mark.parametrize("dated", [True, False])
def test_duplicate_detection_does_not_scan_other_months(spark, frame, tmp_path, dated):
    def make_batch(month: int, *line_ids: int):
        start = EPOCH + timedelta(31 * month) if dated else None
        line = {
            "bill_start": f"month {month}",
            "usage_start": start,
            "unblended_cost": "2",
        }
        return job.changes(
            frame("usage_lines", [line | {"line_id": n} for n in line_ids])
        )

    job = RepeatedLines(spark, str(tmp_path))
    job.apply(make_batch(0, 1, 2), 0)
    corrupt_files(tmp_path)
    job.apply(make_batch(1, 3), 1)
    job.apply(make_batch(1, 4), 2)
    duplicates_df = job.groups.rows_of(job.groups.commits()[-1])
    assert rows(duplicates_df, "first_line_id", "copies") == [(3, 2)]


@pytest.mark.parametrize(
    ("kind", "table"), [(IngestOnce, "ledger"), (ReportRefresh, "snapshot")]
)
def test_report_ingestion_does_not_scan_other_months(
    spark, frame, tmp_path, kind, table
):
    def make_batch(object_id: int, month: int):
        return frame(
            "bucket_objects",
            [make_upload(object_id, month, make_allocation_report("web", month))],
        )

    job = kind(spark, str(tmp_path))
    job.apply(make_batch(1, 0), 0)
    corrupt_files(tmp_path)
    job.apply(make_batch(2, 1), 1)
    job.apply(make_batch(3, 1), 2)
    output_table = getattr(job, table)
    assert output_table.rows_of(*output_table.commits()[1:]).count() == 1
    assert rows(job.cache.rows_of(*job.cache.commits()[1:]), "object_id") == [(2,)]
