"""Tests for batch job persistence, idempotency and restart behaviour."""

import gzip
import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from billgauge.jobs import fleet
from billgauge.jobs.archive import archive_usage
from billgauge.jobs.ingest import AllocationRecords
from billgauge.jobs.manifests import ManifestReports, validate_manifests
from billgauge.jobs.registry import GaugeRegistry
from billgauge.jobs.stores import Stores
from billgauge.operators.rollups import allocation_rollup, usage_rollup
from billgauge.plans import allocation, sql, usage
from billgauge.plans.defaults import NOW
from billgauge.sources.report_kinds import MissingColumnsError
from billgauge.sources.tables import read_table
from tests.comparing import assert_matches_sql, rows
from tests.odd_tables import EPOCH, REPORTS

PERIODS = [key.removesuffix(".csv") for key in REPORTS]


@pytest.fixture
def stores(spark, tmp_path):
    return Stores.under(spark, str(tmp_path))


def make_upload(object_id: int, month: int, **costs: float) -> tuple:
    records = [f"{name},{cost},s,e,run,pod" for name, cost in costs.items()]
    body = "\n".join(["name,pvCost,start,end,operation,type", *records, "cut,off"])
    return object_id, "bucket", REPORTS[month], EPOCH + timedelta(object_id), body


def read_last_commit(table):
    return table.rows_of(table.commits()[-1])


def costs_by_resource(snapshot_df) -> dict[str, float]:
    return dict(
        rows(
            snapshot_df.filter("metric = 'billing_report_cost'"), "resource_id", "value"
        )
    )


def stop(*_args):
    raise InterruptedError


def test_restart_skips_cached_reports_and_publishes_same_snapshot(frame, stores):
    uploads = [make_upload(month, month, web=month) for month in range(4)]
    uploads += [(9, "bucket", "notes.csv", EPOCH, "")]
    assert costs_by_resource(
        fleet.start_up(frame("bucket_objects", uploads), stores, NOW)
    ) == {"web": 3}
    assert rows(stores.cache.read(), "period") == [(period,) for period in PERIODS[1:4]]
    assert json.loads(stores.states.read().first().body) == {
        "version": "1",
        "reportLastModified": dict.fromkeys(PERIODS[1:4], "2025-06-25T00:00:00Z"),
        "BillingPeriod": PERIODS[1:4],
    }

    republished_df = frame("bucket_objects", [*uploads, make_upload(10, 3, web=99)])
    assert costs_by_resource(
        fleet.start_up(republished_df, stores, NOW + timedelta(1))
    ) == {"web": 3}
    assert (
        read_last_commit(stores.cache).isEmpty()
        and read_last_commit(stores.states).isEmpty()
    )
    assert rows(stores.quarantine.read(), "reason") == [
        ("malformed_key",),
        ("malformed_record",),
    ]


def test_refresh_advances_after_period_ends_and_retains_absent_series(frame, stores):
    january_upload = make_upload(1, 0, web=1, gone=2)
    fleet.start_up(frame("bucket_objects", [january_upload]), stores, EPOCH)
    objects_df = frame("bucket_objects", [january_upload, make_upload(2, 1, web=5)])

    january_df = fleet.refresh_fleet(objects_df, stores, EPOCH + timedelta(31))
    assert rows(january_df, "action", "current_period", "cost") == [
        ("keep", PERIODS[0], 3.0)
    ]
    february_df = fleet.refresh_fleet(objects_df, stores, EPOCH + timedelta(32))
    assert rows(february_df, "action", "current_period", "cost") == [
        ("fetch", PERIODS[1], 5.0)
    ]
    assert costs_by_resource(stores.snapshot.read()) == {"web": 5, "gone": 2}
    assert (
        'resource_id="web"'
        in stores.snapshot.gauges().filter("value = 5").first().labels
    )
    assert json.loads(stores.states.read().first().body)["BillingPeriod"] == PERIODS[:2]


def test_ingest_skips_loaded_uploads_and_fully_replaces_updated_reports(
    spark, frame, tmp_path
):
    table = AllocationRecords(spark, str(tmp_path))
    uploads = [make_upload(1, 0, a=1, b=2), make_upload(2, 1, c=3)]
    table.ingest(frame("bucket_objects", uploads))
    table.ingest(frame("bucket_objects", [*uploads, make_upload(3, 0, d=4)]))

    assert rows(read_last_commit(table).select("object_id").distinct()) == [(3,)]
    assert rows(table.records(), "alloc_name", "pv_cost") == [("c", 3.0), ("d", 4.0)]
    assert rows(table.quarantined()) == [
        ("bucket", key, 2, "cut,off") for key in REPORTS[:2]
    ]


def test_archive_writes_only_new_or_changed_partitions(frame, tmp_path):
    def run_archive(*costs):
        lines = [
            {"line_id": month, "report_file": REPORTS[month], "unblended_cost": cost}
            for month, cost in enumerate(costs)
            if cost
        ]
        return archive_usage(frame("usage_lines", lines), str(tmp_path))

    run_archive("1", "2", " 3")
    archived_df = run_archive(None, "2", "n/a", "4")
    assert rows(archived_df, "line_id", "unblended_cost", "cost") == [
        (0, "1", 1.0),
        (1, "2", 2.0),
        (2, "n/a", None),
        (3, "4", 4.0),
    ]
    partitions = sorted(
        path.name for path in max(tmp_path.iterdir()).glob("billing_period=*")
    )
    assert partitions == [f"billing_period={period}" for period in PERIODS[2:4]]


def make_manifest(manifest_id: int, manifest_key: str, *chunk_keys: str) -> tuple:
    body = json.dumps(
        {"contentType": "text/csv", "bucket": "bucket", "reportKeys": chunk_keys}
    )
    return manifest_id, "bucket", manifest_key, EPOCH, body


def make_chunk(key: str, cost: int) -> tuple:
    return "bucket", key, gzip.compress(f"lineItem/UnblendedCost\n{cost}".encode())


def test_manifest_reports_require_all_chunks_and_use_latest_manifest(
    spark, frame, tmp_path
):
    reports = ManifestReports(spark, str(tmp_path))
    manifests = [
        make_manifest(1, "same", "a"),
        make_manifest(2, "new", "a"),
        make_manifest(3, "late", "a", "b"),
    ]
    reports.load(
        frame("report_manifests", manifests),
        frame("report_chunks", [make_chunk("a", 1)]),
    )
    assert dict(rows(reports.costs(), "manifest_key", "cost")) == {"same": 1, "new": 1}
    assert rows(reports.rejected(), "manifest_key", "verdict") == [
        ("late", "missing_chunk")
    ]

    chunks_df = frame("report_chunks", [make_chunk("a", 1), make_chunk("b", 2)])
    reports.load(
        frame("report_manifests", [*manifests, make_manifest(4, "new", "b")]), chunks_df
    )
    assert dict(rows(reports.costs(), "manifest_key", "cost")) == {
        "same": 1,
        "new": 2,
        "late": 3,
    }
    assert set(rows(read_last_commit(reports.records), "manifest_id")) == {(3,), (4,)}
    assert reports.rejected().isEmpty()


def test_load_list_contains_chunks_of_latest_valid_manifests(spark, frame, tmp_path):
    manifests = [
        make_manifest(1, "x", "a"),
        make_manifest(2, "x", "b", "b"),
        make_manifest(3, "y", "c"),
    ]
    manifests_df = frame("report_manifests", [*manifests, make_manifest(4, "y")])
    validate_manifests(manifests_df, frame("report_chunks", []), str(tmp_path))
    assert rows(spark.read.parquet(str(tmp_path)), "manifest_id", "object_key") == [
        (2, "b")
    ]


def test_incremental_registry_refreshes_match_single_batch(spark, odd_tables, tmp_path):
    gauges_df = read_table(spark, odd_tables, "gauge_rows")
    single_batch, incremental = (
        GaugeRegistry(spark, str(tmp_path / name)) for name in "ab"
    )
    single_batch.apply(gauges_df)
    is_first_refresh = F.col("refreshed_at") == F.lit(EPOCH)
    for refresh_filter in (is_first_refresh, ~is_first_refresh, is_first_refresh):
        incremental.apply(gauges_df.filter(refresh_filter))

    snapshot_df = incremental.snapshot.read().drop("row_id")
    assert_matches_sql(snapshot_df, odd_tables, sql.load_statement("series_snapshot"))
    dropped_rows = rows(incremental.dropped.read(), "row_id", "reason")
    assert dropped_rows == rows(single_batch.dropped.read(), "row_id", "reason")
    assert {reason for _, reason in dropped_rows} == {
        *("bad_name", "repeated_name", "label_conflict"),
        *("null_label", "null_value", "not_numeric"),
    }


def test_snapshot_upsert_is_idempotent(spark, odd_tables, tmp_path):
    first_df, second_df = (
        usage.snapshot_upsert(spark, odd_tables, str(tmp_path)) for _ in range(2)
    )
    assert rows(first_df.drop("status", "old_value")) == rows(
        second_df.drop("status", "old_value")
    )
    assert second_df.filter("status = 'added' OR value != old_value").isEmpty()


@pytest.mark.parametrize("report", [allocation.alloc_rollup, usage.usage_rollup])
def test_rollup_reports_are_written_in_sorted_order(
    spark, odd_tables, tmp_path, report
):
    report(spark, odd_tables, str(tmp_path))
    sort_keys = [
        [
            (value is not None, value)
            for value in (row.period, row.product, row.operation)
        ]
        for part_file in sorted(tmp_path.glob("*/part-*"))
        for row in spark.read.parquet(str(part_file)).collect()
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    ("rollup", "table", "columns"),
    [
        (allocation_rollup, "alloc_lines", ["cpu_cost", "pv_cost"]),
        (usage_rollup, "usage_lines", ["pricing_unit"]),
    ],
)
def test_rollup_error_lists_all_missing_columns(frame, rollup, table, columns):
    with pytest.raises(MissingColumnsError, match=", ".join(columns)):
        rollup(frame(table, []).drop(*columns))
