"""Query tests using small synthetic tables and hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from typing import NamedTuple

import pytest

from billgauge.plans import allocation, sql, usage
from billgauge.sinks.tables import read_published
from tests.comparing import rows
from tests.odd_tables import EPOCH, REPORTS, write_tables

JAN, FEB, MAR, _, _, JUN = REPORTS
MID_JAN = "20250115000000-20250120000000.csv"
JAN_1, JAN_2, JAN_3, FEB_1, FEB_2 = (
    date(2025, 1, 1) + timedelta(n) for n in (0, 1, 2, 31, 32)
)
SECONDS_PER_DAY = 86_400


def at(day: date, hour: int = 0, minute: int = 0) -> datetime:
    return EPOCH.replace(month=day.month, day=day.day, hour=hour, minute=minute)


def make_usage_line(
    line_id, report_file, resource_id, start, amount, cost, **overrides
) -> dict:
    return {
        "line_id": line_id,
        "report_file": report_file,
        "bill_start": "s",
        "bill_end": "e",
        "product_name": "Container Hosts",
        "operation": "run",
        "item_type": "Usage",
        "usage_type": "box",
        "pricing_unit": "h",
        "currency_code": "USD",
        "account_id": 2,
        "resource_id": resource_id,
        "usage_start": start,
        "usage_end": start and start + timedelta(hours=1),
        "usage_amount": amount,
        "unblended_cost": cost,
    } | overrides


def make_allocation_line(line_id, report_file, name, start, **overrides) -> dict:
    return {
        "line_id": line_id,
        "report_file": report_file,
        "window_start": f"{start:%Y-%m-%dT%H:%M:%SZ}",
        "window_end": f"{start + timedelta(1):%Y-%m-%dT%H:%M:%SZ}",
        "alloc_name": name,
        "operation": "run",
        "alloc_type": "pod",
    } | overrides


def make_gauge_row(row_id, minute, query_file, *cells) -> tuple:
    return (
        row_id,
        "bucket",
        at(JAN_1, 0, minute),
        query_file,
        [tuple(c.split("=")) for c in cells],
    )


def make_scrape_sample(series_id, timestamp, value, hours_late=0) -> tuple:
    return series_id, timestamp, float(value), timestamp + timedelta(hours=hours_late)


TABLES = {
    "usage_lines": [
        make_usage_line(0, JAN, "d", None, "0", "1"),
        make_usage_line(1, JAN, "a", at(JAN_1), "2", "60", tag_team=" Red "),
        make_usage_line(2, JAN, "a", at(JAN_1, 1), "2", "20"),
        make_usage_line(3, JAN, "b", at(JAN_2), "1", "-5", item_type="Credit"),
        make_usage_line(4, FEB, "a", at(FEB_1), "3", "90"),
        make_usage_line(5, FEB, "a", at(FEB_1), "3", "90"),
        make_usage_line(
            6, FEB, "b", at(JAN_3), "2", "20", tag_team="blue", operation="RUN"
        ),
        make_usage_line(7, FEB, "b", at(FEB_2), "1", "n/a"),
        make_usage_line(
            8, FEB, "c", at(FEB_2), None, "7", currency_code="EUR", operation="Run "
        )
        | {"account_id": 1},
    ],
    "billing_accounts": [(1, None, "payer"), (2, 1, "member")],
    "alloc_lines": [
        make_allocation_line(
            1, JAN, "web", at(JAN_1, 12), cpu_cost="4", cpu_efficiency="0.5"
        ),
        make_allocation_line(2, JAN, "old", at(JAN_1), pv_cost="1"),
        make_allocation_line(
            3, FEB, "web", at(JAN_1, 12), cpu_cost="6", cpu_efficiency="1.5"
        ),
        make_allocation_line(
            4, FEB, "web", at(JAN_2), cpu_cost="2", cpu_efficiency="0.25", pv_cost="-1"
        ),
        make_allocation_line(
            5, FEB, "db", at(FEB_1), cpu_cost="2", cpu_efficiency="n/a"
        ),
        make_allocation_line(
            6,
            FEB,
            "spare",
            at(FEB_1),
            cpu_cost="5",
            cpu_efficiency="0",
            alloc_type="idle",
        ),
    ],
    "bucket_objects": [
        (object_id, "bucket", key, EPOCH, "é!" if object_id == 1 else "x")
        for object_id, key in enumerate(
            [JAN, JAN, MID_JAN, MAR, JUN, "notes.csv", "notes.CSV"]
        )
    ],
    "sync_states": [
        ("bucket", '{"version": "1"}'),
        ("other", '{"version": "1"}] junk'),
    ],
    "gauge_rows": [
        make_gauge_row(1, 0, "a.sql", "name=web", "metric_cost=1"),
        make_gauge_row(2, 0, "a.sql", "name=db", "metric_cost=2"),
        make_gauge_row(3, 0, "b.sql", "metric_cost=3", "name=web"),
        make_gauge_row(4, 0, "c.sql", "team=red", "metric_cost=4"),
        make_gauge_row(5, 10, "a.sql", "name=web", "metric_cost=5"),
        make_gauge_row(6, 10, "a.sql", "name=db", "metric_cost=NaN"),
        make_gauge_row(7, 10, "d.sql", "bad name=x"),
    ],
    "scrape_series": [
        (1, "bucket", "cost", [("product", "disk"), ("zone", "b")]),
        (2, "bucket", "cost", [("zone", "a"), ("product", "disk")]),
    ],
    "scrape_samples": [
        make_scrape_sample(1, at(JAN_1, 23, 40), 1),
        make_scrape_sample(1, at(JAN_1, 23, 50), 1),
        make_scrape_sample(1, at(JAN_1, 23, 50), 9, hours_late=2),
        make_scrape_sample(1, at(JAN_2), "nan"),
        make_scrape_sample(1, at(JAN_2, 0, 30), 4),
        make_scrape_sample(1, at(JAN_2, 0, 40), 2),
        make_scrape_sample(2, at(JAN_1, 23, 40), 10),
    ],
}


class Case(NamedTuple):
    """Expected rows for selected columns of a query result, with an optional filter."""

    columns: str
    rows: list[tuple]
    where: str = "true"


@pytest.fixture(scope="module")
def few_rows(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("few"), **TABLES)


@pytest.mark.parametrize("size", [10**6, 10**7, 10**10])
def test_large_costs_keep_precision_in_sums_and_threshold_checks(spark, tmp_path, size):
    base_cost = size + Decimal("0.1")
    costs_by_product = {
        "at": [*[base_cost] * 7, 3 * base_cost],
        "above": [*[base_cost] * 7, 3 * base_cost + Decimal("0.01")],
        "refund": [-20 * base_cost - Decimal("0.01")],
    }
    lines = [
        make_usage_line(
            0, JAN, "a", EPOCH + timedelta(day), "1", str(cost), product_name=product
        )
        for product, daily_costs in costs_by_product.items()
        for day, cost in enumerate(daily_costs)
    ]
    data_dir = write_tables(tmp_path, usage_lines=lines)
    assert rows(usage.daily_cost_spikes(spark, data_dir), "product_name") == [
        ("above",)
    ]
    assert rows(
        usage.usage_net_subtotals(spark, data_dir).filter("depth = 0"), "net_cost"
    ) == [(0,)]
    assert rows(usage.usage_late_charges(spark, data_dir), "known_cost") == [(0,)]


def test_lines_with_invalid_windows_are_quarantined(spark, tmp_path):
    lines = [
        make_allocation_line(1, JAN, "web", EPOCH, pv_cost="1"),
        make_allocation_line(2, JAN, "web", EPOCH, pv_cost="2", window_end="soon"),
        make_allocation_line(
            3, JAN, "web", EPOCH, pv_cost="4", window_end="2024-12-31T00:00:00Z"
        ),
    ]
    data_dir = write_tables(tmp_path, alloc_lines=lines)
    output_dir = f"{tmp_path}/output"
    assert rows(
        allocation.alloc_daily_proration(spark, data_dir, output_dir), "cost"
    ) == [(1.0,)]
    assert rows(read_published(spark, f"{output_dir}/quarantine"), "line_id") == [
        (2,),
        (3,),
    ]
