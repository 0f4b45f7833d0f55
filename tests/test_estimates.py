from datetime import timedelta
from fractions import Fraction

import pytest

from billgauge.operators.sketches import LABEL_SETS
from billgauge.plans import usage
from tests.brute_force import charged_lines, group_rows
from tests.comparing import records, rows, table


@pytest.fixture(params=["odd_tables", "larger_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_series_cardinality_estimates_are_within_tolerance(spark, folder):
    expected = {}
    for (report,), lines in group_rows(charged_lines(folder), "report_file").items():
        for name, labels in LABEL_SETS.items():
            series = [
                group
                for key, group in group_rows(lines, *labels).items()
                if None not in key
            ]
            if series:
                expected[report, name] = sum(map(len, series)), approx_count(
                    len(series)
                )
    actual = rows(usage.approx_series_cardinality(spark, folder))
    assert {row[:2]: row[2:] for row in actual} == expected


def test_quantile_rank_error_is_within_half_a_percentage_point(spark, folder):
    groups = group_rows(charged_lines(folder), "product_name", "currency_code")
    actual = rows(usage.approx_line_cost_quantiles(spark, folder))
    assert {row[:3] for row in actual} == {
        (*key, p) for key in groups for p in (50, 90, 99)
    }
    for product, currency, percentile, count, estimate in actual:
        costs = [float(line["cost"]) for line in groups[product, currency]]
        assert count == len(costs)
        assert (
            100 * sum(cost < estimate for cost in costs) <= (percentile + 0.5) * count
        )
        assert (
            100 * sum(cost <= estimate for cost in costs) >= (percentile - 0.5) * count
        )


def test_heavy_hitters_include_all_high_cost_and_no_low_cost_resources(spark, folder):
    lines = [line for line in charged_lines(folder) if line["resource_id"]]
    result = records(usage.approx_heavy_resources(spark, folder))
    actual = group_rows(result, "currency_code", "resource_id")
    for (currency,), currency_lines in group_rows(lines, "currency_code").items():
        total_cost = sum(line["cost"] for line in currency_lines)
        for (resource,), resource_lines in group_rows(
            currency_lines, "resource_id"
        ).items():
            cost = sum(line["cost"] for line in resource_lines)
            if matched_rows := actual.pop((currency, resource), None):
                assert cost / total_cost >= Fraction("0.004")
                amounts = [
                    (row["cost_estimate"], row["total_cost"]) for row in matched_rows
                ]
                assert amounts == [pytest.approx((float(cost), float(total_cost)))]
            else:
                assert currency is None or cost / total_cost < Fraction("0.005")
    assert not actual


def test_active_resources_are_deduplicated_over_trailing_window(spark, folder):
    lines = [
        line | {"day": line["usage_start"].date()}
        for line in table(folder, "usage_lines")
        if line["usage_start"] and line["resource_id"]
    ]
    daily_lines = group_rows(lines, "product_name", "day")
    daily_ids = {
        key: {line["resource_id"] for line in group}
        for key, group in daily_lines.items()
    }
    expected = {}
    for (product, day), resource_ids in daily_ids.items():
        window_ids = (
            daily_ids.get((product, day - timedelta(lag)), ()) for lag in range(30)
        )
        counts = approx_count(len(resource_ids)), approx_count(
            len(set().union(*window_ids))
        )
        expected[product, day] = len(daily_lines[product, day]), *counts
    actual = rows(usage.approx_active_resources(spark, folder))
    assert {row[:2]: row[2:] for row in actual} == expected
