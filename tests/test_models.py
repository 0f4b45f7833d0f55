import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from billgauge.models.anomalies import compute_anomaly_scores
from billgauge.models.baseline import compute_clipped_baseline
from billgauge.models.forecast import forecast_costs
from billgauge.models.owners import predict_teams
from billgauge.models.profiles import SHARE_COLUMNS, cluster_workloads
from billgauge.plans import allocation, usage
from billgauge.plans.defaults import FORECAST_FROM
from tests.brute_force import charged_lines, group_rows
from tests.comparing import assert_rows, records, rows
from tests.odd_tables import EPOCH


def make_daily_lines(costs, resource: str = "disk") -> list[dict]:
    base_line = {
        "product_name": resource,
        "resource_id": resource,
        "currency_code": "USD",
    }
    return [
        base_line | {"usage_start": EPOCH + timedelta(day), "unblended_cost": str(cost)}
        for day, cost in enumerate(costs)
    ]


def make_seasonal_costs(days: int, growth: float = 0.0) -> list[float]:
    return [(4 if day % 7 < 2 else 10) * (1 + growth) ** day for day in range(days)]


def test_forecast_beats_trailing_mean_on_holdout_days(spark, larger_tables):
    daily_lines = group_rows(
        charged_lines(larger_tables), "product_name", "currency_code", "day"
    )
    costs = Counter(
        {
            key: float(sum(line["cost"] for line in group))
            for key, group in daily_lines.items()
        }
    )
    history_days = Counter(
        key[:2] for key in costs if None not in key and key[2] < FORECAST_FROM
    )
    forecasts = rows(usage.product_cost_forecast(spark, larger_tables))
    assert Counter(row[:2] for row in forecasts) == {
        s: 14 for s, n in history_days.items() if n >= 28
    }

    forecast_error = baseline_error = 0
    for *series, day, actual, forecast in forecasts:
        assert actual == pytest.approx(costs[*series, day]) and 0 <= forecast < math.inf
        mean = (
            sum(costs[*series, FORECAST_FROM - timedelta(lag)] for lag in range(1, 29))
            / 28
        )
        forecast_error += abs(actual - forecast)
        baseline_error += abs(actual - mean)
    assert forecast_error <= 0.8 * baseline_error


def test_forecast_learns_weekly_seasonality_without_data_leakage(frame):
    lines = make_daily_lines(
        [*make_seasonal_costs(84), 9999, "NaN", -5]
    ) + make_daily_lines(make_seasonal_costs(27), "young")
    result_df = forecast_costs(
        frame("usage_lines", lines), EPOCH.date() + timedelta(84)
    )
    forecasts = records(result_df.orderBy("day"))
    assert [row["forecast"] for row in forecasts] == pytest.approx(
        make_seasonal_costs(14), rel=0.05
    )
    assert [row["actual"] for row in forecasts] == [9999] + [0] * 13


def test_team_prediction_beats_majority_class_baseline(spark, larger_tables):
    splits = group_rows(
        records(usage.team_tag_prediction(spark, larger_tables)), "split"
    )
    train = splits[("train",)]
    test = splits[("test",)]
    team_counts = Counter(row["known_team"] for row in train)
    assert all(
        row["predicted_team"] in team_counts
        for split in splits.values()
        for row in split
    )
    model_correct = sum(row["predicted_team"] == row["known_team"] for row in test)
    baseline_correct = sum(
        row["known_team"] == team_counts.most_common(1)[0][0] for row in test
    )
    assert len(test) >= 40 and model_correct - baseline_correct >= 0.25 * len(test)


def test_holdout_tags_do_not_leak_into_training(frame):
    columns = ("line_id", "resource_id", "account_id", "tag_team", "usage_start")
    cutoff = EPOCH + timedelta(9)
    lines = [
        (1, "old", 1, "web", EPOCH),
        (2, "old", 1, " OPS ", cutoff),
        (3, "old", 1, "", cutoff),
        (4, "new", 2, "data", cutoff),
        (5, "bare", 2, None, EPOCH),
        (6, "", 2, "data", EPOCH),
        (7, "undated", 2, "data", None),
    ]
    input_df = frame("usage_lines", [dict(zip(columns, line)) for line in lines])
    expected = [
        ("old", "ops", "train"),
        ("new", "data", "test"),
        ("bare", None, "untagged"),
    ]
    assert_rows(
        predict_teams(input_df, cutoff.date()), [(*row, "ops") for row in expected]
    )
    assert (
        rows(predict_teams(input_df, EPOCH.date()), "predicted_team") == [(None,)] * 3
    )


def test_clusters_are_compact_and_assign_workloads_to_nearest_centroid(
    spark, larger_tables
):
    result_pdf = allocation.workload_cost_clusters(spark, larger_tables).toPandas()
    points = result_pdf[SHARE_COLUMNS].to_numpy()
    labels = result_pdf["cluster"].to_numpy()
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert points.sum(axis=1) == pytest.approx(1)
    assert (assigned_distances <= distances.min(axis=1) + 0.02).all()
    assert (assigned_distances**2).sum() <= 0.2 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_clustering_handles_fewer_workloads_than_clusters(frame):
    lines = [
        {"alloc_name": "a", "cpu_cost": "3", "pv_cost": "1", "ram_cost": "NaN"},
        {"alloc_name": "free", "cpu_cost": "-1"},
        {"alloc_name": None, "cpu_cost": "1"},
    ]
    expected_row = ("a", 0.75, 0.0, 0.0, 0.0, 0.25, 0)
    assert rows(cluster_workloads(frame("alloc_lines", lines))) == [expected_row]
    assert rows(cluster_workloads(frame("alloc_lines", lines[1:]))) == []


def test_only_deviations_from_trend_and_seasonality_are_anomalies(frame):
    costs = make_seasonal_costs(70, growth=0.02)
    # Inject two anomalies: an off-peak day at peak cost, and a sharp drop on a peak day.
    costs[35] *= 2.5
    costs[52] /= 4
    lines = (
        make_daily_lines(costs)
        + make_daily_lines([1, 500, "x"], "young")
        + make_daily_lines([2] * 30, "flat")
    )
    scores_df = compute_anomaly_scores(frame("usage_lines", lines))
    day_index = F.datediff("day", F.lit(EPOCH.date()))
    flagged_df = scores_df.where("is_anomaly").select(
        "resource_id", day_index, F.col("score") > 0
    )
    assert rows(flagged_df) == [("disk", 35, True), ("disk", 52, False)]
    assert scores_df.count() == 102


@pytest.mark.parametrize("days", [21, 35, 150])
def test_anomaly_detection_has_low_false_positive_rate_and_high_recall(frame, days):
    noisy_costs = np.exp(
        np.random.default_rng(days).normal(2, 0.2, (2, 100, days))
    ).round(6)
    noisy_costs[1, :, 10] *= 8
    lines = [
        line
        for kind, resource_costs in zip(("plain", "spiked"), noisy_costs)
        for index, costs in enumerate(resource_costs)
        for line in make_daily_lines(costs, f"{kind} {index}")
    ]
    anomalies = rows(
        compute_anomaly_scores(frame("usage_lines", lines)).where("is_anomaly")
    )
    assert sum(row[0].startswith("plain") for row in anomalies) < 0.01 * 100 * days
    assert (
        sum(row[0].startswith("spiked") and row[2].day == 11 for row in anomalies) >= 95
    )


def test_sigma_clipping_iterates_to_convergence_and_keeps_boundary_values(frame):
    outlier_lines = make_daily_lines([1] * 30 + [10, 100, 1000, 10_000], "stairs")
    # With mean 2 and standard deviation 1, a cost of 5 is exactly on the three-sigma threshold.
    boundary_lines = make_daily_lines([1] * 3 + [2] * 9 + [5], "limit")
    result_df = compute_clipped_baseline(
        frame("usage_lines", outlier_lines + boundary_lines)
    )
    expected = [("stairs", 34, 30, 1.0, 11_110.0, 4), ("limit", 13, 13, 2.0, 0.0, 0)]
    assert_rows(result_df.drop("account_id", "currency_code"), expected)
