"""Models fitted on billing data: forecasts, baselines, anomalies, ownership and profiles."""
