"""Output sinks for commit-based tables, quarantined records and text exports."""
