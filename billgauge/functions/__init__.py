"""Column expressions for numbers, timestamps, billing periods, CSV, JSON and labels."""
