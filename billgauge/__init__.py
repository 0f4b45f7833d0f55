"""Compute cost gauges and cost analyses from billing reports with Apache Spark."""

__version__ = "0.1.0"
