"""Readers for tables, buckets, CSV reports, sync states, manifests and query files."""
