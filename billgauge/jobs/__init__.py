"""Idempotent batch jobs that maintain caches, sync states and snapshots."""
