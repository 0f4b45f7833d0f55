"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``. A query that persists its own tables
also takes an ``output`` directory, and resumes when rerun with the same directory. If ``output``
is omitted, it uses scratch space that is removed when the application ends.
"""
