"""Operators that prepare a text corpus for training a language model.

They are independent of the billing jobs, which never import them. Each takes a DataFrame, reads
only the columns listed in its docstring, and returns its own columns, so extra input columns cannot
cause name collisions. Empty input gives an empty result. Null and duplicate ids are handled as
described in :func:`billgauge.llm.corpus.deduplicate_by_id`.
"""
