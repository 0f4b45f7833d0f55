"""Row hashing expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns: Sequence[Column], seed: str = "") -> Column:
    """Return a null-safe 64-bit hash of the columns. Different seeds give independent hashes.

    ``xxhash64`` skips nulls, so ``(null, 'a')`` and ``('a', null)`` would collide without the
    null flags.
    """
    return F.xxhash64(F.lit(seed), *columns, *(column.isNull() for column in columns))
