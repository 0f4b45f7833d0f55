"""How the operators keep intermediate tables and hand rows to Python."""

import functools
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from billgauge.scratch import scratch_path, scratch_scope
from billgauge.session import default_settings

Batches = Iterator[pa.RecordBatch]

# Python works on about this much text at a time, which keeps its arrays near the CPU's cache.
BYTES_PER_SLICE = 2**19

_SAVE_SPARK_CONF = {
    # Once rows are on shared storage, nothing reads the shuffles that produced them again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def save(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows to the shared scratch folder, free their shuffles, and read them back."""
    return _materialize_to_parquet(rows, scratch_path(rows.sparkSession, name))


def saves_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Have a function of a DataFrame save its result, and drop all else that it saved."""

    @functools.wraps(step)
    def run(rows: DataFrame, *args, **options) -> DataFrame:
        path = scratch_path(rows.sparkSession, step.__name__.lstrip("_"))
        with scratch_scope(rows.sparkSession):
            return _materialize_to_parquet(step(rows, *args, **options), path)

    return run


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with default_settings(spark, _SAVE_SPARK_CONF):
        rows.write.option("parquet.compression.codec.zstd.level", 1).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(rows.schema).parquet(path)


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """``mapInArrow`` for a function that needs this package on the executors."""
    make_importable(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def map_batches_with_passthrough(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """:func:`map_batches` for a function that hands on the struct ``carried``; unpacks that."""
    mapped = map_batches(
        rows, function, f"{rows.select('carried').schema.toDDL()}, {schema}"
    )
    return mapped.select("carried.*", *mapped.columns[1:])


def make_importable(spark: SparkSession) -> None:
    """Let the workers of a local session import this package. A cluster needs ``--py-files``."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if spark.sparkContext.master.startswith("local") and root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def slice_batches(
    batches: Batches, column: str, size: int = BYTES_PER_SLICE
) -> Batches:
    """The same rows in batches of about ``size`` bytes of a text or binary column."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        numbers = np.cumsum(sizes, dtype=np.int64) // size
        starts = np.flatnonzero(np.diff(numbers, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def unpack_binary_column(
    column: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """A binary column as one array of numbers, and where each row starts and the last ends."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def pack_binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of :func:`unpacked`."""
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )
