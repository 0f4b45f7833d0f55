"""Staging of intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from billgauge import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_session_folders: WeakKeyDictionary[SparkSession, dict[str, str]] = WeakKeyDictionary()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def stage(
    df: DataFrame, name: str, read_session: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to scratch space and read it back, using ``read_session`` if given.

    This truncates the lineage and materializes the data, like a reliable checkpoint. Parquet also
    lets downstream steps prune columns and choose join strategies from the actual data size.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return (read_session or spark).read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path, deleted when the current :func:`scratch_scope` or application exits."""
    return (
        f"{_scope_folder.get() or _get_session_folder(spark)}/{name}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit. Intended for jobs that repeat indefinitely."""
    with filesystem.temporary_folder(spark, _get_session_folder(spark)) as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")


def _get_session_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    session_dirs = _session_folders.setdefault(spark, {})
    if checkpoint_dir not in session_dirs:
        session_dirs[checkpoint_dir] = filesystem.create_temp_dir(spark, checkpoint_dir)
    return session_dirs[checkpoint_dir]
