"""Batch and streaming readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

# Caps the micro-batch size, which limits how much is reprocessed after a restart.
BYTES_PER_BATCH = 256 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's existing and newly added files as a stream.

    The file source rejects a path to a single file, so use a glob pattern that matches it.
    """
    return (
        spark.readStream.schema(read_table(spark, data_dir, name).schema)
        .option("maxBytesPerTrigger", BYTES_PER_BATCH)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
