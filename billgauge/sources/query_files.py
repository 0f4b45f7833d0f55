"""Load report queries from directories. Each file is one query, regardless of its name."""

from collections.abc import Iterable
from importlib import resources
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from billgauge import filesystem
from billgauge.sources.report_kinds import ReportKind


class QueryFile(NamedTuple):
    """A query's file name and SQL text. Queries run in file name order."""

    name: str
    text: str


def read_query_folder(spark: SparkSession, query_dir: str) -> list[QueryFile]:
    """Read the query files in a directory, skipping subdirectories."""
    if not filesystem.exists(spark, query_dir):
        raise FileNotFoundError(f"there is no query directory at {query_dir}")
    return [
        QueryFile(entry.name, filesystem.read_text(spark, f"{query_dir}/{entry.name}"))
        for entry in filesystem.entries(spark, query_dir)
        if not entry.is_folder
    ]


def read_query_table(listing_df: DataFrame) -> list[QueryFile]:
    """Read hand-written queries from a listing of ``file_name``, ``is_dir`` and ``sql_text``."""
    file_rows = listing_df.filter(~F.col("is_dir")).collect()
    return sorted(QueryFile(row.file_name, row.sql_text or "") for row in file_rows)


def read_query_versions(versions_df: DataFrame, query_dir: str) -> list[QueryFile]:
    """Read the latest version of each file in ``query_dir``, by ``saved_at`` and ``version_id``."""
    ordered_df = versions_df.withColumn(
        "order", F.struct(F.unix_micros("saved_at"), "version_id")
    )
    versions = ordered_df.filter(F.col("query_dir") == query_dir).collect()
    return latest_files(sorted(versions, key=lambda version: version.order))


def latest_files(versions: Iterable[Row]) -> list[QueryFile]:
    """Return the last ``sql_text`` per ``file_name`` in input order; null marks a deletion."""
    sql_by_name = {version.file_name: version.sql_text for version in versions}
    return sorted(
        QueryFile(name, text) for name, text in sql_by_name.items() if text is not None
    )


def read_builtin_queries(kind: ReportKind) -> list[QueryFile]:
    """Read the queries bundled with the package for the given report kind."""
    query_dir = resources.files("billgauge") / "shipped_queries" / kind.name
    return sorted(
        QueryFile(file.name, file.read_text("utf-8")) for file in query_dir.iterdir()
    )
