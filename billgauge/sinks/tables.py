"""Tables stored as plain Spark output, with one directory per commit.

A write is committed once Spark creates its ``_SUCCESS`` marker, and nothing is ever overwritten,
renamed or deleted. Readers therefore never see partial writes, a DataFrame stays valid after later
commits, and an upsert writes only its own rows. Each table supports one writer at a time.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from billgauge import filesystem
from billgauge.operators.joins import lookup

# Tiered compaction merges every 16 commits into one, then every 16 of those, and so on. Reads open
# a few dozen directories even after many refreshes, and each row is rewritten only a few times.
FOLD_EVERY = 16

_COMMIT_FOLDER_PATTERN = re.compile(r"commit=(\d+)-(\d+)-since-(\d+)")


class Commit(NamedTuple):
    """A single write, covering commit numbers ``since`` through ``number``."""

    number: int
    attempt: int
    since: int

    @property
    def folder(self) -> str:
        """The commit's directory name, relative to the table path."""
        return f"commit={self.number:010d}-{self.attempt:03d}-since-{self.since}"


class Table:
    """A table at ``path``, with each commit partitioned by the ``folders`` columns.

    A commit's rows replace all earlier rows with the same ``key``; without a key they are appended.
    Keys need not be unique: one report has many records, for example. Rewriting a commit number
    supersedes the earlier attempt, so a stream can use its batch ID for idempotent retries.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        folders: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.folders = list(folders)
        self.file_format = file_format

    def read(
        self, before: int | None = None, within: Column | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding commit number ``before``.

        ``within`` is a predicate for partition pruning. It is only safe to use when a row's key
        determines its partition.
        """
        return self.rows_of(*self.commits(before), within=within)

    def rows_of(self, *commits: Commit, within: Column | None = None) -> DataFrame:
        """Merge the commits, given oldest first, and return the rows that are not superseded."""
        if not commits:
            return create_empty_df(self.spark, self.schema)
        df = self._scan(commits, within)
        if self.key and len(commits) > 1:
            commit = F.col("commit")
            last_commit = F.col("last_commit")
            updates_by_key = self._scan(commits[1:], within).groupBy(*self.key)
            df = lookup(
                df, updates_by_key.agg(F.max(commit).alias("last_commit")), self.key
            )
            df = df.filter(last_commit.isNull() | (commit == last_commit))
        return df.selectExpr(*self.schema.names)

    def write(self, rows: DataFrame, number: int | None = None) -> Commit:
        """Upsert ``rows`` as one commit. ``number`` defaults to the next commit number."""
        next_number = self.next_number()
        if number is None:
            number = next_number
        elif number < next_number - 1:
            raise ValueError(
                f"{self.path} is past commit {number}; was its checkpoint lost?"
            )
        self._fold(before=number)
        return self._save(rows, number, since=number)

    def replace(self, rows: DataFrame) -> Commit:
        """Replace the table's entire contents with ``rows``."""
        return self._save(rows, self.next_number(), since=0)

    def gather(self, *dfs: DataFrame) -> DataFrame:
        """Union the DataFrames by name for writing, filling missing columns with nulls."""
        union_df = create_empty_df(self.spark, self.schema)
        for df in dfs:
            union_df = union_df.unionByName(df, allowMissingColumns=True)
        return union_df

    def commits(self, before: int | None = None) -> list[Commit]:
        """Return the completed commits that make up the table, oldest first."""
        active_commits = []
        for commit in reversed(self._attempts()):
            in_range = before is None or commit.number < before
            if in_range and filesystem.exists(
                self.spark, f"{self.location(commit)}/_SUCCESS"
            ):
                active_commits.append(commit)
                before = commit.since
        return active_commits[::-1]

    def next_number(self) -> int:
        """Return the last completed commit number plus one, or zero for a new table."""
        return max((commit.number + 1 for commit in self.commits()), default=0)

    def location(self, commit: Commit) -> str:
        """Return the path of a commit's directory."""
        return f"{self.path}/{commit.folder}"

    def obsolete(self) -> list[str]:
        """List commit directories that can be expired: no new reader or batch retry needs them."""
        last_number = self.next_number() - 1
        retained_commits = self.commits(before=last_number)
        return [
            self.location(c)
            for c in self._attempts()
            if c.number < last_number and c not in retained_commits
        ]

    def _fold(self, before: int) -> None:
        span = 1
        while before > 0 and before % (span * FOLD_EVERY) == 0:
            span *= FOLD_EVERY
        to_compact = (
            [c for c in self.commits(before) if c.number >= before - span]
            if span > 1
            else []
        )
        if len(to_compact) > 1:
            self._save(
                self.rows_of(*to_compact),
                to_compact[-1].number,
                since=to_compact[0].since,
            )

    def _save(self, rows: DataFrame, number: int, since: int) -> Commit:
        prior_attempts = [
            commit.attempt for commit in self._attempts() if commit.number == number
        ]
        commit = Commit(number, max(prior_attempts, default=-1) + 1, since)
        (
            self._laid_out(rows)
            .write.format(self.file_format)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(*self.folders)
            .save(self.location(commit))
        )
        return commit

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        """Conform rows to the schema for writing. Subclasses may sort or add partition columns."""
        return rows.to(self.schema)

    def _scan(self, commits: Sequence[Commit], within: Column | None) -> DataFrame:
        derived_cols = [
            name for name in ("commit", *self.folders) if name not in self.schema.names
        ]
        schema = StructType(
            [*self.schema, *(StructField(name, StringType()) for name in derived_cols)]
        )
        reader = self.spark.read.format(self.file_format).schema(schema)
        df = reader.load(
            [self.location(commit) for commit in commits], basePath=self.path
        )
        return df if within is None else df.filter(within)

    def _attempts(self) -> list[Commit]:
        names = (entry.name for entry in filesystem.entries(self.spark, self.path))
        matches = filter(None, map(_COMMIT_FOLDER_PATTERN.fullmatch, names))
        return sorted(Commit(*map(int, match.groups())) for match in matches)


class MonthlyTable(Table):
    """A table partitioned by the start month of ``period``.

    New rows span only a few months, so key lookups can prune the other partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str] = ()
    ):
        super().__init__(spark, path, schema, key, folders=["month"])

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return rows.to(self.schema).withColumn("month", _month_partition_value())


def month_partition_filter(rows: DataFrame) -> Column:
    """Build a :class:`MonthlyTable` partition filter covering the periods in ``rows``."""
    return F.col("month").isin(
        [
            month
            for (month,) in rows.select(_month_partition_value()).distinct().collect()
        ]
    )


def _month_partition_value() -> Column:
    """Extract ``yyyyMM`` from a period name or label, or ``other`` if not a month in 2000-2099."""
    year_month = F.replace(F.left("period", F.lit(7)), F.lit("-")).substr(1, 6)
    return F.when(
        year_month.rlike(r"\A20[0-9]{2}(0[1-9]|1[0-2])"), year_month
    ).otherwise("other")


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Replace the contents of the table at ``path`` with ``rows`` and read them back."""
    table = Table(rows.sparkSession, path, rows.schema)
    return table.rows_of(table.replace(rows))


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows most recently written to ``path`` by :func:`publish`."""
    table = Table(spark, path, StructType())
    commits = table.commits()
    if not commits:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return spark.read.parquet(table.location(commits[-1]))


def find_obsolete_folders(spark: SparkSession, root: str) -> list[str]:
    """Find obsolete commit directories in all tables at or below ``root``."""
    subdirs = [
        entry.name for entry in filesystem.entries(spark, root) if entry.is_folder
    ]
    if any(map(_COMMIT_FOLDER_PATTERN.fullmatch, subdirs)):
        return Table(spark, root, StructType()).obsolete()
    return [
        path
        for name in subdirs
        for path in find_obsolete_folders(spark, f"{root}/{name}")
    ]


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0).select(F.inline(F.array(F.lit(None).cast(struct_type)))).limit(0)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, so no Python worker is needed."""
    empty_df = create_empty_df(spark, schema)
    if not rows:
        return empty_df
    structs = [F.struct(*map(F.lit, row)).cast(empty_df.schema) for row in rows]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(structs)))
