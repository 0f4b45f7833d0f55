"""Run shared directories of user queries across all buckets in a fleet at once."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billgauge.concurrency import started, run_concurrently
from billgauge.functions.labels import METRIC_PREFIX
from billgauge.jobs.report_queries import (
    QUERY_ERRORS,
    SAMPLES,
    Families,
    Outcome,
    failure,
)
from billgauge.operators.catalog import (
    RECENT_PERIODS,
    REPORT_KEY_COLUMNS,
    UPLOAD_KEY_COLUMNS,
    infer_report_kind,
    get_report_uploads,
    get_first_and_latest_uploads,
    join_upload_bodies,
)
from billgauge.operators.cell_typing import TypedQuery, typed_query
from billgauge.operators.per_bucket import BUCKET, for_every_bucket
from billgauge.operators.report_sql import (
    metrics_of,
    resolve,
    result_samples,
    shape_fault,
)
from billgauge.operators.rows import last_per_key, top_per_key
from billgauge.operators.versions import view_name, views_needed
from billgauge.scratch import scratch_scope, stage
from billgauge.session import create_report_session
from billgauge.sinks.quarantine import Quarantine, malformed_keys, malformed_records
from billgauge.sinks.tables import Table, create_empty_df
from billgauge.sources.query_files import QueryFile
from billgauge.sources.report_text import read_records, with_header

_OUTCOME_SCHEMA = "query_file string, status string, detail string"


class FleetQueries:
    """Query runner that stores per-bucket gauges in ``snapshot`` and file statuses in ``outcomes``.

    Each bucket gets the same rows as in a standalone run, with three limitations. ``*`` expands to
    the union of all header columns in the fleet. A query file that raises an error on one bucket's
    data fails for all buckets that run it. A file unsupported by
    :mod:`billgauge.operators.per_bucket` also fails for all of them.
    """

    def __init__(self, spark: SparkSession, path: str, prefix: str = METRIC_PREFIX):
        self.spark = spark
        self.prefix = prefix
        self.snapshot = Table(
            spark, f"{path}/snapshot", f"bucket_name string, {SAMPLES}"
        )
        self.outcomes = Table(
            spark, f"{path}/outcomes", f"bucket_name string, {_OUTCOME_SCHEMA}"
        )
        self.quarantine = Quarantine(spark, f"{path}/quarantine")

    def run_on_uploads(
        self,
        objects_df: DataFrame,
        directories: Mapping[str, Sequence[QueryFile]],
        num_periods: int = RECENT_PERIODS,
    ) -> DataFrame:
        """Query each bucket's latest reports, using the directory for its current report's kind."""
        uploads_df = get_report_uploads(objects_df)
        recent_df = top_per_key(
            get_first_and_latest_uploads(uploads_df),
            ["bucket_name"],
            [F.desc("period")],
            num_periods,
        )
        with scratch_scope(self.spark):
            selected_df = stage(
                recent_df.withColumnRenamed("latest_id", "object_id"), "wanted"
            )
            ranked_df = join_upload_bodies(selected_df, uploads_df).join(
                selected_df, UPLOAD_KEY_COLUMNS
            )
            reports_df = stage(
                with_header(
                    ranked_df.selectExpr(
                        *REPORT_KEY_COLUMNS, "position - 1 AS rank", "body"
                    )
                ),
                "reports",
            )
            current_kind = F.when(
                F.col("rank") == 0, infer_report_kind(F.col("header"))
            )
            buckets_df = reports_df.groupBy("bucket_name").agg(
                F.count("*").alias("reports"), F.max(current_kind).alias("directory")
            )
            self.quarantine.add(
                malformed_keys(objects_df), malformed_records(reports_df)
            )

            def load_records(headers: Mapping[str, str]) -> DataFrame:
                return read_records(reports_df, headers).filter(
                    "status = 'well_formed'"
                )

            return self.run(buckets_df, load_records, reports_df, directories)

    def run(
        self,
        buckets_df: DataFrame,
        load_records: Callable[[Mapping[str, str]], DataFrame],
        headers_df: DataFrame,
        directories: Mapping[str, Sequence[QueryFile]],
    ) -> DataFrame:
        """Overwrite the snapshot with the gauges from each bucket's query directory and return it.

        ``buckets_df`` has the columns ``bucket_name``, ``reports`` (a count) and ``directory``.
        ``load_records`` takes a mapping of column names to header names and returns records with
        those columns, ``bucket_name`` and the report's ``rank``. ``headers_df`` contains every
        ``header`` in the reports.
        """
        session = create_report_session(self.spark)
        sql_texts = {file.text for files in directories.values() for file in files}
        parse_results = {
            sql: _try_query_action(typed_query, session, sql) for sql in sql_texts
        }
        queries = [
            query for query in parse_results.values() if isinstance(query, TypedQuery)
        ]
        header_names_df = headers_df.select(F.explode("header").alias("name")).filter(
            "name != ''"
        )
        if not any(query.has_star for query in queries):
            header_names_df = header_names_df.filter(
                F.lit("\n".join(sql_texts)).contains(F.col("name"))
            )
        header_names = sorted(row.name for row in header_names_df.distinct().collect())
        columns = {f"cell_{index}": name for index, name in enumerate(header_names)}

        with scratch_scope(self.spark):
            fleet_df, records_df = run_concurrently(
                self.spark,
                lambda: stage(
                    buckets_df.withColumnRenamed("bucket_name", BUCKET),
                    "fleet",
                    session,
                ),
                lambda: stage(
                    load_records(columns).select(
                        F.col("bucket_name").alias(BUCKET), "rank", *columns
                    ),
                    "records",
                    session,
                ),
            )
            views = [
                records_df.filter(F.col("rank") == rank)
                .select(*columns)
                .toDF(*header_names)
                for rank in range(
                    max((views_needed(query.tables) for query in queries), default=0)
                )
            ]
            actions = [
                partial(
                    self._run,
                    fleet_df.filter(F.col("directory") == name),
                    views,
                    files,
                    parse_results,
                )
                for name, files in directories.items()
            ]
            results = run_concurrently(self.spark, *actions)
            empty_df = create_empty_df(
                self.spark, f"bucket_name string, {SAMPLES}, row_order long"
            )
            samples_df = reduce(
                DataFrame.unionByName,
                (df for _, sample_dfs in results for df in sample_dfs),
                empty_df,
            )
            series_key = ["bucket_name", "metric", "labels"]
            run_concurrently(
                self.spark,
                lambda: self.outcomes.replace(
                    self.outcomes.gather(*(outcomes_df for outcomes_df, _ in results))
                ),
                lambda: self.snapshot.replace(
                    last_per_key(samples_df, series_key, ["query_file", "row_order"])
                ),
            )
        return self.snapshot.read()

    def _run(
        self,
        buckets_df: DataFrame,
        views: list[DataFrame],
        files: Sequence[QueryFile],
        parse_results: Mapping[str, TypedQuery | Exception],
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Run one query directory and return its outcomes and samples.

        A bucket's run stops at the first file that requires more reports than the bucket has.
        Until that point, each file has the same outcome for all buckets.
        """
        required_counts = [0]
        actions = []
        report_count = F.col("reports")
        for _, sql in files:
            query = parse_results[sql]
            required_counts.append(
                max(required_counts[-1], views_needed(getattr(query, "tables", ())))
            )
            eligible_df = buckets_df.filter(report_count >= required_counts[-1]).select(
                BUCKET
            )
            actions.append(partial(self._execute, query, views, eligible_df))

        families = Families()
        outcome = Outcome("", "")
        outcome_exprs = []
        sample_dfs = []
        with started(self.spark, actions) as result_getters:
            for (name, _), get_result, prev_required, required in zip(
                files, result_getters, required_counts, required_counts[1:]
            ):
                if outcome.ends_run:
                    outcome = Outcome(name, "not_run")
                elif isinstance(result := _try_query_action(get_result), Exception):
                    outcome = failure(name, result)
                else:
                    outcome = families.admit(name, result[0], self.prefix)
                if outcome.status == "published":
                    sample_dfs.append(result[1].withColumn("query_file", F.lit(name)))
                missing_view_outcome = Outcome(
                    name, "failed", f"there is no view {view_name(required - 1)}"
                )
                missing_view_outcome = (
                    outcome if outcome.status == "not_run" else missing_view_outcome
                )
                outcome_exprs.append(
                    F.when(
                        report_count < prev_required,
                        _outcome_to_struct(Outcome(name, "not_run")),
                    )
                    .when(
                        report_count < required,
                        _outcome_to_struct(missing_view_outcome),
                    )
                    .otherwise(_outcome_to_struct(outcome))
                )
        exploded_outcomes = F.inline(
            F.array(*outcome_exprs).cast(f"array<struct<{_OUTCOME_SCHEMA}>>")
        )
        return (
            buckets_df.select(F.col(BUCKET).alias("bucket_name"), exploded_outcomes),
            sample_dfs,
        )

    def _execute(
        self,
        query: TypedQuery | Exception,
        views: list[DataFrame],
        buckets_df: DataFrame,
    ) -> tuple[list[str], DataFrame | None]:
        if isinstance(query, Exception):
            raise query
        result_df = resolve(self.spark, query, views)
        if shape_fault(result_df.columns) or not metrics_of(result_df.columns):
            return result_df.columns, None
        samples_df = result_samples(
            for_every_bucket(result_df, buckets_df), self.prefix, keep=[BUCKET]
        )
        renamed_df = samples_df.withColumnRenamed(BUCKET, "bucket_name")
        return result_df.columns, stage(renamed_df, "samples", self.spark)


def _try_query_action(action: Callable, *args):
    """Call the action and return its result, or the exception if it raises a query error."""
    try:
        return action(*args)
    except QUERY_ERRORS as error:
        return error


def _outcome_to_struct(outcome: Outcome) -> Column:
    return F.struct(*map(F.lit, outcome))
