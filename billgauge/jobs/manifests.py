"""Validate report manifests and load the usage reports that they describe."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billgauge.functions.csv_text import header_names
from billgauge.functions.numbers import exact_sum_as_double
from billgauge.operators.costs import filter_positive_charges
from billgauge.operators.joins import matching, without
from billgauge.operators.rows import last_per_key
from billgauge.scratch import stage
from billgauge.sinks.tables import Table, publish
from billgauge.sources.compression import gunzip_csv
from billgauge.sources.manifests import read_manifests
from billgauge.sources.report_kinds import USAGE
from billgauge.sources.report_text import read_records

REPORT_KEY_COLUMNS = ["bucket_name", "manifest_key"]
CHUNK_KEY_COLUMNS = ["bucket_name", "object_key"]
UPLOAD_ORDER = ["modified_at", "manifest_id"]


def validate_manifests(
    uploads: DataFrame, chunks: DataFrame, load_list_path: str
) -> DataFrame:
    """Return the validation result and missing chunk count for every uploaded manifest.

    Also publishes the chunks to load: those listed in each report's latest manifest, if it is valid.
    """
    latest = last_per_key(uploads.drop("body"), REPORT_KEY_COLUMNS, UPLOAD_ORDER)
    latest_flags = latest.select("manifest_id", F.lit(True).alias("is_latest"))
    flagged = (
        read_manifests(uploads)
        .join(latest_flags, "manifest_id", "left")
        .fillna({"is_latest": False})
    )
    manifests = stage(flagged, "manifests")
    chunk_keys = F.array_compact("report_keys")
    listed_chunks = manifests.withColumn("object_key", F.explode(chunk_keys))
    to_load = listed_chunks.filter(F.col("is_latest") & (F.col("verdict") == "ok"))
    publish(
        to_load.select(*REPORT_KEY_COLUMNS, "manifest_id", "object_key"), load_list_path
    )

    missing_counts = (
        without(listed_chunks, chunks, CHUNK_KEY_COLUMNS).groupBy("manifest_id").count()
    )
    is_readable = F.col("verdict") != "unreadable"
    return manifests.join(missing_counts, "manifest_id", "left").select(
        "manifest_id",
        "verdict",
        "assembly_id",
        "period_start",
        "period_end",
        F.when(is_readable, F.size(chunk_keys).cast("long")).alias("key_count"),
        F.when(is_readable, F.coalesce("count", F.lit(0))).alias("missing_keys"),
        "is_latest",
    )


class ManifestReports:
    """Usage reports, each loaded atomically from its manifest.

    ``ledger`` holds the validation result for each report's latest manifest. It is written after
    ``records`` with the same commit number. Readers see only the records of accepted manifests,
    never those of an interrupted run, a corrupt report or a superseded report.
    """

    def __init__(self, spark: SparkSession, path: str):
        manifest_schema = "bucket_name string, manifest_key string, manifest_id long, assembly_id string"
        usage_schema = ", ".join(f"{name} string" for name in USAGE.headers)
        record_schema = (
            f"object_key string, piece int, record_no long, {usage_schema}, "
            "further_cells map<string, string>, record string, status string"
        )
        self.ledger = Table(
            spark,
            f"{path}/ledger",
            f"{manifest_schema}, verdict string",
            REPORT_KEY_COLUMNS,
        )
        self.records = Table(
            spark,
            f"{path}/records",
            f"{manifest_schema}, {record_schema}",
            REPORT_KEY_COLUMNS,
            ["status"],
        )

    def load(self, uploads: DataFrame, chunks: DataFrame) -> None:
        """Load each report's latest manifest, skipping loaded ones and retrying rejected ones.

        In addition to manifest validation, a report is rejected for a ``missing_chunk`` or a
        ``broken_chunk``. Chunks are decompressed in parallel, each as a stream, and written once.
        """
        latest = last_per_key(uploads, REPORT_KEY_COLUMNS, UPLOAD_ORDER)
        not_loaded = without(latest, self.accepted(), ["manifest_id"])
        pending = stage(read_manifests(not_loaded), "pending")
        is_valid = F.col("verdict") == "ok"
        listed_chunks = pending.filter(is_valid).select(
            *REPORT_KEY_COLUMNS,
            "manifest_id",
            "assembly_id",
            F.explode("report_keys").alias("object_key"),
        )
        pieces = gunzip_csv(
            listed_chunks.join(
                chunks.select(*CHUNK_KEY_COLUMNS, "body"), CHUNK_KEY_COLUMNS
            )
        )
        extra_headers = F.array_except("header", F.lit([*USAGE.headers.values(), ""]))
        status = F.col("status")
        records = read_records(
            pieces.withColumn("broken", F.col("body").isNull()),
            USAGE.headers,
            extra_headers,
        ).withColumns(
            {
                "record": F.when(status != "well_formed", F.col("record")),
                "status": F.when(F.col("broken"), "broken").otherwise(status),
            }
        )
        commit_number = self.ledger.next_number()
        written = self.records.rows_of(self.records.write(records, commit_number))
        chunk_stats = (
            written.filter(status.isin("header", "broken"))
            .groupBy("manifest_id")
            .agg(
                F.count_if(F.col("piece") == 0).alias("found"),
                F.bool_and(status != "broken").alias("intact"),
            )
        )
        verdict = (
            F.when(~is_valid, F.col("verdict"))
            .when(
                F.coalesce("found", F.lit(0)) < F.size("report_keys"), "missing_chunk"
            )
            .when(~F.col("intact"), "broken_chunk")
            .otherwise("ok")
        )
        validated = pending.join(chunk_stats, "manifest_id", "left").withColumn(
            "verdict", verdict
        )
        self.ledger.write(validated, commit_number)

    def accepted(self) -> DataFrame:
        """Return the manifests whose reports were loaded successfully."""
        return self.ledger.read().filter(F.col("verdict") == "ok")

    def rejected(self) -> DataFrame:
        """Return the latest manifests that failed to load, with the reason in ``verdict``."""
        return self.ledger.read().filter(F.col("verdict") != "ok")

    def lines(self) -> DataFrame:
        """Return the well-formed records of the accepted reports as usage lines."""
        return self._with_status("well_formed")

    def headers(self) -> DataFrame:
        """Return the column names in each distinct ``header`` of the accepted reports' chunks."""
        header_records = self._with_status("header").select("record").distinct()
        return header_records.select(header_names(F.col("record")).alias("header"))

    def ranked(self) -> DataFrame:
        """Return accepted manifests with a zero-based ``rank`` per bucket, by descending key.

        A bucket is excluded if its greatest manifest key was rejected, because falling back to an
        older report is not allowed. The window processes only one row per report.
        """
        is_accepted = F.col("verdict") == "ok"
        newest_first = Window.partitionBy("bucket_name").orderBy(F.desc("manifest_key"))
        window_columns = {
            "rank": F.count_if(is_accepted).over(newest_first) - 1,
            "running": F.first(is_accepted).over(newest_first),
        }
        return (
            self.ledger.read()
            .withColumns(window_columns)
            .filter(is_accepted & F.col("running"))
        )

    def buckets(self) -> DataFrame:
        """Return each bucket's count of ranked ``reports`` and its current ``assembly_id``."""
        current_assembly_id = F.min_by("assembly_id", "rank").alias("assembly_id")
        return (
            self.ranked()
            .groupBy("bucket_name")
            .agg(F.count("*").alias("reports"), current_assembly_id)
        )

    def cells(self, headers: Mapping[str, str]) -> DataFrame:
        """Return the ranked reports' records, with one column per requested CSV header."""
        usage_columns = {header: F.col(name) for name, header in USAGE.headers.items()}
        selected_columns = (
            usage_columns.get(
                header, F.try_element_at("further_cells", F.lit(header))
            ).alias(name)
            for name, header in headers.items()
        )
        ranks = self.ranked().select("manifest_id", "rank")
        return (
            self.lines()
            .select("bucket_name", "manifest_id", *selected_columns)
            .join(ranks, "manifest_id")
        )

    def costs(self) -> DataFrame:
        """Aggregate each accepted report's positive charges by product and currency."""
        product = F.col("product_name").alias("product")
        currency = F.col("currency_code").alias("currency")
        return (
            filter_positive_charges(self.lines())
            .groupBy(*REPORT_KEY_COLUMNS, "assembly_id", product, currency)
            .agg(
                F.count("*").alias("record_count"),
                exact_sum_as_double("exact_cost").alias("cost"),
            )
        )

    def _with_status(self, status: str) -> DataFrame:
        records = self.records.read(before=self.ledger.next_number())
        return matching(
            records.filter(F.col("status") == status), self.accepted(), ["manifest_id"]
        )
