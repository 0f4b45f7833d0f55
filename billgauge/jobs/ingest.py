"""Ingest raw allocation reports with schema drift into a single typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billgauge.functions.numbers import number
from billgauge.functions.periods import report_key
from billgauge.operators.catalog import (
    REPORT_KEY_COLUMNS,
    UPLOAD_ORDER,
    get_report_uploads,
)
from billgauge.operators.joins import lookup
from billgauge.operators.rows import last_per_key
from billgauge.sinks.tables import Table
from billgauge.sources.report_kinds import ALLOCATION
from billgauge.sources.report_text import read_records, with_header

# Header columns that identify a report as an allocation report.
IDENTIFYING_HEADERS = ["start", "end", "name"]


class AllocationRecords(Table):
    """Table of records from each allocation report's latest upload, keyed by bucket and period.

    The table is partitioned by ``status``: ``well_formed`` holds valid records, ``malformed``
    holds quarantined records, and ``header`` tracks ingested uploads. All three are written in one
    pass and one commit, so they stay consistent. Files are sorted by bucket and period, so reads
    that filter on them can skip pages.
    """

    def __init__(self, spark: SparkSession, path: str):
        column_defs = (
            f"{name} {'double' if name in ALLOCATION.numeric else 'string'}"
            for name in ALLOCATION.headers
        )
        schema = (
            "bucket_name string, period string, object_id long, modified_at timestamp, "
            f"record_no long, {', '.join(column_defs)}, record string, status string"
        )
        super().__init__(spark, path, schema, REPORT_KEY_COLUMNS, folders=["status"])

    def ingest(self, objects_df: DataFrame) -> None:
        """Incrementally load new or re-uploaded reports, replacing their existing records."""
        upload_version = F.struct(*UPLOAD_ORDER)
        loaded_df = self._with_status("header").select(
            *REPORT_KEY_COLUMNS, upload_version.alias("loaded")
        )
        # Store other report kinds as empty, so they replace earlier uploads and are not reread.
        is_allocation = (
            F.size(F.array_except(F.lit(IDENTIFYING_HEADERS), "header")) == 0
        )
        body = F.when(is_allocation, F.col("body"))
        reports_df = with_header(get_report_uploads(objects_df)).withColumn(
            "body", body
        )
        uploads_df = lookup(reports_df, loaded_df, REPORT_KEY_COLUMNS)
        new_uploads_df = uploads_df.filter(
            F.col("loaded").isNull() | (upload_version > F.col("loaded"))
        ).drop("loaded")
        records_df = read_records(
            last_per_key(new_uploads_df, REPORT_KEY_COLUMNS, UPLOAD_ORDER),
            ALLOCATION.headers,
        )
        numeric_columns = {name: number(F.col(name)) for name in ALLOCATION.numeric}
        raw_record = F.when(F.col("status") != "well_formed", F.col("record"))
        self.write(records_df.withColumns({**numeric_columns, "record": raw_record}))

    def records(self) -> DataFrame:
        """Return the well-formed records with their positions in the source file."""
        return self._positioned("well_formed", *ALLOCATION.headers)

    def quarantined(self) -> DataFrame:
        """Return the raw malformed records with their positions in the source file."""
        return self._positioned("malformed", "record")

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df.to(self.schema).sortWithinPartitions(
            "status", *REPORT_KEY_COLUMNS, "record_no"
        )

    def _with_status(self, status: str) -> DataFrame:
        return self.read().filter(F.col("status") == status)

    def _positioned(self, status: str, *columns: str) -> DataFrame:
        object_key = report_key(F.col("period")).alias("object_key")
        return self._with_status(status).select(
            "bucket_name", object_key, "record_no", *columns
        )
