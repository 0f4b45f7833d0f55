"""Parse CSV reports from a ``body`` column using each report's own header, without a shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billgauge.functions import csv_text
from billgauge.functions.numbers import to_exact, number, exact_sum_as_double
from billgauge.operators.rows import with_columns_evaluated_once

COST_HEADER_SUFFIX = "Cost"

# Extracting more cells per step makes the generated method too large for the JVM to compile.
_CELLS_PER_STEP = 6


def with_header(reports_df: DataFrame) -> DataFrame:
    """Add a ``header`` column parsed from the first record of ``body``, unless it exists."""
    if "header" in reports_df.columns:
        return reports_df
    raw_header_df = reports_df.withColumn(
        "header", csv_text.first_record(F.col("body"))
    )
    return with_columns_evaluated_once(
        raw_header_df, header=csv_text.header_names(F.col("header"))
    )


def read_records(
    reports_df: DataFrame,
    headers: Mapping[str, str],
    extra_headers: Column | None = None,
) -> DataFrame:
    """Explode reports into one row per record, with a string column per entry in ``headers``.

    Adds ``record_no``, the raw ``record`` and its ``status`` to the report's other columns.
    Record 0 has status ``header`` and is emitted even for an empty report. Other records are
    ``well_formed``, or ``malformed`` if their cell count differs from the header's. Cells are
    extracted only from well-formed records. Duplicate header names resolve to the first
    occurrence, and missing headers yield null.

    ``extra_headers`` optionally selects additional names from each report's ``header``. Their
    values are returned in the ``further_cells`` map.
    """
    selected_headers = F.lit(list(headers.values())).cast("array<string>")
    if extra_headers is None:
        records_df = _with_cells(reports_df, selected_headers)
    else:
        headers_df = with_columns_evaluated_once(
            with_header(reports_df), _further=F.array_distinct(extra_headers)
        )
        indices = F.slice("_places", len(headers) + 1, F.size("_further"))
        extra_cells = F.transform(
            indices, lambda index: csv_text.cell_text(F.get("_cells", index))
        )
        records_df = with_columns_evaluated_once(
            _with_cells(headers_df, F.concat(selected_headers, "_further")),
            further_cells=F.map_from_arrays("_further", extra_cells),
        ).drop("_further")
    columns = [
        (name, csv_text.cell_text(F.get("_cells", F.get("_places", index))))
        for index, name in enumerate(headers)
    ]
    for start in range(0, len(columns), _CELLS_PER_STEP):
        records_df = with_columns_evaluated_once(
            records_df, **dict(columns[start : start + _CELLS_PER_STEP])
        )
    return records_df.drop("_cells", "_places")


def read_lines(reports_df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Return the well-formed records of reports that contain at least one of ``headers``."""
    matched_df = with_header(reports_df).filter(
        F.arrays_overlap("header", F.lit(list(headers.values())))
    )
    records_df = read_records(matched_df, headers)
    return records_df.filter(F.col("status") == "well_formed").drop("status", "record")


def read_malformed(reports_df: DataFrame) -> DataFrame:
    """Return ``record_no`` and ``record`` where the cell count differs from the header's."""
    header_width = csv_text.cell_count(F.col("_first"))
    raw_header_df = reports_df.withColumn(
        "_first", csv_text.first_record(F.col("body"))
    )
    records_df = _split_records(
        with_columns_evaluated_once(raw_header_df, _width=header_width).drop("_first")
    )
    return records_df.filter(
        csv_text.cell_count(F.col("record")) != F.col("_width")
    ).drop("_width")


def with_record_counts(reports_df: DataFrame) -> DataFrame:
    """Replace ``body`` with counts of well-formed ``records`` and ``malformed_records``."""
    widths = F.transform(csv_text.records(F.col("body")), csv_text.cell_count)
    mismatched_widths = F.array_remove(
        "_widths", F.coalesce(F.get("_widths", 0), F.lit(0))
    )
    num_malformed = F.size(mismatched_widths).cast("long")
    num_records = F.greatest(F.size("_widths") - 1, F.lit(0))
    return (
        with_columns_evaluated_once(reports_df, _widths=widths)
        .withColumns(
            {"records": num_records - num_malformed, "malformed_records": num_malformed}
        )
        .drop("body", "_widths")
    )


def cost_headers() -> Column:
    """Select the names in ``header`` that end in ``Cost``."""
    return F.filter("header", lambda name: name.endswith(COST_HEADER_SUFFIX))


def report_totals(reports_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count well-formed ``records`` and sum their positive ``cost`` per report, for any schema."""
    return record_totals(read_records(reports_df, {}, cost_headers()), keys)


def record_totals(records_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute :func:`report_totals` from records with :func:`cost_headers` in ``further_cells``."""
    cells_df = records_df.select(
        *keys,
        "status",
        F.posexplode_outer(F.map_values("further_cells")).alias("_nth", "_text")
    )
    is_record_start = (F.col("status") == "well_formed") & (
        F.coalesce("_nth", F.lit(0)) == 0
    )
    total_cost = exact_sum_as_double(to_exact("cost", "_text"), where=F.col("cost") > 0)
    return (
        cells_df.withColumn("cost", number(F.col("_text")))
        .groupBy(*keys)
        .agg(F.count_if(is_record_start).alias("records"), total_cost.alias("cost"))
    )


def _split_records(reports_df: DataFrame) -> DataFrame:
    """Explode ``body`` into ``record_no`` and ``record``; both are null for an empty report."""
    records = F.posexplode_outer(csv_text.records(F.col("body"))).alias(
        "record_no", "record"
    )
    return reports_df.select("*", records).drop("body", "header")


def _with_cells(reports_df: DataFrame, selected_headers: Column) -> DataFrame:
    """Return records with ``status``, raw ``_cells`` and selected header indices in ``_places``."""
    indices = F.transform(
        selected_headers, lambda name: F.array_position("header", name).cast("int") - 1
    )
    indexed_df = with_columns_evaluated_once(
        with_header(reports_df), _places=indices, _width=F.size("header")
    )
    record_no = F.coalesce("record_no", F.lit(0)).cast("long")
    is_valid = (record_no > 0) & (F.size("_cells") == F.col("_width"))
    status = (
        F.when(is_valid, "well_formed")
        .when(record_no > 0, "malformed")
        .otherwise("header")
    )
    return (
        with_columns_evaluated_once(
            _split_records(indexed_df), _cells=csv_text.raw_cells(F.col("record"))
        )
        .withColumns(
            {
                "record_no": record_no,
                "status": status,
                "_cells": F.when(is_valid, F.col("_cells")),
            }
        )
        .drop("_width")
    )
