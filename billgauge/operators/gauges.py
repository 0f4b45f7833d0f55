"""Convert the wide rows returned by report queries into gauge samples.

A wide row has ``cells``, an array of ``column_name`` and ``cell_text`` structs. Columns named
``metric_*`` hold values and all others are labels. Rows with the same ``row_id`` are duplicates and
are counted once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billgauge.functions.labels import (
    are_valid_names,
    is_value_name,
    label_set_from_pairs,
    metric_name,
)
from billgauge.functions.numbers import number
from billgauge.operators.rows import with_columns_evaluated_once

SERIES_KEY_COLUMNS = ("bucket_name", "metric", "labels")
WRITE_ORDER = ("refreshed_at", "query_file", "row_id")


def column_names() -> Column:
    """Return the column names of a wide row, in order."""
    return F.col("cells.column_name")


def get_name_error(names: Column) -> Column:
    """Return ``bad_name`` or ``repeated_name`` if the names cannot be published, else null."""
    return F.when(~are_valid_names(names), "bad_name").when(
        F.size(F.array_distinct(names)) < F.size(names), "repeated_name"
    )


def get_cell_error(cell: Column) -> Column:
    """Return ``null_label``, ``null_value`` or ``not_numeric`` if the cell invalidates its row.

    The result is null for a valid cell.
    """
    text = cell["cell_text"]
    is_value = is_value_name(cell["column_name"])
    null_error = F.when(is_value, "null_value").otherwise("null_label")
    return F.when(text.isNull(), null_error).when(
        is_value & number(text).isNull(), "not_numeric"
    )


def get_invalid_cells() -> Column:
    """Return the invalid cells of a wide row, in order."""
    return F.filter("cells", lambda cell: get_cell_error(cell).isNotNull())


def get_result_schemas(rows: DataFrame, count_copies_once: bool = True) -> DataFrame:
    """Return one row per bucket, query file and column ``names``, with their roles and ``fault``.

    Names are validated once per schema instead of once per row, and cell values are not read.
    If an exact ``row_count`` is not needed, pass ``count_copies_once=False`` to skip the
    deduplication shuffle.
    """
    names = F.col("names")
    schema_keys = ["bucket_name", "query_file", "names"]
    row_schemas = rows.select(
        "bucket_name", *WRITE_ORDER, column_names().alias("names")
    )
    return (
        (row_schemas.distinct() if count_copies_once else row_schemas)
        .groupBy(*schema_keys, "refreshed_at")
        .agg(F.count("*").alias("row_count"), F.min("row_id").alias("row_id"))
        .groupBy(*schema_keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("row_id").alias("first_row_id"),
            F.min(F.struct(*WRITE_ORDER)).alias("first_write"),
        )
        .withColumns(
            {
                "fault": get_name_error(names),
                "metrics": F.transform(F.filter(names, is_value_name), metric_name),
                "label_names": F.filter(names, lambda name: ~is_value_name(name)),
            }
        )
    )


def validate_result_schemas(rows: DataFrame) -> DataFrame:
    """Validate each result schema and list which of its columns become metrics and labels."""
    error = F.when(F.size("names") == 0, "no_columns").otherwise(F.col("fault"))
    status = F.coalesce(
        error, F.when(F.size("metrics") == 0, "no_metrics").otherwise("ok")
    )
    return get_result_schemas(rows).select(
        "first_row_id",
        "bucket_name",
        "query_file",
        status.alias("verdict"),
        F.when(error.isNull(), F.array_join("metrics", ",")).alias("metric_names"),
        F.when(error.isNull(), F.array_join("label_names", ",")).alias("label_names"),
        "row_count",
    )


def get_metric_definitions(schemas: DataFrame) -> DataFrame:
    """Return one row per valid schema and ``metric``, with sorted ``label_names`` as a string."""
    return (
        schemas.filter(F.col("fault").isNull())
        .withColumn("label_names", F.array_join(F.sort_array("label_names"), ","))
        .withColumn("metric", F.explode("metrics"))
    )


def find_label_conflicts(rows: DataFrame) -> DataFrame:
    """Find query files whose label names for a metric differ from that metric's first row.

    Each window partition has one row per query file and schema version, not per result row.
    """
    metric_keys = ["bucket_name", "metric"]
    first_definition = F.min(F.struct("first_write", "label_names")).over(
        Window.partitionBy(*metric_keys)
    )
    return (
        get_metric_definitions(get_result_schemas(rows))
        .withColumn("owner", first_definition)
        .filter(F.col("label_names") != F.col("owner.label_names"))
        .groupBy(
            *metric_keys,
            "query_file",
            F.col("label_names").alias("found_labels"),
            F.col("owner.label_names").alias("expected_labels"),
            F.col("owner.first_write.query_file").alias("owner_file"),
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_write.refreshed_at").alias("first_seen"),
        )
    )


def find_rejected_rows(rows: DataFrame) -> DataFrame:
    """Find rows rejected because of a null or non-numeric cell.

    Each result includes the first invalid cell and the number of samples lost.
    """
    first_invalid = F.get("faulty", 0)
    return (
        with_columns_evaluated_once(rows, faulty=get_invalid_cells())
        .filter(F.size("faulty") > 0)
        .select(
            "row_id",
            "bucket_name",
            "query_file",
            first_invalid["column_name"].alias("column_name"),
            first_invalid["cell_text"].alias("cell_text"),
            get_cell_error(first_invalid).alias("reason"),
            F.size("faulty").alias("faulty_cells"),
            F.size(F.filter(column_names(), is_value_name)).alias("lost_samples"),
        )
        .distinct()
    )


def samples(rows: DataFrame, keep_barren: bool = False) -> DataFrame:
    """Return ``metric``, ``labels`` (as a string) and ``value`` for each value in each valid row.

    A row with invalid names or cells yields no samples. With ``keep_barren``, it instead yields one
    sample with these three columns set to null. Duplicate rows yield duplicate samples.
    """
    exploded = with_samples(rows, get_name_error(column_names()).isNull(), keep_barren)
    return exploded.select("bucket_name", *WRITE_ORDER, "metric", "labels", "value")


def with_samples(rows: DataFrame, is_eligible: Column, keep_barren: bool) -> DataFrame:
    """Like :func:`samples`, but keep the input columns. Valid rows must satisfy ``is_eligible``."""

    def is_value(cell: Column) -> Column:
        return is_value_name(cell["column_name"])

    def to_sample(cell: Column) -> Column:
        return F.struct(
            cell["column_name"].alias("name"), number(cell["cell_text"]).alias("value")
        )

    label_cells = F.filter("cells", lambda cell: ~is_value(cell))
    parsed = with_columns_evaluated_once(
        rows,
        values=F.transform(F.filter("cells", is_value), to_sample),
        labels=label_set_from_pairs(label_cells, "column_name", "cell_text"),
    )
    is_valid = (
        is_eligible
        & F.forall("cells", lambda cell: cell["cell_text"].isNotNull())
        & F.forall("values", lambda cell: cell["value"].isNotNull())
    )
    inline = F.inline_outer if keep_barren else F.inline
    name = F.col("name")
    return parsed.select("*", inline(F.when(is_valid, F.col("values")))).withColumns(
        {
            "metric": metric_name(name),
            "labels": F.when(name.isNotNull(), F.col("labels")),
        }
    )


def build_sample_history(rows: DataFrame) -> DataFrame:
    """Return all distinct samples without overwrites, as a time-series store would load them."""
    columns = ["row_id", "metric", "bucket_name", "refreshed_at", "labels", "value"]
    return samples(rows).select(*columns).distinct()


def find_series_overwrites(rows: DataFrame) -> DataFrame:
    """Find series written by multiple query files in one refresh, and report the last two files.

    Each window partition has one row per query file.
    """
    series_keys = ["bucket_name", "refreshed_at", "metric", "labels"]
    desc_window = Window.partitionBy(*series_keys).orderBy(F.desc("query_file"))
    unbounded_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        samples(rows)
        .groupBy(*series_keys, "query_file")
        .agg(F.max_by("value", "row_id").alias("value"))
        .select(
            *series_keys,
            F.count("*").over(unbounded_window).alias("files"),
            F.col("query_file").alias("winning_file"),
            "value",
            F.lead("query_file").over(desc_window).alias("losing_file"),
            F.lead("value").over(desc_window).alias("lost_value"),
            F.row_number().over(desc_window).alias("position"),
        )
        .filter((F.col("position") == 1) & (F.col("files") > 1))
        .drop("position")
    )
