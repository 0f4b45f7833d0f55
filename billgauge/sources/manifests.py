"""Parse report manifests, the JSON documents that list a usage report's gzipped chunks."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billgauge.functions import json_text
from billgauge.operators.rows import with_columns_evaluated_once

# Maps each output column to the path of a string field in the manifest.
TEXT_FIELDS = {
    "assembly_id": "assemblyId",
    "compression": "compression",
    "content_type": "contentType",
    "period_start": "billingPeriod.start",
    "period_end": "billingPeriod.end",
    "bucket": "bucket",
}
PERIOD_FIELD = "billingPeriod"
KEYS_FIELD = "reportKeys"
CSV_CONTENT_TYPE = "text/csv"


def read_manifests(uploads_df: DataFrame) -> DataFrame:
    """Replace ``body`` with the parsed string fields, distinct ``report_keys`` and a ``verdict``.

    ``verdict`` is ``ok`` for a valid manifest, or else the first failed validation check:
    ``unreadable`` (not a JSON object, or a field has the wrong type; all parsed fields are then
    null), ``content_type``, ``bucket`` or ``no_keys``.
    """
    manifest = F.col("_manifest")
    is_readable = F.col("_readable")
    text_fields = {
        name: json_text.field(manifest, path) for name, path in TEXT_FIELDS.items()
    }
    keys = json_text.field(manifest, KEYS_FIELD)
    type_checks = [
        json_text.is_object(manifest),
        json_text.is_object_or_null(json_text.field(manifest, PERIOD_FIELD)),
        json_text.is_text_list_or_null(keys),
        *map(json_text.is_text_or_null, text_fields.values()),
    ]
    fields = {name: field.try_cast("string") for name, field in text_fields.items()}
    fields["report_keys"] = F.array_distinct(
        F.coalesce(keys.try_cast("array<string>"), F.array())
    )
    validation_status = (
        F.when(~is_readable, "unreadable")
        .when(~F.col("content_type").eqNullSafe(CSV_CONTENT_TYPE), "content_type")
        .when(~F.col("bucket").eqNullSafe(F.col("bucket_name")), "bucket")
        .when(F.size("report_keys") == 0, "no_keys")
        .otherwise("ok")
    )
    parsed_df = with_columns_evaluated_once(
        uploads_df, _manifest=json_text.parse(F.col("body"))
    )
    return (
        with_columns_evaluated_once(
            parsed_df, _readable=reduce(operator.and_, type_checks)
        )
        .withColumns(
            {name: F.when(is_readable, field) for name, field in fields.items()}
        )
        .withColumn("verdict", validation_status)
        .drop("body", "_manifest", "_readable")
    )
