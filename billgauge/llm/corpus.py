"""Shared document and text helpers for the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Words are delimited by these whitespace characters.
WHITE_SPACE = r"\x20\x09-\x0D"


def deduplicate_by_id(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select the integer ``key`` and ``columns``, keeping one row per key.

    Rows with a null key are dropped. Among duplicates, the greatest row ordered by ``columns`` is
    kept. The check for duplicates shuffles only the keys.
    """
    df = df.select(F.col(key).cast("long"), *columns).filter(F.col(key).isNotNull())
    if not df.groupBy(key).count().filter("count > 1").count():
        return df
    return (
        df.groupBy(key).agg(F.max(F.struct(*columns)).alias("row")).select(key, "row.*")
    )


def select_texts(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and extra ``columns``, applying :func:`deduplicate_by_id`."""
    return deduplicate_by_id(docs, "doc_id", "text", *columns)


def select_texts_with_passthrough(
    docs: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Like :func:`select_texts`, with ``doc_id`` and passthrough columns in a ``carried`` struct."""
    passthrough = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), *passthrough_columns
    ).alias("carried")
    return select_texts(docs.select("doc_id", "text", passthrough), "carried")


def join_annotations(
    docs: DataFrame, annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Join per-document annotations to the documents on their shared columns.

    Annotations grow with the corpus, so they are not broadcast. A shuffle hash join builds a hash
    table from each partition of annotations and streams the texts without sorting them.
    """
    join_keys = [name for name in annotations.columns if name in docs.columns]
    return docs.join(annotations.hint("shuffle_hash"), join_keys, how)


def has_word(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return text.rlike(f"[^{WHITE_SPACE}]")


def explode_lines(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, zero-based ``line_no`` and ``line`` for each non-blank line."""
    lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    return docs.select("doc_id", lines).filter(has_word(F.col("line")))


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the given line numbers, in time linear in the text length."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Wrap the lines in a one-element array so the text is split once, not once per line.
    filtered_text = F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
    return F.when(F.size(line_numbers) > 0, filtered_text).otherwise(text)
