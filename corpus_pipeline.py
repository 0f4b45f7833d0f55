"""From raw documents to packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, and all but the last return the document schema.
Extra columns and rows with a null ``doc_id`` are dropped, and rows are deduplicated by ``doc_id``.
Empty input produces empty output. Stages that shorten a text also update ``n_chars``.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billgauge.llm import language
from billgauge.llm.corpus import (
    DOCUMENT_COLUMNS,
    has_word,
    deduplicate_by_id,
    join_annotations,
)
from billgauge.llm.line_dedup import PROSE_MIN_NEAR_LENGTH, dedup_lines
from billgauge.llm.minhash import near_duplicates
from billgauge.llm.queries import build_training_pieces
from billgauge.llm.substring_dedup import remove_duplicate_substrings
from billgauge.scratch import scratch_path, scratch_scope
from billgauge.session import build_session
from billgauge.sinks.tables import publish, read_published
from billgauge.sources.tables import read_table

# Minimum length of a duplicate passage. Fifty words of prose, even short ones, exceed it.
PASSAGE_BYTES = 200

_METADATA = ("lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language ID models on ``lang``, and drop texts that match none or have no letters."""
    classified_df = language.identify_languages(
        docs, language.train_language_models(docs), carry=["text", *_METADATA]
    )
    return classified_df.filter("accepted").select(*DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines within an edit distance of one, keeping the first occurrence.

    Very short lines must match exactly. Documents that lose all their words are dropped.
    """
    deduped_df = dedup_lines(
        docs, carry=_METADATA, min_near_length=PROSE_MIN_NEAR_LENGTH
    )
    return _rebuild_documents(deduped_df, F.col("n_removed") > 0)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, and all texts without words."""
    docs = deduplicate_by_id(docs, *DOCUMENT_COLUMNS)
    return join_annotations(docs, near_duplicates(docs).filter("NOT kept"), "left_anti")


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once, and drop documents that lose all their words."""
    docs = docs.select(*DOCUMENT_COLUMNS, F.col("text").isNotNull().alias("has_text"))
    deduped_df = remove_duplicate_substrings(
        docs, PASSAGE_BYTES, whole_characters=True, carry=[*_METADATA, "has_text"]
    )
    text = F.when(F.col("has_text"), F.col("kept").cast("string"))
    return _rebuild_documents(deduped_df.withColumn("text", text), F.size("spans") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces packed into 2048-token sequences, treating null text as empty."""
    return build_training_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet for the next stage to read.

    If ``output`` is set, results are persisted there by stage name. Rerunning with the same
    directory resumes after the last completed stage, so use a new directory for different input.
    """
    docs = read_table(spark, sf_dir, "documents")
    output = output or scratch_path(spark, "pipeline")
    for name, stage in STAGES:
        try:
            docs = read_published(spark, f"{output}/{name}")
        except FileNotFoundError:
            with scratch_scope(spark):
                docs = publish(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs


def _rebuild_documents(df: DataFrame, is_shortened: Column) -> DataFrame:
    """Recompute ``n_chars`` for shortened documents, dropping those with no words left."""
    n_chars = F.when(is_shortened, F.length("text")).otherwise(F.col("n_chars"))
    filtered_df = df.filter(~is_shortened | has_word(F.col("text")))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of each stage"
    )
    args = parser.parse_args()
    pieces_df = run(build_session(), args.data, args.output)
    print(f"{pieces_df.count()} pieces in {args.output}/{STAGES[-1][0]}")


if __name__ == "__main__":
    main()
