"""Queries that run each operator with production settings on a full table in a data directory.

Large outputs, such as token ids and texts, are reported as digests so that runs can be compared.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billgauge.llm import bpe, language
from billgauge.llm.licenses import scan_licenses
from billgauge.llm.line_dedup import PROSE_MIN_NEAR_LENGTH, dedup_lines
from billgauge.llm.minhash import near_duplicates
from billgauge.llm.packing import pack_documents
from billgauge.llm.quality import evaluate_quality
from billgauge.llm.substring_dedup import remove_duplicate_substrings
from billgauge.llm.tokenizer import BpeFile
from billgauge.llm.top_k import quantize_embeddings, top_k
from billgauge.llm.url_filter import apply_url_rules
from billgauge.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
URL_RULES_SQL = """
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
    AS rules(verdict, host, path)
"""


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of ids and text."""
    tokenizer = BpeFile.read(TOKENIZER_FILE, tokenizer_dir)
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), tokenizer)
    token_summary = encoded.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "sha2(id_bytes, 256) AS ids_sha256"
    )
    decoded = bpe.decode(encoded, tokenizer)
    return token_summary.join(
        decoded.selectExpr("doc_id", "sha2(text, 256) AS decoded_sha256"), "doc_id"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, defaulting to allow."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), spark.sql(URL_RULES_SQL)
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and report removal counts per document.

    The counts and digest are computed on bytes. ``text`` decodes the remaining bytes as UTF-8, with
    U+FFFD wherever a removal splits a character and leaves an invalid sequence.
    """
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "make_valid_utf8(string(kept)) AS text",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, allowing one edit for long lines."""
    docs = read_table(spark, data_dir, "documents")
    return dedup_lines(docs, max_edits=1, min_near_length=PROSE_MIN_NEAR_LENGTH)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% ``held_out`` split from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predictions = language.identify_languages(
        docs, language.train_language_models(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), *predictions.columns[1:]
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict after per-source boilerplate removal."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five embeddings by inner product for each ``vec_id`` divisible by 50."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and mark the smallest id as kept."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the 2048-token training sequences."""
    return build_training_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` and return the pieces with their token ``ids`` and a checksum of the ids."""
    pieces = pack_documents(
        docs, BpeFile.read(TOKENIZER_FILE, tokenizer_dir), END_OF_DOCUMENT_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document and how restrictive they are."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
