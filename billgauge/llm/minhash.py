"""Near-duplicate document detection with MinHash LSH.

A document's signature holds the minima of many universal hash functions over its word shingles.
Documents that match on a whole signature band share a bucket. Candidate pairs from a bucket are
filtered by signature agreement and then verified against their full shingle sets.

Buckets are never expanded into all pairs. Members are compared with the bucket's first document,
which resolves nearly every bucket. If the other members still span several connected components,
an exact prefix filter finds the remaining edges: similar sets must share one of their rarest
shingles.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billgauge.llm.components import connected_components
from billgauge.llm.corpus import select_texts, join_annotations
from billgauge.llm.runtime import (
    Batches,
    map_batches,
    pack_binary_column,
    save,
    saves_result,
    slice_batches,
    unpack_binary_column,
)
from billgauge.llm.words import split_words
from billgauge.operators.joins import lookup, matching

_SIGNATURE_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings.

    Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent`` percent. With the defaults, a pair exactly at the threshold has a one in four
    million chance of sharing no band.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    band_rows: int = 4
    seed: int = 1

    @property
    def functions(self) -> int:
        """The number of hash functions."""
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> float:
        """The minimum signature agreement: six standard deviations below the Jaccard threshold."""
        threshold = self.percent / 100
        return threshold - 6 * math.sqrt(threshold * (1 - threshold) / self.functions)


@saves_result
def near_duplicates(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Cluster near-duplicate documents by their full ``text``, ignoring ASCII case.

    A text shorter than the shingle size forms a single shingle. A text that is null or has no
    words has no shingles and matches nothing. Returns ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id in the connected component) and ``kept`` (true for the document with that id).
    """
    docs = select_texts(docs)
    signatures = save(
        map_batches(
            docs,
            lambda batches: _compute_signatures(batches, settings),
            "doc_id long, n_shingles long, digest binary, signature binary",
        ),
        "signatures",
    )
    representatives = (
        signatures.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"))
    )
    signatures = save(
        lookup(signatures, representatives, ["digest"]).drop("digest"), "signatures"
    )
    distinct_docs = signatures.where("doc_id = node").drop("node")
    members = save(_find_shared_buckets(distinct_docs, settings), "buckets")
    candidate_signatures = distinct_docs.join(members, "doc_id", "left_semi")
    candidate_docs = save(
        join_annotations(docs, candidate_signatures, "inner"), "involved"
    )

    initial_pairs = members.selectExpr("first AS a", "doc_id AS b").where("a < b")
    roots = connected_components(
        _verify_candidate_pairs(initial_pairs, candidate_docs, settings)
    )
    unresolved_docs = _with_component(candidate_docs, roots, "doc_id").join(
        _get_unresolved_bucket_members(members, roots), "doc_id", "left_semi"
    )
    extra_edges = _verify_candidate_pairs(
        _find_prefix_filter_candidates(unresolved_docs, settings),
        candidate_docs,
        settings,
    )
    roots = connected_components(extra_edges.union(roots.toDF("a", "b")))

    nodes = signatures.withColumn("node", F.coalesce("node", "doc_id"))
    return _with_component(nodes, roots, "node").selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id = component AS kept",
    )


def _with_component(df: DataFrame, roots: DataFrame, node_col: str) -> DataFrame:
    joined = lookup(df, roots.withColumnRenamed("node", node_col), [node_col])
    return joined.withColumn("component", F.coalesce("root", node_col)).drop("root")


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes and row indices of each text's distinct shingles, in row order."""
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    # Zero padding stops shingles from spanning texts and completes a short text's only shingle.
    positions = np.arange(len(words.codes)) + words.rows * shingle_size
    padded = np.zeros(len(positions) + (len(texts) + 1) * shingle_size, np.uint64)
    padded[positions] = word_hashes[words.codes]
    hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for offset in range(shingle_size):
        hashes = (hashes ^ hashes >> 29) * 0x9E3779B97F4A7C15 + padded[
            offset : offset - shingle_size
        ]
    word_counts = np.bincount(words.rows, minlength=len(texts))
    last_start = np.cumsum(word_counts) - np.minimum(word_counts, shingle_size)
    is_start = np.arange(len(positions)) <= last_start[words.rows]
    hashes = hashes[positions[is_start]]
    row_indices = words.rows[is_start]
    is_first = (
        ~pd.Series(hashes + row_indices.astype(np.uint64)).duplicated().to_numpy()
    )
    return hashes[is_first], row_indices[is_first]


def _compute_signatures(batches: Batches, settings: MinHash) -> Batches:
    """Compute MinHash signatures, keeping 16 bits of each minimum.

    Uses multiply-add-shift hashing, which is strongly universal.
    """
    rng = np.random.default_rng(settings.seed)
    coefficients = rng.integers(2**64, size=(settings.functions, 2), dtype=np.uint64)
    for batch in slice_batches(batches, "text"):
        hashes, row_indices = _hash_shingles(batch["text"], settings.shingle_words)
        shingle_counts = np.bincount(row_indices, minlength=len(batch))
        nonempty_rows = np.flatnonzero(shingle_counts)
        starts = (np.cumsum(shingle_counts) - shingle_counts)[nonempty_rows]
        keys = hashes >> 32
        hashed_keys = np.empty_like(hashes)
        minima = np.zeros((len(batch), settings.functions), _SIGNATURE_DTYPE)
        for i, (multiplier, addend) in enumerate(coefficients):
            np.add(
                np.multiply(keys, multiplier, out=hashed_keys), addend, out=hashed_keys
            )
            minima[nonempty_rows, i] = np.minimum.reduceat(hashed_keys, starts) >> 32
        encoded_texts = batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": shingle_counts,
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, encoded_texts), pa.binary()
                ),
                "signature": pack_binary_column(
                    minima.ravel(), np.arange(len(batch) + 1) * minima.shape[1]
                ),
            }
        )


def _find_shared_buckets(signatures: DataFrame, settings: MinHash) -> DataFrame:
    """Return ``doc_id``, ``bucket`` and the smallest id (``first``) for multi-document buckets."""
    band_bytes = settings.band_rows * _SIGNATURE_DTYPE.itemsize
    bands = signatures.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(settings.bands - 1)))
    )
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    )
    members = bands.select("doc_id", bucket.alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    return members.join(save(bucket_stats.where("n > 1").drop("n"), "shared"), "bucket")


def _get_unresolved_bucket_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each bucket's members, excluding the first, if they span multiple components."""
    other_members = save(
        _with_component(members.where("doc_id > first"), roots, "doc_id"), "others"
    )
    spans_components = (F.min("component") < F.max("component")).alias("mixed")
    return matching(
        other_members,
        other_members.groupBy("bucket").agg(spans_components).where("mixed"),
        ["bucket"],
    )


def _find_prefix_filter_candidates(docs: DataFrame, settings: MinHash) -> DataFrame:
    """Return a superset of the cross-component pairs ``a``, ``b`` that meet the Jaccard threshold.

    Shingles are ordered by ascending document frequency. The overlap of two sets is bounded by the
    number of shingles remaining in each (``left``) at their first shared shingle, so only a prefix
    of that order needs to be joined. Boilerplate shared by many documents sorts last and generates
    no pairs.
    """

    def explode_shingles(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            hashes, row_indices = _hash_shingles(batch["text"], settings.shingle_words)
            doc_rows = batch.drop_columns("text").take(row_indices)
            yield doc_rows.append_column("shingle", pa.array(hashes.view(np.int64)))

    def meets_threshold(overlap: Column, size_a: Column, size_b: Column) -> Column:
        return 100 * overlap >= settings.percent * (size_a + size_b - overlap)

    shingles = save(
        map_batches(
            docs.selectExpr("doc_id", "component", "n_shingles AS size", "text"),
            explode_shingles,
            "doc_id long, component long, size long, shingle long",
        ),
        "shingles",
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        (F.min("component") < F.max("component")).alias("mixed"),
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("holders"), "shingle"
    )
    size, remaining = F.col("size"), F.col("left")
    prefixes = save(
        shingles.join(save(shingle_stats.where("holders > 1"), "shared"), "shingle")
        .withColumn("left", F.row_number().over(frequency_window).cast("long"))
        .where(F.col("mixed") & meets_threshold(remaining, size, remaining)),
        "prefixes",
    )
    index_prefixes = prefixes.where(meets_threshold(remaining, size, size)).selectExpr(
        "shingle",
        "component AS other",
        "doc_id AS b",
        "size AS size_b",
        "left AS left_b",
    )
    # Join at the component level first to avoid generating pairs within one large component.
    shingle_components = save(
        index_prefixes.select("shingle", "other").distinct(), "present"
    )
    return (
        prefixes.join(shingle_components, "shingle")
        .where("component != other")
        .join(index_prefixes, ["shingle", "other"])
        .where(
            (size >= F.col("size_b"))
            & meets_threshold(F.least(remaining, "left_b"), size, F.col("size_b"))
        )
        .selectExpr("least(doc_id, b) AS a", "greatest(doc_id, b) AS b")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, candidate_docs: DataFrame, settings: MinHash
) -> DataFrame:
    """Filter pairs ``a``, ``b`` by signature agreement, then by exact Jaccard similarity."""

    def join_both_sides(df: DataFrame, column: str) -> DataFrame:
        for side in "ab":
            df = df.join(
                candidate_docs.selectExpr(
                    f"doc_id AS {side}", f"{column} AS of_{side}"
                ),
                side,
            )
        return df

    def filter_by_signature(batches: Batches) -> Batches:
        for batch in batches:
            matches = (
                unpack_binary_column(batch["of_a"], _SIGNATURE_DTYPE)[0]
                == unpack_binary_column(batch["of_b"], _SIGNATURE_DTYPE)[0]
            )
            agreement = matches.reshape(-1, settings.functions).mean(axis=1)
            yield batch.select(["a", "b"]).filter(agreement >= settings.least_agreement)

    def filter_by_jaccard(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "of_a"):
            text_pairs = zip(batch["of_a"].to_pylist(), batch["of_b"].to_pylist())
            yield batch.select(["a", "b"]).filter(
                [_meets_jaccard_threshold(a, b, settings) for a, b in text_pairs]
            )

    likely_pairs = map_batches(
        join_both_sides(pairs.distinct(), "signature"),
        filter_by_signature,
        "a long, b long",
    )
    return map_batches(
        join_both_sides(likely_pairs, "binary(text)"),
        filter_by_jaccard,
        "a long, b long",
    )


def _meets_jaccard_threshold(text_a: bytes, text_b: bytes, settings: MinHash) -> bool:
    def build_shingle_set(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(zip(*(words[n:] for n in range(settings.shingle_words)))) or {
            tuple(words)
        }

    a = build_shingle_set(text_a)
    b = build_shingle_set(text_b)
    overlap = len(a & b)
    return 100 * overlap >= settings.percent * (len(a) + len(b) - overlap)
