"""Quality filtering: per-document metrics and per-host boilerplate removal.

Menus, footers and notices recur across a host's documents. Lines are normalised and hashed, and
distinct documents are counted per host and hash. Lines above the frequency thresholds are removed,
and documents with too little remaining text are rejected. Only hashes and counts are shuffled to
compute the verdicts.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billgauge.llm.corpus import select_texts, join_annotations, remove_lines
from billgauge.llm.runtime import Batches, map_batches, save, slice_batches
from billgauge.llm.words import Words, split_words
from billgauge.operators.joins import lookup, matching

_SYMBOLS = b"#*$%&|<>"
_DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"000000000")
_REPEAT_WINDOW = 8
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated passages. A line is removed as boilerplate if it
    appears in more than ``max_documents`` of a host's documents, or in more than two that make up
    over ``max_host_percent`` of that host's documents. A document is also rejected if this leaves
    fewer than ``min_words`` words, or less than ``min_left_percent`` of its original words.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_documents: int = 10
    max_host_percent: int = 50
    min_left_percent: int = 25


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Compute quality metrics and a verdict for each document's full ``text``.

    Documents with a null ``host_col`` are grouped as one host. Words are split on ASCII whitespace
    and lines on ``\\n``; a null text has neither. Lines are compared across documents after
    lowercasing, replacing digits with zero and collapsing whitespace.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (count of
    ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line of the text),
    ``n_repeat_words`` (words in 8-grams that repeat within the text), ``base_failed``, ``kept``,
    ``removed_lines`` (zero-based line numbers) and ``n_words_left``.
    """
    docs = select_texts(
        docs.select("doc_id", "text", F.col(host_col).cast("string").alias("host")),
        "host",
    )
    metrics = save(
        map_batches(
            docs,
            _compute_quality_metrics,
            f"doc_id long, host string, {', '.join(f'{name} long' for name in _METRIC_COLUMNS)}, "
            "lines array<struct<line_no: int, hash: long, words: long>>",
        ),
        "measured",
    )
    n_words = F.col("n_words")
    n_words_left = F.col("n_words") - F.coalesce("words_removed", F.lit(0))
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    too_few_words_left = (n_words_left < rules.min_words) | (
        100 * n_words_left < rules.min_left_percent * n_words
    )
    return metrics.join(_find_frequent_lines(metrics, rules), "doc_id", "left").select(
        "doc_id",
        *_METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~too_few_words_left).alias("kept"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias(
            "removed_lines"
        ),
        n_words_left.alias("n_words_left"),
    )


def apply_quality_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` for documents that passed, with boilerplate lines removed."""
    cleaned_text = remove_lines(F.col("text"), F.col("removed_lines")).alias("text")
    return join_annotations(select_texts(docs), verdicts.where("kept"), "inner").select(
        "doc_id", cleaned_text
    )


def _find_frequent_lines(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    distinct_hashes = F.explode(F.array_distinct("lines.hash")).alias("hash")
    doc_frequencies = (
        metrics.select("host", distinct_hashes).groupBy("host", "hash").count()
    )
    host_sizes = metrics.groupBy("host").agg(F.count("*").alias("size"))
    doc_count = F.col("count")
    frequent_lines = lookup(
        doc_frequencies.where(doc_count > min(rules.max_documents, 2)),
        host_sizes,
        ["host"],
    ).where(
        (doc_count > rules.max_documents)
        | (100 * doc_count > rules.max_host_percent * F.col("size"))
    )
    lines = metrics.select("doc_id", "host", F.inline("lines"))
    return save(
        matching(lines, frequent_lines, ["host", "hash"])
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list("line_no")).alias("removed_lines"),
            F.sum("words").alias("words_removed"),
        ),
        "frequent",
    )


def _repeated_window_mask(words: Words) -> np.ndarray:
    """Return a mask of the words covered by a window that repeats within the same text.

    Uses prefix doubling: each window's id is derived from the ids of its halves, so equal ids mean
    equal word sequences. Word ids are assigned per text, so a window spanning two texts is unique.
    """
    window_ids = pd.factorize(words.rows << 32 | words.codes)[0]
    width = 1
    while width < _REPEAT_WINDOW:
        window_ids = pd.factorize(
            window_ids[:-width] * len(words.codes) + window_ids[width:]
        )[0]
        width *= 2
    starts = np.flatnonzero(np.bincount(window_ids)[window_ids] > 1)
    mask = np.zeros(len(words.codes), bool)
    for offset in range(_REPEAT_WINDOW):
        mask[starts + offset] = True
    return mask


def _hash_normalized_lines(lower_case: bytes) -> list[tuple[int, int, int]]:
    lines = map(bytes.split, lower_case.translate(_DIGITS_AS_ZERO).split(b"\n"))
    return [
        (line_no, xxhash.xxh3_64_intdigest(b" ".join(words)) - 2**63, len(words))
        for line_no, words in enumerate(lines)
        if words
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_quality_metrics(batches: Batches) -> Batches:
    line_type = pa.struct(
        [("line_no", pa.int32()), ("hash", pa.int64()), ("words", pa.int64())]
    )
    for batch in slice_batches(batches, "text"):
        words = split_words(batch["text"])
        n_rows = len(batch)
        encoded_texts = batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
        lowercase_texts = (
            text.decode(errors="replace").lower().encode() for text in encoded_texts
        )
        word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        repeated_word_rows = words.rows[_repeated_window_mask(words)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "host": batch["host"],
                "n_words": np.bincount(words.rows, minlength=n_rows),
                "word_chars": np.bincount(words.rows, word_lengths, n_rows).astype(
                    np.int64
                ),
                "n_symbols": [
                    len(text) - len(text.translate(None, _SYMBOLS))
                    for text in encoded_texts
                ],
                "n_dup_lines": [_count_duplicate_lines(text) for text in encoded_texts],
                "n_repeat_words": np.bincount(repeated_word_rows, minlength=n_rows),
                "lines": pa.array(
                    map(_hash_normalized_lines, lowercase_texts), pa.list_(line_type)
                ),
            }
        )
