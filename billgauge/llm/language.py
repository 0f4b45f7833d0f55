"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with counts of the bytes that followed them. A byte is
encoded in the longest context in which it was seen, after an escape from each longer one (method
C, with exclusion). Counts are not updated during scoring, and the language with the shortest code
length is predicted.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billgauge.llm.corpus import select_texts_with_passthrough, select_texts
from billgauge.llm.runtime import (
    BYTES_PER_SLICE,
    Batches,
    map_batches,
    map_batches_with_passthrough,
    save,
    slice_batches,
)
from billgauge.operators.joins import lookup
from billgauge.operators.rows import top_per_key
from billgauge.scratch import scratch_scope

UNDETERMINED_LANGUAGE = "und"
MAX_ORDER = 6

# Newline padding provides the initial context for each text.
_START_PADDING = b"\n" * 7
# Code lengths are fixed-point integers, so their sums do not depend on batching.
_UNITS_PER_BIT = 2**24
_CODE_LENGTH_CACHE_SIZE = 2**22


class ContextTree:
    """PPM context counts for one language.

    A context is packed into an integer as a 0x01 length marker followed by the context bytes. An
    entry is a context with the next byte appended. For every entry, the tree must also contain the
    entries for its shorter contexts.
    """

    def __init__(self, entries: np.ndarray, counts: np.ndarray):
        sort_order = np.argsort(entries)
        self.entries = entries[sort_order]
        self.counts = counts[sort_order]
        self.contexts, starts, self.escapes = np.unique(
            self.entries >> 8, return_index=True, return_counts=True
        )
        self.totals = np.add.reduceat(self.counts, starts)
        depths = np.searchsorted(
            256 ** np.arange(2, MAX_ORDER + 2), self.entries, "right"
        )
        backoff_idx, _ = _search_sorted_keys(
            self.entries, _add_length_marker(self.entries, np.maximum(depths, 1))
        )
        # Total count excluded from the next shorter context after an escape from each context.
        self.excluded = np.add.reduceat(self.counts[backoff_idx], starts)

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the bits needed for each n-gram's last byte, given the ``order`` preceding bytes."""
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams))
        is_pending = np.ones(len(ngrams), bool)
        for depth in range(order, -1, -1):
            active = np.flatnonzero(is_pending)
            context_idx, has_context = _search_sorted_keys(
                self.contexts, _add_length_marker(ngrams[active] >> 8, depth)
            )
            active = active[has_context]
            context_idx = context_idx[has_context]
            entry_idx, has_entry = _search_sorted_keys(
                self.entries, _add_length_marker(ngrams[active], depth + 1)
            )
            count = np.where(
                has_entry, self.counts[entry_idx], self.escapes[context_idx]
            )
            total = (
                self.totals[context_idx] - excluded[active] + self.escapes[context_idx]
            )
            bits[active] += np.log2(total / count)
            excluded[active], is_pending[active] = (
                self.excluded[context_idx],
                ~has_entry,
            )
        return bits + is_pending * np.log2(max(256 - self.escapes[0], 1))


def _add_length_marker(ngrams: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    marker = 1 << (8 * length)
    return ngrams & (marker - 1) | marker


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries


@dataclass(frozen=True)
class LanguageModels:
    """The maximum context length and a context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]


def train_language_models(
    docs: DataFrame, order: int = 4, documents_per_language: int = 1000
) -> LanguageModels:
    """Train PPM models on the full ``text`` of non-empty documents that have a ``lang``.

    At most ``documents_per_language`` documents are sampled by a hash of ``doc_id``. Counts are not
    pruned, because a pruned byte would be encoded as unseen. Tree size is therefore bounded only by
    the sample, at ``order + 1`` entries per distinct n-gram of ``order + 1`` bytes.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}")
    labelled_docs = select_texts(docs, "lang").where(
        F.col("lang").isNotNull() & (F.col("text") != "")
    )
    markers = [256 ** (depth + 1) for depth in range(order + 1)]
    entry = F.explode(
        F.array(*(F.col("gram") % marker + marker for marker in markers))
    ).alias("entry")
    with scratch_scope(docs.sparkSession):
        sample = _sample_per_language(labelled_docs, documents_per_language).select(
            "lang", "text"
        )
        ngram_counts = map_batches(
            sample,
            lambda batches: _count_ngrams(batches, order),
            "lang string, gram long, n long",
        )
        grouped_entries = ngram_counts.select("lang", entry, "n").groupBy(
            "lang", "entry"
        )
        entry_counts = grouped_entries.agg(F.sum("n").alias("n")).toArrow().to_pandas()
    trees = {
        lang: ContextTree(rows["entry"].to_numpy(), rows["n"].to_numpy())
        for lang, rows in entry_counts.groupby("lang")
    }
    return LanguageModels(order, trees)


def _sample_per_language(labelled_docs: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` documents with the lowest ``doc_id`` hashes in each language.

    A hash threshold first filters each language to about twice the sample size, so no single task
    has to process a whole language.
    """
    ids = save(labelled_docs.select("doc_id", "lang"), "labelled")
    hash_fraction = F.xxhash64("doc_id") / 2.0**64 + 0.5
    ids_with_counts = lookup(ids, ids.groupBy("lang").count(), ["lang"])
    candidates = ids_with_counts.where(
        hash_fraction * F.col("count") <= 2 * sample_size + 50
    )
    sampled_ids = top_per_key(
        candidates, ["lang"], [hash_fraction, F.col("doc_id")], sample_size
    )
    return labelled_docs.join(
        save(sampled_ids.select("doc_id"), "chosen"), "doc_id", "left_semi"
    )


def identify_languages(
    docs: DataFrame,
    models: LanguageModels,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Predict each document's language from its full ``text``.

    Returns ``doc_id``; the passthrough columns in ``carry``; ``lang_pred``, with ties broken by
    language name; ``score``, its posterior probability under a uniform prior; ``bits_per_byte``;
    and ``accepted``, which is false if the score is below ``min_score`` or the code length exceeds
    ``max_bits_per_byte``.

    A text that is null or has no letters is labelled ``und`` with score 0 and is not accepted. If
    ``models`` has no languages, every text is labelled ``und`` and those with a letter are accepted.
    """
    broadcast_models = docs.sparkSession.sparkContext.broadcast(models)
    # If text is a passthrough column, the scorer returns it, which avoids sending it twice.
    passthrough_cols = [name for name in carry if name != "text"]
    include_text = "text" in carry
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias(
        "has_letter"
    )
    scored = map_batches_with_passthrough(
        select_texts_with_passthrough(docs, passthrough_cols).select(
            "carried", "text", has_letter
        ),
        lambda batches: _score_batches(batches, broadcast_models.value, include_text),
        "text string, lang_pred string, score double, bits_per_byte double, has_letter boolean",
    )
    meets_thresholds = (F.col("score") >= min_score) & (
        F.col("bits_per_byte") <= max_bits_per_byte
    )
    accepted = F.col("has_letter") & (meets_thresholds if models.trees else F.lit(True))
    return scored.select(
        "doc_id",
        *carry,
        "lang_pred",
        "score",
        "bits_per_byte",
        accepted.alias("accepted"),
    )


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded chunks of byte n-grams, with each text's start and end offsets in the chunk."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    sizes = np.array([len(text) for text in encoded], np.int64)
    starts = np.cumsum(sizes + len(_START_PADDING)) - sizes - len(_START_PADDING)
    data = _START_PADDING + _START_PADDING.join(encoded)
    windows = np.ndarray(len(data) - len(_START_PADDING), ">i8", data, strides=(1,))
    for offset in range(0, len(windows), 2 * BYTES_PER_SLICE):
        ngrams = windows[offset : offset + 2 * BYTES_PER_SLICE] & (
            256 ** (order + 1) - 1
        )
        yield ngrams, *np.clip(
            [starts - offset, starts + sizes - offset], 0, len(ngrams)
        )


def _count_ngrams(batches: Batches, order: int) -> Batches:
    for batch in slice_batches(batches, "text"):
        languages = batch["lang"].dictionary_encode()
        for lang_idx, lang in enumerate(languages.dictionary):
            lang_texts = batch["text"].filter(languages.indices.to_numpy() == lang_idx)
            for ngrams, starts, ends in _iter_ngrams(lang_texts, order):
                text_ngrams = np.concatenate(
                    [ngrams[start:end] for start, end in zip(starts, ends)]
                )
                distinct, counts = np.unique(text_ngrams, return_counts=True)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(counts)),
                        "gram": distinct,
                        "n": counts,
                    }
                )


class _CodeLengthScorer:
    """Sums code lengths per text, caching them by n-gram to avoid repeated tree lookups."""

    def __init__(self, models: LanguageModels):
        self.models = models
        self._forget()

    def _forget(self) -> None:
        self.grams = pd.Index(np.empty(0, np.int64))
        self.lengths = [np.empty(0, np.int64) for _ in self.models.trees]

    def _places(self, ngrams: np.ndarray) -> np.ndarray:
        if len(self.grams) * len(self.lengths) > _CODE_LENGTH_CACHE_SIZE:
            self._forget()
        cache_idx = self.grams.get_indexer(ngrams)
        cache_misses = np.flatnonzero(cache_idx < 0)
        new_ngrams, inverse = np.unique(ngrams[cache_misses], return_inverse=True)
        cache_idx[cache_misses] = len(self.grams) + inverse
        self.grams = self.grams.append(pd.Index(new_ngrams))
        for lang_idx, tree in enumerate(self.models.trees.values()):
            units = np.rint(
                tree.code_lengths(new_ngrams, self.models.order) * _UNITS_PER_BIT
            )
            self.lengths[lang_idx] = np.append(
                self.lengths[lang_idx], units.astype(np.int64)
            )
        return cache_idx

    def bits(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (rows) in each language (columns)."""
        units = np.zeros((len(texts), len(self.lengths)), np.int64)
        for ngrams, starts, ends in _iter_ngrams(texts, self.models.order):
            cache_idx = self._places(ngrams)
            prefix_sums = np.zeros(len(ngrams) + 1, np.int64)
            for lang_idx, lengths in enumerate(self.lengths):
                np.cumsum(lengths.take(cache_idx), out=prefix_sums[1:])
                units[:, lang_idx] += prefix_sums[ends] - prefix_sums[starts]
        return units / _UNITS_PER_BIT


def _score_batches(
    batches: Batches, models: LanguageModels, include_text: bool
) -> Batches:
    scorer = _CodeLengthScorer(models)
    labels = pa.array([*models.trees, UNDETERMINED_LANGUAGE], pa.string())
    for batch in slice_batches(batches, "text"):
        has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
        is_scorable = has_letter & bool(models.trees)
        bits = scorer.bits(batch["text"]) if models.trees else np.zeros((len(batch), 1))
        min_bits = bits.min(axis=1)
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().clip(1)
        yield pa.record_batch(
            {
                "carried": batch["carried"],
                "text": (
                    batch["text"] if include_text else pa.nulls(len(batch), pa.string())
                ),
                "lang_pred": labels.take(
                    np.where(is_scorable, bits.argmin(axis=1), len(labels) - 1)
                ),
                "score": is_scorable / np.exp2(min_bits[:, None] - bits).sum(axis=1),
                "bits_per_byte": pa.array(min_bits / sizes, mask=~is_scorable),
                "has_letter": has_letter,
            }
        )
