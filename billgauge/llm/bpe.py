"""BPE encoding with a lookup table of distinct words, and decoding with one of token pieces.

Spark splits the texts into words, each distinct word is encoded once, and the token ids are joined
back by position. A bounded set of the most frequent words is broadcast-joined to the documents,
leaving a placeholder for every other word. Only those remaining words are shuffled, so frequent
words never become hot keys.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billgauge.llm.corpus import select_texts, join_annotations
from billgauge.llm.runtime import (
    Batches,
    map_batches,
    pack_binary_column,
    save,
    slice_batches,
    unpack_binary_column,
)
from billgauge.llm.tokenizer import BpeFile

_MAX_BROADCAST_WORD_LENGTH = 32
# Per-row overhead far exceeds the cost of a join probe, so batch this many words or ids per row.
_KEYS_PER_ROW = 16


def encode(
    docs: DataFrame, bpe: BpeFile, max_broadcast_words: int = 500_000
) -> DataFrame:
    """Return each ``doc_id`` and the token ``ids`` of its full ``text``, adding no special tokens.

    ``id_bytes`` holds the same ids as little-endian unsigned 32-bit integers, as trainers expect.
    Null text is treated as empty and has no ids. At most ``max_broadcast_words`` words of up to 32
    bytes are broadcast; this limit does not affect the result.
    """
    id_type = bpe.id_type
    placeholder = b"\xff" * id_type.itemsize
    word_lists = select_texts(docs).select(
        "doc_id", bpe.words(F.col("text")).alias("words")
    )
    words = word_lists.select(
        "doc_id", F.posexplode_outer("words").alias("position", "word")
    )
    word_table = save(
        map_batches(
            words.groupBy("word").count(),
            lambda batches: _encode_words(batches, bpe),
            "word string, count long, ids binary",
        ),
        "words",
    )
    is_frequent = _build_frequent_word_filter(word_table, max_broadcast_words)
    frequent_words = word_table.filter(is_frequent).select("word", "ids")
    replacements = save(
        words.join(F.broadcast(frequent_words), "word", "left_anti")
        .join(word_table.filter(~is_frequent), "word")
        .select("doc_id", "position", F.concat("ids", F.lit(placeholder)).alias("ids"))
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.expr("listagg(ids) WITHIN GROUP (ORDER BY position)").alias("fillings")),
        "fillings",
    )
    return map_batches(
        join_annotations(
            _lookup_key_lists(word_lists, frequent_words, placeholder), replacements
        ),
        lambda batches: _fill_placeholders(batches, id_type),
        "doc_id long, ids array<int>, id_bytes binary",
    )


def decode(encoded: DataFrame, bpe: BpeFile) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, and return ``doc_id`` and ``text``.

    Null and unknown ids are skipped, and a null or empty list decodes to an empty string. The
    piece lookup table is the size of the vocabulary and is broadcast to avoid a shuffle.
    """
    id_to_piece = bpe.pieces()
    pieces = encoded.sparkSession.createDataFrame(
        pa.table(
            {
                "id": pa.array(list(id_to_piece), pa.int32()),
                "piece": list(id_to_piece.values()),
            }
        )
    )
    decoded = _lookup_key_lists(
        encoded.select("doc_id", "ids"), save(pieces, "pieces"), b""
    )
    data = F.expr("substring(data, 2)") if bpe.word_ends else F.col("data")
    return decoded.select(
        "doc_id", F.make_valid_utf8(data.cast("string")).alias("text")
    )


def _encode_words(batches: Batches, bpe: BpeFile) -> Batches:
    for batch in batches:
        yield batch.append_column("ids", bpe.encode_words(batch["word"]))


def _build_frequent_word_filter(word_table: DataFrame, limit: int) -> Column:
    """Build a predicate that matches at most ``limit`` of the most frequent short words.

    The cutoff comes from a frequency histogram with at most 256 bins.
    """
    is_short = F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH
    frequency_bin = F.floor(4 * F.log2("count"))
    for bin_index, word_count in sorted(
        word_table.filter(is_short).groupBy(frequency_bin).count().collect()
    )[::-1]:
        limit -= word_count
        if limit < 0:
            return is_short & (frequency_bin > bin_index)
    return is_short


def _lookup_key_lists(
    key_lists: DataFrame, lookup_table: DataFrame, default: bytes
) -> DataFrame:
    """Broadcast-join a bounded key-to-bytes lookup table to each document's list of keys.

    Returns ``doc_id`` and ``data``, the looked-up bytes concatenated in list order.
    """
    key_lists = key_lists.toDF("doc_id", "keys")
    slots = range(_KEYS_PER_ROW)
    values = []
    last_position = F.expr(f"int(greatest(size(keys) - 1, 0) DIV {_KEYS_PER_ROW})")
    key_offset = F.col("position") * _KEYS_PER_ROW
    parts = key_lists.withColumn(
        "position", F.explode(F.sequence(F.lit(0), last_position))
    ).select(
        "doc_id",
        "position",
        *(F.get("keys", key_offset + n).alias(f"key_{n}") for n in slots),
    )
    for key, value in ((f"key_{n}", f"value_{n}") for n in slots):
        parts = parts.join(F.broadcast(lookup_table.toDF(key, value)), key, "left")
        values.append(F.coalesce(value, F.when(F.isnull(key), b"").otherwise(default)))
    return _concat_exploded_parts(parts, F.concat(*values))


def _concat_exploded_parts(parts: DataFrame, data: Column) -> DataFrame:
    """Concatenate exploded parts into one ``doc_id``, ``data`` row per document without a shuffle.

    Relies on broadcast joins keeping a row's parts contiguous and ordered, and checks this.
    """

    def concatenate(batches: Batches) -> Batches:
        doc_ids, chunks, expected_position = [], [], 0
        for batch in batches:
            positions = batch["position"].fill_null(0).to_numpy()
            if (
                (positions != 0)
                & (positions != np.append(expected_position, positions[:-1] + 1))
            ).any():
                raise RuntimeError("the parts of a document arrived out of order")
            values, offsets = unpack_binary_column(batch["data"], np.uint8)
            starts = np.flatnonzero(positions == 0)
            expected_position = positions[-1] + 1
            continuation, *new_doc_chunks = np.split(values, offsets[starts])
            if chunks:
                chunks[-1].append(continuation)
            doc_ids += batch["doc_id"].take(starts).to_pylist()
            chunks += [[chunk] for chunk in new_doc_chunks]
            if len(doc_ids) > 1:
                yield build_batch(doc_ids[:-1], chunks[:-1])
                doc_ids, chunks = doc_ids[-1:], chunks[-1:]
        yield build_batch(doc_ids, chunks)

    def build_batch(
        doc_ids: list[int], chunks: list[list[np.ndarray]]
    ) -> pa.RecordBatch:
        concatenated = pa.array(map(b"".join, chunks), pa.binary())
        return pa.record_batch(
            {"doc_id": pa.array(doc_ids, pa.int64()), "data": concatenated}
        )

    projected = parts.select("doc_id", "position", data.alias("data"))
    return map_batches(projected, concatenate, "doc_id long, data binary")


def _fill_placeholders(batches: Batches, id_type: np.dtype) -> Batches:
    """Replace the n-th placeholder in a batch with the n-th id sequence in ``fillings``.

    Each sequence is terminated by the placeholder value.
    """
    placeholder = np.iinfo(id_type).max
    for batch in slice_batches(batches, "data"):
        ids, offsets = unpack_binary_column(batch["data"], id_type)
        replacements, _ = unpack_binary_column(batch["fillings"], id_type)
        placeholder_indices = np.flatnonzero(ids == placeholder)
        end_indices = np.flatnonzero(replacements == placeholder)
        repeats = np.ones(len(ids), np.int64)
        repeats[placeholder_indices] = np.diff(end_indices, prepend=-1) - 1
        ids = np.repeat(ids, repeats)
        ids[ids == placeholder] = replacements[replacements != placeholder]
        offset_shifts = np.append(0, np.cumsum(repeats[placeholder_indices] - 1))[
            np.searchsorted(placeholder_indices, offsets)
        ]
        ids = ids.astype("<i4")
        offsets = (offsets + offset_shifts).astype(np.int32)
        id_lists = pa.ListArray.from_arrays(offsets, ids)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": id_lists,
                "id_bytes": pack_binary_column(ids, offsets),
            }
        )
