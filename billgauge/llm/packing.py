"""Sequence packing: concatenate all token ids and split them into fixed-length training sequences.

The first pass tokenizes each partition and keeps a running token count. A prefix sum over the
partition totals then gives each document's offset in the global token stream, and the second pass
splits documents into pieces at sequence boundaries. Neither text nor token ids are shuffled.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billgauge.llm.corpus import select_texts
from billgauge.llm.runtime import (
    Batches,
    map_batches,
    pack_binary_column,
    save,
    slice_batches,
    unpack_binary_column,
)
from billgauge.llm.tokenizer import BpeFile

# Larger batches have proportionally fewer distinct words to encode.
_ENCODE_BATCH_BYTES = 2**23
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def pack_documents(
    docs: DataFrame, tokenizer: BpeFile, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Pack documents into sequences, returning one row per piece of a document in a sequence.

    Each document is encoded as the token ids of its full ``text`` followed by ``end_id``; a null
    text is treated as empty. Documents are packed in input order, so sort or shuffle ``docs`` to
    control the order. Every sequence but the last is full. One token count per partition is
    collected, and the resulting offsets are broadcast.

    Returns ``doc_id``, the piece's ``start`` and ``length`` within the document's ``doc_tokens``,
    the zero-based ``sequence_id``, the ``offset`` in that sequence, and the piece's ``ids`` as
    little-endian unsigned 32-bit integers.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    encoded = save(
        map_batches(
            select_texts(docs),
            lambda batches: _encode_partition(batches, tokenizer, end_id),
            "doc_id long, part long, before long, doc_tokens long, ids binary",
        ),
        "encoded",
    )
    partition_ids, totals = (
        encoded.groupBy("part").sum("doc_tokens").toArrow().sort_by("part").columns
    )
    totals = totals.to_numpy()
    id_type = tokenizer.id_type
    offsets_broadcast = docs.sparkSession.sparkContext.broadcast(
        (partition_ids.to_numpy(), np.cumsum(totals) - totals)
    )
    return map_batches(
        encoded,
        lambda batches: _split_at_sequence_boundaries(
            batches, *offsets_broadcast.value, id_type, sequence_length
        ),
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Assemble sequences from :func:`pack_documents` output with the same ``sequence_length``.

    Returns ``sequence_id``, ``n_tokens``, the ordered piece ``boundaries``, and ``ids``. The ids
    are padded to ``sequence_length`` unless the token count is a power of two.
    """
    boundary = F.struct("offset", "doc_id", "start", "length")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(boundary)).alias("boundaries"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    n_tokens = F.col("n_tokens").cast("int")
    padded_length = F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(
        sequence_length
    )
    padding = F.lit(pad_id.to_bytes(4, "little") * sequence_length)
    return sequences.withColumn(
        "ids", F.substring(F.concat("ids", padding), 1, 4 * padded_length)
    )


def _encode_partition(batches: Batches, tokenizer: BpeFile, end_id: int) -> Batches:
    partition_id = TaskContext.get().partitionId()
    running_total = 0
    end_id_bytes = np.array(end_id, tokenizer.id_type).tobytes()
    for batch in slice_batches(batches, "text", _ENCODE_BATCH_BYTES):
        ids = pc.binary_join_element_wise(
            tokenizer.encode_texts(batch["text"]), end_id_bytes, b""
        )
        token_counts = pc.binary_length(ids).to_numpy().astype(np.int64) // len(
            end_id_bytes
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "part": np.full(len(batch), partition_id),
                "before": running_total + np.cumsum(token_counts) - token_counts,
                "doc_tokens": token_counts,
                "ids": ids,
            }
        )
        running_total += token_counts.sum()


def _split_at_sequence_boundaries(
    batches: Batches,
    partition_ids: np.ndarray,
    partition_offsets: np.ndarray,
    id_type: np.dtype,
    sequence_length: int,
) -> Batches:
    for batch in slice_batches(batches, "ids"):
        ids, doc_offsets = unpack_binary_column(batch["ids"], id_type)
        global_starts = (
            partition_offsets[np.searchsorted(partition_ids, batch["part"])]
            + batch["before"].to_numpy()
        )
        token_counts = np.diff(doc_offsets)
        piece_counts = (
            (global_starts + token_counts - 1) // sequence_length
            - global_starts // sequence_length
            + 1
        )
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = (
            np.arange(len(doc_indices))
            - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
        )
        sequence_ids = global_starts[doc_indices] // sequence_length + piece_indices
        piece_starts = np.maximum(
            sequence_ids * sequence_length - global_starts[doc_indices], 0
        )
        piece_offsets = np.append(doc_offsets[doc_indices] + piece_starts, len(ids))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": piece_starts,
                "length": np.diff(piece_offsets),
                "doc_tokens": token_counts[doc_indices],
                "sequence_id": sequence_ids,
                "offset": (global_starts[doc_indices] + piece_starts) % sequence_length,
                "ids": pack_binary_column(ids.astype("<u4"), piece_offsets),
            }
        )
