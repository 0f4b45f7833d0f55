"""Exact substring deduplication using suffix arrays.

The corpus is partitioned so that identical *windows* (substrings of the minimum match length) land
in the same shard. Each shard is suffix-sorted by :mod:`billgauge.llm.induced_sort`. Windows are
duplicates if their suffixes are adjacent and share a long enough common prefix.

A window's *anchor* is its minimizer: the minimum hash of its substrings of a fixed shorter length.
Identical windows therefore share an anchor. Consecutive windows with the same anchor form a
*segment*, which is shuffled as hashes until its bytes are needed. Each anchor maps to a partition
key, ``home``, which determines its shard:

- An anchor that occurs only once is dropped, as its windows cannot be duplicates.
- Most anchors are keyed by one of the documents that contain them. Segments shared by two documents
  are then co-located and merged into *passages*.
- A frequent anchor is its own key, which spreads a large near-duplicate cluster over many shards.
- If an anchor would still skew its shard, its segments are split again with a longer anchor length.

Of three or more identical segments, only the first and last are sorted. The other copies cannot
produce new matches, so they are marked for removal directly.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billgauge.llm.corpus import select_texts_with_passthrough, join_annotations
from billgauge.llm.induced_sort import (
    Workspace,
    iter_suffixes_descending,
    filter_suffixes,
)
from billgauge.llm.runtime import (
    Batches,
    map_batches,
    map_batches_with_passthrough,
    save,
    saves_result,
    slice_batches,
    unpack_binary_column,
)
from billgauge.operators.joins import lookup, matching

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_WINDOWS_PER_STEP = 2**14
_PASSAGES_PER_STEP = 2**10
# Never occurs in UTF-8. Separating a shard's passages with it keeps single-byte runs short.
_SEPARATOR = b"\xff"
_SEGMENT_FIELDS = (
    "doc_id",
    "origin",
    "start",
    "windows",
    "anchor",
    "recurs",
    "high",
    "low",
)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    shard_bytes: int = 2**22,
    whole_characters: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Remove duplicate substrings of at least ``min_bytes`` UTF-8 bytes from ``text``.

    All occurrences are removed, including those that overlap or are in the same document. Matches
    never cross document boundaries. Returns ``doc_id``, the passthrough columns in ``carry``, the
    input size ``n_bytes``, the maximal removed ``spans`` as sorted half-open byte ranges, and the
    remaining bytes as ``kept``. With ``whole_characters``, partial characters at span boundaries
    are also dropped, so the output is valid UTF-8. Null text is treated as empty.

    ``shard_bytes`` is the target number of bytes sorted per task. It does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    docs = select_texts_with_passthrough(docs, carry).withColumn(
        "data", F.expr("binary(coalesce(text, ''))")
    )
    pieces = docs.selectExpr("doc_id", "0L AS start", "data")
    annotated_docs = join_annotations(
        docs, _repeated_windows(pieces, min_bytes, shard_bytes)
    )
    return map_batches_with_passthrough(
        annotated_docs.select("carried", "data", "runs"),
        lambda batches: _remove_repeated_spans(batches, min_bytes, whole_characters),
        f"n_bytes long, spans {_SPANS_TYPE}, kept binary",
    )


@saves_result
def _repeated_windows(pieces: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return each document's ``runs`` of repeated windows as (``start``, ``windows``) structs."""
    redundant_dfs = []
    passage_dfs = []
    total_bytes = 0
    is_skewed = F.col("home").isNull()
    for anchor_length in sorted(
        {length, *(length - length // divisor for divisor in (2, 8, 32))}
    ):
        segments = _shared_segments(pieces, length, anchor_length)
        redundant_dfs.append(
            segments.filter("is_spare").select("doc_id", "start", "windows")
        )
        sharded_segments = _assign_shards(
            segments.filter("NOT is_spare"), length, anchor_length, shard_bytes
        )
        passages = save(_extract_passages(sharded_segments, pieces, length), "passages")
        sizes = dict(
            passages.groupBy(is_skewed).agg(F.sum(F.col("windows") + length)).collect()
        )
        passage_dfs.append(passages.filter(~is_skewed))
        total_bytes += sizes.get(False, 0)
        pieces = passages.filter(is_skewed).select("doc_id", "start", "data")
        if True not in sizes:
            break

    shards = reduce(DataFrame.union, passage_dfs).repartition(
        total_bytes // shard_bytes + 1, "home"
    )
    shard_repeats = map_batches(
        shards.select(
            "doc_id", "start", F.concat("data", F.lit(_SEPARATOR)).alias("data")
        ),
        lambda batches: _search_shard(batches, length),
        "doc_id long, start long, windows long",
    )
    repeats = reduce(DataFrame.union, redundant_dfs, save(shard_repeats, "repeats"))
    return _merge_window_ranges(repeats, ["doc_id"])


@saves_result
def _shared_segments(pieces: DataFrame, length: int, anchor_length: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once.

    ``is_spare`` flags redundant copies: all but the first and last of identical segments.
    """
    segments = save(
        map_batches(
            pieces,
            lambda batches: _segment_batches(batches, length, anchor_length),
            ", ".join(f"{name} long" for name in _SEGMENT_FIELDS),
        ),
        "hashes",
    )
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum(F.col("recurs") + 1).alias("uses")
    )
    shared_segments = save(
        matching(segments.drop("recurs"), anchor_counts.filter("uses > 1"), ["anchor"]),
        "shared",
    )
    position = F.struct("doc_id", "start")
    digest_columns = ["high", "low"]
    digest_stats = shared_segments.groupBy(*digest_columns).agg(
        F.min(position).alias("first"),
        F.max(position).alias("last"),
        F.count("*").alias("copies"),
    )
    is_redundant = F.coalesce(
        (F.col("first") < position) & (position < F.col("last")), F.lit(False)
    )
    return lookup(
        shared_segments, digest_stats.filter("copies > 2"), digest_columns
    ).select(
        "doc_id", "origin", "start", "windows", "anchor", is_redundant.alias("is_spare")
    )


def _assign_shards(
    segments: DataFrame, length: int, anchor_length: int, shard_bytes: int
) -> DataFrame:
    """Add the partition key ``home``, which is null for skewed anchors that can be split further."""
    anchor_bytes = F.sum(F.col("windows") + length)
    doc_chunk_key = F.min(
        F.xxhash64("doc_id", F.floor(F.col("start") / _WINDOWS_PER_STEP))
    )
    use_anchor_key = (anchor_bytes <= shard_bytes // 32) | F.lit(
        anchor_length == length
    )
    partition_key = F.when(anchor_bytes <= shard_bytes // 512, doc_chunk_key).when(
        use_anchor_key, F.col("anchor")
    )
    return lookup(
        segments,
        segments.groupBy("anchor").agg(partition_key.alias("home")),
        ["anchor"],
    )


def _merge_window_ranges(
    ranges: DataFrame, group_keys: list[str], *merge_keys: str
) -> DataFrame:
    """Merge adjacent window ranges with equal ``merge_keys`` into sorted ``runs`` per group."""
    start, windows = F.col("start"), F.col("windows")
    # Gaps and islands: the range end minus the running total is constant across adjacent ranges.
    running_total = F.sum(windows).over(
        Window.partitionBy(*group_keys).orderBy(*merge_keys, start)
    )
    return (
        ranges.withColumn("skipped", start + windows - running_total)
        .groupBy(*group_keys, *merge_keys, "skipped")
        .agg(F.min(start).alias("start"), F.sum(windows).alias("windows"))
        .groupBy(*group_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct(start, windows, *merge_keys))).alias(
                "runs"
            )
        )
    )


def _extract_passages(segments: DataFrame, pieces: DataFrame, length: int) -> DataFrame:
    """Merge adjacent segments per partition key and slice their ``data`` from ``pieces``."""
    piece_keys = ["doc_id", "origin"]
    passage_ranges = _merge_window_ranges(segments, piece_keys, "home")
    data_expr = (
        f"substring(data, int(start - origin + 1), int(windows + {length - 1})) AS data"
    )
    return (
        join_annotations(
            pieces.withColumnRenamed("start", "origin"), passage_ranges, "inner"
        )
        .select(*piece_keys, "data", F.inline("runs"))
        .selectExpr("doc_id", "start", "windows", "home", data_expr)
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of every substring of ``length`` bytes by prefix doubling."""
    hashes = data.astype(np.uint64)
    covered = 1
    factor = 0x9E3779B97F4A7C15
    while covered < length:
        step = min(covered, length - covered)
        left = hashes[:-step] * np.uint64(factor)
        hashes = np.add(left, hashes[step:], out=left)
        covered = covered + step
        factor = xxhash.xxh3_64_intdigest(b"", factor) | 1
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _compute_segments(data: bytes, length: int, anchor_length: int) -> list[np.ndarray]:
    """Split ``data`` into segments of consecutive windows that share an anchor.

    Returns arrays of start offsets, window counts, anchors, whether each anchor recurs in
    ``data``, and the high and low halves of each segment's 128-bit digest.
    """
    hashes = _substring_hashes(np.frombuffer(data, np.uint8), anchor_length).view(
        np.int64
    )
    minimizers = _sliding_minima(hashes, length - anchor_length + 1)
    bounds = np.concatenate(
        [[0], np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, [len(minimizers)]]
    )
    starts = bounds[:-1]
    anchors = minimizers[bounds[:-1]]
    candidate_hashes = np.sort(hashes[hashes <= anchors.max()])
    recurs = (
        candidate_hashes.searchsorted(anchors, "right")
        - candidate_hashes.searchsorted(anchors)
        > 1
    )
    digests = b"".join(
        xxhash.xxh3_128_digest(data[start : end + length - 1])
        for start, end in zip(starts.tolist(), bounds[1:].tolist())
    )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    return [starts, bounds[1:] - starts, anchors, recurs, high, low]


def _segment_batches(batches: Batches, length: int, anchor_length: int) -> Batches:
    def iter_segment_arrays(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for doc_id, origin, data in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            for chunk_start in range(0, len(data) - length + 1, _WINDOWS_PER_STEP):
                chunk = data[chunk_start : chunk_start + _WINDOWS_PER_STEP + length - 1]
                starts, *other_fields = _compute_segments(chunk, length, anchor_length)
                key_fields = [
                    np.full(len(starts), doc_id),
                    np.full(len(starts), origin),
                ]
                yield np.array(
                    [*key_fields, origin + chunk_start + starts, *other_fields],
                    np.int64,
                )

    for batch in slice_batches(batches, "data"):
        if arrays := list(iter_segment_arrays(batch)):
            yield pa.record_batch(
                dict(zip(_SEGMENT_FIELDS, np.concatenate(arrays, axis=1)))
            )


def _search_shard(batches: Batches, length: int) -> Batches:
    """Spool a shard's passages to disk, sort its suffixes, and emit runs of repeated windows."""
    workspace, size = Workspace(), 0
    with workspace.file() as texts_file, workspace.file() as flags_file, workspace.file() as metadata_file:
        for batch in slice_batches(batches, "data"):
            data, bounds = unpack_binary_column(batch["data"], np.uint8)
            texts_file.write(data)
            flags_file.write(
                np.arange(len(data)) + length < np.repeat(bounds[1:], np.diff(bounds))
            )
            metadata = [
                batch["doc_id"],
                batch["start"],
                size + bounds[:-1],
                size + bounds[1:],
            ]
            metadata_file.write(np.column_stack(metadata))
            size += len(data)
        if not size:
            return
        text = np.asarray(np.memmap(texts_file, np.uint8, "r"))
        is_window_start = np.asarray(np.memmap(flags_file, bool, "r"))
        passages = np.asarray(np.memmap(metadata_file, np.int64, "r")).reshape(-1, 4)

    is_repeated = workspace.array(size, bool)
    prev_position = 0
    suffixes = iter_suffixes_descending(text, workspace)
    for positions, lcp, _ in filter_suffixes(
        suffixes, lambda run: is_window_start[run.positions]
    ):
        is_repeated[positions[lcp >= length]] = True
        is_repeated[np.append(prev_position, positions[:-1])[lcp >= length]] = True
        prev_position = positions[-1]

    for chunk_start in range(0, len(passages), _PASSAGES_PER_STEP):
        doc_id, start, offset, end = passages[
            chunk_start : chunk_start + _PASSAGES_PER_STEP
        ].T
        run_bounds = offset[0] + np.flatnonzero(
            np.diff(is_repeated[offset[0] : end[-1]], prepend=False)
        )
        run_starts = run_bounds[::2]
        run_ends = run_bounds[1::2]
        passage_indices = np.searchsorted(offset, run_starts, "right") - 1
        yield pa.record_batch(
            {
                "doc_id": doc_id[passage_indices],
                "start": start[passage_indices] + run_starts - offset[passage_indices],
                "windows": run_ends - run_starts,
            }
        )


def _remove_repeated_spans(
    batches: Batches, length: int, whole_characters: bool
) -> Batches:
    def get_span_bounds(runs: pa.ListScalar) -> list[int]:
        """Return the alternating start and end offsets of the spans to remove."""
        if not runs.is_valid:
            return []
        starts, windows = (field.to_numpy() for field in runs.values.flatten())
        ends = np.maximum.accumulate(starts + windows + length - 1)
        gaps = np.flatnonzero(starts[1:] > ends[:-1])
        inner_bounds = np.column_stack([ends[gaps], starts[gaps + 1]]).ravel()
        return np.concatenate([starts[:1], inner_bounds, ends[-1:]]).tolist()

    def remove_spans(data: bytes, bounds: list[int]) -> bytes:
        parts = (
            data[start:end]
            for start, end in zip([0, *bounds[1::2]], [*bounds[::2], len(data)])
        )
        if whole_characters and bounds:
            parts = (part.decode(errors="ignore").encode() for part in parts)
        return b"".join(parts)

    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in slice_batches(batches, "data"):
        data, bounds_per_doc = batch["data"].to_pylist(), [
            get_span_bounds(runs) for runs in batch["runs"]
        ]
        yield pa.record_batch(
            {
                "carried": batch["carried"],
                "n_bytes": pa.array(map(len, data), pa.int64()),
                "spans": pa.array(
                    [list(zip(bounds[::2], bounds[1::2])) for bounds in bounds_per_doc],
                    spans_type,
                ),
                "kept": pa.array(map(remove_spans, data, bounds_per_doc), pa.binary()),
            }
        )
