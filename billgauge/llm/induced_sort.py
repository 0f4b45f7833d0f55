"""Bounded-memory induced suffix sorting for a single shard.

This follows SA-IS (Nong, Zhang and Chan, 2009) and its external-memory variant (Bingmann, Fischer
and Osipov, 2013). A suffix is *S-type* if it sorts before the next one and *L-type* otherwise; an
S-type suffix preceded by an L-type one is *LMS* (leftmost S-type). Given the sorted LMS suffixes,
an ascending pass induces the L-type suffixes and a descending pass the S-type ones. Each suffix
popped from the priority queue pushes its left neighbour, along with the values needed to derive
the longest common prefix (LCP). The LMS suffixes are sorted by naming (ranking) the LMS substrings
and recursing on the reduced text.

Texts are memory-mapped and queues spill to disk, so only a fixed number of batches per recursion
level stay in memory. The temporary files are anonymous and are removed when the task ends, like
Spark's own spill files.
"""

import os
import tempfile
from array import array
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import IO, NamedTuple

import numpy as np

_UNLIMITED = 2**62
# Field indices of a queued suffix. Input suffixes store their LCP in place of the last three.
_KEY, _POSITION, _BATCH, _HEAD, _TAIL = range(5)
_LCP_INDEX = 2


class Run(NamedTuple):
    """Consecutive sorted suffixes, with each one's LCP with its predecessor in ``common``."""

    positions: np.ndarray
    common: np.ndarray
    induced: np.ndarray | None = None


@dataclass(frozen=True)
class Workspace:
    """Scratch storage and limits: ``batch`` suffixes per batch, ``held`` in memory per queue."""

    batch: int = 2**16
    held: int = 2**19

    def file(self) -> IO[bytes]:
        """Open an anonymous temporary file in this executor's Spark spill directory."""
        spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
        return tempfile.TemporaryFile(dir=spill_dir or None)

    def array(self, length: int, dtype: type) -> np.ndarray:
        """Allocate a zero-filled array backed by a memory-mapped temporary file."""
        with self.file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=max(length, 1)))[
                :length
            ]


class DiskQueue:
    """A priority queue of integer tuples that spills to disk and is FIFO within each priority.

    Queued tuples are stored as ``dtype``, both in memory and on disk.
    """

    def __init__(self, num_fields: int, dtype: type, workspace: Workspace):
        self._dtype = dtype
        self._fields = num_fields
        self._workspace = workspace
        self._room = workspace.held
        self._parts: dict[int, deque] = defaultdict(deque)
        self._file: IO[bytes] | None = None

    def __enter__(self) -> "DiskQueue":
        return self

    def __exit__(self, *_) -> None:
        if self._file:
            self._file.close()

    def push(self, priorities: np.ndarray, tuples: np.ndarray) -> None:
        """Enqueue tuples, which must already be sorted by priority."""
        starts = np.flatnonzero(_group_start_mask(priorities)).tolist()
        for start, end in zip(starts, [*starts[1:], len(tuples)]):
            self._parts[int(priorities[start])].append(self._stored(tuples[start:end]))

    def pop(self, priority: int, min_count: int = _UNLIMITED) -> np.ndarray:
        """Dequeue a priority's oldest tuples until ``min_count`` is reached or none remain."""
        chunks = self._parts[priority]
        popped = [np.empty((0, self._fields), np.int64)]
        while chunks and min_count > 0:
            popped.append(self._loaded(chunks.popleft()))
            min_count -= len(popped[-1])
        return np.concatenate(popped)

    def holds(self, priority: int) -> bool:
        """Return whether any tuple with this priority is queued."""
        return bool(self._parts.get(priority))

    def _stored(self, tuples: np.ndarray) -> np.ndarray | tuple[int, int]:
        tuples = tuples.astype(self._dtype)
        if len(tuples) <= self._room:
            self._room -= len(tuples)
            return tuples
        self._file = self._file or self._workspace.file()
        return self._file.seek(0, os.SEEK_END), self._file.write(tuples)

    def _loaded(self, chunk: np.ndarray | tuple[int, int]) -> np.ndarray:
        if isinstance(chunk, np.ndarray):
            self._room += len(chunk)
            return chunk
        offset, size = chunk
        self._file.seek(offset)
        return np.frombuffer(self._file.read(size), self._dtype).reshape(
            -1, self._fields
        )


def iter_suffixes_descending(
    text: np.ndarray, workspace: Workspace = Workspace()
) -> Iterator[Run]:
    """Iterate over all suffixes of a byte array in descending lexicographic order."""
    return _Level(text, np.arange(257), workspace).suffixes() if len(text) else iter(())


def filter_suffixes(
    runs: Iterable[Run], predicate: Callable[[Run], np.ndarray]
) -> Iterator[Run]:
    """Yield the suffixes that match ``predicate``, recomputing the LCPs between them."""
    carry_lcp = _UNLIMITED
    for run in runs:
        indices = np.flatnonzero(predicate(run))
        lcp = np.minimum.reduceat(
            np.append(run.common, _UNLIMITED), np.append(0, indices + 1)
        )
        lcp[0] = min(lcp[0], carry_lcp)
        carry_lcp = lcp[-1]
        if len(indices):
            yield Run(run.positions[indices], lcp[:-1])


class _Level:
    """The text at one level of the SA-IS recursion.

    Its alphabet is partitioned into blocks at ``bounds``. A block either covers a single symbol or
    has few enough suffixes to fit in one batch.
    """

    def __init__(self, text: np.ndarray, bounds: np.ndarray, workspace: Workspace):
        self.text = text
        self.bounds = bounds
        self.workspace = workspace
        self.dtype = np.int32 if len(text) < 2**31 else np.int64

    def suffixes(self) -> Iterator[Run]:
        """Iterate over all suffixes in descending order."""
        return self._induced_from(self._reversed(self._descending_stars()))

    def common_prefix(
        self, a: np.ndarray, b: np.ndarray, limit=_UNLIMITED
    ) -> np.ndarray:
        """Compute LCPs by direct comparison, for suffix pairs known to diverge early."""
        limit = np.minimum(limit, len(self.text) - np.maximum(a, b))
        lengths = np.zeros(len(a), np.int64)
        active = np.flatnonzero(limit > 0)
        offset = 0
        a, b, limit = a[active], b[active], limit[active]
        while len(active):
            shifted = self.text[offset:]
            is_equal = shifted.take(a) == shifted.take(b)
            lengths[active], offset = offset + is_equal, offset + 1
            pending = np.flatnonzero(is_equal & (limit > offset))
            active = active[pending]
            a = a[pending]
            b = b[pending]
            limit = limit[pending]
        return lengths

    def queue(self, num_fields: int) -> DiskQueue:
        """Create an empty queue whose dtype fits this text's symbols, positions and lengths."""
        return DiskQueue(num_fields, self.dtype, self.workspace)

    def _positions(self, length: int) -> np.ndarray:
        return self.workspace.array(length, self.dtype)

    def _induced_from(
        self, lms_runs: Iterable[Run], compute_lcp: bool = True
    ) -> Iterator[Run]:
        l_pass, s_pass = (
            _InductionPass(self, descending, compute_lcp)
            for descending in (False, True)
        )
        return s_pass.run(
            self._reversed(
                filter_suffixes(l_pass.run(lms_runs), lambda run: run.induced)
            )
        )

    def _reversed(self, runs: Iterable[Run]) -> Iterator[Run]:
        with self.queue(2) as stack:
            count, carry_lcp = 0, 0
            for run in runs:
                indices = count + np.arange(len(run.common))
                stack.push(indices // self.workspace.batch, np.column_stack(run[:2]))
                count += len(indices)
            for batch_index in reversed(range(-(-count // self.workspace.batch))):
                positions, lcp = stack.pop(batch_index)[::-1].T
                yield Run(positions, np.append(carry_lcp, lcp[:-1]))
                carry_lcp = lcp[-1]

    def _stars(self) -> np.ndarray:
        """Return the LMS positions, followed by the text length as a sentinel."""
        lms_positions = self._positions(len(self.text) // 2 + 1)
        lms_positions[-1], first, next_is_s_type = (
            len(self.text),
            len(lms_positions) - 1,
            False,
        )
        for end in range(len(self.text) - 1, 0, -self.workspace.batch):
            start = max(end - self.workspace.batch, 0)
            diffs = np.diff(self.text[start : end + 1].astype(np.int64))
            diffs = np.append(diffs, 1 if next_is_s_type else -1)
            changes = np.flatnonzero(diffs)
            is_s_type = np.repeat(diffs[changes] > 0, np.diff(changes, prepend=-1))
            batch_lms = start + 1 + np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1])
            lms_positions[first - len(batch_lms) : first] = batch_lms
            first = first - len(batch_lms)
            next_is_s_type = is_s_type[0]
        return lms_positions[first:]

    def _names(self, lms_positions: np.ndarray) -> "_Level":
        """Build the next level's reduced text by replacing each LMS substring with its rank."""
        text = self.text
        batch_size = self.workspace.batch
        count = len(lms_positions) - 1
        lms_lookup = self._positions(len(text) // 2 + 1)
        names = self._positions(count)

        def iter_unsorted_lms() -> Iterator[Run]:
            for start in range(0, count, batch_size):
                positions = lms_positions[
                    start : min(start + batch_size, count)
                ].astype(np.int64)
                lms_lookup[positions >> 1] = np.arange(start, start + len(positions))
                yield Run(positions, np.ones(len(positions), np.int64))

        def is_lms(run: Run) -> np.ndarray:
            starts = run.positions
            return (
                run.induced & (starts > 0) & (text.take(starts - 1) > text.take(starts))
            )

        bounds = {0, count}
        last_rank = count
        last_name = count
        last_length = 0
        last_position = 0
        for positions, *_ in filter_suffixes(
            self._induced_from(iter_unsorted_lms(), False), is_lms
        ):
            lms_indices = lms_lookup[positions >> 1]
            lengths = lms_positions[lms_indices + 1] - positions + 1
            limits = lengths * (lengths == np.append(last_length, lengths[:-1]))
            prev_positions = np.append(last_position, positions[:-1])
            last_position = positions[-1]
            is_new = self.common_prefix(positions, prev_positions, limits) < lengths
            ranks = last_rank - 1 - np.arange(len(lengths))
            names[lms_indices] = run_names = np.minimum.accumulate(
                np.where(is_new, ranks, last_name)
            )
            for splitter in run_names[ranks % batch_size == 0].tolist():
                bounds |= {splitter, splitter + 1}
            last_rank = ranks[-1]
            last_name = run_names[-1]
            last_length = lengths[-1]
        return _Level(names, np.array(sorted(bounds)), self.workspace)

    def _descending_stars(self) -> Iterator[Run]:
        lms_positions = self._stars()
        last_position = len(self.text)
        for run in (
            self._names(lms_positions).suffixes() if len(lms_positions) > 1 else ()
        ):
            positions = lms_positions[run.positions].astype(np.int64)
            known_lcp = lms_positions[run.positions + run.common] - positions
            prev_positions = np.append(last_position, positions[:-1])
            extra_lcp = self.common_prefix(
                positions + known_lcp, prev_positions + known_lcp
            )
            yield Run(positions, known_lcp + extra_lcp)
            last_position = positions[-1]


class _InductionPass:
    """One pass over the alphabet that merges the input suffixes with those they induce.

    Keys are the symbols, negated in a descending pass so that both passes run in ascending key
    order. A suffix induces its left neighbour if the neighbour's key is greater, or if the keys are
    equal and the suffix was itself induced. Within a key, induced suffixes come first.

    The LCP of two adjacent queued suffixes is one more than that of their inducers, which is the
    minimum LCP emitted between the inducers. Each tuple stores partial minima: ``head`` up to its
    inducer and ``tail`` after it, both within the inducer's ``batch``.
    A pass that is only used to name LMS substrings sets ``compute_lcp`` to false.
    """

    def __init__(self, level: _Level, descending: bool, compute_lcp: bool):
        self.level = level
        self.sign = np.int64(-1 if descending else 1)
        self.measures = compute_lcp
        self.bounds = 1 - level.bounds[::-1] if descending else level.bounds
        self.given = level.queue(3)
        self.waiting = level.queue(5 if compute_lcp else 2)
        self.batch_minima = array("q", [0])
        self.last_popped = np.array([[_UNLIMITED, 0, 0, 0, 0]])

    def run(self, input_runs: Iterable[Run]) -> Iterator[Run]:
        """Yield the input and induced suffixes. The input must be sorted within each key."""
        with self.given, self.waiting:
            for positions, lcp, _ in input_runs:
                tuples = _sort_by_key(
                    np.column_stack([self._keys(positions), positions, lcp])
                )
                self._push(self.given, tuples)
            if self.sign > 0:
                last_position = len(self.level.text) - 1
                seed = np.array([[self._keys(last_position), last_position, 0, 0, 0]])
                self._push(self.waiting, seed if self.measures else seed[:, :_BATCH])
            for block, width in enumerate(np.diff(self.bounds).tolist()):
                if self.given.holds(block) or self.waiting.holds(block):
                    yield from (
                        self._one_symbol(block)
                        if width == 1
                        else [self._symbols(block)]
                    )

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        return self.level.text.take(positions) * self.sign

    def _push(self, queue: DiskQueue, tuples: np.ndarray) -> None:
        block_sizes = np.diff(np.searchsorted(tuples[:, _KEY], self.bounds))
        queue.push(np.repeat(np.arange(len(block_sizes)), block_sizes), tuples)

    def _emit(self, run: Run, min_key: int) -> Run:
        """Enqueue a sorted run's left neighbours with keys >= ``min_key``, and return the run."""
        keys = self._keys(run.positions - 1)
        indices = np.flatnonzero((keys >= min_key) & (run.positions > 0))
        if len(indices):
            indices = indices[_stable_argsort(keys[indices])]
            fields = [keys[indices], run.positions[indices] - 1]
            if self.measures:
                starts = np.where(
                    _group_start_mask(fields[_KEY]), 0, np.append(0, indices[:-1] + 1)
                )
                heads = _range_minima(run.common, starts, indices + 1)
                padded_lcp = np.append(run.common, len(self.level.text))
                tails = np.minimum.accumulate(padded_lcp[::-1])[::-1]
                fields += [
                    np.full(len(indices), len(self.batch_minima)),
                    heads,
                    tails[indices + 1],
                ]
            self._push(self.waiting, np.column_stack(fields))
        self.batch_minima.append(run.common.min())
        return run

    def _common_of_popped(self, tuples: np.ndarray) -> np.ndarray:
        if not self.measures:
            return np.zeros(len(tuples), np.int64)
        previous = np.concatenate([self.last_popped, tuples])
        self.last_popped, previous = previous[-1:].copy(), previous[:-1]
        same_key = previous[:, _KEY] == tuples[:, _KEY]
        min_lcp = tuples[:, _HEAD].copy()
        rows = np.flatnonzero(same_key & (previous[:, _BATCH] != tuples[:, _BATCH]))
        if len(rows):
            minima = np.array(self.batch_minima)
            gap_minima = _range_minima(
                minima, previous[rows, _BATCH] + 1, tuples[rows, _BATCH]
            )
            min_lcp[rows] = np.minimum.reduce(
                [min_lcp[rows], gap_minima, previous[rows, _TAIL]]
            )
        return np.where(same_key, min_lcp + 1, 0)

    def _one_symbol(self, block: int) -> Iterator[Run]:
        """Stream a single-symbol block of any size; its suffixes dequeue already sorted."""
        key = self.bounds[block]
        batch_size = self.level.workspace.batch
        last_induced = np.array([len(self.level.text)])
        while self.waiting.holds(block):
            tuples = self.waiting.pop(block, batch_size)
            positions = tuples[:, _POSITION].copy()
            lcp = self._common_of_popped(tuples)
            yield self._emit(Run(positions, lcp, np.ones(len(tuples), bool)), key)
            last_induced = positions[-1:]
        while self.given.holds(block):
            _, positions, lcp = self.given.pop(block, batch_size).T.copy()
            if last_induced is not None:
                lcp[:1] = self.level.common_prefix(positions[:1], last_induced)
            yield self._emit(Run(positions, lcp, np.zeros(len(lcp), bool)), key + 1)
            last_induced = None

    def _symbols(self, block: int) -> Run:
        """Sort a block of rare symbols in memory, including the suffixes induced within it."""
        induced = _sort_by_key(self.waiting.pop(block))
        inputs = _sort_by_key(self.given.pop(block))
        seed_lcp = np.append(self._common_of_popped(induced), inputs[:, _LCP_INDEX])
        seeds = np.concatenate([induced[:, :_LCP_INDEX], inputs[:, :_LCP_INDEX]])
        is_input = np.arange(len(seeds)) >= len(induced)
        keys, positions, seed, inducer = self._chains(
            seeds, is_input, self.bounds[block + 1]
        )
        depth = seeds[seed, _POSITION] - positions
        tiebreaker = np.where(depth > 0, len(induced), seed + is_input[seed])
        order = _argsort_by_inducers(
            (keys - keys.min()) * (len(seeds) + 1) + tiebreaker, inducer
        )
        keys = keys[order]
        positions = positions[order]
        seed = seed[order]
        depth = depth[order]

        lcp = np.zeros(len(positions) - 1, np.int64)
        if self.measures:
            is_aligned = (depth[1:] == depth[:-1]) & (
                is_input[seed[1:]] == is_input[seed[:-1]]
            )
            same_key = keys[1:] == keys[:-1]
            limit = np.where(is_aligned, depth[1:], _UNLIMITED) * same_key
            lcp = same_key + self.level.common_prefix(
                positions[:-1] + 1, positions[1:] + 1, limit
            )
            capped = np.flatnonzero(lcp > limit)
            lcp[capped] = depth[capped] + _range_minima(
                seed_lcp, seed[capped] + 1, seed[capped + 1] + 1
            )
        run = Run(positions, np.append(0, lcp), (depth > 0) | ~is_input[seed])
        return self._emit(run, self.bounds[block + 1])

    def _chains(
        self, seeds: np.ndarray, is_input: np.ndarray, end_key: int
    ) -> list[np.ndarray]:
        """Return key, position, seed and inducer arrays for induction chains below ``end_key``."""
        keys, positions = seeds.T.copy()
        seed = np.arange(len(seeds))
        min_key = keys + is_input
        offset = 0
        steps = [(keys, positions, seed, seed)]
        while len(positions):
            keys = self._keys(positions - 1)
            active = np.flatnonzero(
                (keys >= min_key) & (keys < end_key) & (positions > 0)
            )
            inducer = offset + active
            offset = offset + len(positions)
            min_key = keys[active]
            positions = positions[active] - 1
            seed = seed[active]
            steps.append((min_key, positions, seed, inducer))
        return [np.concatenate(column) for column in zip(*steps)]


def _group_start_mask(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort by packing indices into the keys, several times faster than NumPy's stable argsort."""
    index_bits = len(keys).bit_length()
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


def _sort_by_key(tuples: np.ndarray) -> np.ndarray:
    keys = tuples[:, _KEY]
    return (
        tuples
        if (keys[:-1] <= keys[1:]).all()
        else tuples.take(_stable_argsort(keys), axis=0)
    )


def _argsort_by_inducers(labels: np.ndarray, inducer: np.ndarray) -> np.ndarray:
    """Argsort by label, breaking ties along the chain of inducers using prefix doubling."""
    order = np.arange(len(labels))
    rank = np.empty(len(labels), np.int64)
    slots = order.copy()
    while len(slots):
        by_label = np.argsort(labels, kind="stable")
        order[slots] = tied = order[slots][by_label]
        is_start = _group_start_mask(labels[by_label])
        rank[tied] = np.maximum.accumulate(slots * is_start)
        still_tied = ~(is_start & np.append(is_start[1:], True))
        slots, tied = slots[still_tied], tied[still_tied]
        labels = rank[tied] * len(rank) + rank[inducer[tied]]
        inducer = inducer[inducer]
    return order


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each half-open range, using a sparse table."""
    is_nonempty = ends > starts
    if not is_nonempty.any():
        return np.full(len(starts), _UNLIMITED)
    levels = np.frexp(np.maximum(ends - starts, 1))[1].astype(np.int64) - 1
    table = np.empty(
        (levels.max() + 1, len(values)), np.min_scalar_type(-1 - int(values.max()))
    )
    table[0] = values
    for level, prev_row in enumerate(table[:-1]):
        np.minimum(
            prev_row[: -(2**level)],
            prev_row[2**level :],
            table[level + 1, : -(2**level)],
        )
    offsets = levels * len(values)
    left, right = (
        table.take(offsets + col, mode="clip") for col in (starts, ends - (1 << levels))
    )
    return np.where(is_nonempty, np.minimum(left, right), np.int64(_UNLIMITED))
