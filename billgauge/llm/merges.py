"""Vectorized application of BPE merge rules to batches of short words."""

import numpy as np
import pandas as pd

# Each word is stored in a fixed-width row of this many slots. The last slot is always empty.
_WIDTH = 40
MAX_WORD_LENGTH = _WIDTH - 1

_EMPTY, _NO_RULE = -1, 2**32 - 1


def bytes_to_unicode() -> list[str]:
    """Map bytes to token characters: printable ones to themselves, others to code points 256+."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(256, 512))
    return [
        chr(byte if byte in printable else next(fallback_code_points))
        for byte in range(256)
    ]


class MergeRules:
    """BPE merge rules from a tokenizer file's ``model``, ranked by position in the merge list."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self.inner_ids = np.array(
            [vocab[character] for character in bytes_to_unicode()]
        )
        self.last_ids = np.array(
            [vocab[character + suffix] for character in bytes_to_unicode()]
        )
        self.pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in rules], np.int64
        )
        self.products = np.array(
            [vocab[left + right] for left, right in rules], np.int64
        )

    def apply(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word offsets for words of 1 to :data:`MAX_WORD_LENGTH` bytes.

        Each iteration merges the leftmost lowest-ranked pair in every unfinished word.
        """
        slots = np.flatnonzero(np.arange(_WIDTH) < np.diff(offsets)[:, None])
        active_words = np.arange(len(offsets) - 1)
        word_ends = offsets[1:] - 1
        ids = np.full(len(active_words) * _WIDTH, _EMPTY, np.int32)
        ids[slots] = self.inner_ids[data]
        ids[slots[word_ends]] = self.last_ids[data[word_ends]]
        ranks = np.full(len(ids), _NO_RULE, np.uint32)
        ranks[slots] = self._ranks(ids[slots], ids[slots + 1])
        prev_slot, next_slot = (
            np.arange(step, len(ids) + step, dtype=np.int32) for step in (-1, 1)
        )
        while len(active_words):
            pos = active_words * _WIDTH + ranks.reshape(-1, _WIDTH).take(
                active_words, axis=0
            ).argmin(axis=1)
            pos = pos[ranks[pos] != _NO_RULE]
            active_words = pos // _WIDTH
            freed_slots = next_slot[pos]
            left = prev_slot[pos]
            right = next_slot[freed_slots]
            ids[pos], next_slot[pos], prev_slot[right] = (
                self.products[ranks[pos]],
                right,
                pos,
            )
            ids[freed_slots], ranks[freed_slots] = _EMPTY, _NO_RULE
            ranks[left] = self._ranks(ids[left], ids[pos])
            ranks[pos] = self._ranks(ids[pos], ids[right])
        slots = np.flatnonzero(ids != _EMPTY)
        return ids[slots], np.searchsorted(slots, np.arange(len(offsets)) * _WIDTH)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(left.astype(np.int64) << 32 | right) & _NO_RULE
