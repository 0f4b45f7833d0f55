"""Whitespace tokenization of text batches into dictionary-encoded arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Words(NamedTuple):
    """Words in input order, each stored as a ``vocabulary`` index and a source row index."""

    codes: np.ndarray
    rows: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. Null texts produce no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(is_non_empty).dictionary_encode()
    row_indices = pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy()
    return Words(
        encoded.indices.to_numpy().astype(np.int64), row_indices, encoded.dictionary
    )
