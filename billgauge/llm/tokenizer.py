"""BPE tokenizer loading and encoding, with text splitting that preserves token ids."""

import functools
import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from billgauge.llm.merges import MAX_WORD_LENGTH, MergeRules, bytes_to_unicode
from billgauge.llm.runtime import pack_binary_column, unpack_binary_column

# Pre-tokenizer pattern of a word-end BPE. It drops all whitespace.
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# A byte-level BPE attaches a space to the following word, so text is split before single spaces.
_SPACE_BOUNDARY_PATTERN = "(?<=[!-~])(?= [!-~])"
# Latin, Greek and Cyrillic letters that the supported normalizers leave unchanged except for case.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΣ-Ωά-ώЀ-џ"
# ASCII punctuation, excluding the apostrophe (contractions) and "<" (start of added tokens).
_PUNCTUATION = r"!-&(-/:;=-@\[-`{-~"
# Both pre-tokenizers split a matching word into these two groups.
_PLAIN_WORD_PATTERN = f"^(?P<letters> ?[{_LETTERS}]+)(?P<marks>[{_PUNCTUATION}]*)$"
_WORDS_PER_STEP = 2**13


@dataclass(frozen=True)
class BpeFile:
    """The JSON ``definition`` of a word-end or byte-level BPE in the ``tokenizers`` format."""

    definition: str
    word_ends: bool
    lower_case: bool
    size: int

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "BpeFile":
        """Load a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``.

        Executors do not need access to the file.
        """
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            "utf-8"
        )
        spec = json.loads(definition)
        normalizers = (spec["normalizer"] or {}).get("normalizers", [])
        pre_tokenizer = spec["pre_tokenizer"] or {}
        is_word_end = (
            json.dumps(_WORD_END_PATTERN) in json.dumps(pre_tokenizer)
            and not spec["decoder"]
        )
        is_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not spec["normalizer"]
            and not any(token["rstrip"] for token in spec["added_tokens"])
        )
        unsupported_features = [
            *map(
                spec["model"].get,
                ("dropout", "ignore_merges", "continuing_subword_prefix"),
            ),
            *(
                not re.fullmatch(r"<\S+", token["content"])
                for token in spec["added_tokens"]
            ),
        ]
        if not (is_word_end or is_byte_level) or any(unsupported_features):
            raise ValueError(f"{name} is no plain word-end or byte-level BPE")
        vocab_size = max(_loaded(definition).get_vocab().values()) + 1
        return cls(
            definition, is_word_end, {"type": "Lowercase"} in normalizers, vocab_size
        )

    @property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer with truncation and padding disabled, cached per process."""
        return _loaded(self.definition)

    @property
    def id_type(self) -> np.dtype:
        """The narrowest dtype that fits all token ids and leaves its maximum value unused."""
        return np.dtype(np.uint16 if self.size < 2**16 else np.uint32)

    def words(self, text: Column) -> Column:
        """Split text into one or more parts that together encode to the same ids as the whole."""
        text = F.coalesce(text, F.lit(""))
        if self.word_ends:
            return F.split(F.replace(text, F.lit("\n"), F.lit(" ")), " ")
        return F.split(text, _SPACE_BOUNDARY_PATTERN)

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode texts to ids packed as :attr:`id_type`. Each distinct word is encoded once."""
        texts = texts.fill_null("")
        if self.word_ends:
            word_lists = pc.ascii_split_whitespace(texts)
        else:
            data = texts.cast(pa.binary())
            delimited = pc.replace_substring_regex(
                data, "([!-~])( [!-~])", b"\\1\xff\\2"
            )
            word_lists = pc.split_pattern(delimited, b"\xff").view(
                pa.list_(pa.string())
            )
        words = word_lists.flatten().dictionary_encode()
        ids, offsets = unpack_binary_column(
            self.encode_words(words.dictionary).take(words.indices), np.uint8
        )
        return pack_binary_column(ids, offsets[word_lists.offsets])

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word to packed token ids.

        Short words matching ``_PLAIN_WORD_PATTERN`` use the merge rules directly. The rest fall
        back to the full tokenizer.
        """
        short_words = pc.if_else(
            pc.less_equal(pc.binary_length(words), MAX_WORD_LENGTH), words, None
        )
        letters, punctuation = pc.extract_regex(
            short_words, _PLAIN_WORD_PATTERN
        ).flatten()
        letters = pc.utf8_lower(letters) if self.lower_case else letters
        ids = pc.binary_join_element_wise(
            self._merged(letters), self._merged(punctuation), b""
        )
        encode = functools.partial(self.tokenizer.encode, add_special_tokens=False)
        fallback_ids = [
            np.array(encode(word.decode(errors="replace")).ids, self.id_type).tobytes()
            for word in words.filter(ids.is_null()).cast(pa.large_binary()).to_pylist()
        ]
        return pc.replace_with_mask(
            ids, ids.is_null(), pa.array(fallback_ids, pa.binary())
        )

    def pieces(self) -> dict[int, bytes]:
        """Map token ids to decoded bytes. A word-end BPE prefixes every token with a space."""
        tokens = {
            token_id: token for token, token_id in self.tokenizer.get_vocab().items()
        }
        if self.word_ends:
            return {
                token_id: b" " + token.encode() for token_id, token in tokens.items()
            }
        char_to_byte = {
            character: byte for byte, character in enumerate(bytes_to_unicode())
        }
        return {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= {*token}
                else token.encode()
            )
            for token_id, token in tokens.items()
        }

    def _merged(self, parts: pa.Array) -> pa.Array:
        rules = _parse_merge_rules(self.definition)
        is_empty = pc.equal(parts, "")
        distinct = pc.if_else(is_empty, None, parts).dictionary_encode()
        encoded_chunks = [pa.array([], pa.binary())]
        for chunk_start in range(0, len(distinct.dictionary), _WORDS_PER_STEP):
            chunk = distinct.dictionary.slice(chunk_start, _WORDS_PER_STEP)
            ids, offsets = rules.apply(*unpack_binary_column(chunk, np.uint8))
            encoded_chunks.append(pack_binary_column(ids.astype(self.id_type), offsets))
        return pc.if_else(
            is_empty, b"", pa.concat_arrays(encoded_chunks).take(distinct.indices)
        )


@functools.lru_cache(maxsize=2)
def _loaded(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@functools.lru_cache(maxsize=2)
def _parse_merge_rules(definition: str) -> MergeRules:
    return MergeRules(json.loads(definition)["model"])
