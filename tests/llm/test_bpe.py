"""Test BPE encoding, decoding and packing against the reference tokenizer run on whole texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from billgauge.llm import bpe
from billgauge.llm.packing import pack_documents, assemble_sequences
from billgauge.llm.tokenizer import BpeFile
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
)

_FRAGMENTS = [*"aAsStzJ'.,!?:; \n\t\r1<é\u030c\u00a0Σ", "ll", "  ", "<|endoftext|>"]


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request):
    return BpeFile.read(request.param)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    fuzz_texts = ["".join(rng.choices(_FRAGMENTS, k=40)) for _ in range(300)]
    return [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        generate_text(rng, 30_000, "fr"),
        None,
        *[generate_text(rng, 50)] * 3,
    ]


def encode_token_ids(tokenizer: BpeFile, text: str | None) -> list[int]:
    return tokenizer.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_batch_encoding_matches_reference_tokenizer(tokenizer, texts):
    codepoint_texts = [
        f"a{chr(code)}b {chr(code) * 3}?! a{chr(code)}" for code in range(0x530)
    ]
    cases = [
        *texts,
        *codepoint_texts,
        *(f"x {'e' * size} {'ab' * size}." for size in range(50)),
    ]
    encoded = tokenizer.encode_texts(pa.array(cases)[1:]).to_pylist()
    actual = [np.frombuffer(ids, tokenizer.id_type).tolist() for ids in encoded]
    assert actual == [encode_token_ids(tokenizer, text) for text in cases[1:]]


@pytest.mark.parametrize("broadcast_words", [0, 200, 500_000])
def test_token_ids_are_independent_of_broadcast_size(
    spark, tokenizer, texts, broadcast_words
):
    encoded_df = bpe.encode(make_documents_df(spark, texts), tokenizer, broadcast_words)
    assert [row.ids for row in collect_sorted_by_id(encoded_df)] == [
        encode_token_ids(tokenizer, text) for text in texts
    ]


def test_decoding_matches_reference_tokenizer(spark, tokenizer, texts):
    id_lists = [
        *(encode_token_ids(tokenizer, text) for text in texts),
        [300, 10**6, 301],
        [127],
        None,
    ]
    decoded_df = bpe.decode(
        spark.createDataFrame(list(enumerate(id_lists)), "doc_id long, ids array<int>"),
        tokenizer,
    )
    expected = [
        tokenizer.tokenizer.decode(ids or [], skip_special_tokens=False)
        for ids in id_lists
    ]
    assert [row.text for row in collect_sorted_by_id(decoded_df)] == expected
    assert tokenizer.word_ends or expected[: len(texts)] == [
        text or "" for text in texts
    ]


def test_packed_segments_cover_documents_and_sequences_contiguously(
    spark, tokenizer, texts
):
    segments = pack_documents(
        make_documents_df(spark, texts), tokenizer, end_id=1, sequence_length=64
    ).collect()
    ids_by_doc, position = [[] for _ in texts], 0
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert (segment.sequence_id, segment.offset) == divmod(position, 64)
        assert 0 < segment.length == len(segment.ids) // 4 <= 64 - segment.offset
        assert segment.start == len(ids_by_doc[segment.doc_id])
        ids_by_doc[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
        position += segment.length
    assert ids_by_doc == [[*encode_token_ids(tokenizer, text), 1] for text in texts]
    assert all(
        segment.doc_tokens == len(ids_by_doc[segment.doc_id]) for segment in segments
    )


@pytest.mark.parametrize(
    "words, last", [(10, [320, 320, 1, 1]), (9, [320, 1, 1, 0, 0, 0, 0, 0])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, words, last):
    segments_df = pack_documents(
        make_documents_df(spark, ["a " * words, None]),
        BpeFile.read("word_bpe_49k.json"),
        1,
        8,
    )
    rows = collect_sorted_by_id(
        assemble_sequences(segments_df, pad_id=0, sequence_length=8), "sequence_id"
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == [[320] * 8, last]
    assert [(b.offset, b.doc_id) for b in rows[1].boundaries] == [
        (0, 0),
        (words - 7, 1),
    ]
