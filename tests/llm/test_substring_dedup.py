"""Test substring deduplication against a brute-force count of every byte window."""

import random
import re
from collections import Counter

import pytest

from billgauge.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
)


def reference_substring_dedup(texts: list[str | None], length: int) -> list[tuple]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        doc[i : i + length] for doc in encoded for i in range(len(doc) - length + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if counts[data[offset : offset + length]] > 1:
                removal_mask[offset : offset + length] = b"x" * length
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (len(data), [m.span() for m in re.finditer(b"x+", removal_mask)], retained)
        )
    return results


def collect_dedup_results(df) -> list[tuple]:
    return [
        (row.n_bytes, [tuple(span) for span in row.spans], row.kept)
        for row in collect_sorted_by_id(df)
    ]


@pytest.mark.parametrize("length, shard_bytes", [(400, 2**22), (60, 6000)])
def test_matches_reference_on_injected_duplicates_and_edge_cases(
    spark, length, shard_bytes
):
    """With smaller shards, the frequent passage's anchors become hot keys and are split."""
    rng = random.Random(length)
    passage, duplicate, intra_doc = (generate_text(rng, length) for _ in range(3))
    at_threshold = generate_text(rng, length)[:length]
    too_short = generate_text(rng, length)[: length - 1]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(rng, 30)} {passage[: rng.randint(40, 900)]}{generate_text(rng, 30)}"
            for _ in range(90)
        ),
        *[duplicate] * 3,
        duplicate[:200] + "!" + duplicate[200:],
        f"1{at_threshold}1",
        f"2{at_threshold}2",
        f"3{too_short}3",
        f"4{too_short}4",
        f"{intra_doc}#{intra_doc}",
        too_short[: length // 2],
        too_short[length // 2 :] + "3",
        "q" * length,
        "w" * (length + 1),
        "äb" * length,
        generate_text(rng, 16_000) + passage + generate_text(rng, 9000),
    ]
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, texts), length, shard_bytes
    )
    assert collect_dedup_results(result_df) == reference_substring_dedup(texts, length)


def test_repeated_sentence_merges_into_single_span(spark):
    text = "<" + "The same sentence, over and over again... " * 10_000 + ">"
    expected = [(len(text), [(1, len(text) - 1)], b"<>")]
    assert (
        collect_dedup_results(
            remove_duplicate_substrings(make_documents_df(spark, [text]))
        )
        == expected
    )


def test_whole_characters_option_removes_partially_matched_character(spark):
    docs_df = make_documents_df(spark, ["a shared passage ä1", "a shared passage ö2"])
    assert [
        row.kept
        for row in collect_sorted_by_id(remove_duplicate_substrings(docs_df, 10))
    ] == [b"\xa41", b"\xb62"]
    char_aligned_df = remove_duplicate_substrings(docs_df, 10, whole_characters=True)
    assert [row.kept for row in collect_sorted_by_id(char_aligned_df)] == [b"1", b"2"]
