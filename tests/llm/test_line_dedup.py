"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import os
import random

import pytest

from billgauge.llm.line_dedup import dedup_lines
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
)


def within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    if abs(len(a) - len(b)) > max_edits or not max_edits:
        return a == b
    prefix_length = len(os.path.commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    return any(
        within_edit_distance(a[i:], b[j:], max_edits - 1)
        for i, j in ((1, 1), (0, 1), (1, 0))
    )


def reference_line_dedup(
    texts: list[str | None], max_edits: int, min_length: int = 1
) -> list[str | None]:
    seen_lines, results = set(), []
    for text in texts:
        retained_lines = []
        for line in (text or "").split("\n"):
            is_eligible = line.strip(" \t\r\v\f") and len(line) >= min_length
            if not (
                is_eligible
                and any(
                    within_edit_distance(line, other, max_edits) for other in seen_lines
                )
            ):
                retained_lines.append(line)
            seen_lines |= {line} if is_eligible else set()
        results.append(None if text is None else "\n".join(retained_lines))
    return results


def apply_random_edits(rng: random.Random, line: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.choice([0, len(line), len(line) // 2, rng.randint(0, len(line))])
        line = (
            line[:pos]
            + rng.choice(["", "e", "é", "🙂"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize(
    "edits, words", [(0, (1, 9)), (1, (1, 2, 9, 40, 400)), (2, (1, 2, 4))]
)
def test_matches_reference_on_randomly_edited_lines(spark, edits, words):
    rng = random.Random(edits)
    base_lines = [
        generate_text(rng, count, "de") for count in words for _ in range(12)
    ] + ["a" * 12]
    texts = [
        "\n".join(
            apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 3))
            for _ in range(5)
        )
        for _ in range(80)
    ] + 2 * [text for text in EDGE_CASE_TEXTS if edits < 2 or len(text or "") < 100]
    result = collect_sorted_by_id(dedup_lines(make_documents_df(spark, texts), edits))
    assert [row.text for row in result] == reference_line_dedup(texts, edits)


def test_detects_single_edit_duplicates_at_every_position(spark):
    rng, texts = random.Random(0), []
    for pos in range(101):
        for inserted, num_deleted in (("#", 0), ("#", 1), ("", 1)):
            line = generate_text(rng, 40, "fr")[:100]
            texts.append(f"{line}\n{line[:pos]}{inserted}{line[pos + num_deleted :]}")
    assert {
        tuple(row.removed_lines)
        for row in collect_sorted_by_id(dedup_lines(make_documents_df(spark, texts)))
    } == {(1,)}


def test_counts_chained_duplicates_and_ignores_short_lines(spark):
    texts = ["colour\n\nok", "color\n \nok\nshade", "colors\nshade", None]
    result_df = dedup_lines(make_documents_df(spark, texts), min_length=3)
    assert [tuple(row)[1:] for row in collect_sorted_by_id(result_df)] == [
        ("colour\n\nok", 2, 0, [], True),
        (" \nok\nshade", 3, 1, [0], True),
        ("", 2, 2, [0, 1], False),
        (None, 0, 0, [], True),
    ]
