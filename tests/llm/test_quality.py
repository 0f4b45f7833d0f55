"""Test quality metrics and verdicts against hand-computed results."""

import random

from billgauge.llm.quality import QualityRules, apply_quality_verdicts, evaluate_quality
from tests.llm.made_up import collect_sorted_by_id, make_documents_df, generate_text

EIGHT_WORDS = "a b c d e f g h"


def test_computes_quality_metrics(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        " \n \n": (0, 0, 0, 0, 0),
        "é🙂 <b>\u00a0#\x0b%": (3, 8, 4, 0, 0),
        "x\nx \nx\n\n\nx": (4, 4, 0, 2, 0),
        f"{EIGHT_WORDS} - {EIGHT_WORDS}": (17, 17, 0, 0, 16),
        EIGHT_WORDS: (8, 8, 0, 0, 0),
        "z " * 8: (8, 8, 0, 0, 0),
        "z " * 9: (9, 9, 0, 0, 9),
    }
    rows = collect_sorted_by_id(evaluate_quality(make_documents_df(spark, list(cases))))
    assert [tuple(row)[1:6] for row in rows] == list(cases.values())
    assert all(row.base_failed and not row.kept for row in rows)


def test_removes_boilerplate_by_document_frequency_per_host(spark):
    rng = random.Random(0)
    notice = generate_text(rng, 30)
    bodies = [generate_text(rng, 40) for _ in range(12)]
    rows = [
        ("big", f"Page 1 of 9\n{bodies[0]}"),
        ("big", f"{bodies[1]}\n page 2  OF 9"),
        (
            "big",
            f"Page 3 of 9\n{bodies[2]}\nonly here\nonly here\nonly here\nonly here",
        ),
        ("big", f"Page 4 of 9\n{generate_text(rng, 19)}"),
        *(("big", f"{notice}\n{body}") for body in bodies[3:6]),
        ("other", f"Page 5 of 9\n{bodies[6]}"),
        *((None, f"{notice}\n{body}") for body in bodies[7:10]),
    ]
    hosts, texts = zip(*rows)
    docs_df = make_documents_df(spark, list(texts), source=hosts)
    verdicts_df = evaluate_quality(docs_df, QualityRules(max_documents=3))
    assert [
        (row.removed_lines, row.kept) for row in collect_sorted_by_id(verdicts_df)
    ] == [
        *[([0], True), ([1], True), ([0], True), ([0], False)],
        *[([], True)] * 4,
        *[([0], True)] * 3,
    ]
    cleaned = dict(apply_quality_verdicts(docs_df, verdicts_df).collect())
    assert (cleaned[1], cleaned[7], 3 in cleaned) == (bodies[1], texts[7], False)
