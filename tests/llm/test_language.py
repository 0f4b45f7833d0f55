"""Test language identification: code lengths against a reference PPM coder, and acceptance."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from billgauge.llm import language
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
)


def reference_bits(training: list[str], text: str, order: int) -> float:
    counts = defaultdict(Counter)
    for data in (b"\n" * order + sample.encode() for sample in training):
        for pos in range(order, len(data)):
            for depth in range(order + 1):
                counts[data[pos - depth : pos]][data[pos]] += 1
    data, bits = b"\n" * order + text.encode(), 0.0
    for pos in range(order, len(data)):
        excluded = set()
        for byte_counts in filter(
            None, (counts[data[pos - n : pos]] for n in range(order, -1, -1))
        ):
            total = sum(
                n for byte, n in byte_counts.items() if byte not in excluded
            ) + len(byte_counts)
            bits += math.log2(total / byte_counts.get(data[pos], len(byte_counts)))
            if data[pos] in byte_counts:
                break
            excluded |= byte_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def training():
    rng = random.Random(0)
    return {
        lang: [generate_text(rng, 60, lang) for _ in range(8)] for lang in SYLLABLES
    }


@pytest.fixture(scope="module")
def labelled(spark, training):
    rows = [(text, lang) for lang, texts in training.items() for text in texts]
    texts, langs = zip(*rows, ("unlabelled", None), (None, "xx"), ("", "yy"))
    return make_documents_df(spark, list(texts), lang=langs)


def test_code_lengths_match_reference_ppm_coder(spark, training, labelled):
    rng = random.Random(1)
    texts = [
        *(generate_text(rng, n, lang) for lang in SYLLABLES for n in (1, 30)),
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted_by_id(
        language.identify_languages(
            make_documents_df(spark, texts), language.train_language_models(labelled)
        )
    )
    for text, row in zip(texts, rows, strict=True):
        if not any(map(str.isalpha, text or "")):
            assert tuple(row)[1:] == ("und", 0.0, None, False)
            continue
        bits = {
            lang: reference_bits(samples, text, 4) for lang, samples in training.items()
        }
        min_bits = min(bits.values())
        assert bits[row.lang_pred] == min_bits
        assert row.bits_per_byte == pytest.approx(min_bits / len(text.encode()))
        assert row.score == pytest.approx(
            1 / sum(2 ** (min_bits - b) for b in bits.values())
        )


def test_sampling_limits_tree_size_and_probabilities_sum_to_one(labelled):
    models = language.train_language_models(labelled, order=2, documents_per_language=1)
    assert list(models.trees) == ["de", "en", "fr"]
    assert sum(len(tree.entries) for tree in models.trees.values()) <= 900
    for context in (b"th", b"qq", b"e "):
        ngrams = int.from_bytes(context) * 256 + np.arange(256)
        assert np.exp2(
            -models.trees["en"].code_lengths(ngrams, 2)
        ).sum() == pytest.approx(1)


def test_learns_rare_bytes_in_large_sample_and_retains_their_documents(spark):
    # The order number and the licence line are synthetic test data.
    rare_texts = ["the 4096-7351-8820", "in the\nSPDX-License-Identifier: GPL-3.0"]
    texts = [generate_text(random.Random(3), 200_000), *rare_texts]
    docs_df = make_documents_df(spark, texts, lang=["en"] * 3).selectExpr(
        "doc_id", "text", "lang", "'web' AS source", "length(text) AS n_chars"
    )
    _, *retained_rows = collect_sorted_by_id(
        corpus_pipeline.keep_known_languages(spark, docs_df, "")
    )
    assert [row.text for row in retained_rows] == rare_texts
    _, order_number_row, _ = collect_sorted_by_id(
        language.identify_languages(docs_df, language.train_language_models(docs_df))
    )
    assert order_number_row.bits_per_byte == pytest.approx(
        reference_bits(texts, rare_texts[0], 4) / len(rare_texts[0])
    )


def test_scores_long_text_in_full_and_rejects_unknown_language(spark, labelled):
    rng = random.Random(2)
    texts = [
        generate_text(rng, 200_000, "en") + generate_text(rng, 400_000, "de"),
        "Съешь же ещё этих булок",
    ]
    long_row, unknown_lang_row = collect_sorted_by_id(
        language.identify_languages(
            make_documents_df(spark, texts), language.train_language_models(labelled)
        )
    )
    assert (long_row.lang_pred, long_row.accepted, unknown_lang_row.accepted) == (
        "de",
        True,
        False,
    )


def test_breaks_ties_alphabetically_and_accepts_prose_without_training_labels(spark):
    duplicates_df = make_documents_df(spark, ["same text"] * 2, lang=["b", "a"])
    assert {
        row[1:3]
        for row in collect_sorted_by_id(
            language.identify_languages(
                duplicates_df, language.train_language_models(duplicates_df)
            )
        )
    } == {("a", 0.5)}
    unlabelled_df = make_documents_df(spark, ["some text", "42"], lang=[None, None])
    rows = collect_sorted_by_id(
        language.identify_languages(
            unlabelled_df, language.train_language_models(unlabelled_df)
        )
    )
    assert [(row.lang_pred, row.accepted) for row in rows] == [
        ("und", True),
        ("und", False),
    ]
