"""Test each pipeline stage on a synthetic corpus that exercises every stage."""

import random

import pytest

import corpus_pipeline
from billgauge.llm.corpus import DOCUMENT_COLUMNS
from billgauge.llm.queries import deduplicated_lines
from billgauge.sinks.tables import read_published
from billgauge.sources.tables import read_table
from tests.comparing import rows
from tests.llm.made_up import LONG_TEXT, generate_text, write_corpus

_RNG = random.Random(0)
CLEAN, BODY, PASSAGE, FOOTER, A, B, C, D = (
    generate_text(_RNG, n) for n in (90, 200, 51, 9, *[30] * 4)
)
TEXTS = [
    CLEAN,
    LONG_TEXT,
    f"{A}\n{FOOTER}",
    f"{B}\n{FOOTER}!",
    BODY,
    f"{BODY} and two more",
    f"{C}:{PASSAGE}.",
    f"{D};{PASSAGE}",
    CLEAN,
    "1234 5678",
    "",
    None,
]
DROPPED = "gone"
# Expected changes for each stage, keyed by index in TEXTS.
CHANGES = {
    "language_id": {9: DROPPED, 10: DROPPED, 11: DROPPED},
    "line_dedup": {3: B, 8: DROPPED},
    "minhash_near_dedup": {5: DROPPED, 8: DROPPED},
    "suffix_array_dedup": {
        0: DROPPED,
        4: DROPPED,
        5: " and two more",
        6: f"{C}:.",
        7: f"{D};",
        8: DROPPED,
    },
}


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    docs = [
        (doc_id, text, "en" if doc_id < 3 else None, None, text and len(text) or None)
        for doc_id, text in enumerate(TEXTS)
    ]
    edge_case_docs = [docs[2], (None, CLEAN, "en", "web", 1)]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=docs + edge_case_docs
    )


def expected_texts_after(changes: dict) -> dict:
    return {
        doc_id: text
        for doc_id, text in (dict(enumerate(TEXTS)) | changes).items()
        if text != DROPPED
    }


@pytest.mark.parametrize("name", CHANGES)
def test_stage_applies_only_expected_changes(spark, corpus, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, read_table(spark, corpus, "documents"), corpus)
    assert tuple(result_df.columns) == DOCUMENT_COLUMNS
    actual = sorted(rows(result_df, "doc_id", "text", "n_chars"))
    assert [row[:2] for row in actual] == list(
        expected_texts_after(CHANGES[name]).items()
    )
    assert all(n_chars == len(text) for _, text, n_chars in actual if text)


def test_short_lines_are_deduplicated_only_on_exact_match(spark, tmp_path):
    first_text = "And.\nSt.\nfifteen letters\nsixteen letters.\nthe other way up"
    retained_text = "Und.\nIt.\nfifteen letters.\nthe other way u"
    texts = [first_text, f"{retained_text}\nAnd.\nsixteen letters!"]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[(i, text, "en", "web", len(text)) for i, text in enumerate(texts)],
    )
    docs_df = read_table(spark, corpus_dir, "documents")
    stage_df = corpus_pipeline.drop_repeated_lines(spark, docs_df, corpus_dir)
    for result_df in (stage_df, deduplicated_lines(spark, corpus_dir)):
        assert dict(rows(result_df, "doc_id", "text")) == {
            0: first_text,
            1: retained_text,
        }


def test_pipeline_chains_stages_and_resumes_after_interruption(
    spark, corpus, tmp_path, monkeypatch
):
    def interrupt(*_args):
        raise InterruptedError

    *filter_stages, packing_stage = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*filter_stages, ("packing", interrupt)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, corpus, str(tmp_path))
    expected = expected_texts_after(
        dict.fromkeys([5, 8, 9, 10, 11], DROPPED) | {3: B, 6: f"{C}:.", 7: f"{D};"}
    )
    cleaned_df = read_published(spark, f"{tmp_path}/suffix_array_dedup")
    assert dict(rows(cleaned_df, "doc_id", "text")) == expected

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, interrupt) for name in CHANGES), packing_stage],
    )
    pieces_df = corpus_pipeline.run(spark, corpus, str(tmp_path))
    assert {doc_id for (doc_id,) in rows(pieces_df, "doc_id")} == expected.keys()


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, documents=[])).collect() == []
    )
