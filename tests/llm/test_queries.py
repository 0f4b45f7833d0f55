"""Test the built-in queries on sample tables, edge-case rows and empty tables."""

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest

from billgauge.llm import queries, statements
from billgauge.llm.tokenizer import BpeFile
from tests.comparing import assert_matches_sql, records, rows, table
from tests.llm.made_up import LONG_TEXT, write_corpus

NOTICE = "Released under the MIT License."

# Covers nulls in every column, duplicate rows, conflicting rows for ID 3, ties and very long text.
EDGE_CASE_ROWS = {
    "documents": [
        (None, "no id", "en", "web", 5),
        (0, None, None, None, None),
        (1, "", "en", "web", 0),
        *[(2, NOTICE, "en", None, None)] * 2,
        (3, "A lesser row.", None, "web", 13),
        (3, NOTICE, None, "web", 31),
        (4, LONG_TEXT, "en", "web", len(LONG_TEXT)),
    ],
    "pages": [
        (None, None, None),
        *[(1, "http://a.net/", "")] * 2,
        (2, "x://" + "a." * 10**5, ""),
    ],
    "embeddings": [
        *[(None, [9.0]), (50, None), (100, [None])],
        *[(0, [1.0]), (0, [1.0]), (1, [0.25]), (1, [0.5]), (2, [0.5])],
    ],
}
# Maps each query to a SQL select list and the full set of expected rows.
EDGE_CASE_EXPECTATIONS = {
    queries.token_round_trip: (
        "doc_id, least(n_tokens, 9)",
        enumerate([0, 0, 6, 6, 9]),
    ),
    queries.url_verdicts: (
        "page_id, rule",
        [(None, None), (1, "net/"), (1, "net/"), (2, None)],
    ),
    queries.repeated_substrings: (
        "doc_id, n_bytes - n_removed",
        enumerate([0, 0, 31, 31, len(LONG_TEXT)]),
    ),
    queries.deduplicated_lines: (
        "doc_id, text",
        enumerate([None, "", NOTICE, "", LONG_TEXT]),
    ),
    queries.predicted_languages: (
        "doc_id, lang_pred",
        enumerate(["und", "und", "en", "en", "en"]),
    ),
    queries.quality_verdicts: (
        "doc_id, kept",
        enumerate([False, False, False, False, True]),
    ),
    queries.nearest_vectors: ("*", [(0, 1, 1, 2**15), (0, 2, 2, 2**15)]),
    queries.near_duplicate_groups: ("doc_id, component_id", enumerate([0, 1, 2, 2, 4])),
    queries.packed_pieces: (
        "DISTINCT doc_id, least(doc_tokens, 9)",
        enumerate([1, 1, 7, 7, 9]),
    ),
    queries.document_licenses: (
        "doc_id, licenses",
        enumerate([[], [], ["MIT"], ["MIT"], []]),
    ),
}


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("odd"), **EDGE_CASE_ROWS)


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(EDGE_CASE_ROWS, [])
    )


@pytest.fixture(scope="module")
def tokenizer():
    return BpeFile.read(queries.TOKENIZER_FILE).tokenizer


@pytest.fixture(scope="module")
def sample_ids(sample_tables, tokenizer) -> dict[int, list[int]]:
    return {
        doc["doc_id"]: tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids
        for doc in table(sample_tables, "documents")
    }


@pytest.mark.parametrize("query", EDGE_CASE_EXPECTATIONS)
def test_handles_edge_case_rows_and_column_name_collisions(spark, odd_corpus, query):
    columns, expected = EDGE_CASE_EXPECTATIONS[query]
    result_df = spark.sql(
        f"SELECT {columns} FROM {{result}}", result=query(spark, odd_corpus)
    )
    assert rows(result_df) == sorted(expected, key=repr)


@pytest.mark.parametrize("query", EDGE_CASE_EXPECTATIONS)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, statements.URL_VERDICTS_SQL),
        (queries.quality_verdicts, statements.QUALITY_VERDICTS_SQL),
        (queries.nearest_vectors, statements.NEAREST_VECTORS_SQL),
        (queries.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_tables, query, statement):
    assert_matches_sql(query(spark, sample_tables), sample_tables, statement)


def test_token_round_trip_matches_reference_tokenizer(
    spark, sample_tables, tokenizer, sample_ids
):
    def compute_digests(ids: list[int]) -> tuple[str, ...]:
        payloads = (
            np.array(ids, "<u4"),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        return tuple(hashlib.sha256(payload).hexdigest() for payload in payloads)

    expected = [
        (doc_id, len(ids), *compute_digests(ids)) for doc_id, ids in sample_ids.items()
    ]
    assert sorted(rows(queries.token_round_trip(spark, sample_tables))) == sorted(
        expected
    )


def test_substring_dedup_threshold_counts_bytes_not_words(spark, tmp_path):
    at_threshold = LONG_TEXT[:400]
    too_short = LONG_TEXT[400:799]
    intra_doc = LONG_TEXT[800:1200]
    assert len(too_short.split()) > 50
    # Each case is (input text, number of removed spans, retained text).
    cases = [
        (f"1{at_threshold}1", 1, "11"),
        (f"2{at_threshold}2", 1, "22"),
        (f"{intra_doc}#{intra_doc}", 2, "#"),
        *(
            (text, 0, text)
            for text in (f"3{too_short}3", f"4{too_short}4", LONG_TEXT[1200:9000])
        ),
    ]
    docs = [
        (doc_id, text, "en", "web", len(text))
        for doc_id, (text, _, _) in enumerate(cases)
    ]
    result_df = queries.repeated_substrings(
        spark, write_corpus(tmp_path, documents=docs)
    )
    assert rows(result_df) == [
        (
            doc_id,
            len(text),
            len(text) - len(retained_text),
            n_spans,
            hashlib.sha256(retained_text.encode()).hexdigest(),
            retained_text,
        )
        for doc_id, (text, n_spans, retained_text) in enumerate(cases)
    ]


def test_substring_dedup_returns_retained_text_as_valid_utf8(spark, tmp_path):
    passage = LONG_TEXT[:500]
    # Each synthetic case is (input text, retained bytes, decoded text). The duplicate span ends
    # mid-character because ä and ö share their first UTF-8 byte.
    cases = [
        (f"{passage}ä one", b"\xa4 one", "\ufffd one"),
        (f"Grüße:{passage}ö two", "Grüße:".encode() + b"\xb6 two", "Grüße:\ufffd two"),
        (passage, b"", ""),
        ("Nur hier, für sich.", "Nur hier, für sich.".encode(), "Nur hier, für sich."),
        (None, b"", ""),
    ]
    docs = [
        (doc_id, text, "de", "web", None) for doc_id, (text, _, _) in enumerate(cases)
    ]
    result_df = queries.repeated_substrings(
        spark, write_corpus(tmp_path, documents=docs)
    )
    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "text",
    ]
    assert rows(
        result_df.selectExpr("doc_id", "kept_sha256", "text", "is_valid_utf8(text)")
    ) == [
        (doc_id, hashlib.sha256(retained_bytes).hexdigest(), decoded_text, True)
        for doc_id, (_, retained_bytes, decoded_text) in enumerate(cases)
    ]


def test_packing_includes_every_token_exactly_once(spark, sample_tables, sample_ids):
    pieces = records(queries.packed_pieces(spark, sample_tables))
    packed_counts, position = defaultdict(int), 0
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        doc_id, start, length, checksum, doc_tokens, *location = piece.values()
        ids = np.array([*sample_ids[doc_id], 1], "<u4")
        assert (start, doc_tokens, *location) == (
            packed_counts[doc_id],
            len(ids),
            *divmod(position, 2048),
        )
        assert checksum == zlib.crc32(ids[start : start + length])
        packed_counts[doc_id], position = start + length, position + length
    assert packed_counts == {doc_id: len(ids) + 1 for doc_id, ids in sample_ids.items()}


def test_language_id_is_accurate_on_held_out_documents(spark, sample_tables):
    labels = {doc["doc_id"]: doc["lang"] for doc in table(sample_tables, "documents")}
    predicted = records(queries.predicted_languages(spark, sample_tables))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in predicted
    )
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predicted
        if row["held_out"] and row["lang_pred"] != "und" and labels[row["doc_id"]]
    ]
    assert len(is_correct) > len(labels) / 8 and np.mean(is_correct) >= 0.97
