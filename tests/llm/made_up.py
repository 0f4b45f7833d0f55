"""Small synthetic corpora for tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "en": "th he in er an re on at en nd the ing".split(),
    "de": "sch ung ein ich über keit zu ä ge ver pf ß".split(),
    "fr": "eau é que oi eux ment è ç ai le ê ou".split(),
}

# Unusual and deliberately malformed texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "x",
    "1234 5678 !?",
    "It's I'LL we'd don't. End., a!? b:;",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    "e\u0301 J\u030c \u0301x ΟΔΟΣ İstanbul ẞ ﬁ",
    "no\u00a0break\u2003em\u0085next\x1cfile\u2028line\x00nul",
    "日本語のテキスト 🙂🙂 עברית",
    "two  spaces   three \n indented\r\nwindows\r\n",
    "z" * 3000,
]


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate random words from the syllables of the given language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


LONG_TEXT = generate_text(random.Random(-99), 200_000)

_TEXT, _ID = pa.string(), pa.int64()
_SCHEMAS = {
    "documents": {
        "doc_id": _ID,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _ID,
    },
    "pages": {"page_id": _ID, "url": _TEXT, "html": _TEXT},
    "embeddings": {"vec_id": _ID, "embedding": pa.list_(pa.float32())},
}
# Column names that the operators also use internally.
_CONFLICTING_COLUMNS = (
    "count data host ids kept length line path rank row score start vector word".split()
)


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write each table to Parquet with the conflicting columns added, and return the directory."""
    for name, rows in tables.items():
        schema = pa.schema(_SCHEMAS[name] | dict.fromkeys(_CONFLICTING_COLUMNS, _TEXT))
        records = [
            dict(zip(schema.names, (*row, *_CONFLICTING_COLUMNS))) for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_documents_df(
    spark: SparkSession, texts: list[str | None], **columns: list
) -> DataFrame:
    """Build a documents DataFrame with up to three partitions; IDs start at 0 unless provided."""
    num_rows = len(texts)
    arrays = {
        "doc_id": pa.array(columns.get("doc_id", range(num_rows)), pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(columns.get("lang", ["en"] * num_rows), pa.string()),
        "source": pa.array(columns.get("source", ["web"] * num_rows), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(arrays)).coalesce(3)


def collect_sorted_by_id(df: DataFrame, key: str = "doc_id") -> list:
    """Collect the rows and sort them by the ``key`` column."""
    return sorted(df.collect(), key=lambda row: row[key])
