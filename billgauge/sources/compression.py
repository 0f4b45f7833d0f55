"""Decompression of gzipped CSV in a binary column, for which Spark has no built-in function."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# The Python worker emits text in chunks of about this size, regardless of the compression ratio.
CHARACTERS_PER_CHUNK = 4 * 2**20

# Matches one record and its line terminator. Quoting can only begin at the start of a field.
_RECORD = r'(?:[^"\n]++|(?<![^,\n])"(?:[^"]++|"")*+"|(?<=[^,\n])")*+\n'
_HEADER = re.compile(rf"(?:\r?\n)*+{_RECORD}")
_WHOLE_RECORDS = re.compile(f"(?:{_RECORD})*+")


def gunzip_csv(df: DataFrame, chunk_size: int = CHARACTERS_PER_CHUNK) -> DataFrame:
    """Stream-decompress each ``body`` into one row per chunk, with a zero-based ``piece`` index.

    Each chunk is a standalone CSV document with the header and complete records. Empty, truncated
    or corrupt input ends with a null ``body``, and callers must discard its earlier chunks.

    The helpers are nested so they are pickled by value and executors do not need this package.
    """

    def iter_csv_chunks(compressed: bytes | None) -> Iterator[str | None]:
        header, buffer = "", ""
        try:
            with gzip.open(
                io.BytesIO(compressed), "rt", 9, "utf-8-sig", "replace", ""
            ) as stream:
                buffer = stream.read(chunk_size)
                while next_block := stream.read(max(chunk_size, len(buffer) // 2)):
                    if header_or_match := header or _HEADER.match(buffer):
                        end = _WHOLE_RECORDS.match(buffer).end()
                        yield header + buffer[:end]
                        header, buffer = header or header_or_match[0], buffer[end:]
                    buffer += next_block
        except (EOFError, gzip.BadGzipFile, zlib.error):
            compressed = None
        yield header + buffer if compressed else None

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns("body")
            chunks = []
            buffered_chars = 0
            for row_index, compressed in enumerate(batch["body"]):
                for chunk_index, text in enumerate(iter_csv_chunks(compressed.as_py())):
                    if buffered_chars >= chunk_size:
                        yield build_batch(passthrough, *zip(*chunks))
                        chunks, buffered_chars = [], 0
                    chunks.append((row_index, chunk_index, text))
                    buffered_chars += len(text or "")
            yield build_batch(passthrough, *zip(*chunks))

    def build_batch(
        passthrough: pa.RecordBatch, row_indices, chunk_indices, texts
    ) -> pa.RecordBatch:
        indexed_batch = passthrough.take(list(row_indices)).append_column(
            "piece", pa.array(chunk_indices, pa.int32())
        )
        return indexed_batch.append_column("body", pa.array(texts, pa.string()))

    template_df = df.drop("body").selectExpr(
        "*", "int(NULL) AS piece", "string(NULL) AS body"
    )
    return df.mapInArrow(decompress_batches, template_df.schema)
