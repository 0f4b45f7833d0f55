import gzip
import random

import pyarrow as pa
import pytest
from billgauge.sources import compression
from tests.brute_force import parse_csv
from tests.comparing import records, rows


def write(path, content: str | bytes) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(path)


def make_dirty_report(extra_cells: list[str]) -> str:
    rng = random.Random(5)
    cells = ["", '""', "0010", '"a,b"', '"say ""é"""', '5" disk', 'a""', *extra_cells]
    lines = [
        ",".join(rng.choices(cells, k=rng.choice([3, 3, 3, 2, 0]))) for _ in range(90)
    ]
    return '\N{BYTE ORDER MARK}"a/b","c.d",e\r\n' + "\r\n".join(lines)


MULTILINE_CELLS = [
    '"a\nb"',
    '"\r\n\r\n,""\n"',
    '"x' + "\n" * 300 + '"',
    '"\n"',
    '",\n1,2,3\n,"',
]


def test_only_complete_gzip_data_is_decompressed(spark):
    # The corrupt payloads are synthetic test data.
    gzipped = gzip.compress("é".encode())
    cases = {
        gzipped: "é",
        gzipped * 2: "éé",
        gzipped[:-1]: None,
        b"": None,
        gzipped * 3: "ééé",
    }
    input_df = spark.createDataFrame(
        pa.table({"given": list(cases), "body": list(cases)})
    )
    assert (
        dict(rows(compression.gunzip_csv(input_df.coalesce(1), 2), "given", "body"))
        == cases
    )


def test_decompression_splits_large_chunk_on_record_boundaries(spark):
    text = make_dirty_report(MULTILINE_CELLS)
    input_df = spark.createDataFrame(
        pa.table({"id": [1], "body": [gzip.compress(text.encode())]})
    )
    pieces = [
        row.body
        for row in compression.gunzip_csv(input_df, 100).orderBy("piece").collect()
    ]
    assert max(map(len, pieces)) < len(text) / 4
    assert [record for piece in pieces for record in parse_csv(piece)[1]] == parse_csv(
        text
    )[1]
