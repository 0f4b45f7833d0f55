"""Generate small input tables of edge-case rows. All rows, including corrupt ones, are synthetic.

Values are drawn from short lists so that ties, duplicates and collisions are common. The first
entry in each list of keys is a hot key.
"""

import gzip
import json
import random
from datetime import UTC, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from billgauge.sources.report_kinds import ALLOCATION, USAGE

TEXT = pa.string()
ID = pa.int64()
TIME = pa.timestamp("us", "UTC")


def _key_value_list_type(key_field: str, value_field: str) -> pa.DataType:
    return pa.list_(pa.struct({key_field: TEXT, value_field: TEXT}))


_LINE_FIELDS = {"line_id": ID, "report_file": TEXT}
SCHEMAS = {
    "usage_lines": _LINE_FIELDS
    | dict.fromkeys(
        [*USAGE.headers, "resource_id", "tag_team", "item_description"], TEXT
    )
    | {"account_id": ID, "usage_start": TIME, "usage_end": TIME},
    "alloc_lines": _LINE_FIELDS | dict.fromkeys(ALLOCATION.headers, TEXT),
    "billing_accounts": {"account_id": ID, "parent_id": ID, "account_name": TEXT},
    "report_queries": {"file_name": TEXT, "is_dir": pa.bool_(), "sql_text": TEXT},
    "bucket_objects": {"object_id": ID, "bucket_name": TEXT, "object_key": TEXT}
    | {"modified_at": TIME, "body": TEXT},
    "sync_states": {"bucket_name": TEXT, "body": TEXT},
    "report_manifests": {"manifest_id": ID, "bucket_name": TEXT, "manifest_key": TEXT}
    | {"modified_at": TIME, "body": TEXT},
    "report_chunks": {"bucket_name": TEXT, "object_key": TEXT, "body": pa.binary()},
    "gauge_rows": {
        "row_id": ID,
        "bucket_name": TEXT,
        "refreshed_at": TIME,
        "query_file": TEXT,
    }
    | {"cells": _key_value_list_type("column_name", "cell_text")},
    "scrape_series": {"series_id": ID, "bucket_name": TEXT, "metric_name": TEXT}
    | {"labels": _key_value_list_type("label_name", "label_value")},
    "scrape_samples": {"series_id": ID, "scraped_at": TIME}
    | {"sample_value": pa.float64(), "received_at": TIME},
    "report_files": {
        "file_id": ID,
        "bucket_name": TEXT,
        "object_key": TEXT,
        "completed_at": TIME,
    },
    "report_file_blocks": {"block_id": ID, "file_id": ID, "body": pa.binary()},
    "query_versions": {"version_id": ID, "query_dir": TEXT, "file_name": TEXT}
    | {"saved_at": TIME, "sql_text": TEXT},
}

POSITIVE = ["0.1", "0.2", "0.3", "1", " 2.5 ", ".5", "2.", "+4", "1E-2", "33.30", "1e2"]
NOT_POSITIVE = ["0", "-0.0", "-0.3", "-1.5"]
MALFORMED_NUMBERS = [
    "NaN",
    "Infinity",
    "1,25",
    "$3",
    "1d",
    "0x1p3",
    "\t1",
    "1\n",
    "1e",
    ".",
]
NON_NUMERIC_VALUES = [None, "", " ", *MALFORMED_NUMBERS]
EDGE_CASE_LABELS = [
    None,
    "",
    "A",
    " a",
    "0010",
    'a"b',
    "a\\n",
    "a\nb",
    "a,b",
    "é",
    "e\u0301",
    "😀",
    "～",
]
REPORTS = [
    f"2025{month:02}01000000-2025{month + 1:02}01000000.csv" for month in range(1, 7)
]
EDGE_CASE_REPORTS = [
    "20250115000000-20250120000000.csv",
    "20250310000000-20250301000000.csv",
    "20250601000000-20250625000000.csv",
    "20240229000000-20240229000000.csv",
]
INVALID_REPORT_KEYS = [
    "20250701000000-20250801000000.CSV",
    "20250701000000-20250801000000.csv.gz",
    "old/20250701000000-20250801000000.csv",
    "20250701000000-20250801000000 .csv",
    "20250701000000-20250801000000\n.csv",
    "20250701000000-20250931000000.csv",
    "20250701240000-20250801000000.csv",
    "20250701000060-20250801000000.csv",
    "a-b-c.csv",
    ".csv",
    "old/",
]
EPOCH = datetime(2025, 1, 1, tzinfo=UTC)


def make_arrow_table(table_name: str, rows) -> pa.Table:
    """Build the named input table from dicts or from tuples in schema order."""
    records = [
        row if isinstance(row, dict) else dict(zip(SCHEMAS[table_name], row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(SCHEMAS[table_name]))


def write_tables(folder: Path, **tables) -> str:
    """Write each table as a Parquet file in `folder` and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_rows(seed: int) -> dict[str, list]:
    """Generate randomly ordered rows for every table, keyed by table name."""
    generator = _TestDataGenerator(seed)
    tables = {name: list(getattr(generator, name)()) for name in SCHEMAS}
    return {name: generator.sample(rows, len(rows)) for name, rows in tables.items()}


class _TestDataGenerator(random.Random):
    def sometimes(self, alternatives: list, default, probability: float = 0.1):
        return self.choice(alternatives) if self.random() < probability else default

    def hot(self, keys):
        return self.sometimes([keys[0]], self.choice(keys), 1 / 3)

    def label(self, *common_values: str):
        return self.sometimes(EDGE_CASE_LABELS, self.hot(common_values), 0.06)

    def number(self):
        return self.sometimes(
            NON_NUMERIC_VALUES + NOT_POSITIVE, self.choice(POSITIVE), 0.25
        )

    def with_copies(self, row):
        return [row] * self.sometimes([2, 5], 1)

    def usage_cells(self) -> dict:
        return {
            "bill_start": self.label("jan", "jan-"),
            "bill_end": self.label("feb", "-feb"),
            "product_name": self.label("Container Hosts", "Vault"),
            "operation": self.label("run"),
            "item_type": self.label("Usage", "Tax"),
            "usage_type": self.label("small", "large"),
            "pricing_unit": self.label("Hrs"),
            "usage_amount": self.number(),
            "unblended_cost": self.number(),
            "currency_code": self.sometimes([None, "EUR"], "USD"),
        }

    def allocation_cells(self) -> dict:
        start = EPOCH + timedelta(hours=6 * self.randrange(60))
        end = start + timedelta(
            hours=self.sometimes([-6, 0, 7, 400], self.choice([6, 24]))
        )
        invalid_times = [
            None,
            "",
            "2025-02-30T00:00:00Z",
            "2025-01-01 00:00:00",
            "2025-1-1T00:00:00Z",
        ]
        return {
            "window_start": self.sometimes(
                invalid_times, f"{start:%Y-%m-%dT%H:%M:%SZ}", 0.05
            ),
            "window_end": self.sometimes(
                invalid_times, f"{end:%Y-%m-%dT%H:%M:%SZ}", 0.05
            ),
            "alloc_name": self.label(*(f"job{n}" for n in range(120))),
            "operation": self.label("serve"),
            "alloc_type": self.label("pod", "idle", "Idle"),
            **{name: self.number() for name in ALLOCATION.numeric},
        }

    def document(self, report_kind) -> str:
        def format_cell(text):
            skip_quoting = text and not set(text) & set('",\n') and self.random() < 0.9
            return (
                (text or "")
                if skip_quoting or text is None
                else '"' + text.replace('"', '""') + '"'
            )

        columns = [item for item in report_kind.headers.items() if self.random() < 0.97]
        extras = [
            ("extra", "gpuCost"),
            ("extra", ""),
            ("extra", "Name"),
            ("extra", columns[-1][1]),
        ]
        columns = self.sometimes([columns + extras, columns[::-1]], columns, 0.4)
        records = [",".join(format_cell(header) for _, header in columns)]
        for _ in range(self.randrange(12)):
            cells = (
                self.usage_cells() if report_kind is USAGE else self.allocation_cells()
            )
            record = ",".join(format_cell(cells.get(name, "7")) for name, _ in columns)
            records += self.with_copies(
                self.sometimes([f"{record},", "1,2", " ", ""], record)
            )
        eol = self.choice(["\n", "\r\n"])
        return (
            self.sometimes(["\ufeff", eol], "", 0.3)
            + eol.join(records)
            + self.choice([eol, ""])
        )

    def usage_lines(self):
        cells = {}
        for line_id in range(2500):
            if not cells or self.random() < 0.9:
                start = EPOCH + timedelta(hours=6 * self.randrange(360))
                hours = self.sometimes([-1, 0, 300], self.choice([1, 6]), 0.03)
                end = start + timedelta(hours=hours)
                cells = self.usage_cells() | {
                    "account_id": self.sometimes([None, 999], self.hot(range(30))),
                    "resource_id": self.label(*(f"disk{n}" for n in range(25))),
                    "usage_start": self.sometimes([None], start, 0.03),
                    "usage_end": self.sometimes([None], end, 0.03),
                    "tag_team": self.choice(
                        [None, None, "", " ", "ops", " OPS ", "ÉQUIPE", "\tx"]
                    ),
                }
            report = self.choice([*REPORTS[:3], "1/x", ""])
            yield cells | {"line_id": line_id, "report_file": report}

    def alloc_lines(self):
        cells = {}
        for line_id in range(1200):
            cells = (
                self.allocation_cells() if not cells or self.random() < 0.8 else cells
            )
            yield cells | {"line_id": line_id, "report_file": self.choice(REPORTS)}
        yield {"line_id": -1, "report_file": EDGE_CASE_REPORTS[0]}

    def billing_accounts(self):
        cycles_and_roots = {
            0: None,
            12: 777,
            13: 13,
            14: 15,
            15: 16,
            16: 17,
            17: 18,
            18: 14,
        }
        for account_id in range(40):
            parent_id = (
                account_id - 1 if account_id < 12 else self.randrange(account_id)
            )
            yield account_id, cycles_and_roots.get(account_id, parent_id), self.label(
                "finance"
            )

    def report_queries(self):
        cost_expr = "sum(unblended_cost) AS metric_cost"
        from_clause = "FROM `report-current.csv`"
        labels = "product_name, account_id"
        yield "B.sql", False, f"SELECT {labels}, {cost_expr} {from_clause} GROUP BY ALL"
        yield "a", False, f"SELECT account_id, 'Vault' AS product_name, {cost_expr} {from_clause} GROUP BY 1"
        yield "c.sql", False, f"SELECT operation, {cost_expr} {from_clause} GROUP BY ALL"
        yield "d", True, None
        yield "e.sql", False, (
            "SELECT resource_id, usage_amount AS metric_last FROM `report-2.csv` ORDER BY line_id"
        )
        yield "f.txt", False, "not a query"
        yield "g.sql", False, f"SELECT count(*) AS metric_never {from_clause}"

    def bucket_objects(self):
        for object_id in range(260):
            bucket = self.hot(range(30))
            report_kind = self.sometimes(
                [USAGE], ALLOCATION if bucket % 3 < 2 else USAGE
            )
            yield from self.with_copies(
                (
                    object_id,
                    f"bucket{bucket}",
                    self.sometimes(
                        INVALID_REPORT_KEYS,
                        self.choice(REPORTS + EDGE_CASE_REPORTS),
                        0.2,
                    ),
                    EPOCH + timedelta(hours=self.randrange(4)),
                    self.sometimes(
                        [None, "", "\n\n", "x\n1"], self.document(report_kind), 0.15
                    ),
                )
            )

    def sync_states(self):
        corrupt_states = [
            '{"version": "1", "reportLast',
            "",
            "null",
            "[{}]",
            "{} {}",
            '{"version": 1}',
            '{"reportLastModified": []}',
            '{"reportLastModified": {"a": 5}}',
            '{"reportLastModified": {"a": "soon"}}',
            '{"BillingPeriod": [1]}',
        ]
        timestamps = [
            None,
            "0001-01-01T00:00:00Z",
            "2025-01-01T02:00:00Z",
            "2025-01-01T01:59:59.9999999Z",
            "2025-01-01T03:30:00+02:00",
        ]
        periods = [key.removesuffix(".csv") for key in REPORTS + EDGE_CASE_REPORTS] + [
            "a-b"
        ]
        for bucket in [*range(25), 50, 51]:
            state = {
                "version": "1",
                "reportLastModified": {
                    p: self.choice(timestamps) for p in self.sample(periods, 5)
                },
                "BillingPeriod": sorted(self.sample(periods, self.sometimes([0], 2))),
            }
            state = {
                k: self.sometimes([None], v)
                for k, v in state.items()
                if self.random() < 0.95
            }
            yield f"bucket{bucket}", json.dumps(state | {"other": [1]})
        yield from ((f"bucket{27 + n}", body) for n, body in enumerate(corrupt_states))

    def report_manifests(self):
        edge_case_overrides = [
            {"contentType": "TEXT/CSV"},
            {"contentType": None},
            {"bucket": "other"},
            {"reportKeys": []},
            {"reportKeys": None},
            {"reportKeys": ["/chunk1", None]},
            {"reportKeys": "/chunk1"},
            {"assemblyId": 7},
            {"assemblyId": None},
            {"billingPeriod": "june"},
            {"billingPeriod": {"start": 1}},
            {"billingPeriod": None},
        ]
        for manifest_id in range(150):
            bucket = f"bucket{self.hot(range(6))}"
            manifest = {
                "assemblyId": f"assembly{manifest_id}",
                "contentType": "text/csv",
                "billingPeriod": {"start": "may", "end": "june"},
                "bucket": bucket,
                "reportKeys": [
                    f"/chunk{self.randrange(9)}" for _ in range(self.randint(1, 3))
                ],
            }
            body = json.dumps(manifest | self.sometimes(edge_case_overrides, {}, 0.4))
            key = f"/report{self.randrange(12)}"
            modified_at = EPOCH + timedelta(hours=self.randrange(2))
            yield manifest_id, bucket, key, modified_at, self.sometimes(
                [body[:-9]], body, 0.05
            )

    def report_chunks(self):
        for bucket in range(6):
            for chunk in range(8):
                compressed = gzip.compress(
                    self.sometimes([""], self.document(USAGE)).encode()
                )
                corrupt_bodies = [compressed[:-3], compressed[:20], b"", b"plain"]
                yield f"bucket{bucket}", f"/chunk{chunk}", self.sometimes(
                    corrupt_bodies, compressed
                )

    def gauge_rows(self):
        edge_case_schemas = [
            [],
            ["team"],
            ["metric_lines"],
            ["metric_", "Metric_cost"],
            ["Team", "zone", "metric_cost"],
            ["team", "team1", "metric_cost", "metric_other"],
            ["team", "team1", "metric_other"],
            ["team", "team", "metric_cost"],
            *(
                [name, "metric_cost"]
                for name in (None, "", "1a", "a b", "é", "a\n", "metric_-")
            ),
        ]
        for row_id in range(900):
            default_schema = ["team", "zone", "metric_cost", "metric_amount"]
            columns = self.sometimes(edge_case_schemas, default_schema, 0.3)
            cells = [
                (
                    name,
                    (
                        self.number()
                        if str(name).startswith("metric_")
                        else self.label("a", "b")
                    ),
                )
                for name in self.sometimes([columns[::-1]], columns, 0.3)
            ]
            refreshed_at = EPOCH + timedelta(minutes=10 * self.randrange(5))
            bucket = f"bucket{self.hot(range(8))}"
            query_file = self.choice(["a.sql", "B.sql", "c"])
            yield from self.with_copies(
                (row_id, bucket, refreshed_at, query_file, cells)
            )

    def scrape_series(self):
        for series_id in range(60):
            names = self.choices(
                ["product", "product", "zone", "zone1", "", None], k=series_id % 4
            )
            bucket = self.hot(["bucket0", "bucket1", "", "../é" * 99])
            labels = [(name, self.label("a", "b")) for name in names]
            yield series_id, bucket, self.choice(["cost", "cost_total", "Cost"]), labels

    def scrape_samples(self):
        invalid_values = [None, float("nan"), float("inf"), float("-inf")]
        for _ in range(2500):
            midnight = EPOCH + timedelta(days=self.choice([-20100, 0, 1, 2, 5]))
            jitter = timedelta(seconds=self.sometimes([1e-6, -120, -121, 17], 0))
            scraped_at = (
                midnight + timedelta(minutes=5 * self.randint(-14, 14)) + jitter
            )
            value = self.sometimes(
                invalid_values, self.hot([1.5, 0.0, -2.0, 0.1, 0.3, 1e3])
            )
            received_at = scraped_at + timedelta(hours=self.randrange(2))
            yield from self.with_copies(
                (self.hot(range(5, 65)), scraped_at, value, received_at)
            )

    def report_files(self):
        def days_after_epoch(days: float) -> datetime:
            return EPOCH + timedelta(days)

        yield 0, "../odd name", REPORTS[3], days_after_epoch(100)
        yield 1, "../odd name", REPORTS[4], days_after_epoch(130)
        yield 2, "../odd name", REPORTS[4], days_after_epoch(140.001)
        yield 3, "../odd name", REPORTS[5], None
        yield 4, "../odd name", INVALID_REPORT_KEYS[5], days_after_epoch(100)
        yield 5, "young", REPORTS[5], days_after_epoch(175)

    def report_file_blocks(self):
        for file_id in range(5):
            data = (self.document(ALLOCATION) + '\n5" disk').encode()
            split_offsets = sorted(
                {1, 2, *self.sample(range(len(data)), len(data) // 20)}
            )
            for start, end in zip([0, *split_offsets], [*split_offsets, len(data)]):
                yield 100_000 * file_id + start + end, file_id, data[start:end]

    def query_versions(self):
        from_current = "from `report-current.csv`"
        from_previous = "from `report-1.csv`"
        peak_expr = "max(`cpuCost`) as metric_peak"
        versions = [
            ("a", 0, f"select count(*) as metric_lines {from_current}"),
            (
                "b",
                0,
                f"select coalesce(`name`, 0) as `who`, {peak_expr} {from_current} group by 1",
            ),
            (
                "c",
                0,
                f"select count(*) as metric_before {from_previous} where `pvCost` != ''",
            ),
            ("a1", 125, "not a query"),
            ("a1", 135, None),
            (
                "b",
                150,
                f"select `type` as `kind`, {peak_expr} {from_current} where `cpuCost` > 0 group by 1",
            ),
        ]
        query_dirs = ["../odd name", "young", "shared-usage", "shared-allocation"]
        for version_id, (query_dir, (name, day, sql)) in enumerate(
            product(query_dirs, versions)
        ):
            yield version_id, query_dir, name, EPOCH + timedelta(day), sql
