"""Naive Python reference implementations of the queries SQL cannot express, with matching names."""

import gzip
import json
import re
import sqlite3
import statistics
import zlib
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from fractions import Fraction
from functools import cache

import duckdb
import pyarrow as pa

from billgauge.plans.defaults import FIRST_REFRESH, NOW
from billgauge.sources.report_kinds import ALLOCATION, USAGE, detect_report_kind
from tests import report_sql_by_hand
from tests.comparing import table

COMPONENTS = [
    ("cpu", "cpuCost", "cpuEfficiency"),
    ("ram", "ramCost", "ramEfficiency"),
    ("network", "networkCost", None),
    ("load_balancer", "loadBalancerCost", None),
    ("pv", "pvCost", None),
]


def number(text) -> Fraction | None:
    is_number = re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text or ""
    )
    return Fraction(text) if is_number else None


def parse_charge(text) -> Fraction:
    return max(number(text) or Fraction(), Fraction())


def group_rows(rows, *key_columns: str) -> dict[tuple, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row)
    return groups


@cache
def charged_lines(folder: str) -> list[dict]:
    """Return the usage lines with a positive cost, adding ``cost`` and ``day`` fields."""
    return [
        line | {"cost": cost, "day": line["usage_start"] and line["usage_start"].date()}
        for line in table(folder, "usage_lines")
        if (cost := parse_charge(line["unblended_cost"]))
    ]


def parse_csv(body: str | None) -> tuple[list[str], list[dict | None]]:
    """Return the header and the records keyed by column name; malformed records are ``None``."""
    text = (body or "").removeprefix("\ufeff") + "\n"
    rows, cells, cell, in_quotes, quoted = [], [], None, False, False
    for pos, character in enumerate(text):
        quoted = character == '"' if cell is None else quoted
        if character == '"' and quoted:
            in_quotes = not in_quotes
            cell = (cell or "") + ('"' if in_quotes and cell is not None else "")
        elif in_quotes or (character not in ",\n" and text[pos : pos + 2] != "\r\n"):
            cell = (cell or "") + character
        elif character != "\r":
            cells, cell = [*cells, cell], None
            if character == "\n":
                rows += [cells] if cells != [None] else []
                cells = []
    header = [name or "" for name in rows[0]] if rows else []
    validated_rows = (row if len(row) == len(header) else None for row in rows[1:])
    return header, [
        row and dict(zip(header[::-1], row[::-1])) for row in validated_rows
    ]


def parse_valid_records(body: str | None) -> list[dict]:
    return [record for record in parse_csv(body)[1] if record]


def cost_of(body: str | None) -> Fraction:
    cells = (item for record in parse_valid_records(body) for item in record.items())
    return sum(
        (parse_charge(text) for name, text in cells if name.endswith("Cost")),
        Fraction(),
    )


def period_end(period) -> datetime | None:
    if not re.fullmatch("[0-9]{14}-[0-9]{14}", period or ""):
        return None
    try:
        return [datetime.fromisoformat(f"{t[:8]}T{t[8:]}Z") for t in period.split("-")][
            1
        ]
    except ValueError:
        return None


def buckets(folder: str) -> dict[str, dict[str, list[dict]]]:
    """Group deduplicated uploads by bucket and period, with periods and uploads oldest first."""
    by_bucket = defaultdict(dict)
    uploads = {
        row["object_id"]: row for row in table(folder, "bucket_objects")
    }.values()
    for row in sorted(
        uploads, key=lambda r: (r["object_key"], r["modified_at"], r["object_id"])
    ):
        if row["object_key"].endswith(".csv") and period_end(row["object_key"][:-4]):
            by_bucket[row["bucket_name"]].setdefault(row["object_key"][:-4], []).append(
                row
            )
    return by_bucket


def reports(folder: str):
    for bucket, periods in buckets(folder).items():
        yield from (
            (bucket, f"{period}.csv", uploads) for period, uploads in periods.items()
        )


def parse_typed_json(body: str, shape: dict) -> dict | None:
    """Parse a JSON object and drop its null fields; return ``None`` unless it matches ``shape``."""

    def matches_schema(value, schema) -> bool:
        if value is None or schema is str:
            return value is None or isinstance(value, str)
        if isinstance(schema, list):
            return isinstance(value, list) and all(
                matches_schema(item, schema[0]) for item in value
            )
        return isinstance(value, dict) and all(
            matches_schema(value.get(k), schema[k]) for k in schema
        )

    try:
        document = json.loads(body)
    except ValueError:
        return None
    if document is None or not matches_schema(document, shape):
        return None
    return {name: value for name, value in document.items() if value is not None}


def states(folder: str) -> dict[str, tuple[dict, list] | None]:
    """Map each bucket to its fetch times and saved periods, or ``None`` if its state is invalid."""

    def parse_state(body: str):
        state = parse_typed_json(
            body, {"version": str, "reportLastModified": {}, "BillingPeriod": [str]}
        )
        try:
            raw_times = state.get("reportLastModified", {}).items()
            times = {
                p: None if t is None else datetime.fromisoformat(t)
                for p, t in raw_times
            }
        except (AttributeError, TypeError, ValueError):
            return None
        fetch_times = {
            p: t.astimezone(UTC) if t and t.year > 1 else None for p, t in times.items()
        }
        return fetch_times, state.get("BillingPeriod", [])

    return {
        row["bucket_name"]: parse_state(row["body"])
        for row in table(folder, "sync_states")
    }


def _sum_by_series(entries) -> dict[tuple, tuple]:
    amounts = defaultdict(list)
    costs = defaultdict(Fraction)
    for (start, end, *labels), amount, cost in entries:
        if cost and None not in (start, end, *labels):
            key = (start, f"{start}-{end}", *labels)
            costs[key] += cost
            amounts[key] += [] if amount is None else [amount]
    return {
        key[1:]: (sum(amounts[key]), costs[key])
        for key in sorted(costs)
        if amounts[key]
    }


def allocation_series(body: str | None) -> dict[tuple, tuple]:
    return _sum_by_series(
        (
            (
                *map(record.get, ("start", "end", "name", "operation", "type")),
                usage_type,
            ),
            number(record.get(efficiency_column)) if efficiency_column else Fraction(),
            parse_charge(record.get(cost_column)),
        )
        for record in parse_valid_records(body)
        for usage_type, cost_column, efficiency_column in COMPONENTS
    )


def usage_series(body: str | None) -> dict[tuple, tuple]:
    label_columns = [
        header for name, header in USAGE.headers.items() if name not in USAGE.numeric
    ]
    return _sum_by_series(
        (
            tuple(map(record.get, label_columns)),
            number(record.get("lineItem/UsageAmount")),
            parse_charge(record.get("lineItem/UnblendedCost")),
        )
        for record in parse_valid_records(body)
    )


def _current_gauges(folder: str, build_series):
    for bucket, periods in buckets(folder).items():
        for labels, values in build_series(periods[max(periods)][-1]["body"]).items():
            for name, value in zip(("amount", "cost"), values):
                yield bucket, f"billing_report_{name}", *labels, value


def alloc_startup_export(folder: str):
    for *head, name, operation, kind, usage, value in _current_gauges(
        folder, allocation_series
    ):
        yield *head, name, name, operation, kind, name, usage, "0", "USD", value


def usage_startup_export(folder: str):
    return _current_gauges(folder, usage_series)


def stream_report_refresh(folder: str):
    snapshot = {}
    for bucket, key, uploads in reports(folder):
        for labels, values in allocation_series(uploads[0]["body"]).items():
            snapshot[bucket, *labels] = (*values, key)
    return (series + values for series, values in snapshot.items())


def stream_ingest_once(folder: str):
    latest_keys = {bucket: key for bucket, key, _ in reports(folder)}
    for bucket, key, (first, *reuploads) in reports(folder):
        records = parse_csv(first["body"])[1]
        counts = len(reuploads), len(records) - records.count(None), records.count(None)
        yield bucket, key, first["object_id"], first[
            "modified_at"
        ], *counts, key == latest_keys[bucket]


def alloc_csv_ingest(folder: str):
    for bucket, key, uploads in reports(folder):
        header, records = parse_csv(uploads[-1]["body"])
        for record_no, record in enumerate(records, 1):
            if record and {"start", "end", "name"} <= set(header):
                cells = [record.get(name) for name in ALLOCATION.headers.values()]
                yield bucket, key, record_no, *cells[:5], *map(number, cells[5:])


def report_header_drift(folder: str):
    previous_headers = {}
    for bucket, key, uploads in reports(folder):
        header, records = parse_csv(uploads[-1]["body"])
        (min_overlap, _, _), (max_overlap, kind, schema) = sorted(
            (len({*k.headers.values()} & {*header}), k.name, {*k.headers.values()})
            for k in (ALLOCATION, USAGE)
        )
        missing = schema - {*header}
        extra = {*header} - {*schema, ""}
        column_diff = ",".join(sorted(missing)), ",".join(sorted(extra))
        drift = (
            (kind, *column_diff)
            if max_overlap > min_overlap
            else ("unknown", None, None)
        )
        changed = (
            header != previous_headers[bucket] if bucket in previous_headers else None
        )
        previous_headers[bucket] = header
        malformed_count = records.count(None)
        yield bucket, key, *drift, changed, len(
            records
        ) - malformed_count, malformed_count


def republished_reload(folder: str):
    for bucket, key, uploads in reports(folder):
        ids, bodies = (
            [uploads[0][name], uploads[-1][name]] for name in ("object_id", "body")
        )
        if len(uploads) > 1:
            totals = [
                *(len(parse_valid_records(body)) for body in bodies),
                *map(cost_of, bodies),
            ]
            yield bucket, key, len(uploads), *ids, bodies[0] != bodies[1], *totals


def report_sync(folder: str):
    bucket_uploads = buckets(folder)
    sync_states = states(folder)
    for bucket in {*bucket_uploads, *sync_states}:
        if state := sync_states.get(bucket, ({}, [])):
            fetch_times = state[0]
            recent_periods = sorted(bucket_uploads[bucket])[-3:]
            for period, saved_time in fetch_times.items():
                fetched_at = saved_time or (
                    NOW if [period] == recent_periods[-1:] else None
                )
                yield bucket, period, period in recent_periods, "keep", None, fetched_at
            for period in {*recent_periods} - {*fetch_times}:
                yield bucket, period, True, "fetch", bucket_uploads[bucket][period][-1][
                    "object_id"
                ], NOW


def scrape_refresh(folder: str):
    bucket_uploads = buckets(folder)
    for bucket, state in states(folder).items():
        if not state or not state[1]:
            continue
        fetch_times, saved_period = state[0], state[1][-1]
        if not period_end(saved_period):
            yield bucket, saved_period, "malformed", None, None, None, None
            continue
        past_due = period_end(saved_period) < NOW
        current_period = (
            max(bucket_uploads[bucket], default=saved_period)
            if past_due
            else saved_period
        )
        action, upload_index = (
            ("keep", 0) if current_period in fetch_times else ("fetch", -1)
        )
        upload = bucket_uploads[bucket].get(current_period, [None])[upload_index]
        load_summary = (
            (upload["object_id"], cost_of(upload["body"])) if upload else (None, None)
        )
        yield bucket, saved_period, action, past_due, current_period, *load_summary


def sync_state_audit(folder: str):
    bucket_uploads = buckets(folder)
    for bucket, state in states(folder).items():
        if not state:
            continue
        fetch_times, period_uploads = state[0], bucket_uploads[bucket]
        for period in {*fetch_times, *period_uploads}:
            fetched_at = fetch_times.get(period)
            uploaded_at = (
                period_uploads[period][-1]["modified_at"]
                if period in period_uploads
                else None
            )
            conditions = {
                "vanished": not uploaded_at,
                "republished": uploaded_at and fetched_at and uploaded_at > fetched_at,
                "in_sync": period in fetch_times,
                "missed": any(
                    other > period for other in {*fetch_times} & {*period_uploads}
                ),
                "pending": True,
            }
            yield bucket, period, fetched_at, uploaded_at, next(
                filter(conditions.get, conditions)
            )


def _validate_manifests(folder: str):
    schema = dict.fromkeys(["assemblyId", "compression", "contentType", "bucket"], str)
    schema |= {"billingPeriod": {"start": str, "end": str}, "reportKeys": [str]}
    for rows in group_rows(
        table(folder, "report_manifests"), "bucket_name", "manifest_key"
    ).values():
        latest = max(rows, key=lambda row: (row["modified_at"], row["manifest_id"]))
        for row in rows:
            manifest = parse_typed_json(row["body"], schema)
            fields = manifest or {}
            conditions = {
                "unreadable": manifest is None,
                "content_type": fields.get("contentType") != "text/csv",
                "bucket": fields.get("bucket") != row["bucket_name"],
                "no_keys": not fields.get("reportKeys"),
                "ok": True,
            }
            yield row, fields, next(filter(conditions.get, conditions)), row is latest


def manifest_checks(folder: str):
    chunks = group_rows(table(folder, "report_chunks"), "bucket_name", "object_key")
    for row, fields, status, is_latest in _validate_manifests(folder):
        keys, period = {*fields.get("reportKeys", [])} - {None}, fields.get(
            "billingPeriod", {}
        )
        missing_count = sum((row["bucket_name"], key) not in chunks for key in keys)
        metadata = (
            fields.get("assemblyId"),
            period.get("start"),
            period.get("end"),
            len(keys),
            missing_count,
        )
        output_values = [None] * 5 if status == "unreadable" else metadata
        yield row["manifest_id"], status, *output_values, is_latest


def _load_manifest_reports(folder: str):
    chunks = group_rows(table(folder, "report_chunks"), "bucket_name", "object_key")
    for row, fields, status, is_latest in _validate_manifests(folder):
        if status != "ok" or not is_latest:
            continue
        try:
            compressed = [
                chunks[row["bucket_name"], key][0]["body"]
                for key in {*fields["reportKeys"]}
            ]
            texts = [gzip.decompress(body or b"empty").decode() for body in compressed]
        except (IndexError, EOFError, OSError, zlib.error):
            continue
        yield row, fields, texts


def manifest_report_load(folder: str):
    for row, fields, texts in _load_manifest_reports(folder):
        costs = defaultdict(list)
        for record in (
            record for text in texts for record in parse_valid_records(text)
        ):
            if cost := parse_charge(record.get("lineItem/UnblendedCost")):
                labels = record.get("product/ProductName"), record.get(
                    "lineItem/CurrencyCode"
                )
                costs[labels].append(cost)
        report = row["bucket_name"], row["manifest_key"], fields.get("assemblyId")
        yield from (
            (*report, *labels, len(group), sum(group))
            for labels, group in costs.items()
        )


def format_labels(pairs) -> str:
    escapes = str.maketrans({"\\": r"\\", '"': r"\"", "\n": r"\n"})
    return ",".join(
        f'{name}="{value.translate(escapes)}"' for name, value in sorted(pairs)
    )


def expected_exposition_lines(folder: str):
    """Yield the bucket, line number, line prefix and value for each text exposition line."""
    samples = table(folder, "scrape_samples")
    finite_samples = [
        s
        for s in samples
        if s["sample_value"] is not None and s["sample_value"] * 0 == 0
    ]
    finite_samples.sort(
        key=lambda s: (s["scraped_at"], NOW - s["received_at"], s["sample_value"])
    )
    latest_values = {
        sample["series_id"]: sample["sample_value"] for sample in finite_samples
    }
    for (bucket,), series_rows in group_rows(
        table(folder, "scrape_series"), "bucket_name"
    ).items():
        lines = set()
        for series in (row for row in series_rows if row["series_id"] in latest_values):
            metric = series["metric_name"]
            series_id = series["series_id"]
            labels = format_labels(
                [cell or "" for cell in pair.values()] for pair in series["labels"]
            )
            prefix = f"{metric}{{{labels}}}" if labels else metric
            lines.add((metric, 0, f"# TYPE {metric} gauge", 0, None))
            lines.add((metric, 1, prefix, series_id, latest_values[series_id]))
        for line_no, (_, _, prefix, _, value) in enumerate(sorted(lines), 1):
            yield bucket, line_no, prefix, value


def query_dir_export(folder: str):
    connection, metric_labels, gauges = duckdb.connect(), {}, {}
    by_report = group_rows(table(folder, "usage_lines"), "report_file")
    for rank, report in enumerate(sorted(by_report, reverse=True)):
        lines = [
            line
            | {
                n: None if number(line[n]) is None else float(line[n])
                for n in USAGE.numeric
            }
            for line in by_report[report]
        ]
        connection.register(
            f"report-{rank or 'current'}.csv", pa.Table.from_pylist(lines)
        )
    files = [row for row in table(folder, "report_queries") if not row["is_dir"]]
    for file in sorted(files, key=lambda row: row["file_name"]):
        try:
            result = connection.sql(file["sql_text"].replace("`", '"')).to_arrow_table()
        except duckdb.Error:
            break
        metrics = [name for name in result.column_names if name.startswith("metric_")]
        label_names = {*result.column_names} - {*metrics}
        if any(
            metric_labels.get(metric, label_names) != label_names for metric in metrics
        ):
            continue
        metric_labels |= dict.fromkeys(metrics, label_names)
        for row in (row for row in result.to_pylist() if None not in row.values()):
            labels = format_labels((name, str(row[name])) for name in label_names)
            for name in metrics:
                gauges[f"billing_report_{name[7:]}", labels] = (
                    float(row[name]),
                    file["file_name"],
                )
    return (series + value for series, value in gauges.items())


def _read_query_directory(
    folder: str, name: str, now: datetime | None = None
) -> list[tuple[str, str]]:
    versions = group_rows(table(folder, "query_versions"), "query_dir")[name,]
    sorted_versions = sorted(versions, key=lambda v: (v["saved_at"], v["version_id"]))
    sql_by_file = {
        v["file_name"]: v["sql_text"]
        for v in sorted_versions
        if not now or v["saved_at"] <= now
    }
    return sorted(
        (name, text) for name, text in sql_by_file.items() if text is not None
    )


def _parse_report(*bodies: str | None) -> tuple[list[str], list[dict]]:
    parsed = [parse_csv(body) for body in bodies]
    columns = [name for header, _ in parsed for name in header]
    return columns, [record for _, records in parsed for record in records if record]


def _run_query_files(
    files, reports, gauges: dict, metric_labels: dict, *source
) -> bool:
    """Update ``gauges`` for one refresh; stop and return ``False`` if a query file fails."""
    for file, text in files:
        try:
            columns, result = report_sql_by_hand.run(text, reports, number)
        except sqlite3.Error:
            return False
        metrics = [name for name in columns if name.startswith("metric_")]
        label_names = {*columns} - {*metrics}
        if any(
            metric_labels.get(metric, label_names) != label_names for metric in metrics
        ):
            continue
        metric_labels |= dict.fromkeys(metrics, label_names)
        for row in (dict(zip(columns, row)) for row in result if None not in row):
            labels = format_labels((name, str(row[name])) for name in label_names)
            for name in metrics:
                gauges[f"billing_report_{name[7:]}", labels] = (
                    float(row[name]),
                    file,
                    *source,
                )
    return True


def _latest_upload_ids(
    uploads: list[dict], now: datetime | None = None
) -> dict[str, int]:
    """Map each report key to the ID of its latest completed upload, newest report first."""
    completed = [
        u
        for u in uploads
        if u["completed_at"] and (not now or u["completed_at"] <= now)
    ]
    completed.sort(key=lambda upload: (upload["completed_at"], upload["file_id"]))
    ids = {upload["object_key"]: upload["file_id"] for upload in completed}
    return {
        k: ids[k]
        for k in sorted(ids)[::-1]
        if k.endswith(".csv") and period_end(k[:-4])
    }


@cache
def _read_report_file(folder: str, file_id: int):
    blocks = group_rows(table(folder, "report_file_blocks"), "file_id")[file_id,]
    sorted_blocks = sorted(blocks, key=lambda block: block["block_id"])
    return _parse_report(b"".join(block["body"] for block in sorted_blocks).decode())


def file_bucket_query_export(folder: str):
    for (bucket,), uploads in group_rows(
        table(folder, "report_files"), "bucket_name"
    ).items():
        views = [
            _read_report_file(folder, file_id)
            for file_id in [*_latest_upload_ids(uploads).values()][:3]
        ]
        if _run_query_files(
            _read_query_directory(folder, bucket), views, gauges := {}, {}
        ):
            yield from ((bucket, *series, *value) for series, value in gauges.items())


def stream_query_refresh(folder: str):
    for (bucket,), uploads in group_rows(
        table(folder, "report_files"), "bucket_name"
    ).items():
        gauges, metric_labels, cached_ids, last_inputs, now = (
            {},
            {},
            {},
            None,
            FIRST_REFRESH,
        )
        while now <= NOW:
            latest_uploads = [*_latest_upload_ids(uploads, now).items()]
            if not cached_ids or period_end(max(cached_ids)[:-4]) < now:
                cached_ids = dict(latest_uploads[: 1 if cached_ids else 3]) | cached_ids
            if last_inputs != (
                last_inputs := (cached_ids, _read_query_directory(folder, bucket, now))
            ):
                views = [
                    _read_report_file(folder, cached_ids[key])
                    for key in sorted(cached_ids)[::-1]
                ]
                _run_query_files(
                    last_inputs[1],
                    views,
                    gauges,
                    metric_labels,
                    max(cached_ids, default=None),
                )
            now += timedelta(minutes=10)
        yield from ((bucket, *series, *value) for series, value in gauges.items())


def fleet_query_export(folder: str):
    for bucket, periods in buckets(folder).items():
        views = [
            _parse_report(uploads[-1]["body"])
            for uploads in [*periods.values()][:-4:-1]
        ]
        if kind := detect_report_kind(views[0][0]):
            _run_query_files(
                _read_query_directory(folder, f"shared-{kind.name}"),
                views,
                gauges := {},
                {},
            )
            yield from ((bucket, *series, *value) for series, value in gauges.items())


def manifest_query_export(folder: str):
    loaded = {
        (r["bucket_name"], r["manifest_key"]): rest
        for r, *rest in _load_manifest_reports(folder)
    }
    for (bucket,), uploads in group_rows(
        table(folder, "report_manifests"), "bucket_name"
    ).items():
        keys = sorted(
            {(bucket, upload["manifest_key"]) for upload in uploads}, reverse=True
        )
        if keys[0] in loaded:
            views = [_parse_report(*loaded[key][1]) for key in keys if key in loaded]
            assembly_id = loaded[keys[0]][0].get("assemblyId")
            _run_query_files(
                _read_query_directory(folder, "shared-usage"),
                views,
                gauges := {},
                {},
                assembly_id,
            )
            yield from ((bucket, *series, *value) for series, value in gauges.items())


def clipped_cost_baseline(folder: str):
    dated_lines = [line for line in charged_lines(folder) if line["day"]]
    for key, lines in group_rows(
        dated_lines, "account_id", "product_name", "currency_code"
    ).items():
        daily_costs = [
            sum(line["cost"] for line in day_lines)
            for day_lines in group_rows(lines, "day").values()
        ]
        inliers, iterations = daily_costs, 0
        while len(inliers) > 1:
            mean, variance = statistics.mean(inliers), statistics.variance(inliers)
            next_inliers = [
                cost for cost in inliers if (cost - mean) ** 2 <= 9 * variance
            ]
            if next_inliers == inliers:
                break
            inliers, iterations = next_inliers, iterations + 1
        yield *key, len(daily_costs), len(inliers), statistics.mean(inliers), sum(
            daily_costs
        ) - sum(inliers), iterations
