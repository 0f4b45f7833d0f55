"""SQLite reference for one deployment's report SQL, limited to the syntax the tests use."""

import re
import sqlite3
from contextlib import closing

_CELL = r"(?:\w\.)?`[^`]+`"
_USED_AS_NUMBER = re.compile(
    rf"(?:(?<=sum\()|(?<=max\()|(?<=avg\()|(?<=[*-] )|(?<=then )){_CELL}"
    rf"|(?<=[ (]){_CELL}(?= (?:>|between|\*))"
)


def run(
    sql: str, reports: list[tuple[list[str], list[dict]]], parse_number
) -> tuple[list[str], list]:
    """Run a query and return its column names and rows.

    `reports` holds (header, records) pairs, newest first.
    """

    def encode_identifier(name: str) -> str:
        return f"_{name.encode().hex()}"

    def to_float(cell) -> float | None:
        value = parse_number(cell) if isinstance(cell, str) else cell
        return None if value is None else float(value)

    typed_sql = _USED_AS_NUMBER.sub(r"number(\g<0>)", sql).replace("len(", "length(")
    identifiers = set(
        re.findall("`([^`]+)`", re.sub(" as `[^`]+`|(group|order) by [^)]*", "", sql))
    )
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.create_function("number", 1, to_float)
        for rank, (header, records) in enumerate(reports):
            table, columns = encode_identifier(f"report-{rank or 'current'}.csv"), [
                *{*header, *identifiers}
            ]
            conn.execute(
                f"CREATE TABLE {table} ({', '.join(map(encode_identifier, columns))})"
            )
            rows = ([record.get(name) for name in columns] for record in records)
            conn.executemany(
                f"INSERT INTO {table} VALUES ({','.join('?' * len(columns))})", rows
            )
        cursor = conn.execute(
            re.sub(
                "`([^`]+)`", lambda match: encode_identifier(match[1]), typed_sql
            ).replace('"', "'")
        )
        columns = [name for name, *_ in cursor.description]
        return [bytes.fromhex(c[1:]).decode() if c[0] == "_" else c for c in columns], [
            *cursor
        ]
