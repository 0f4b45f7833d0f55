from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from billgauge.sinks import tables
from billgauge.sinks.tables import Table, create_literal_df
from tests.comparing import rows

SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA, ["key"])


def write_pairs(table, *pairs, number=None):
    return table.write(create_literal_df(table.spark, pairs, SCHEMA), number)


def test_commit_replaces_all_rows_for_matching_keys_only(table):
    assert rows(table.read()) == []
    write_pairs(table, ("a", 1), ("a", 2), ("b", 3), (None, 4))
    previous_df = table.read()
    write_pairs(table, ("a", 5), (None, 6))

    assert set(rows(table.read())) == {("a", 5), ("b", 3), (None, 6)}
    assert rows(previous_df) == rows(table.read(before=1))
    assert previous_df.count() == 4


def test_replace_overwrites_all_existing_rows(table):
    write_pairs(table, ("a", 1))
    table.replace(create_literal_df(table.spark, [("b", 2)], SCHEMA))
    assert rows(table.read()) == [("b", 2)]


def test_failed_write_is_not_visible_to_readers(table):
    write_pairs(table, ("a", 1))
    failing_df = table.read().withColumn(
        "value", F.raise_error(F.lit("stop")).cast("int")
    )
    with pytest.raises(PySparkException):
        table.write(failing_df)
    assert rows(table.read()) == [("a", 1)]
    assert write_pairs(table, ("b", 2)).number == 1


def test_retried_commit_replaces_previous_attempt(table):
    write_pairs(table, ("a", 1), number=0)
    write_pairs(table, ("b", 2), number=1)
    write_pairs(table, ("c", 3), number=1)
    assert rows(table.read()) == [("a", 1), ("c", 3)]
    with pytest.raises(ValueError, match="checkpoint"):
        write_pairs(table, ("d", 4), number=0)


@pytest.mark.parametrize("key", [["key"], []])
def test_compaction_preserves_rows_and_makes_old_dirs_obsolete(
    spark, tmp_path, monkeypatch, key
):
    monkeypatch.setattr(tables, "FOLD_EVERY", 2)
    table = Table(spark, str(tmp_path), SCHEMA, key)
    pairs = [(f"key{index % 3}", index) for index in range(8)]
    for pair in pairs:
        write_pairs(table, pair)

    assert [(c.since, c.number) for c in table.commits()] == [
        (0, 3),
        (4, 5),
        (6, 6),
        (7, 7),
    ]
    assert rows(table.read()) == sorted(dict(pairs).items() if key else pairs)
    active_dirs = {table.location(commit) for commit in table.commits()}
    assert (
        set(table.obsolete())
        == {str(path) for path in Path(table.path).iterdir()} - active_dirs
    )
