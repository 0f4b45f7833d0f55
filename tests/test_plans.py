"""Tests for query execution plans, including the plans of DataFrames that queries write."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from billgauge.operators.joins import lookup, matching, without
from billgauge.operators.rollups import allocation_rollup
from billgauge.plans import buckets
from billgauge.plans.index import get_query_registry
from billgauge.sources.tables import read_table
from tests.odd_tables import SCHEMAS, write_tables

QUERIES = get_query_registry()
QUERY_PAGE = Path(__file__).parents[1] / "docs" / "queries.md"

# Cartesian and nested loop joins, row-at-a-time Python UDFs, and broadcast hints.
FORBIDDEN_PLAN_NODES = re.compile(
    "CartesianProduct|NestedLoopJoin|BatchEvalPython|ResolvedHint"
)

# Lower the size thresholds so the sample tables count as large, and disable broadcast joins.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
}


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))


def capture_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def written(spark, monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written during the test."""
    written_dfs = []

    def record_write(df: DataFrame) -> DataFrameWriter:
        written_dfs.append(df)
        return DataFrameWriter(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(record_write))
    return written_dfs


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables_has_documented_schema_and_scalable_plans(
    spark, empty_tables, written, capsys, name
):
    result_df = QUERIES[name](spark, empty_tables)
    for df in (*written, result_df):
        df.explain(extended=True)
    assert not FORBIDDEN_PLAN_NODES.search(capsys.readouterr().out)
    assert result_df.collect() == []
    documented_schema = re.search(
        rf"`{name}`.*\n`(.*)`", QUERY_PAGE.read_text("utf-8")
    )[1]
    assert ", ".join(map(" ".join, result_df.dtypes)) == documented_schema


@pytest.fixture
def plain_session(spark):
    """Return a session that treats all tables as large, without the library's skew join setting."""
    session = spark.newSession()
    for name, value in LARGE_INPUT_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.mark.parametrize("join", [lookup, matching, without])
def test_skew_join_applies_when_joining_table_to_its_own_aggregate(
    plain_session, capsys, join
):
    join_key = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    skewed_df = plain_session.range(0, 20_000, 1, 8).withColumn("key", join_key)
    joined_df = join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    joined_df.collect()
    assert "skew=true" in capture_plan(joined_df, capsys)


@pytest.mark.parametrize(
    ("name", "safeguard"),
    [
        ("approx_heavy_resources", r"row_number\(\), \d+, Partial"),
        ("resource_cost_concentration", "Left keys .*currency_code.*block"),
    ],
)
def test_single_currency_is_split_across_tasks(
    plain_session, odd_tables, capsys, name, safeguard
):
    assert re.search(
        safeguard, capture_plan(QUERIES[name](plain_session, odd_tables), capsys)
    )


def test_metadata_query_prunes_body_column(spark, odd_tables, capsys):
    assert "body" not in capture_plan(
        buckets.period_coverage_gaps(spark, odd_tables), capsys
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        # One scan copies the selected report bodies to the cache; another parses the cached copies.
        ("alloc_startup_export", "modified_at:timestamp,body"),
        ("alloc_startup_export", "object_id:bigint,body"),
        ("scrape_refresh", "object_id:bigint,body"),
        (
            "series_snapshot",
            "query_file:string,cells:array<struct<column_name:string,cell_text",
        ),
    ],
)
def test_large_columns_are_scanned_once(
    spark, odd_tables, written, capsys, name, column
):
    result_df = QUERIES[name](spark, odd_tables)
    plans = "".join(capture_plan(df, capsys) for df in (*written, result_df))
    assert len(re.findall(f"ReadSchema: .*{column}", plans)) == 1


def test_ingest_filters_other_report_types_before_shuffle(
    spark, odd_tables, written, capsys
):
    buckets.alloc_csv_ingest(spark, odd_tables)
    plan_steps = capture_plan(*written, capsys).partition("(1) Scan")[2]
    assert plan_steps.index("array_except") < plan_steps.index(") Exchange")
