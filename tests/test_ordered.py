"""Tests that operators that split skewed keys give results independent of block boundaries."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from billgauge.operators.hierarchy import roll_up_account_costs, build_ancestor_levels
from billgauge.operators.ordered import (
    RunningAggregate,
    assign_range_blocks,
    last_known,
    with_preceding_aggregates,
)
from billgauge.plans import sql, usage
from billgauge.session import default_settings
from tests.comparing import assert_matches_sql, assert_rows, rows
from tests.odd_tables import write_tables

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_blockwise_running_aggregates_match_window_functions(spark):
    row_id = F.col("id")
    key = F.when(row_id % 4 > 0, "hot").when(row_id % 8 == 0, "cold")
    value = F.when(row_id % 97 == 5, F.hash(row_id))
    input_df = spark.range(2000).select(row_id, key.alias("key"), value.alias("value"))
    agg_funcs = {"sum": F.sum, "max": F.max, "last": last_known}
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = input_df.withColumns(
        {n: f(F.col("value")).over(window) for n, f in agg_funcs.items()}
    )

    with default_settings(spark, NO_COALESCE_SETTINGS):
        blocked_df = assign_range_blocks(input_df, ["key"], ["id"])
    aggregates = {
        name: RunningAggregate(F.col("value"), func) for name, func in agg_funcs.items()
    }
    result_df = with_preceding_aggregates(
        blocked_df, ["key"], ["id"], F.col("block"), **aggregates
    )
    assert rows(result_df.drop("block")) == rows(expected_df)
    assert max(size for _, size in rows(blocked_df.groupBy("block").count())) < 400


def test_rollup_of_random_hierarchy_with_cycles_matches_sql(spark, tmp_path):
    rng = random.Random(7)
    ids = rng.sample(range(-500, 500), 300)
    parents = [ids[(index + rng.randint(-1, 3)) % 300] for index in range(300)]
    accounts = [
        (a, parent if rng.random() < 0.9 else None) for a, parent in zip(ids, parents)
    ]
    lines = [
        {
            "account_id": account,
            "unblended_cost": "0.1",
            "currency_code": rng.choice("AB"),
        }
        for account in rng.choices(ids, k=200)
    ]
    data_dir = write_tables(tmp_path, billing_accounts=accounts, usage_lines=lines)
    result_df = usage.account_tree_rollup(spark, data_dir)
    assert_matches_sql(result_df, data_dir, sql.load_statement("account_tree_rollup"))


def test_deep_chains_and_long_cycles_need_few_ancestor_levels(frame):
    chain = [(account, account - 1) for account in range(100)]
    cycle = [(1000 + offset, 1000 + (offset + 1) % 37) for offset in range(37)]
    accounts_df = frame("billing_accounts", [*chain, *cycle, (2000, 1005)])
    base_line = {"unblended_cost": "1", "currency_code": "USD"}
    lines_df = frame(
        "usage_lines", [base_line | {"account_id": row[0]} for row in rows(accounts_df)]
    )

    expected = [(a, "USD", 1.0, 100.0 - a, 100 - a, 0, a) for a, _ in chain]
    expected += [(a, "USD", 1.0, 38.0, 38, None, None) for a, _ in cycle]
    expected += [(2000, "USD", 1.0, 1.0, 1, None, None)]
    assert_rows(roll_up_account_costs(accounts_df, lines_df), expected)
    assert len(build_ancestor_levels(accounts_df)) <= 9
