"""Roll cost up the billing hierarchy using pointer doubling, supporting any depth and cycles.

Level ``k`` links every account to its ancestor ``2^k`` steps up. A hierarchy of depth ``d`` needs
about ``log2(d)`` levels of at most one row per account; the full transitive closure is never
materialized.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billgauge.concurrency import run_concurrently
from billgauge.functions.numbers import (
    exact_from_parts,
    exact_to_double,
    exact_sum_as_double,
)
from billgauge.operators.costs import filter_positive_charges
from billgauge.operators.joins import lookup, matching
from billgauge.scratch import stage

_ACCOUNT_KEY_COLUMNS = ["account_id", "currency_code"]
_SUM_COLUMNS = ["decimal", "rest", "paying_accounts"]


def roll_up_account_costs(accounts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the direct cost and total subtree cost per account and currency.

    The members of a cycle share one subtree. ``root_id`` and ``depth`` are null for accounts whose
    parent chain leads into a cycle.
    """
    levels, direct_costs = run_concurrently(
        accounts.sparkSession,
        lambda: build_ancestor_levels(accounts),
        lambda: stage(
            matching(_aggregate_direct_costs(lines), accounts, ["account_id"]), "own"
        ),
    )

    # In the last level only accounts that lead into a cycle still have an ancestor. These
    # ancestors are the cycle members, and each cycle is identified by its minimum account id.
    unrooted = _filter_has_ancestor(levels[-1])
    ancestors = unrooted.select(F.col("ancestor").alias("account_id"))
    cycle_members = matching(unrooted, ancestors, ["account_id"]).select(
        "account_id", "least"
    )
    account_cycles = lookup(
        unrooted.drop("least"), cycle_members.toDF("ancestor", "least"), ["ancestor"]
    )
    cycle_sums = (
        direct_costs.join(account_cycles, "account_id")
        .groupBy("least", "currency_code")
        .agg(*(F.sum(name).alias(f"cycle_{name}") for name in _SUM_COLUMNS))
    )

    subtrees = lookup(
        reduce(_propagate_sums_to_ancestors, levels, direct_costs),
        cycle_members,
        ["account_id"],
    )
    subtrees = lookup(subtrees, cycle_sums, ["least", "currency_code"]).withColumns(
        {name: F.coalesce(f"cycle_{name}", name) for name in _SUM_COLUMNS}
    )
    roots = levels[-1].select("account_id", "root_id", "depth")
    return lookup(subtrees, roots, ["account_id"]).select(
        *_ACCOUNT_KEY_COLUMNS,
        F.coalesce("own_cost", F.lit(0.0)).alias("own_cost"),
        exact_to_double(exact_from_parts(F.col("decimal"), F.col("rest"))).alias(
            "subtree_cost"
        ),
        "paying_accounts",
        "root_id",
        F.col("depth").cast("int"),
    )


def build_ancestor_levels(accounts: DataFrame) -> list[DataFrame]:
    """Build and stage the pointer-doubling levels, each with one row per account.

    ``ancestor`` is ``2^k`` steps up, and ``least`` is the minimum id on the way there. If the path
    reaches a root sooner, ``ancestor`` is null, and ``root_id`` and ``depth`` are set instead.
    """
    valid_parents = accounts.select(
        F.col("account_id").alias("parent_id"), F.lit(True).alias("known")
    )
    is_root = F.col("known").isNull()
    base_level = lookup(accounts, valid_parents, ["parent_id"]).select(
        "account_id",
        F.when(~is_root, F.col("parent_id")).alias("ancestor"),
        F.col("account_id").alias("least"),
        F.when(is_root, F.col("account_id")).alias("root_id"),
        F.when(is_root, F.lit(0).cast("long")).alias("depth"),
    )
    levels = [stage(base_level, "ancestors")]
    prev_stats = None
    stats = _compute_convergence_stats(levels[0])
    while stats != prev_stats and stats[0] > 0:
        levels.append(
            stage(
                _double_ancestor_pointers(levels[-1], 2 ** (len(levels) - 1)),
                "ancestors",
            )
        )
        prev_stats = stats
        stats = _compute_convergence_stats(levels[-1])
    return levels


def _aggregate_direct_costs(lines: DataFrame) -> DataFrame:
    return (
        filter_positive_charges(lines.dropna(subset=_ACCOUNT_KEY_COLUMNS))
        .groupBy(*_ACCOUNT_KEY_COLUMNS)
        .agg(
            exact_sum_as_double("exact_cost").alias("own_cost"),
            F.sum("exact_cost.decimal").alias("decimal"),
            F.sum("exact_cost.rest").alias("rest"),
        )
        .withColumn("paying_accounts", F.lit(1).cast("long"))
    )


def _filter_has_ancestor(level: DataFrame) -> DataFrame:
    return level.filter(F.col("ancestor").isNotNull()).select(
        "account_id", "ancestor", "least"
    )


def _double_ancestor_pointers(level: DataFrame, steps: int) -> DataFrame:
    ancestor_rows = level.select(
        F.col("account_id").alias("ancestor"), F.struct("*").alias("above")
    )
    doubled = lookup(_filter_has_ancestor(level), ancestor_rows, ["ancestor"]).select(
        "account_id",
        "above.ancestor",
        F.least("least", "above.least").alias("least"),
        "above.root_id",
        (F.col("above.depth") + steps).alias("depth"),
    )
    return doubled.unionByName(level.filter(F.col("ancestor").isNull()))


def _compute_convergence_stats(level: DataFrame) -> tuple:
    """Return the distinct ancestor count and the sum of ``least`` over accounts with an ancestor.

    The count decreases until only cycle members remain. The sum decreases until ``least`` holds
    the minimum id reachable from each account. The levels have therefore converged when a doubling
    changes neither.
    """
    min_id = F.col("least").cast("decimal(20,0)")
    return tuple(
        _filter_has_ancestor(level)
        .agg(F.count_distinct("ancestor"), F.sum(min_id))
        .first()
    )


def _propagate_sums_to_ancestors(sums: DataFrame, level: DataFrame) -> DataFrame:
    """Extend sums over descendants fewer than ``2^k`` steps down to fewer than ``2^(k+1)``."""
    targets = F.posexplode(F.array("account_id", "ancestor")).alias("steps", "receiver")
    return (
        lookup(sums, _filter_has_ancestor(level), ["account_id"])
        .select("*", targets)
        .filter(F.col("receiver").isNotNull())
        .groupBy(F.col("receiver").alias("account_id"), "currency_code")
        .agg(
            F.max(F.when(F.col("steps") == 0, F.col("own_cost"))).alias("own_cost"),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        )
    )
