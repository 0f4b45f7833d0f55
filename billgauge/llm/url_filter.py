"""Allow and block rules for URLs, matched by a sort-merge range join.

A reversed host is a prefix of all its reversed subdomains, and a prefix is an interval of sorted
keys. These intervals are either nested or disjoint, so a sweep over rules and URLs in key order can
maintain a stack of the rules that match each URL. The first sweep finds the matching rule hosts,
and the second finds the longest matching path for each of those hosts.

The sweeps are range-partitioned, with equal keys spread over partitions, and each partition starts
from the final stack of the preceding ones. The rules table is not broadcast and can be any size.
Only built-in Spark expressions are used.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billgauge.llm.runtime import save
from billgauge.operators.ordered import (
    RunningAggregate,
    assign_range_blocks,
    last_known,
    with_preceding_aggregates,
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Sentinel bytes that never occur in UTF-8. The second sorts after every continuation of a prefix.
_END_OF_HOST, _END_OF_PREFIX = b"\xfe", b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Match each ``url`` in ``pages`` against rules with ``host``, ``path`` and ``verdict``.

    A URL's host follows its first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased, and
    its path runs from there up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest
    rule takes precedence, then the one with the longer host, then ``block``. Rules with a null host
    or verdict are ignored, and a null path matches every path.

    Returns ``page_id``, ``host``, ``path``, the matched ``rule`` (host and path, or null), and its
    ``verdict`` or ``default``. There is one row per input row, even if ``page_id`` is null or
    duplicated.
    """
    url = F.coalesce("url", F.lit(""))
    urls = save(
        pages.select(
            F.monotonically_increasing_id().alias("row"),
            "page_id",
            _ascii_lower(F.regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
            F.regexp_extract(url, _URL_PATTERN, 2).alias("path"),
        ),
        "urls",
    )
    rules = save(
        rules.dropna(subset=["host", "verdict"])
        .groupBy(
            _ascii_lower(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict")),
        "rules",
    )
    host_key = F.reverse(F.concat(F.lit("."), "host")).cast("binary")
    path_key = F.concat(host_key, F.lit(_END_OF_HOST), F.col("path").cast("binary"))

    hosts = rules.select(host_key.alias("key"), F.col("host").alias("value")).distinct()
    host_matches = with_matching_prefixes(
        urls.select("row", host_key.alias("key"), "path"), hosts
    )
    probes = host_matches.select("row", "path", F.explode("stack").alias("host"))
    rule_name = F.concat("host", "path")
    lengths = F.array(F.length(rule_name), F.length("host")).alias("lengths")
    ranked_rule = F.struct(lengths, rule_name.alias("rule"), "verdict")
    path_matches = with_matching_prefixes(
        probes.select("row", path_key.alias("key")),
        rules.select(path_key.alias("key"), ranked_rule.alias("value")),
    )
    best_matches = path_matches.groupBy("row").agg(
        F.max(F.try_element_at("stack", F.lit(-1))).alias("best")
    )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return urls.join(best_matches, "row", "left").select(
        "page_id", "host", "path", "best.rule", verdict
    )


def with_matching_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` array with the values of all prefixes of each probe's key, shortest first.

    ``probes`` has a binary ``key`` and a ``row`` id; ``prefixes`` has a unique ``key`` and a
    ``value``. The sweep uses one column per nesting depth. A prefix's start event sets the value at
    its depth, its end event clears it, and each probe reads the latest value at every depth.
    """
    starts = prefixes.withColumn("step", F.lit(1))
    ends = prefixes.select(F.concat("key", F.lit(_END_OF_PREFIX)).alias("key"))
    boundaries = starts.unionByName(
        ends.withColumn("step", F.lit(-1)), allowMissingColumns=True
    )
    depth = F.coalesce("height", F.lit(0)) + F.least("step", F.lit(0))
    boundaries = save(
        _with_running_aggregates(
            boundaries, ["key"], height=RunningAggregate(F.col("step"), F.sum)
        ).select("key", depth.alias("depth"), F.struct("value").alias("written")),
        "edges",
    )
    depth_aggregates = {
        f"depth_{level}": RunningAggregate(
            F.when(F.col("depth") == level, F.col("written")), last_known
        )
        for level in range((boundaries.agg(F.max("depth")).first()[0] or 0) + 1)
    }
    # Boundaries have a null row id, so they sort before probes with the same key.
    events = probes.unionByName(boundaries, allowMissingColumns=True)
    stack = F.array_compact(
        F.array(*(f"{name}.value" for name in depth_aggregates))
    ).alias("stack")
    events_with_state = _with_running_aggregates(
        events, ["key", "row"], **depth_aggregates
    )
    return events_with_state.filter(F.col("row").isNotNull()).select(
        *probes.columns, stack
    )


def _with_running_aggregates(
    events: DataFrame, order: list[str], **aggregates: RunningAggregate
) -> DataFrame:
    return with_preceding_aggregates(
        assign_range_blocks(events, [], order), [], order, F.col("block"), **aggregates
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
