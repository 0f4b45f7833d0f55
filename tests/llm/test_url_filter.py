"""Test the sweep-line URL filter against brute-force matching of every rule to every URL."""

import random

from billgauge.llm.url_filter import apply_url_rules
from tests.llm.made_up import collect_sorted_by_id

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def test_longest_rule_matches_with_nested_rules_and_skewed_host(spark):
    rng = random.Random(0)

    def generate_host_and_path(max_labels: int, max_length: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, max_labels))
        )
        return (
            host,
            ("/" + "".join(rng.choices("x/ü", k=max_length)))[
                : rng.randint(0, max_length)
            ],
        )

    rules = {
        generate_host_and_path(3, 4): rng.choice(["allow", "block"]) for _ in range(150)
    }
    url_parts = [generate_host_and_path(5, 6) for _ in range(600)] + [
        ("a.b.a", "/x/x")
    ] * 300
    pages_df = spark.createDataFrame(
        [(i, f"x://{h}{p}") for i, (h, p) in enumerate(url_parts)], PAGES
    )
    rules_df = spark.createDataFrame(
        [(*rule, verdict) for rule, verdict in rules.items()], RULES
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = collect_sorted_by_id(
            apply_url_rules(pages_df, rules_df, default="block"), "page_id"
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for (host, path), row in zip(url_parts, rows, strict=True):
        matches = [
            (h, p)
            for h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        longest = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        assert tuple(row)[1:] == (
            host,
            path,
            longest and "".join(longest),
            rules.get(longest, "block"),
        )


def test_handles_edge_case_urls_and_rules(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.net/x": ("", "", None, "allow"),
        "http://EXAMPLE.Net": ("example.net", "", None, "allow"),
        "http://Ä.net/A?b=/en/#c": ("Ä.net", "/A", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://a.org?to=http://b.net/": ("a.org", "", "org", "block"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http:///line\nbreak": ("", "/line\nbreak", None, "allow"),
    }
    rules = [
        ("NET", "/", "block"),
        ("net", "/", "allow"),
        ("org", None, "block"),
        (None, "/", "block"),
        ("planet", "/", None),
    ]
    pages_df = spark.createDataFrame([(None, url) for url in cases] * 2, PAGES)
    verdicts_df = apply_url_rules(pages_df, spark.createDataFrame(rules, RULES))
    assert sorted(str(tuple(row)[1:]) for row in verdicts_df.collect()) == sorted(
        [*map(str, cases.values())] * 2
    )
    default_verdicts_df = apply_url_rules(pages_df, spark.createDataFrame([], RULES))
    assert {tuple(row)[3:] for row in default_verdicts_df.collect()} == {
        (None, "allow")
    }
