"""Test near-duplicate groups against a brute-force pairwise comparison."""

import itertools
import random

from billgauge.llm.components import connected_components
from billgauge.llm.minhash import near_duplicates
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
)


def reference_connected_components(num_nodes: int, edges) -> list[int]:
    roots = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = (
            [low if root == high else root for root in roots] if low < high else roots
        )
    return roots


def reference_near_duplicates(texts: list[str | None]) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[pos : pos + 5])
                for pos in range(max(len(words) - 4, bool(words)))
            }
        )
    edges = (
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b)) and 100 * overlap >= 75 * (len(a) + len(b) - overlap)
    )
    roots = reference_connected_components(len(texts), edges)
    return [(i, len(shingle_sets[i]), root, root == i) for i, root in enumerate(roots)]


def assert_groups_match_reference(spark, texts):
    assert [
        tuple(row)
        for row in collect_sorted_by_id(
            near_duplicates(make_documents_df(spark, texts))
        )
    ] == reference_near_duplicates(texts)


def test_matches_reference_on_duplicates_chains_thresholds_and_edge_cases(spark):
    rng = random.Random(1)
    words = [f"w{number}" for number in range(400)]
    repeated_text = generate_text(rng, 150)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(" ".join(words[pos : pos + 100]) for pos in range(0, 300, 10)),
        *[repeated_text] * 40,
        *(
            f"{repeated_text} {generate_text(rng, rng.randint(1, 70))}"
            for _ in range(60)
        ),
        "a b c d e f g h",
        "A  B\tC\nD E F G",
        "i j k l m n o",
        "i j k l m n",
        "Ärger im Büro",
        "ärger im büro",
        "one two",
        "one two ",
        "one two three",
    ]
    rng.shuffle(texts)
    assert_groups_match_reference(spark, texts)


def test_finds_duplicates_when_first_document_in_bucket_does_not_match(spark):
    """The last two documents share only the passage, so an earlier one is first in their buckets."""
    rng = random.Random(2)
    passage = generate_text(rng, 104)
    non_duplicates = [f"{passage} {generate_text(rng, 30)}" for _ in range(80)]
    texts = [
        *non_duplicates,
        *(f"{passage} {generate_text(rng, 16)}" for _ in range(2)),
    ]
    assert reference_near_duplicates(texts)[-1][2] == len(non_duplicates)
    assert_groups_match_reference(spark, texts)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((199, node) for node in range(100, 200)),
        *((rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)),
    ]
    root_by_node = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert [
        root_by_node.get(node, node) for node in range(400)
    ] == reference_connected_components(400, edges)
