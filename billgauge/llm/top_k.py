"""Exact search for the greatest inner products, with one ball tree per shard.

Vectors are dealt into shards and queries into blocks, both by a hash of their ids, so copies of one
vector never crowd a task. Each block first searches one shard. The k-th scores found there are
shared with all other shards, which prune by them and return only what can still count.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billgauge.llm.ball_tree import NO_SCORE, BallTree, TopKSearch
from billgauge.llm.corpus import deduplicate_by_id
from billgauge.llm.runtime import make_importable, save, saves_result


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and a ``vector`` of ``floor(scale * x)`` for each component x of ``embedding``.

    Embeddings that are null, or hold a null or non-finite component, are left out.
    """
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    vector = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    return embeddings.filter(finite).select("vec_id", vector.alias("vector"))


@saves_result
def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    shard_rows: int = 16_384,
    block_rows: int = 4096,
    leaf_size: int = 128,
) -> DataFrame:
    """The ``k`` vectors with the greatest inner product for each query; all, if there are fewer.

    Both tables have ``vec_id`` and an integer ``vector``. One that is null or holds a null takes
    no part, and a shorter one counts as filled up with zeros. Returns ``query_id``, ``rank`` from
    1 with ties to the smaller id, ``vec_id`` and ``score``, which stops at +-(2**63 - 1).

    A task holds about ``shard_rows`` vectors and ``block_rows`` queries. Neither these nor
    ``leaf_size`` has an effect on the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    make_importable(vectors.sparkSession)
    vectors, shards = _assign_groups(vectors, "shard", shard_rows)
    queries, _ = _assign_groups(queries, "block", block_rows)

    def build(shard: pa.Table) -> pa.Table:
        tree = BallTree.build(
            shard["vec_id"].to_numpy(), _to_matrix(shard["vector"]), leaf_size
        )
        return pa.table({"shard": shard["shard"][:1], "tree": [tree.to_bytes()]})

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        rows, ids, scores = np.empty((3, 0), np.int64)
        query_ids = block["vec_id"].to_numpy()
        floors = block["floor"].to_numpy()
        if len(shard):
            tree = BallTree.from_bytes(shard["tree"][0].as_py())
            asked = _to_matrix(block["vector"], tree.vectors.shape[1])
            own_ids = query_ids if exclude_own_id else None
            rows, ids, scores = TopKSearch(tree, asked, k, floors, own_ids).run()
        return pa.table({"query_id": query_ids[rows], "vec_id": ids, "score": scores})

    def searched(asking: DataFrame) -> DataFrame:
        cell = ["shard", "block"]
        met = trees.join(asking.select(*cell).distinct(), "shard")
        both = asking.groupBy(*cell).cogroup(met.toDF(*met.columns).groupBy(*cell))
        return both.applyInArrow(search, "query_id long, vec_id long, score long")

    def ranked(found: DataFrame) -> DataFrame:
        best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(best_first).alias("rank")
        return found.select("query_id", rank, "vec_id", "score").filter(
            F.col("rank") <= k
        )

    trees = save(
        vectors.groupBy("shard").applyInArrow(build, "shard long, tree binary"), "trees"
    )
    first_shard = F.col("block") % shards
    opening = queries.withColumns({"shard": first_shard, "floor": F.lit(NO_SCORE)})
    first = save(ranked(searched(opening)), "first")
    floors = first.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    informed = save(queries.join(floors, "vec_id", "left"), "informed")
    others = informed.select(
        *queries.columns,
        F.coalesce("floor", F.lit(NO_SCORE)).alias("floor"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1))).alias("shard"),
    ).filter(F.col("shard") != first_shard)
    return ranked(first.drop("rank").unionByName(searched(others)))


def _assign_groups(rows: DataFrame, name: str, size: int) -> tuple[DataFrame, int]:
    """The usable rows with the number of their group of about ``size``, and the count of groups."""
    usable = rows.filter(F.forall("vector", lambda x: x.isNotNull()))
    usable = deduplicate_by_id(
        save(usable.select("vec_id", "vector"), name), "vec_id", "vector"
    )
    groups = usable.count() // size + 1
    return usable.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(groups))), groups


def _to_matrix(column: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """One row per vector, cut or filled up to ``width``, by default that of the longest."""
    lengths = pc.list_value_length(column).to_numpy()
    width = lengths.max() if width is None else width
    matrix = np.zeros((len(lengths), max(width, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        column
    ).to_numpy()
    return matrix[:, :width]
