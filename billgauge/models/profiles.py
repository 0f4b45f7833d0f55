"""Cluster workloads by the distribution of their cost across the five components."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billgauge.concurrency import run_concurrently
from billgauge.functions.numbers import sum_doubles
from billgauge.operators.costs import COMPONENTS, COST_COLUMNS, parse_allocation_costs
from billgauge.scratch import stage

SHARE_COLUMNS = [f"{usage_type}_share" for usage_type in COMPONENTS]


def compute_cost_shares(lines: DataFrame) -> DataFrame:
    """Compute each component's share of total cost for named workloads with a positive cost."""
    totals = (
        parse_allocation_costs(lines.dropna(subset="alloc_name"))
        .groupBy("alloc_name")
        .agg(
            *(
                sum_doubles(cost).alias(share)
                for cost, share in zip(COST_COLUMNS, SHARE_COLUMNS)
            )
        )
        .fillna(0.0)
        .withColumn("whole", sum(map(F.col, SHARE_COLUMNS)))
        .filter(F.col("whole") > 0)
    )
    return totals.select(
        "alloc_name", *((F.col(s) / F.col("whole")).alias(s) for s in SHARE_COLUMNS)
    )


def cluster_workloads(
    lines: DataFrame, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return each workload's cost shares and k-means ``cluster``.

    A single run can converge to a local optimum that merges two profiles, so the model with the
    lowest training cost across several seeds is used. The number of clusters is capped at the
    number of distinct points.
    """
    shares = stage(compute_cost_shares(lines), "shares")
    num_clusters = shares.select(*SHARE_COLUMNS).distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return shares.withColumn("cluster", F.lit(0))
    features = shares.withColumn("features", array_to_vector(F.array(*SHARE_COLUMNS)))
    estimators = [
        KMeans(
            k=num_clusters, seed=seed, maxIter=200, tol=1e-4, predictionCol="cluster"
        )
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        lines.sparkSession, *(partial(kmeans.fit, features) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")
