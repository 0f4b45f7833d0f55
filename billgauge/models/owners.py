"""Predict the owning team of untagged resources from tagged ones.

The number of accounts, tokens and teams grows with the organisation, so the model is a DataFrame
rather than an in-memory matrix: it is trained with aggregations and applied with a join.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billgauge.functions.numbers import sum_doubles
from billgauge.operators.costs import has_resource_id, with_usage_day
from billgauge.operators.joins import lookup
from billgauge.operators.resources import team_tag
from billgauge.operators.rows import last_per_key
from billgauge.scratch import stage


def predict_teams(lines: DataFrame, train_before: date) -> DataFrame:
    """Return each resource's ``known_team`` (its latest tag), ``split`` and ``predicted_team``.

    Tagged resources first used before ``train_before`` are ``train``, later ones ``test``, and the
    rest ``untagged``. Each feature (account, product and name token) votes for its most frequent
    team in the training set, weighted by how reliably it predicts that team. Resources with no
    known features fall back to the most frequent team in the training set.
    """
    resources = stage(_build_resource_dataset(lines, train_before), "resources")
    features = _extract_features(resources)
    votes = (
        lookup(
            features,
            _learn_feature_rules(features.filter(F.col("split") == "train")),
            ["clue"],
        )
        .groupBy("resource_id", "known_team", "split", "predicted_team")
        .agg(sum_doubles("weight").alias("weight"))
    )
    team_counts = (
        resources.filter(F.col("split") == "train").groupBy("known_team").count()
    )
    default_team = team_counts.agg(
        F.max(F.struct("count", "known_team"))["known_team"]
    ).scalar()
    predictions = last_per_key(
        votes, ["resource_id"], ["weight", "predicted_team"]
    ).drop("weight")
    return predictions.withColumn(
        "predicted_team", F.coalesce("predicted_team", default_team)
    )


def _build_resource_dataset(lines: DataFrame, train_before: date) -> DataFrame:
    attribute_columns = ["account_id", "product_name", "known_team"]
    split = (
        F.when(F.col("known_team").isNull(), "untagged")
        .when(F.col("day") < F.lit(train_before), "train")
        .otherwise("test")
    )
    latest_non_null = (
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col("line_id"))).alias(name)
        for name in attribute_columns
    )
    return (
        with_usage_day(lines.filter(has_resource_id()))
        .withColumn("known_team", team_tag())
        .groupBy("resource_id", *attribute_columns)
        .agg(F.max("line_id").alias("line_id"), F.min("day").alias("day"))
        .groupBy("resource_id")
        .agg(*latest_non_null, F.min("day").alias("day"))
        .withColumn("split", split)
    )


def _extract_features(resources: DataFrame) -> DataFrame:
    """Return one row per resource and feature (null if none), ignoring serial numbers in names."""
    tokens = F.regexp_extract_all(F.lower("resource_id"), F.lit(r"[\p{L}\p{N}]+"), 0)
    attributes = F.array(
        F.concat(F.lit("account:"), F.col("account_id").cast("string")),
        F.concat(F.lit("product:"), "product_name"),
    )
    features = F.array_union(
        F.array_compact(attributes), F.filter(tokens, lambda t: ~t.rlike(r"\p{N}{3}"))
    )
    feature = F.explode_outer(features).alias("clue")
    return resources.select("resource_id", "known_team", "split", feature)


def _learn_feature_rules(train_features: DataFrame) -> DataFrame:
    """Learn a team and weight per feature. Squaring stops weak features outvoting a strong one."""
    team = F.col("known_team").alias("predicted_team")
    counts = train_features.dropna(subset="clue").groupBy("clue", team).count()
    top_teams = last_per_key(
        counts, ["clue"], ["count", "predicted_team"], seen=F.sum("count")
    )
    confidence = F.col("count") / (F.col("seen") + 1)
    return top_teams.select(
        "clue", "predicted_team", (-F.log1p(-(confidence**2))).alias("weight")
    )
