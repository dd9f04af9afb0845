"""Prediction from smoothed group means, for targets that depend on a few categorical features.

Features are grouped into a hierarchy of increasingly specific contexts, for example vehicle type, then model,
then model and year. Each context's mean is shrunk towards the previous level's estimate, so a context with many
examples dominates its prior and an unseen context has no effect. Training is a single aggregation, and the
model is a table applied with a join, regardless of feature cardinality.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.operators.joins import lookup_join

Contexts = Sequence[Sequence[str]]


def _feature_columns(contexts: Contexts) -> list[str]:
    return list(dict.fromkeys(feature for context in contexts for feature in context))


def _explode_contexts(contexts: Contexts) -> Column:
    """Explode each row into one row per context level, starting with the global level."""
    keys = [F.to_json(F.struct(*context)) for context in contexts]
    return F.posexplode(F.array(F.lit("{}"), *keys)).alias("level", "context")


def fit_group_means(
    examples: DataFrame, contexts: Contexts, target: Column
) -> DataFrame:
    """Compute the count and sum of an integer target for every observed context."""
    stats = examples.groupBy(*_feature_columns(contexts)).agg(
        F.count(target).alias("n"), F.sum(target).alias("total")
    )
    return (
        stats.select(_explode_contexts(contexts), "n", "total")
        .groupBy("level", "context")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )


def predict_group_means(
    df: DataFrame, model: DataFrame, contexts: Contexts, prior_weight: float = 1.0
) -> DataFrame:
    """Add an ``estimate`` within the range of the training targets, null only if there were none.

    At each level, the previous estimate acts as a prior with a pseudo-count of ``prior_weight``.
    """
    features = _feature_columns(contexts)

    def update_estimate(acc: Column, stats: Column) -> Column:
        prior = F.coalesce(acc, stats["total"] / stats["n"])
        return (stats["total"] + prior * prior_weight) / (stats["n"] + prior_weight)

    feature_contexts = (
        df.select(*features).distinct().select("*", _explode_contexts(contexts))
    )
    level_stats = F.sort_array(F.collect_list(F.struct("level", "n", "total")))
    estimates = (
        lookup_join(feature_contexts, model, ["level", "context"], "inner")
        .groupBy(*features)
        .agg(
            F.aggregate(level_stats, F.lit(None).cast("double"), update_estimate).alias(
                "estimate"
            )
        )
    )
    return lookup_join(df, estimates, features, nulls_match=True)
