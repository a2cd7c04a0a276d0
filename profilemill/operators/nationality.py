"""Predict a document's nationality from its ID scheme and time zone.

The features are categorical, so the model is a rule table that maps each combination seen in training to
its most frequent nationality. Prediction uses the most specific matching rule.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from profilemill.operators.skew import first_per_key, lookup_join
from profilemill.session import materialize

FEATURES = ("id_name", "timezone_offset", "timezone_description")

# Minimum support (training documents) by rule depth (number of leading features used).
BACKOFF_SUPPORT = {0: 1, 1: 1, 2: 1, 3: 20}
BASELINE_SUPPORT = {0: 1, 2: 1}


def count_examples(training: DataFrame) -> DataFrame:
    """Count training documents per feature combination and nationality. Fitting needs only these counts."""
    return training.groupBy(*FEATURES, "nat").count()


def fit_rules(
    examples: DataFrame, min_support: Mapping[int, int] = BACKOFF_SUPPORT
) -> DataFrame:
    """Fit one rule per ``context`` that meets ``min_support``. Ties go to the nationality that sorts first."""
    votes = (
        examples.withColumn("context", _explode_contexts(min_support))
        .groupBy("context", "nat")
        .agg(F.sum("count").alias("votes"))
    )
    context_stats = votes.groupBy("context").agg(
        F.min(struct((-col("votes")).alias("rank"), "nat", "votes")).alias("winner"),
        F.sum("votes").alias("support"),
    )
    threshold = create_map(
        *(lit(number) for pair in min_support.items() for number in pair)
    )[col("context.depth")]
    # Smooth by adding one to the denominator, so a rule backed by a single document does not get confidence 1.
    confidence = col("winner.votes") / (col("support") + 1)
    rules = context_stats.where(col("support") >= threshold)
    return rules.select(
        "context",
        col("winner.nat").alias("predicted_nat"),
        confidence.alias("confidence"),
        "support",
    )


def predict(documents: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``predicted_nat`` and ``confidence``. Rules are looked up once per distinct feature combination."""
    features = struct(*FEATURES).alias("features")
    combinations = (
        documents.select(*FEATURES)
        .distinct()
        .select(features, _explode_contexts(range(len(FEATURES) + 1)).alias("context"))
    )
    best_rules = first_per_key(
        lookup_join(combinations, rules, ["context"]),
        ["features"],
        [desc("context.depth")],
    )
    predictions = materialize(
        best_rules.select("features", "predicted_nat", "confidence")
    )
    return lookup_join(
        documents.select("*", features), predictions, ["features"], "left"
    ).drop("features")


def accuracy(examples: DataFrame, rules: DataFrame) -> DataFrame:
    """Evaluate ``rules`` on :func:`count_examples` output, returning one row with document count and accuracy."""
    correct = F.sum(when(col("predicted_nat") == col("nat"), col("count")).otherwise(0))
    total = coalesce(F.sum("count"), lit(0))
    return predict(examples, rules).agg(
        total.alias("documents"), try_divide(correct, total).alias("accuracy")
    )


def _explode_contexts(depths: Iterable[int]) -> Column:
    """Explode to one struct per depth, holding that many leading features. Null struct fields compare equal."""

    def build_context(depth: int) -> Column:
        fields = (
            when(lit(index < depth), col(name)).alias(name)
            for index, name in enumerate(FEATURES)
        )
        return struct(lit(depth).alias("depth"), *fields)

    return explode(array(*map(build_context, depths)))
