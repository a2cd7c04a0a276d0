"""Jobs that fit models on the stores and persist them alongside their results for reuse."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from profilemill.operators import anomalies, identity, nationality, segments
from profilemill.session import materialize
from profilemill.sources.tables import write_report

log = logging.getLogger(__name__)


def build_golden_profiles(history: DataFrame, key: bytes, target: str) -> DataFrame:
    """Write each email's identity cluster and one golden profile per cluster. Return the profiles."""
    clusters = write_report(
        identity.build_identity_clusters(history, key), f"{target}/email_clusters"
    )
    return write_report(
        identity.golden_profiles(history, clusters), f"{target}/golden_profiles"
    )


def segment_users(history: DataFrame, target: str) -> DataFrame:
    """Fit the segment model, write its centroids and scales, and return each user's segment."""
    features = materialize(segments.extract_year_features(history))
    model = write_report(segments.fit_segments(features), f"{target}/segment_model")
    return segments.assign_segments(features, model)


def predict_nationality(
    analytics: DataFrame, train_before: datetime, target: str
) -> DataFrame:
    """Train on labelled documents inserted before ``train_before``, and predict nationality for all others.

    Later labelled documents form the test set. Writes the rules and their accuracy, along with the accuracy
    of a baseline lookup by ID scheme and offset. The analytics store is not modified.
    """
    is_labelled = col("nat").isNotNull()
    is_before_cutoff = col("insertion_timestamp") < train_before
    training = materialize(
        nationality.count_examples(analytics.where(is_labelled & is_before_cutoff))
    )
    test = materialize(
        nationality.count_examples(analytics.where(is_labelled & ~is_before_cutoff))
    )
    rules = write_report(nationality.fit_rules(training), f"{target}/nationality_rules")
    baseline = nationality.fit_rules(training, nationality.BASELINE_SUPPORT)

    model_score, baseline_score = (
        nationality.accuracy(test, candidate).withColumn("method", lit(name))
        for name, candidate in (("model", rules), ("baseline", baseline))
    )
    for score in write_report(
        model_score.union(baseline_score), f"{target}/accuracy"
    ).collect():
        log.info(
            "%s: accuracy %s on %d test documents",
            score.method,
            score.accuracy,
            score.documents,
        )

    role = when(is_labelled, "test").otherwise("missing")
    unseen = analytics.where(~(is_labelled & is_before_cutoff)).select(
        "doc_id", "nat", *nationality.FEATURES
    )
    predictions = nationality.predict(unseen, rules)
    return predictions.select(
        "doc_id",
        role.alias("role"),
        col("nat").alias("actual_nat"),
        "predicted_nat",
        "confidence",
    )


def review_archive(archive: DataFrame, target: str) -> DataFrame:
    """Write the trait surprisal scores and a review queue of records ranked by anomaly score. Return the queue."""
    traits = materialize(anomalies.extract_traits(archive))
    surprisal_scores = write_report(
        anomalies.fit_surprisal_scores(traits), f"{target}/trait_surprises"
    )
    return write_report(
        anomalies.rank_anomalies(traits, surprisal_scores), f"{target}/review_queue"
    )
