"""Identity resolution queries that link emails and accounts belonging to the same person."""

from pyspark.sql import DataFrame, SparkSession

from profilemill.operators import identity, near_duplicates
from profilemill.plans import insights
from profilemill.queries import sample
from profilemill.session import work_folder
from profilemill.sources.dataset import read_table


def identity_clusters(
    spark: SparkSession, data_dir: str, key: bytes = sample.KEY
) -> DataFrame:
    """Cluster emails into connected components linked by shared cell numbers and national IDs."""
    return identity.build_identity_clusters(
        read_table(spark, data_dir, "profile_history"), key
    )


def golden_profiles(
    spark: SparkSession, data_dir: str, key: bytes = sample.KEY
) -> DataFrame:
    """Write and return one golden record per person, built from all their emails and profile versions."""
    history = read_table(spark, data_dir, "profile_history")
    return insights.build_golden_profiles(
        history, key, work_folder(spark, "golden_profiles")
    )


def erasure_linked_accounts(
    spark: SparkSession, data_dir: str, key: bytes = sample.KEY
) -> DataFrame:
    """Return the emails linked to subjects who requested erasure, with their distance in hops."""
    history, tickets = (
        read_table(spark, data_dir, name)
        for name in ("profile_history", "subject_requests")
    )
    return identity.find_erasure_linked_accounts(history, tickets, key)


def near_duplicate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of near-duplicate accounts that likely belong to the same person."""
    return near_duplicates.near_duplicate_profiles(
        read_table(spark, data_dir, "raw_profiles")
    )
