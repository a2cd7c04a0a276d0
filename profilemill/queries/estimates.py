"""Queries for approximate aggregations, sampling and machine learning models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from profilemill.operators import estimates
from profilemill.plans import insights
from profilemill.queries import sample
from profilemill.session import work_folder
from profilemill.sources.dataset import read_table


def approx_rolling_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct people ingested per day and over rolling 7- and 30-day windows."""
    return estimates.estimate_rolling_distinct_people(
        read_table(spark, data_dir, "profile_history")
    )


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of age at registration, in days, for each nationality."""
    return estimates.registration_age_quantiles(
        read_table(spark, data_dir, "profile_analytics")
    )


def approx_frequent_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which emails account for at least 0.1% of history rows."""
    return estimates.estimate_frequent_emails(
        read_table(spark, data_dir, "profile_history")
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of 200 points per nationality for the registration chart."""
    return estimates.scatter_sample(read_table(spark, data_dir, "profile_analytics"))


def registration_age_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of age on registration date per gender for the registration chart."""
    return estimates.registration_age_trend(
        read_table(spark, data_dir, "profile_analytics")
    )


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save four segments based on birth and registration year, and return each user's segment."""
    return insights.segment_users(
        read_table(spark, data_dir, "profile_history"), work_folder(spark, "segments")
    )


def predict_missing_nationality(
    spark: SparkSession, data_dir: str, train_before: datetime = sample.SEPTEMBER_2024
) -> DataFrame:
    """Predict nationality for documents where it is missing and for the later documents held out as a test set."""
    analytics = read_table(spark, data_dir, "profile_analytics")
    return insights.predict_nationality(
        analytics, train_before, work_folder(spark, "nationality")
    )


def flag_anomalous_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score archived records for signs of fake or corrupt data, list the reasons, and rank accounts by score."""
    return insights.review_archive(
        read_table(spark, data_dir, "raw_profiles"), work_folder(spark, "anomalies")
    )
