"""Data quality checks for the archive and the topic."""

from pyspark.sql import DataFrame, SparkSession

from profilemill.operators import quality
from profilemill.sources.dataset import read_table


def validate_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each archived record's stated age with the age derived from its birth date."""
    return quality.validate_ages(read_table(spark, data_dir, "raw_profiles"))


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness, cardinality and maximum length of each archive field."""
    return quality.field_completeness(read_table(spark, data_dir, "raw_profiles"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys and types in topic messages that the profile schema silently drops or coerces."""
    return quality.detect_schema_drift(read_table(spark, data_dir, "profile_messages"))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps and out-of-order messages for each topic partition."""
    return quality.audit_offsets(read_table(spark, data_dir, "profile_messages"))
