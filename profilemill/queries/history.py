"""Queries for reading and maintaining the profile history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from profilemill.operators import history
from profilemill.plans import upkeep
from profilemill.queries import sample
from profilemill.session import work_folder
from profilemill.sources import layouts
from profilemill.sources.dataset import read_table, table_connector
from profilemill.sources.tables import write_export, write_report


def lookup_by_email(
    spark: SparkSession,
    data_dir: str,
    email: str = sample.MOST_FREQUENT_EMAIL,
    key: bytes = sample.KEY,
) -> DataFrame:
    """Return all stored versions that exactly match ``email``, without decrypting them."""
    return history.lookup_by_email(
        _read_searchable_history(spark, data_dir), email, key
    )


def history_by_insertion_time(
    spark: SparkSession,
    data_dir: str,
    start: datetime = sample.MARCH_2024,
    end: datetime = sample.APRIL_2024,
) -> DataFrame:
    """Export and return the rows inserted between ``start`` (inclusive) and ``end`` (exclusive)."""
    extract = history.filter_by_insertion_time(
        _read_searchable_history(spark, data_dir), start, end
    )
    return write_export(extract, work_folder(spark, "history_extract"))


def latest_profiles(spark: SparkSession, data_dir: str, versions: int = 3) -> DataFrame:
    """Return the latest versions for each email, where version 1 is the current profile."""
    return history.latest_profiles(_read_searchable_history(spark, data_dir), versions)


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the history bucketed by email, with each email's versions newest first, and return the version numbers."""
    bucketed = layouts.write_by_email(
        _read_history(spark, data_dir), work_folder(spark, "ordered_history")
    )
    return bucketed.select(
        "email", "insertion_timestamp", "ingest_id", "version_no", "version_count"
    )


def history_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = sample.START_OF_2024
) -> DataFrame:
    """Return a point-in-time snapshot of all profiles as of ``instant``."""
    return history.history_as_of(_read_history(spark, data_dir), instant)


def history_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history as SCD Type 2 validity periods and return them with nationality, address and cell number."""
    periods = write_report(
        history.validity_periods(_read_history(spark, data_dir)),
        work_folder(spark, "validity_periods"),
    )
    return periods.select(
        "email",
        "valid_from",
        "valid_to",
        "is_current",
        "version_count",
        "ingest_id",
        "nat",
        "complete_address",
        "cell",
    )


def history_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed listing the fields that changed between versions, without their values."""
    return history.field_changes(_read_history(spark, data_dir))


def retention_purge(
    spark: SparkSession, data_dir: str, cutoff: datetime = sample.START_OF_2024
) -> DataFrame:
    """Write and return the history with versions before ``cutoff`` purged, always retaining the latest per email."""
    return upkeep.purge_history(
        _read_history(spark, data_dir), sample.create_temp_stores(spark).history, cutoff
    )


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_history")


def _read_searchable_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return layouts.scan_history_with_layout(
        spark, table_connector(spark, data_dir, "profile_history")
    )
