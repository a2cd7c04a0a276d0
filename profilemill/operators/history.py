"""Queries on the history store, which holds one row per profile version.

Emails are compared as ciphertext, so only the email lookup needs the encryption key. The email lookup, time range
filter and latest-version queries use layout-specific columns when they are present
(:mod:`profilemill.sources.layouts`).
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from profilemill.functions.crypto import encrypt
from profilemill.functions.dates import time_bucket, utc_date, utc_month
from profilemill.operators.ordered import SkewAwareWindow
from profilemill.operators.skew import HEAVY_KEY_ROWS, first_per_key
from profilemill.schemas import HISTORY

# The profile attribute columns, and the subset that is not derived from other columns.
CONTENT_COLUMNS = [
    name
    for name in HISTORY.names
    if name not in ("email", "insertion_timestamp", "ingest_id")
]
PRIMARY_CONTENT_COLUMNS = [
    name
    for name in CONTENT_COLUMNS
    if name == "dob_date" or not name.startswith("dob_")
]

# Supported partition columns. Partition by month when daily partitions would produce small files.
INSERTION_DAY = "insertion_day"
INSERTION_MONTH = "insertion_month"
PARTITION_PERIODS = {INSERTION_DAY: utc_date, INSERTION_MONTH: utc_month}

# An email has at most one version per millisecond, which bounds the rows in a time slice of this length.
_SLICE_DURATION = timedelta(hours=1)


def lookup_by_email(history: DataFrame, email: str, key: bytes) -> DataFrame:
    """Return all versions that match ``email`` exactly.

    The email is encrypted once, so the scan can use bucket pruning and Bloom filters.
    """
    return _drop_layout_columns(history.where(col("email") == encrypt(lit(email), key)))


def filter_by_insertion_time(
    history: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the rows inserted in ``[start, end)``, pruning partitions outside that range."""
    for period in PARTITION_PERIODS.keys() & history.columns:
        first, last = (
            PARTITION_PERIODS[period](lit(bound))
            for bound in (start, end - timedelta(microseconds=1))
        )
        history = history.where(col(period).between(first, last))
    return _drop_layout_columns(
        history.where(
            (_insertion_timestamp() >= start) & (_insertion_timestamp() < end)
        )
    )


def latest_profiles(history: DataFrame, n: int = 1) -> DataFrame:
    """Return the latest ``n`` versions of each email, ranked newest first in ``version_no``.

    A history bucketed by email needs no shuffle. Each load is filtered to ``version_no <= n`` at scan time,
    so a hot key does not skew its bucket's task.
    """
    if "version_no" in history.columns:
        history = history.where(col("version_no") <= n)
    return first_per_key(
        _drop_layout_columns(history),
        ["email"],
        [_insertion_timestamp().desc()],
        n,
        "version_no",
    )


def current_profiles(history: DataFrame) -> DataFrame:
    """Return the latest version of each email."""
    return latest_profiles(history).drop("version_no")


def sort_partitions_by_email(history: DataFrame) -> DataFrame:
    """Sort each partition by email, newest version first."""
    return history.sortWithinPartitions("email", _insertion_timestamp().desc())


def order_history(history: DataFrame, heavy_rows: int = HEAVY_KEY_ROWS) -> DataFrame:
    """Add ``version_no`` (newest first) and ``version_count``, then apply :func:`sort_partitions_by_email`."""
    versions = _ordered_versions(history, heavy_rows)
    ranked = versions.with_position(versions.rows, "place")
    count = col("place.total")
    version_no = count - col("place.number") + 1
    return sort_partitions_by_email(
        ranked.select(
            *HISTORY.names, version_no.alias("version_no"), count.alias("version_count")
        )
    )


def history_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of each profile at ``as_of``, with the timestamp of its next version."""
    is_visible = _insertion_timestamp() <= as_of
    version = when(is_visible, struct(*HISTORY.names[1:]))
    snapshot = history.groupBy("email").agg(
        max_by(version, when(is_visible, _insertion_timestamp())).alias("version"),
        F.min(when(~is_visible, _insertion_timestamp())).alias("superseded_at"),
    )
    return snapshot.where(col("version").isNotNull()).select(
        "email", "version.*", "superseded_at"
    )


def validity_periods(history: DataFrame, heavy_rows: int = HEAVY_KEY_ROWS) -> DataFrame:
    """Collapse consecutive versions with identical content into SCD Type 2 rows, each valid until the next starts."""
    return (
        _ordered_versions(history, heavy_rows)
        .runs(struct(*CONTENT_COLUMNS))
        .select(
            "email",
            _insertion_timestamp().alias("valid_from"),
            col("next_run").alias("valid_to"),
            col("next_run").isNull().alias("is_current"),
            col("run_length").alias("version_count"),
            "ingest_id",
            *CONTENT_COLUMNS,
        )
    )


def field_changes(history: DataFrame, heavy_rows: int = HEAVY_KEY_ROWS) -> DataFrame:
    """Return the fields ``set``, ``cleared`` or ``changed`` between consecutive versions, without their values."""
    versions = _ordered_versions(history, heavy_rows)
    lagged = versions.with_previous(
        versions.rows,
        "before",
        struct(_insertion_timestamp(), *PRIMARY_CONTENT_COLUMNS),
    )
    changes = lagged.where(col("before").isNotNull()).select(
        "email",
        "insertion_timestamp",
        col("before.insertion_timestamp").alias("previous_timestamp"),
        *(
            classify_difference(
                col(f"before.{name}"), col(name), "set", "cleared", "changed"
            ).alias(name)
            for name in PRIMARY_CONTENT_COLUMNS
        ),
    )
    per_field = changes.unpivot(
        ["email", "insertion_timestamp", "previous_timestamp"], None, "field", "change"
    )
    return per_field.where(col("change").isNotNull()).select(
        "email", "insertion_timestamp", "field", "previous_timestamp", "change"
    )


def classify_difference(
    left: Column, right: Column, left_null: str, right_null: str, unequal: str
) -> Column:
    """Return the label describing how two values differ, or null if they are equal (null-safe)."""
    label = (
        when(left.isNull(), left_null)
        .when(right.isNull(), right_null)
        .otherwise(unequal)
    )
    return when(~left.eqNullSafe(right), label)


def apply_retention(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep the rows inserted at or after ``cutoff``, plus the latest row of each email that has no such row.

    The recent rows, which make up most of the output, are not shuffled.
    """
    recent = history.where(_insertion_timestamp() >= cutoff)
    latest_expired = current_profiles(history.where(_insertion_timestamp() < cutoff))
    return recent.unionByName(
        latest_expired.join(recent.select("email").distinct(), "email", "left_anti")
    )


def _drop_layout_columns(history: DataFrame) -> DataFrame:
    return history.drop(*PARTITION_PERIODS, "version_no", "version_count")


def _insertion_timestamp() -> Column:
    return col("insertion_timestamp")


def _ordered_versions(history: DataFrame, heavy_rows: int) -> SkewAwareWindow:
    return SkewAwareWindow(
        history,
        "email",
        "insertion_timestamp",
        time_bucket(_insertion_timestamp(), _SLICE_DURATION),
        heavy_rows,
    )
