"""Consistency checks between the history and analytics stores, and repairs to the analytics store."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from profilemill.functions.dates import utc_year
from profilemill.operators.ciphers import encrypt_columns
from profilemill.operators.curation import filter_analytics_eligible, project_analytics
from profilemill.operators.history import PRIMARY_CONTENT_COLUMNS, classify_difference
from profilemill.operators.skew import first_per_key, lookup_join
from profilemill.schemas import ANALYTICS, ANALYTICS_ENCRYPTED_COLUMNS

# The consumer uses the ingest_id as the doc_id, and no message source produces ids this high.
_FIRST_REPAIR_ID = 2**62
_MAX_ID = 2**63 - 1
_ROW_BITS = 33

_SHARED_CONTENT_COLUMNS = [
    name for name in PRIMARY_CONTENT_COLUMNS if name in ANALYTICS.names
]


def reconcile_stores(history: DataFrame, analytics: DataFrame) -> DataFrame:
    """Count each message's rows in both stores and flag whether they match the expected consumer output.

    Uses a union and aggregation instead of a join, so duplicates on either side cause no fan-out.
    """
    versions = history.select(
        "ingest_id",
        lit(True).alias("in_history"),
        col("dob_date").isNotNull().alias("due"),
    )
    documents = analytics.select(
        "ingest_id", lit(False).alias("in_history"), lit(False).alias("due")
    )
    counts = (
        _drop_null_ingest_ids(versions.unionByName(documents))
        .groupBy("ingest_id")
        .agg(
            count_if("in_history").alias("history_rows"),
            count_if(~col("in_history")).alias("analytics_docs"),
            count_if("due").alias("docs_due"),
        )
    )
    row_count = col("history_rows")
    doc_count = col("analytics_docs")
    status = (
        when(doc_count == 0, "history_only")
        .when(row_count == 0, "analytics_only")
        .otherwise("both")
    )
    is_expected = (row_count == 1) & (doc_count == col("docs_due"))
    return counts.select(
        "ingest_id",
        row_count,
        doc_count,
        status.alias("status"),
        is_expected.alias("expected"),
    )


def audit_content(history: DataFrame, analytics: DataFrame, key: bytes) -> DataFrame:
    """Return the fields that differ between each document and the history row with the same ingest_id.

    Encrypted fields are compared by applying the second encryption layer to the history values; nothing is decrypted.
    """
    expected = encrypt_columns(
        _first_per_message(history), ANALYTICS_ENCRYPTED_COLUMNS, key
    )
    originals = expected.select(
        "ingest_id", struct(*_SHARED_CONTENT_COLUMNS).alias("original")
    )
    joined = lookup_join(_drop_null_ingest_ids(analytics), originals, ["ingest_id"])

    def compare_field(name: str) -> Column:
        labels = ("missing_in_analytics", "missing_in_history", "different")
        difference = classify_difference(col(name), col(f"original.{name}"), *labels)
        return struct(lit(name).alias("field"), difference.alias("problem"))

    comparisons = array(*map(compare_field, _SHARED_CONTENT_COLUMNS))
    mismatches = joined.select("doc_id", "ingest_id", inline(comparisons)).where(
        col("problem").isNotNull()
    )
    return mismatches.select("doc_id", "field", "ingest_id", "problem")


def find_messages_without_document(
    history: DataFrame, analytics: DataFrame
) -> DataFrame:
    """Return the analytics-eligible ingest_ids that have no document."""
    reconciled = reconcile_stores(filter_analytics_eligible(history), analytics)
    return reconciled.where(col("status") == "history_only").select("ingest_id")


def rebuild_documents(history: DataFrame, messages: DataFrame, key: bytes) -> DataFrame:
    """Rebuild the document for each ingest_id in ``messages`` from its earliest history row, without a doc_id."""
    source_rows = lookup_join(
        filter_analytics_eligible(history), messages, ["ingest_id"], "left_semi"
    )
    return project_analytics(_first_per_message(source_rows), key).drop("doc_id")


def assign_unused_ids(documents: DataFrame, existing: DataFrame) -> DataFrame:
    """Assign ``documents`` consecutive doc_ids from the first id range that no ``existing`` document uses.

    ``documents`` must be materialized so that a retried task assigns the same ids.
    """
    row_id = monotonically_increasing_id()
    indexed = documents.withColumn("place", row_id).withColumn(
        "part", shiftright("place", _ROW_BITS)
    )
    partition_stats = indexed.groupBy("part").agg(
        count("*").alias("rows"), F.min("place").alias("first")
    )
    block_size = max(documents.count(), 1)

    repaired = existing.where(col("doc_id") >= _FIRST_REPAIR_ID)
    used = repaired.select(
        call_function("div", col("doc_id") - _FIRST_REPAIR_ID, lit(block_size)).alias(
            "block"
        )
    ).distinct()
    candidates = used.select((col("block") + 1).alias("block")).union(
        existing.sparkSession.range(1)
    )
    first_id = (
        _FIRST_REPAIR_ID
        + block_size
        * candidates.join(used, "block", "left_anti").agg(F.min("block")).first()[0]
    )
    if first_id + block_size - 1 > _MAX_ID:
        raise OverflowError(f"there is no range of {block_size} unused doc_ids")

    preceding_rows = F.sum("rows").over(Window.orderBy("part")) - col("rows")
    offsets = broadcast(
        partition_stats.select("part", (preceding_rows - col("first")).alias("shift"))
    )
    return indexed.join(offsets, "part").select(
        (col("place") + col("shift") + first_id).alias("doc_id"), *documents.columns
    )


def drop_purged_documents(
    analytics: DataFrame, history: DataFrame, retained: DataFrame
) -> DataFrame:
    """Drop documents orphaned by a purge: those whose ingest_id is in ``history`` but not in ``retained``."""
    purged_ids = (
        _drop_null_ingest_ids(history)
        .select("ingest_id")
        .subtract(retained.select("ingest_id"))
    )
    return lookup_join(analytics, purged_ids, ["ingest_id"], "left_anti").select(
        *analytics.columns
    )


def find_duplicated_messages(analytics: DataFrame) -> DataFrame:
    """Return the ingest_ids with multiple documents, with the earliest as ``kept_id`` and a count of the rest."""
    messages = (
        _drop_null_ingest_ids(analytics)
        .groupBy("ingest_id")
        .agg(
            min_by("doc_id", struct("insertion_timestamp", "doc_id")).alias("kept_id"),
            (count("*") - 1).alias("copies_removed"),
        )
    )
    return messages.where(col("copies_removed") > 0)


def drop_duplicate_documents(analytics: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Deduplicate documents using the output of :func:`find_duplicated_messages`, adding ``copies_removed``."""
    joined = lookup_join(analytics, duplicates, ["ingest_id"], "left")
    deduplicated = joined.where(
        col("kept_id").isNull() | (col("doc_id") == col("kept_id"))
    )
    return deduplicated.select(*analytics.columns, "copies_removed").fillna(
        0, ["copies_removed"]
    )


def with_recomputed_age(analytics: DataFrame, as_of: date) -> DataFrame:
    """Recompute ``age`` at ``as_of`` for rows with a birth date, keeping the stored age in ``old_age``."""
    new_age = coalesce(as_of.year - utc_year(col("dob_date")), "age")
    return analytics.withColumns({"old_age": col("age"), "age": new_age})


def _drop_null_ingest_ids(df: DataFrame) -> DataFrame:
    return df.where(col("ingest_id").isNotNull())


def _first_per_message(history: DataFrame) -> DataFrame:
    return first_per_key(
        _drop_null_ingest_ids(history), ["ingest_id"], ["insertion_timestamp", "email"]
    )
