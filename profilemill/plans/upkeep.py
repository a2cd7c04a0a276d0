"""Maintenance jobs that repair, deduplicate, purge and compact the stores.

Each takes an input DataFrame and a target table. The target may also be the source table, since writes
never modify the files being read.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from profilemill.operators import consistency
from profilemill.operators.history import sort_partitions_by_email, apply_retention
from profilemill.session import materialize
from profilemill.sources.stores import Stores
from profilemill.sources.tables import Table


def repair_analytics(history: DataFrame, stores: Stores, key: bytes) -> DataFrame:
    """Rebuild missing analytics documents from ``history`` and append them with unused ids. Return the documents."""
    stores.claim_key(key)
    existing = stores.analytics.read()
    messages = materialize(
        consistency.find_messages_without_document(history, existing)
    )
    rebuilt = materialize(consistency.rebuild_documents(history, messages, key))
    stores.write_analytics(
        consistency.assign_unused_ids(rebuilt, existing).select(*existing.columns)
    )
    stores.ensure_tables()
    return rebuilt


def dedupe_analytics(analytics: DataFrame, target: Table) -> DataFrame:
    """Write one document per message to ``target``. Return them with ``copies_removed``."""
    deduped = consistency.drop_duplicate_documents(
        analytics, materialize(consistency.find_duplicated_messages(analytics))
    )
    target.replace(deduped)
    return deduped


def refresh_ages(analytics: DataFrame, target: Table, as_of: date) -> DataFrame:
    """Write the documents to ``target`` with ages recomputed for ``as_of``. Return the ages that changed."""
    refreshed = consistency.with_recomputed_age(analytics, as_of)
    target.replace(refreshed)
    return refreshed.where(~col("age").eqNullSafe(col("old_age"))).select(
        "doc_id", "old_age", "age"
    )


def purge_history(history: DataFrame, target: Table, cutoff: datetime) -> DataFrame:
    """Write the history without versions older than ``cutoff``, always retaining the latest version per email.

    Returns the written rows, with ``expired`` marking those retained only because they are the latest version.
    """
    target.replace(sort_partitions_by_email(apply_retention(history, cutoff)))
    return target.read().withColumn("expired", col("insertion_timestamp") < cutoff)


def compact_stores(stores: Stores) -> None:
    """Compact each table into one snapshot, merging small files and dropping overwritten rows."""
    for table in (
        stores.history,
        stores.analytics,
        stores.rejects,
        stores.senders,
        stores.blocked,
        stores.erased,
    ):
        table.compact()
    stores.ensure_tables()
