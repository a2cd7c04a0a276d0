"""Routine maintenance job for the history and analytics databases.

The job computes deletes, updates and inserts from keys and a few narrow columns, and writes only those changes. All
other rows stay visible to readers throughout. Database connectors do not support atomic writes, so changes are first
saved to a staging folder. If the job is interrupted while applying them, the next run starts by replaying them.
"""

import logging
import uuid
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from profilemill.functions.crypto import key_check_value
from profilemill.operators import consistency, subjects
from profilemill.operators.frames import union_with_label
from profilemill.operators.history import apply_retention
from profilemill.operators.skew import lookup_join
from profilemill.plans.dashboard import refresh_dashboard
from profilemill.plans.privacy import trace_subjects
from profilemill.schemas import (
    ANALYTICS_STORE,
    HISTORY_KEY,
    HISTORY_STORE,
    LONG,
    StoreSpec,
    build_struct,
)
from profilemill.session import Scratch
from profilemill.sources.changes import ChangeSet
from profilemill.sources.connectors import (
    Connector,
    FolderConnector,
    scan_analytics,
    scan_history,
    write_reports,
)
from profilemill.sources.files import Folder
from profilemill.sources.key_checks import claim_key

log = logging.getLogger(__name__)

RECEIPT_SCHEMA = build_struct(ticket_id=LONG, history_rows=LONG, analytics_docs=LONG)

_STAGED, _PUBLISHED = "_staged", "_published"


@dataclass(frozen=True)
class Databases:
    """Connectors for both stores and for the database or folder that holds the charts, receipts and differences."""

    history: Connector
    analytics: Connector
    reports: Connector

    def shaped(self) -> list[tuple[Connector, StoreSpec]]:
        """Return each store's connector and spec, in write order.

        Analytics comes first: history rows are the only link to the documents, so they must be deleted last.
        """
        return [(self.analytics, ANALYTICS_STORE), (self.history, HISTORY_STORE)]


def run_maintenance(
    databases: Databases,
    tickets: DataFrame,
    key: bytes,
    cutoff: datetime,
    as_of: date,
    staging_path: str,
    compact: bool = False,
) -> DataFrame:
    """Erase, purge before ``cutoff``, deduplicate, repair and recompute ages at ``as_of``, then refresh the dashboard.

    Returns the messages on which the stores still disagree, which are also written to the ``differences`` report.
    Fails before any write if ``key`` is not the stores' encryption key. Concurrent writes to the stores are not
    allowed. The job is idempotent: a second run changes neither store.

    Folder-backed stores only soft-delete rows. The ``files_to_delete`` report lists the files that still contain them.
    With ``compact``, those stores are rewritten first, so that none of the listed files is ``in_use``.
    """
    spark = tickets.sparkSession
    claim_key(spark, databases.shaped(), key)
    # Changes staged under a previous encryption key must not be replayed. This run recomputes them.
    staging_root = Folder(spark, staging_path)
    prefix = f"{key_check_value(key)}-"
    for previous_dir in (
        staging_root / name for name in staging_root.names() if name.startswith(prefix)
    ):
        if (previous_dir / _STAGED).exists() and not (
            previous_dir / _PUBLISHED
        ).exists():
            _publish(previous_dir, databases)

    staging_dir = staging_root / (prefix + uuid.uuid4().hex)
    _stage(databases, tickets, key, cutoff, as_of, staging_dir)
    _publish(staging_dir, databases)
    staging_dir.remove()
    folder_stores = [
        (store, spec)
        for store, spec in databases.shaped()
        if isinstance(store, FolderConnector)
    ]
    if compact:
        for store, spec in folder_stores:
            store.compact(spark, spec)

    history = scan_history(spark, databases.history)
    analytics = scan_analytics(spark, databases.analytics)
    refresh_dashboard(analytics, databases.reports)
    reports = {
        "differences": consistency.reconcile_stores(history, analytics)
        .where("NOT expected")
        .drop("expected")
    }
    if folder_stores:
        files_to_delete = {
            spec.name: store.leftovers(spark, spec) for store, spec in folder_stores
        }
        reports["files_to_delete"] = union_with_label(files_to_delete, "store")
    differences = write_reports(reports, databases.reports)["differences"]
    log.info("the stores still differ on %d messages", differences.count())
    return differences


def _stage(
    databases: Databases,
    tickets: DataFrame,
    key: bytes,
    cutoff: datetime,
    as_of: date,
    staging_dir: Folder,
) -> None:
    spark = staging_dir.spark
    history = scan_history(spark, databases.history)
    analytics = scan_analytics(spark, databases.analytics)
    versions = history.select(*HISTORY_KEY, "ingest_id", "dob_date")
    documents = analytics.select("doc_id", "ingest_id", "insertion_timestamp")
    data_subjects = subjects.get_data_subjects(tickets, subjects.ERASE)

    with Scratch(spark) as scratch:
        stored_emails, messages = trace_subjects(data_subjects, history, key, scratch)
        versions_after_erasure = subjects.erase_from_history(versions, stored_emails)
        retained_versions = scratch.keep(
            apply_retention(versions_after_erasure, cutoff)
        )
        history_deletes = ChangeSet.of(
            HISTORY_STORE,
            deleted=versions.join(retained_versions, list(HISTORY_KEY), "left_anti"),
        )
        history_deletes = history_deletes.save(
            (staging_dir / HISTORY_STORE.name).path
        ).deleted_keys

        retained_documents = scratch.keep(
            consistency.drop_purged_documents(
                subjects.erase_from_analytics(documents, messages),
                versions_after_erasure,
                retained_versions,
            )
        )
        deduplicated = consistency.drop_duplicate_documents(
            retained_documents,
            scratch.keep(consistency.find_duplicated_messages(retained_documents)),
        )
        document_deletes = scratch.keep(
            documents.select("doc_id").join(deduplicated, "doc_id", "left_anti")
        )
        age_updates = consistency.with_recomputed_age(analytics, as_of).where(
            ~col("age").eqNullSafe(col("old_age"))
        )

        unmatched_messages = scratch.keep(
            consistency.find_messages_without_document(
                retained_versions, retained_documents
            )
        )
        source_versions = lookup_join(
            history, unmatched_messages, ["ingest_id"], "left_semi"
        ).join(history_deletes, list(HISTORY_KEY), "left_anti")
        rebuilt = scratch.keep(
            consistency.rebuild_documents(source_versions, unmatched_messages, key)
        )
        ChangeSet.of(
            ANALYTICS_STORE,
            deleted=document_deletes,
            updated=age_updates.join(document_deletes, "doc_id", "left_anti"),
            inserted=consistency.with_recomputed_age(
                consistency.assign_unused_ids(rebuilt, analytics), as_of
            ),
        ).save((staging_dir / ANALYTICS_STORE.name).path)

        # Each ticket's receipt holds cumulative erasure counts across all runs.
        previous_receipts = databases.reports.part("erasure_receipts").read(
            spark, RECEIPT_SCHEMA
        )
        receipts = previous_receipts.unionByName(
            subjects.erasure_receipts(data_subjects, messages, analytics)
        ).groupBy("ticket_id")
        receipts.agg(
            *(F.sum(name).alias(name) for name in RECEIPT_SCHEMA.names[1:])
        ).write.parquet((staging_dir / "receipts").path)
    staging_dir.add_empty_file(_STAGED)


def _publish(staging_dir: Folder, databases: Databases) -> None:
    for store, spec in databases.shaped():
        counts = store.apply(
            ChangeSet.load(staging_dir.spark, spec, (staging_dir / spec.name).path)
        )
        log.info(
            "%s: %s",
            spec.name,
            ", ".join(
                f"{count} rows {change_type}" for change_type, count in counts.items()
            ),
        )
    receipts = staging_dir.spark.read.schema(RECEIPT_SCHEMA).parquet(
        (staging_dir / "receipts").path
    )
    databases.reports.part("erasure_receipts").replace(receipts)
    staging_dir.add_empty_file(_PUBLISHED)
