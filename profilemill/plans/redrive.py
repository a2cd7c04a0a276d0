"""Reprocess messages that were rejected only because of their birth date format."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from profilemill.functions.dates import normalize_date_string
from profilemill.operators import curation
from profilemill.operators.consistency import assign_unused_ids
from profilemill.operators.frames import semi_join_on_keys
from profilemill.operators.messages import (
    MISSING_DOB,
    expand_profile,
    parse_messages,
    with_reject_reason,
)
from profilemill.operators.skew import first_per_key, lookup_join
from profilemill.schemas import (
    ANALYTICS_STORE,
    HISTORY,
    HISTORY_KEY,
    HISTORY_STORE,
    REJECT_STORE,
)
from profilemill.session import Scratch
from profilemill.sources.changes import DELETED, INSERTED, UPDATED, ChangeSet
from profilemill.sources.connectors import Connector, scan_analytics, scan_history
from profilemill.sources.key_checks import claim_key

log = logging.getLogger(__name__)

_DOB_COLUMNS = [name for name in HISTORY.names if name.startswith("dob_")]


def redrive_rejects(
    messages: DataFrame,
    history: Connector,
    analytics: Connector,
    rejects: Connector,
    key: bytes,
) -> dict[str, int]:
    """Reprocess stored ``missing_dob`` rejects using their payloads from ``messages``, with normalized dates.

    For each recovered message, the history row is ``updated`` with the birth date unless another message has
    overwritten it, the document is ``inserted`` as the consumer would have written it, and the reject is ``deleted``.
    Returns those three counts. Messages whose key is no longer in the history stay rejected, to avoid recreating
    documents for erased subjects.

    Only affected rows are written. Rejects are deleted last, so a rerun after an interruption does only what remains.
    """
    spark = messages.sparkSession
    claim_key(spark, [(history, HISTORY_STORE), (analytics, ANALYTICS_STORE)], key)
    with Scratch(spark) as scratch:
        retry_ids = (
            rejects.scan(spark, REJECT_STORE)
            .where(col("reason") == MISSING_DOB)
            .select("ingest_id")
        )
        repaired = scratch.keep(
            build_repaired_versions(
                messages.join(scratch.keep(retry_ids), "ingest_id", "left_semi"), key
            )
        )
        existing = scratch.keep(
            semi_join_on_keys(scan_history(spark, history), repaired, HISTORY_KEY)
        )
        recovered = scratch.keep(
            repaired.join(existing, list(HISTORY_KEY), "left_semi")
        )

        join_keys = [*HISTORY_KEY, "ingest_id"]
        updates = (
            existing.where(col("dob_date").isNull())
            .drop(*_DOB_COLUMNS)
            .join(repaired.select(*join_keys, *_DOB_COLUMNS), join_keys)
        )
        documents = _stage_missing_documents(
            curation.project_analytics(recovered, key),
            scan_analytics(spark, analytics),
            scratch,
        )
        counts = {
            UPDATED: history.apply(ChangeSet.of(HISTORY_STORE, updated=updates))[
                UPDATED
            ],
            INSERTED: analytics.apply(
                ChangeSet.of(ANALYTICS_STORE, inserted=documents)
            )[INSERTED],
            DELETED: rejects.apply(ChangeSet.of(REJECT_STORE, deleted=recovered))[
                DELETED
            ],
        }
    log.info(
        "%(updated)d history rows updated, %(inserted)d documents inserted, %(deleted)d rejects deleted",
        counts,
    )
    return counts


def build_repaired_versions(messages: DataFrame, key: bytes) -> DataFrame:
    """Return a history row for each message that is valid for both stores after normalizing its birth date."""
    profiles = expand_profile(parse_messages(messages, curation.STORED_PROFILE_SCHEMA))
    normalized = profiles.withColumn(
        "dob", col("dob").withField("date", normalize_date_string(col("dob.date")))
    )
    versions = curation.curate_profiles(
        with_reject_reason(normalized).where(col("reason").isNull()), key
    )
    return first_per_key(
        versions.select(HISTORY.names), ["ingest_id"], ["insertion_timestamp"]
    )


def _stage_missing_documents(
    documents: DataFrame, existing: DataFrame, scratch: Scratch
) -> DataFrame:
    """Materialize the documents whose ingest_id is not yet stored, replacing conflicting doc_ids with unused ones."""
    matched_ids = lookup_join(
        existing.select("ingest_id"),
        documents.select("ingest_id"),
        ["ingest_id"],
        "left_semi",
    )
    missing = scratch.keep(
        documents.join(matched_ids.distinct(), "ingest_id", "left_anti")
    )
    conflicts = scratch.keep(
        semi_join_on_keys(existing.select("doc_id"), missing, ["doc_id"])
    )
    if conflicts.isEmpty():
        return missing
    reassigned = assign_unused_ids(
        scratch.keep(missing.join(conflicts, "doc_id", "left_semi").drop("doc_id")),
        existing,
    )
    return scratch.keep(
        missing.join(conflicts, "doc_id", "left_anti").unionByName(reassigned)
    )
