"""Jobs for data subject requests and encryption key rotation.

Erasure and key rotation write new stores without modifying their input. Data is permanently removed only
when the operator decommissions and deletes the old stores. For stores that a consumer writes to, use
:func:`erase_and_rekey_stores`, which also copies the consumer's checkpoint.

A wrong encryption key would match no subjects, so each job verifies its key before writing.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from profilemill.functions.crypto import validate_key
from profilemill.operators import register, subjects
from profilemill.operators.encryption import require_readable, rotate_key
from profilemill.operators.frames import union_all
from profilemill.operators.history import sort_partitions_by_email
from profilemill.schemas import (
    ANALYTICS_STORE,
    ARCHIVE,
    HISTORY_ENCRYPTION_LAYERS,
    HISTORY_STORE,
)
from profilemill.session import Scratch
from profilemill.sources.connectors import Connector, write_reports
from profilemill.sources.files import Folder
from profilemill.sources.key_checks import record_key_check
from profilemill.sources.stores import Stores, connector_of
from profilemill.sources.tables import Table, write_export, write_report
from profilemill.streaming.job import copy_checkpoint, require_paused

_RENEWAL_LABEL = "renewal"


def export_access_requests(
    tickets: DataFrame, history: DataFrame, key: bytes, target: str
) -> DataFrame:
    """Export all profile versions of each subject with an access request, in plaintext, and return the export.

    Files are sorted by ticket so that :func:`write_subject_export` can skip most other subjects' rows.
    """
    require_readable(history, HISTORY_STORE, key)
    data_subjects = subjects.get_data_subjects(tickets, subjects.ACCESS)
    with Scratch(history.sparkSession) as scratch:
        stored_emails = scratch.keep(
            subjects.find_subject_emails(history, data_subjects, key)
        )
        export = subjects.build_access_export(
            history, data_subjects, stored_emails, key
        )
        return write_export(
            export.sortWithinPartitions(
                "ticket_id", "stored_email", "insertion_timestamp"
            ),
            target,
        )


def write_subject_export(export: DataFrame, ticket_id: int, target: str) -> None:
    """Write only the rows of the given ticket's subject as JSON Lines to the new directory ``target``."""
    export.where(col("ticket_id") == ticket_id).write.json(
        target, ignoreNullFields=False
    )


def erase_subjects(
    tickets: DataFrame,
    history: DataFrame,
    analytics: DataFrame,
    archive: DataFrame,
    key: bytes,
    target: Stores,
) -> DataFrame:
    """Copy the three tables to ``target``, excluding subjects with an erasure request. Return the receipts.

    Documents can only be linked to subjects through the history, so the history is written last. This lets
    a rerun find every document, wherever the job was interrupted.
    """
    require_readable(history, HISTORY_STORE, key)
    target.claim_key(key)
    data_subjects = subjects.get_data_subjects(tickets, subjects.ERASE)
    with Scratch(target.spark) as scratch:
        stored_emails, messages = trace_subjects(data_subjects, history, key, scratch)
        target.analytics.replace(subjects.erase_from_analytics(analytics, messages))
        Table(target.spark, f"{target.root}/raw_profiles", ARCHIVE).replace(
            subjects.erase_from_archive(archive, data_subjects)
        )
        target.history.replace(subjects.erase_from_history(history, stored_emails))
        target.ensure_tables()
        receipts = subjects.erasure_receipts(
            data_subjects, messages, analytics, archive
        )
        return write_report(receipts, f"{target.root}/erasure_receipts")


def trace_subjects(
    data_subjects: DataFrame, history: DataFrame, key: bytes, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the encrypted emails of ``data_subjects`` and the messages they sent. Neither contains plaintext."""
    stored_emails = scratch.keep(
        subjects.find_subject_emails(history, data_subjects, key).drop("subject_email")
    )
    return stored_emails, scratch.keep(
        subjects.find_messages_to_erase(history, stored_emails)
    )


def erase_and_rekey_stores(
    stores: Stores, tickets: DataFrame, old_key: bytes, new_key: bytes, target: Stores
) -> None:
    """Copy a paused consumer's stores to ``target``, applying erasure requests and re-encrypting with ``new_key``.

    The rejects, logs and checkpoint are also copied, so a consumer of ``target`` resumes where the old one paused.
    Pass it the tickets, or new messages will reintroduce the erased subjects. Use the same key for both arguments to
    erase without rotating. The job can be rerun after an interruption, and rerunning it after completion is a no-op.
    """
    for key in (old_key, new_key):
        validate_key(key)
    if (
        Folder(stores.spark, stores.root).address()
        == Folder(target.spark, target.root).address()
    ):
        raise ValueError(
            "the target must be new stores, or the erased rows would stay in its older folders"
        )
    require_paused(stores.spark, stores.root)
    stores.verify_key(old_key)
    target.claim_key(new_key)
    history = stores.history.read()
    analytics = stores.analytics.read()
    senders = stores.senders.read()
    data_subjects = subjects.get_data_subjects(tickets, subjects.ERASE)

    with Scratch(target.spark) as scratch:
        all_senders = union_all(
            [
                history.select(senders.columns).withColumn("in_history", lit(True)),
                senders,
            ]
        )
        stored_emails, messages = trace_subjects(
            data_subjects, all_senders, old_key, scratch
        )
        retained_history = subjects.erase_from_history(history, stored_emails)
        _rotate(
            retained_history,
            subjects.erase_from_analytics(analytics, messages),
            old_key,
            new_key,
            target,
            _RENEWAL_LABEL,
        )
        retained_senders = rotate_key(
            subjects.erase_from_history(senders, stored_emails),
            ["email"],
            HISTORY_ENCRYPTION_LAYERS,
            old_key,
            new_key,
        )
        target.senders.replace(retained_senders.where("rotated"), _RENEWAL_LABEL)
        target.erased.replace(
            union_all([stores.erased.read(), messages.dropna(subset=["ingest_id"])]),
            _RENEWAL_LABEL,
        )
        receipts = Table(target.spark, f"{target.root}/erasure_receipts")
        receipts.replace(
            subjects.erasure_receipts(data_subjects, messages, analytics),
            _RENEWAL_LABEL,
        )

    target.rejects.replace(stores.rejects.read(), _RENEWAL_LABEL)
    target.blocked.replace(stores.blocked.read(), _RENEWAL_LABEL)
    target.ensure_tables()
    copy_checkpoint(stores.spark, stores.root, target.root)


def get_quarantine_stores(stores: Stores) -> Stores:
    """Return the tables where :func:`rotate_stores` quarantines rows that it cannot decrypt."""
    return Stores(stores.spark, f"{stores.root}/quarantine")


def rotate_stores(
    history: DataFrame,
    analytics: DataFrame,
    old_key: bytes,
    new_key: bytes,
    target: Stores,
    label: str,
) -> None:
    """Re-encrypt both stores with ``new_key`` and write them to ``target``. Plaintext exists only within a task.

    ``label`` identifies this rotation. A restart with the same label skips completed tables.
    """
    stores = (
        (history, HISTORY_STORE, target.history),
        (analytics, ANALYTICS_STORE, target.analytics),
    )
    for df, spec, table in stores:
        if table.has(label):
            require_readable(table.read(), spec, new_key)
        else:
            require_readable(df, spec, old_key)
    _rotate(history, analytics, old_key, new_key, target, label)


def compile_register(
    locations: register.DataLocations,
    purposes: Mapping[str, str],
    key: bytes,
    target: str | Connector,
) -> DataFrame:
    """Write the data protection register to ``target`` as the ``personal_data_register`` report, and return it.

    ``purposes`` maps each location name to the purpose of storing personal data there.
    """
    require_readable(locations.history, HISTORY_STORE, key)
    with Scratch(locations.history.sparkSession) as scratch:
        entries = register.personal_data_register(
            locations, purposes, key, scratch
        ).hint("rebalance")
        return write_reports({"personal_data_register": entries}, target)[
            "personal_data_register"
        ]


def _rotate(
    history: DataFrame,
    analytics: DataFrame,
    old_key: bytes,
    new_key: bytes,
    target: Stores,
    label: str,
) -> None:
    quarantine = get_quarantine_stores(target)
    stores = (
        (history, HISTORY_STORE, target.history, quarantine.history),
        (analytics, ANALYTICS_STORE, target.analytics, quarantine.analytics),
    )
    for df, spec, rotated_table, quarantine_table in stores:
        rotation_result = rotate_key(
            df.select(spec.schema.names), spec.protected, spec.layers, old_key, new_key
        )
        # Materialize after re-encryption so that each row is decrypted once and no plaintext is written.
        with Scratch(target.spark) as scratch:
            rotation_result = scratch.keep(rotation_result, partition_by="rotated")
            quarantine_table.append(
                rotation_result.where(~col("rotated")).hint("rebalance"), label
            )
            rotated = rotation_result.where("rotated")
            rotated_table.replace(
                sort_partitions_by_email(rotated) if spec == HISTORY_STORE else rotated,
                label,
            )
        record_key_check(target.spark, connector_of(rotated_table), new_key)
    target.ensure_tables()
