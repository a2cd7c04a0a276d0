"""Data subject access and erasure requests.

Emails may differ in case and surrounding whitespace, and the history store encrypts them exactly as
entered. Stored emails are therefore decrypted and normalized before they are matched to a request.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from profilemill.functions.crypto import decrypt
from profilemill.functions.text import normalize_text
from profilemill.operators.ciphers import decrypt_columns
from profilemill.operators.frames import with_column_evaluated_once
from profilemill.operators.skew import first_per_key, lookup_join
from profilemill.schemas import HISTORY, HISTORY_ENCRYPTED_COLUMNS

ACCESS, ERASE = "access", "erase"


def get_data_subjects(tickets: DataFrame, kind: str) -> DataFrame:
    """Return each ``subject_email`` with a request of the given ``kind``, and its lowest such ``ticket_id``."""
    return (
        _filter_tickets_by_kind(tickets, kind)
        .groupBy("subject_email")
        .agg(F.min("ticket_id").alias("ticket_id"))
    )


def earliest_erasures(tickets: DataFrame) -> DataFrame:
    """Return each subject's earliest erasure request: ``subject_email``, ``received_at`` and ``ticket_id``."""
    return first_per_key(
        _filter_tickets_by_kind(tickets, ERASE),
        ["subject_email"],
        ["received_at", "ticket_id"],
    )


def find_subject_emails(
    history: DataFrame, data_subjects: DataFrame, key: bytes
) -> DataFrame:
    """Return the encrypted emails matching the output of :func:`get_data_subjects`, with their subject and ticket.

    Only the email column is read, and each distinct email is decrypted once.
    """
    decrypted = with_column_evaluated_once(
        history.select("email").distinct(), "clear", decrypt(col("email"), key)
    )
    candidates = decrypted.select(
        "email", normalize_text(col("clear")).alias("subject_email")
    )
    return candidates.join(data_subjects, "subject_email")


def build_access_export(
    history: DataFrame, data_subjects: DataFrame, stored_emails: DataFrame, key: bytes
) -> DataFrame:
    """Return all decrypted profile versions for each subject, or one null-filled row for a subject with none.

    ``stored_emails`` is the output of :func:`find_subject_emails` for ``data_subjects``.
    """
    matched = lookup_join(history, stored_emails, ["email"])
    versions = decrypt_columns(
        matched, {name: name for name in HISTORY_ENCRYPTED_COLUMNS}, key
    )
    unmatched_subjects = data_subjects.join(stored_emails, "subject_email", "left_anti")
    export = versions.unionByName(unmatched_subjects, allowMissingColumns=True)
    return export.select(
        "subject_email",
        "ticket_id",
        col("email").alias("stored_email"),
        *HISTORY.names[1:]
    )


def find_messages_to_erase(history: DataFrame, stored_emails: DataFrame) -> DataFrame:
    """Count the subjects' history rows per ticket and ``ingest_id``. These rows are the only link to their documents.

    If ``history`` has an ``in_history`` column, rows where it is null still link to documents but are not counted.
    """
    in_history = col("in_history") if "in_history" in history.columns else lit(True)
    matched = lookup_join(
        history.select("email", "ingest_id", in_history.alias("counted")),
        stored_emails,
        ["email"],
    )
    return matched.groupBy("ticket_id", "ingest_id").agg(
        count("counted").alias("history_rows")
    )


def erasure_receipts(
    data_subjects: DataFrame,
    messages: DataFrame,
    analytics: DataFrame,
    archive: DataFrame | None = None,
) -> DataFrame:
    """Count each subject's rows in each table, by ticket. ``messages`` comes from :func:`find_messages_to_erase`."""
    document_counts = analytics.groupBy("ingest_id").agg(
        count("*").alias("analytics_docs")
    )
    counts_by_message = lookup_join(messages, document_counts, ["ingest_id"], "left")
    count_cols = ["history_rows", "analytics_docs"]
    if archive is not None:
        archive_counts = (
            _with_subject_email(archive)
            .groupBy("subject_email")
            .agg(count_distinct("ingest_id").alias("raw_records"))
        )
        data_subjects = data_subjects.join(archive_counts, "subject_email", "left")
        count_cols.append("raw_records")
    by_ticket = counts_by_message.unionByName(
        data_subjects, allowMissingColumns=True
    ).groupBy("ticket_id")
    return by_ticket.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols)
    )


def erase_from_history(history: DataFrame, stored_emails: DataFrame) -> DataFrame:
    return lookup_join(
        history, stored_emails.select("email"), ["email"], "left_anti"
    ).select(*history.columns)


def erase_from_analytics(analytics: DataFrame, messages: DataFrame) -> DataFrame:
    ids_to_erase = messages.select("ingest_id").distinct()
    return lookup_join(analytics, ids_to_erase, ["ingest_id"], "left_anti").select(
        *analytics.columns
    )


def erase_from_archive(archive: DataFrame, data_subjects: DataFrame) -> DataFrame:
    retained = lookup_join(
        _with_subject_email(archive),
        data_subjects.select("subject_email"),
        ["subject_email"],
        "left_anti",
    )
    return retained.select(*archive.columns)


def _with_subject_email(df: DataFrame) -> DataFrame:
    return df.withColumn("subject_email", normalize_text(col("email")))


def _filter_tickets_by_kind(tickets: DataFrame, kind: str) -> DataFrame:
    valid_tickets = _with_subject_email(tickets.where(col("kind") == kind)).where(
        col("subject_email").isNotNull()
    )
    return valid_tickets.select("subject_email", "received_at", "ticket_id")
