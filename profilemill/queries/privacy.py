"""Queries for encryption, data subject requests and the disclosure risk of plaintext fields."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from profilemill.functions.crypto import decrypt, encrypt
from profilemill.operators import curation, disclosure, encryption
from profilemill.operators.frames import union_with_label
from profilemill.operators.register import DataLocations
from profilemill.plans import privacy
from profilemill.queries import sample
from profilemill.schemas import HISTORY_ENCRYPTED_COLUMNS
from profilemill.session import work_folder
from profilemill.sources.dataset import read_table
from profilemill.sources.tables import write_export


def decrypt_history(
    spark: SparkSession, data_dir: str, key: bytes = sample.KEY
) -> DataFrame:
    """Decrypt the five encrypted history columns. Corrupt values are set to null and counted."""
    return encryption.decrypt_history(_read_history(spark, data_dir), key)


def protect_columns_randomized(
    spark: SparkSession,
    data_dir: str,
    key: bytes = sample.KEY,
    randomized: Sequence[str] = ("phone", "cell", "id_value", "picture_thumbnail"),
) -> DataFrame:
    """Encrypt archived emails deterministically for lookups, and ``randomized`` columns so that equal values differ."""
    flattened = curation.extract_fields(read_table(spark, data_dir, "raw_profiles"))
    return curation.protect_columns(
        flattened.select("ingest_id", "email", *randomized, "nat").distinct(),
        ["email"],
        key,
        randomized,
    )


def rotate_encryption_key(
    spark: SparkSession,
    data_dir: str,
    old_key: bytes = sample.KEY,
    new_key: bytes = sample.NEXT_KEY,
) -> DataFrame:
    """Re-encrypt both stores with ``new_key`` and return each row's encrypted values, marked rotated or quarantined."""
    target = sample.create_temp_stores(spark)
    privacy.rotate_stores(
        _read_history(spark, data_dir),
        _read_analytics(spark, data_dir),
        old_key,
        new_key,
        target,
        "rotation",
    )
    quarantine = privacy.get_quarantine_stores(target)

    # Rotated rows do not retain the old ciphertext. Encryption is deterministic, so it can be recomputed.
    old_email = encrypt(decrypt(col("email"), new_key), old_key)
    history = {
        "rotated": target.history.read().withColumn("old_email", old_email),
        "quarantined": quarantine.history.read().withColumn("old_email", col("email")),
    }
    analytics = {
        "rotated": target.analytics.read(),
        "quarantined": quarantine.analytics.read(),
    }
    combined = union_with_label(
        {
            "history": union_with_label(history, "status"),
            "analytics": union_with_label(analytics, "status"),
        },
        "store",
    )
    return combined.select(
        "store",
        "old_email",
        "doc_id",
        "insertion_timestamp",
        "status",
        *HISTORY_ENCRYPTED_COLUMNS
    )


def encryption_audit(
    spark: SparkSession, data_dir: str, key: bytes = sample.KEY
) -> DataFrame:
    """Check that each protected column is correctly encrypted and count the equal values its ciphertext reveals."""
    return encryption.audit_encryption(
        _read_history(spark, data_dir), _read_analytics(spark, data_dir), key
    )


def subject_access_export(
    spark: SparkSession, data_dir: str, key: bytes = sample.KEY
) -> DataFrame:
    """Export the stored versions for all subject access requests and return the export's main columns."""
    tickets = read_table(spark, data_dir, "subject_requests")
    export = privacy.export_access_requests(
        tickets,
        _read_history(spark, data_dir),
        key,
        work_folder(spark, "access_export"),
    )
    subject_columns = (
        "subject_email",
        "stored_email",
        "insertion_timestamp",
        "ticket_id",
    )
    return export.select(
        *subject_columns,
        "complete_name",
        "complete_address",
        "phone",
        "cell",
        "dob_date",
        "id_value",
        "nat"
    )


def subject_erasure(
    spark: SparkSession, data_dir: str, key: bytes = sample.KEY
) -> DataFrame:
    """Copy both stores and the archive, excluding subjects who requested erasure, and return the erasure receipts."""
    return privacy.erase_subjects(
        read_table(spark, data_dir, "subject_requests"),
        _read_history(spark, data_dir),
        _read_analytics(spark, data_dir),
        read_table(spark, data_dir, "raw_profiles"),
        key,
        sample.create_temp_stores(spark),
    )


def personal_data_register(
    spark: SparkSession,
    data_dir: str,
    key: bytes = sample.KEY,
    purposes: Mapping[str, str] = sample.PURPOSES,
) -> DataFrame:
    """Write and return each personal data field's location, purpose, protection, earliest timestamp and subject count."""
    tables = (
        "profile_messages",
        "raw_profiles",
        "profile_history",
        "profile_analytics",
    )
    locations = DataLocations(*(read_table(spark, data_dir, name) for name in tables))
    return privacy.compile_register(
        locations, purposes, key, work_folder(spark, "register")
    )


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people who can be re-identified from plaintext quasi-identifiers."""
    return disclosure.compute_reidentification_risk(_read_history(spark, data_dir))


def anonymized_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return k-anonymous demographic counts, with at least ten people per group."""
    return write_export(
        disclosure.build_anonymized_release(_read_history(spark, data_dir)),
        work_folder(spark, "release"),
    )


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_history")


def _read_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_analytics")
