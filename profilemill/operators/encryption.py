"""Decryption, encryption audits and key rotation for the stores. Corrupt values never fail a job."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, octet_length, when

from profilemill.functions.crypto import BLOCK_BYTES, WrongKeyError, decrypt
from profilemill.operators.ciphers import decrypt_columns, encrypt_columns
from profilemill.operators.frames import union_with_label, with_column_evaluated_once
from profilemill.schemas import (
    ANALYTICS_ENCRYPTION_LAYERS,
    ANALYTICS_ENCRYPTED_COLUMNS,
    HISTORY_ENCRYPTION_LAYERS,
    HISTORY_ENCRYPTED_COLUMNS,
    StoreSpec,
)

_KEY_VERIFICATION_ROWS = 10_000


def decrypt_history(history: DataFrame, key: bytes) -> DataFrame:
    """Decrypt the five encrypted fields. Failures become null and are counted in ``unreadable_count``."""
    mapping = _plaintext_column_mapping(HISTORY_ENCRYPTED_COLUMNS)
    decrypted = decrypt_columns(history, mapping, key, HISTORY_ENCRYPTION_LAYERS)
    return decrypted.select(
        "email",
        "insertion_timestamp",
        *mapping,
        _count_decryption_failures(mapping).alias("unreadable_count"),
    )


def require_readable(df: DataFrame, spec: StoreSpec, key: bytes) -> None:
    """Raise :class:`WrongKeyError` unless ``key`` decrypts a value in at least half of the rows with encrypted data.

    One successful decryption is not enough, since a store may contain a few rows encrypted with another key. A key that
    decrypts at least 90% of an initial sample is accepted immediately; only otherwise is a full scan needed.
    """
    is_readable = coalesce(
        *(decrypt(col(name), key, spec.layers) for name in spec.protected)
    ).isNotNull()
    results = df.where(coalesce(*spec.protected).isNotNull()).select(
        is_readable.alias("readable")
    )
    sample = results.take(_KEY_VERIFICATION_ROWS)
    if 10 * sum(row.readable for row in sample) >= 9 * len(sample):
        return
    readable_count, total = results.agg(count_if("readable"), F.count("*")).first()
    if 2 * readable_count < total:
        raise WrongKeyError(
            f"the {spec.name} is under another key: this one reads {readable_count} of its {total} rows"
        )


def is_decryptable(spec: StoreSpec, key: bytes) -> Column:
    """Return a predicate that is true when every encrypted value in a row is null or decrypts with ``key``."""
    values = map(col, spec.protected)
    return reduce(
        and_,
        (
            value.isNull() | decrypt(value, key, spec.layers).isNotNull()
            for value in values
        ),
    )


def rotate_key(
    df: DataFrame, columns: Sequence[str], layers: int, old_key: bytes, new_key: bytes
) -> DataFrame:
    """Re-encrypt rows with ``new_key`` and add a ``rotated`` flag.

    Rows that ``old_key`` cannot fully decrypt are left unchanged.
    """
    mapping = _plaintext_column_mapping(columns)
    flagged = with_column_evaluated_once(
        decrypt_columns(df, mapping, old_key, layers),
        "rotated",
        _count_decryption_failures(mapping) == 0,
    )
    reencrypted = encrypt_columns(flagged, list(mapping), new_key, layers)
    values = {
        name: when(col("rotated"), col(temp_name)).otherwise(col(name))
        for temp_name, name in mapping.items()
    }
    return reencrypted.withColumns(values).select(*df.columns, "rotated")


def audit_encryption(history: DataFrame, analytics: DataFrame, key: bytes) -> DataFrame:
    """Count values, and those shared with another row, by store, encrypted column and encryption state."""
    audits = {
        "history": _audit_store(
            history, HISTORY_ENCRYPTED_COLUMNS, HISTORY_ENCRYPTION_LAYERS, key
        ),
        "analytics": _audit_store(
            analytics, ANALYTICS_ENCRYPTED_COLUMNS, ANALYTICS_ENCRYPTION_LAYERS, key
        ),
    }
    return union_with_label(audits, "store")


def _audit_store(
    df: DataFrame, columns: Sequence[str], layers: int, key: bytes
) -> DataFrame:
    """Audit one store, grouping values before classifying them so each distinct ciphertext is decrypted once."""
    value, count = col("value"), col("count")
    value_counts = (
        df.unpivot([], list(columns), "field", "value")
        .groupBy("field", "value")
        .count()
    )
    size = octet_length(value)
    state = (
        when(value.isNull(), "null")
        .when((size == 0) | (size % BLOCK_BYTES != 0), "malformed")
        .when(decrypt(value, key, layers).isNotNull(), "ok")
        .when(decrypt(value, key).isNotNull(), "one_layer")
        .otherwise("unreadable")
    )
    return value_counts.groupBy("field", state.alias("state")).agg(
        F.sum(count).alias("value_count"),
        F.sum(when(value.isNotNull() & (count > 1), count).otherwise(0)).alias(
            "shared_count"
        ),
    )


def _plaintext_column_mapping(columns: Sequence[str]) -> dict[str, str]:
    return {f"clear_{name.removeprefix('complete_')}": name for name in columns}


def _count_decryption_failures(mapping: Mapping[str, str]) -> Column:
    failures = (
        col(name).isNotNull() & col(plaintext_name).isNull()
        for plaintext_name, name in mapping.items()
    )
    return reduce(add, (failed.cast("int") for failed in failures))
