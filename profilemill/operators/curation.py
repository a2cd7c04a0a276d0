"""Flatten and encrypt nested plaintext profiles for the history and analytics stores.

These transforms work row by row, so batch and streaming jobs share them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from profilemill.functions.crypto import encrypt_randomized
from profilemill.functions.dates import (
    calendar_age,
    date_parts,
    insertion_time,
    parse_iso_timestamp,
)
from profilemill.functions.text import full_address, full_name
from profilemill.operators.ciphers import encrypt_columns
from profilemill.operators.messages import (
    is_history_eligible,
    expand_profile,
    parse_messages,
    with_reject_reason,
)
from profilemill.operators.skew import first_per_key
from profilemill.schemas import (
    ANALYTICS,
    ANALYTICS_ENCRYPTED_COLUMNS,
    HISTORY,
    HISTORY_KEY,
    HISTORY_ENCRYPTED_COLUMNS,
    PROFILE,
    prune_schema,
)

# Output columns copied unchanged from a leaf field of the profile, mapped to that field's path.
_COPIED_LEAVES = {
    "gender": "gender",
    "timezone_offset": "location.timezone.offset",
    "timezone_description": "location.timezone.description",
    "email": "email",
    "phone": "phone",
    "cell": "cell",
    "id_name": "id.name",
    "id_value": "id.value",
    "picture_thumbnail": "picture.thumbnail",
    "nat": "nat",
}
_NAME_LEAVES = ("name.first", "name.last")
_ADDRESS_LEAVES = tuple(
    f"location.{field}" for field in ("street", "city", "state", "country", "postcode")
)

# Only the profile fields the stores need. Login data is excluded, so it is never parsed.
STORED_PROFILE_SCHEMA = prune_schema(
    PROFILE,
    [
        *_COPIED_LEAVES.values(),
        *_NAME_LEAVES,
        *_ADDRESS_LEAVES,
        "dob.date",
        "registered.date",
    ],
)


def extract_fields(profiles: DataFrame) -> DataFrame:
    """Flatten the nested profile fields into the history columns, still in plaintext."""
    flattened = profiles.select(
        *(name for name in profiles.columns if name not in PROFILE.names),
        *(col(path).alias(name) for name, path in _COPIED_LEAVES.items()),
        full_name(col("name")).alias("complete_name"),
        full_address(col("location")).alias("complete_address"),
        parse_iso_timestamp(col("dob.date")).alias("dob_date"),
        parse_iso_timestamp(col("registered.date")).alias("registration_date"),
        insertion_time(col("arrival_ts")).alias("insertion_timestamp"),
    )
    return flattened.withColumns(
        {f"dob_{name}": part for name, part in date_parts(col("dob_date")).items()}
    )


def protect_columns(
    df: DataFrame, columns: Sequence[str], key: bytes, randomized: Sequence[str] = ()
) -> DataFrame:
    """Encrypt ``columns`` deterministically and ``randomized`` non-deterministically.

    Deterministic encryption keeps values searchable; randomized encryption hides which values are equal.
    """
    if overlap := set(columns) & set(randomized):
        raise ValueError(f"{sorted(overlap)} cannot be both searchable and randomized")
    randomized_exprs = {name: encrypt_randomized(col(name), key) for name in randomized}
    return encrypt_columns(df, columns, key).withColumns(randomized_exprs)


def curate_profiles(profiles: DataFrame, key: bytes) -> DataFrame:
    """Flatten profiles and encrypt their PII fields. Columns outside the profile pass through."""
    return protect_columns(extract_fields(profiles), HISTORY_ENCRYPTED_COLUMNS, key)


def validate_profiles(messages: DataFrame) -> DataFrame:
    """Parse the profile fields the stores need from every message, setting ``reason`` on rejected ones."""
    return with_reject_reason(
        expand_profile(parse_messages(messages, STORED_PROFILE_SCHEMA))
    )


def curate_stream(messages: DataFrame, key: bytes) -> DataFrame:
    """Convert every message to an encrypted history row with its topic position and reject ``reason``."""
    return curate_profiles(validate_profiles(messages), key)


def history_rows(curated: DataFrame) -> DataFrame:
    """Filter the output of :func:`curate_stream` to eligible rows and project it to the history schema."""
    return curated.where(is_history_eligible()).select(*HISTORY.names)


def deduplicate_versions(df: DataFrame) -> DataFrame:
    """Deduplicate on the history key (email and millisecond timestamp), keeping the highest ingest_id."""
    return first_per_key(df, HISTORY_KEY, [desc("ingest_id")])


def filter_analytics_eligible(history: DataFrame) -> DataFrame:
    """Return the history rows eligible for analytics: those with a birth date to compute an age from."""
    return history.where(col("dob_date").isNotNull())


def project_analytics(history: DataFrame, key: bytes) -> DataFrame:
    """Build an analytics document per history row. The doc_id is the ingest_id, so it is stable across replays."""
    age = calendar_age(col("dob_date"), col("insertion_timestamp"))
    documents = history.withColumns({"doc_id": col("ingest_id"), "age": age}).select(
        *ANALYTICS.names
    )
    return encrypt_columns(documents, ANALYTICS_ENCRYPTED_COLUMNS, key)
