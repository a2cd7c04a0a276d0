"""Build the personal data register: location, purpose, protection, earliest record and subject count per field.

Each record is first reduced to its data subject and a bitmask of its non-null fields, so shuffles carry one row per
subject and field combination instead of one per record and field.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    explode,
    expr,
    getbit,
    lit,
    sequence,
    when,
)

from profilemill.functions.crypto import decrypt, encrypt
from profilemill.functions.text import normalize_text
from profilemill.operators.frames import union_with_label, union_all
from profilemill.operators.messages import expand_profile, parse_messages
from profilemill.operators.skew import lookup_join
from profilemill.schemas import (
    ANALYTICS_STORE,
    HISTORY_STORE,
    PROFILE,
    StoreSpec,
    leaf_paths,
)
from profilemill.session import Scratch

_PROTECTION_BY_LAYERS = ("clear", "encrypted", "encrypted_twice")
_METADATA_COLUMNS = ("doc_id", "ingest_id", "insertion_timestamp")


class DataLocations(NamedTuple):
    """One DataFrame for each location that stores profile data."""

    topic: DataFrame
    archive: DataFrame
    history: DataFrame
    analytics: DataFrame


def _get_protection_levels(spec: StoreSpec) -> dict[str, str]:
    names = (name for name in spec.schema.names if name not in _METADATA_COLUMNS)
    return {
        name: _PROTECTION_BY_LAYERS[spec.layers if name in spec.protected else 0]
        for name in names
    }


# Protection level of each personal field, by location.
FIELD_PROTECTIONS = {
    "topic": dict.fromkeys(leaf_paths(PROFILE), "clear"),
    "archive": dict.fromkeys(leaf_paths(PROFILE), "clear"),
    "history": _get_protection_levels(HISTORY_STORE),
    "analytics": _get_protection_levels(ANALYTICS_STORE),
}


def personal_data_register(
    locations: DataLocations, purposes: Mapping[str, str], key: bytes, scratch: Scratch
) -> DataFrame:
    """Return one row per location and field, including unpopulated fields. The output contains no personal values.

    ``record_count`` counts the records where the field is not null, and ``held_since`` is their earliest timestamp.
    ``people`` is the exact count of their distinct subjects, and ``untraceable`` counts the records without a subject.
    A subject is a plaintext or decryptable email, trimmed and lowercased. A document inherits the subjects of all
    history rows of its message.
    """
    if missing_purposes := [
        location
        for location in FIELD_PROTECTIONS
        if not purposes.get(location, "").strip()
    ]:
        raise ValueError(f"a purpose is needed for {', '.join(missing_purposes)}")
    subject = col("subject")

    def select_field_presence(
        df: DataFrame, location: str, owner_col: str, time_col: str
    ) -> DataFrame:
        return df.select(
            "ingest_id",
            col(owner_col).alias("owner"),
            _field_presence_bitmask(location),
            col(time_col).alias("since"),
        )

    def count_records(df: DataFrame) -> DataFrame:
        return df.groupBy("owner", "held").agg(
            count("*").alias("records"), F.min("since").alias("since")
        )

    def with_subject(df: DataFrame, email: Column) -> DataFrame:
        """Replace ``owner`` with an encrypted ``subject``, so no intermediate table contains a plaintext email."""
        return scratch.keep(
            df.withColumn("subject", encrypt(normalize_text(email), key)).drop("owner")
        )

    plaintext_email = col("owner")
    decrypted_email = decrypt(col("owner"), key)
    messages = select_field_presence(
        expand_profile(parse_messages(locations.topic)), "topic", "email", "arrival_ts"
    )
    versions = select_field_presence(
        locations.history, "history", "email", "insertion_timestamp"
    )
    counts_by_location = {
        "topic": with_subject(count_records(messages), plaintext_email),
        "archive": with_subject(
            count_records(
                select_field_presence(
                    locations.archive, "archive", "email", "arrival_ts"
                ).distinct()
            ),
            plaintext_email,
        ),
        "history": with_subject(count_records(versions), decrypted_email),
    }

    message_subjects = with_subject(
        versions.select("ingest_id", "owner").dropna().distinct(), decrypted_email
    ).where(subject.isNotNull())
    message_subjects = message_subjects.withColumnRenamed("ingest_id", "owner")
    document_counts = scratch.keep(
        count_records(
            select_field_presence(
                locations.analytics, "analytics", "ingest_id", "insertion_timestamp"
            )
        )
    )
    counts_with_subject = document_counts.join(
        message_subjects.groupBy("owner").agg(F.min(subject).alias("subject")),
        "owner",
        "left",
    )
    document_subjects = lookup_join(
        message_subjects,
        document_counts.groupBy("owner").agg(bit_or("held").alias("held")),
        ["owner"],
    )

    record_counts = (
        union_with_label(
            counts_by_location | {"analytics": counts_with_subject.drop("owner")},
            "place",
        )
        .groupBy("place", "held")
        .agg(
            F.sum("records").alias("record_count"),
            F.min("since").alias("held_since"),
            F.sum(when(subject.isNull(), col("records"))).alias("untraceable"),
        )
    )
    known_subjects = union_with_label(
        counts_by_location | {"analytics": document_subjects.drop("owner")}, "place"
    ).where(subject.isNotNull())
    subject_bitmasks = known_subjects.groupBy("place", subject).agg(
        bit_or("held").alias("held")
    )
    return _aggregate_by_field(
        union_all(
            [
                record_counts,
                subject_bitmasks.groupBy("place", "held").agg(
                    count("*").alias("people")
                ),
            ]
        ),
        purposes,
    )


def _field_presence_bitmask(location: str) -> Column:
    bits = (
        f"if({path} IS NULL, 0, {1 << bit}L)"
        for bit, path in enumerate(FIELD_PROTECTIONS[location])
    )
    return expr(" + ".join(bits)).alias("held")


def _aggregate_by_field(
    bitmask_counts: DataFrame, purposes: Mapping[str, str]
) -> DataFrame:
    entries = [
        (location, bit, field, protection, purposes[location])
        for location, fields in FIELD_PROTECTIONS.items()
        for bit, (field, protection) in enumerate(fields.items())
    ]
    field_metadata = bitmask_counts.sparkSession.createDataFrame(
        entries,
        "place string, bit int, field string, protection string, processing_purpose string",
    )
    exploded = bitmask_counts.withColumn(
        "bit",
        explode(sequence(lit(0), lit(max(map(len, FIELD_PROTECTIONS.values())) - 1))),
    )
    count_cols = ["record_count", "people", "untraceable"]
    field_stats = (
        exploded.where(getbit("held", "bit") == 1)
        .groupBy("place", "bit")
        .agg(
            F.min("held_since").alias("held_since"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
    )
    register = field_metadata.join(field_stats, ["place", "bit"], "left").fillna(
        0, count_cols
    )
    return register.select(
        *field_metadata.drop("bit").columns,
        "record_count",
        "held_since",
        "people",
        "untraceable",
    )
