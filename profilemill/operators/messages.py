"""Parse and validate raw topic messages as typed profiles, and serialize profiles back to messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when
from pyspark.sql.types import StructType

from profilemill.functions.dates import parse_iso_timestamp
from profilemill.functions.json_text import encode_message, parse_object
from profilemill.functions.text import decode_message
from profilemill.operators.frames import with_column_evaluated_once
from profilemill.schemas import PROFILE, REJECT, leaf_paths, prune_schema
from profilemill.session import configure

CONTACT_FIELDS = ("email", "phone", "cell")

# The only reject reason that still allows a message to be written to the history table.
MISSING_DOB = "missing_dob"

OUTCOMES = ("received", "inserted", "history_only", "rejected")


def parse_messages(messages: DataFrame, schema: StructType = PROFILE) -> DataFrame:
    """Replace ``value`` with the parsed ``profile`` struct and a ``flaw`` error code, set when parsing fails.

    ``flaw`` is ``bad_payload`` if the value is null or not UTF-8, and ``bad_json`` if it is not exactly
    one JSON object. Pass a pruned ``schema`` to skip parsing fields that are not needed.
    """
    configure(messages.sparkSession)
    decoded = messages.withColumn("value", decode_message(col("value")))
    parsed = with_column_evaluated_once(
        decoded.withColumn("is_text", col("value").isNotNull()),
        "profile",
        parse_object(col("value"), schema),
    )
    parse_error = when(~col("is_text"), "bad_payload").when(
        col("profile").isNull(), "bad_json"
    )
    return parsed.withColumn("flaw", parse_error).drop("value", "is_text")


def expand_profile(parsed: DataFrame) -> DataFrame:
    """Expand the ``profile`` struct into top-level columns."""
    return parsed.select(*parsed.drop("profile").columns, "profile.*")


def flatten_messages(messages: DataFrame) -> DataFrame:
    """Flatten each message that is a JSON object into one column per leaf field, named after its path."""
    profiles = expand_profile(parse_messages(messages).where(col("flaw").isNull()))
    return profiles.select(
        "ingest_id",
        *(col(path).alias(path.replace(".", "_")) for path in leaf_paths(PROFILE))
    )


def filter_history_eligible(profiles: DataFrame) -> DataFrame:
    """Keep profiles with a non-null email, phone and cell, as the history table requires. Empty strings pass."""
    return profiles.where(_has_contact())


def parse_valid_profiles(messages: DataFrame, *paths: str) -> DataFrame:
    """Return history-eligible profiles, parsing only the contact fields and the given leaf ``paths``."""
    return filter_history_eligible(
        expand_profile(
            parse_messages(messages, prune_schema(PROFILE, [*CONTACT_FIELDS, *paths]))
        )
    )


def with_reject_reason(profiles: DataFrame) -> DataFrame:
    """Replace ``flaw`` with the reject ``reason``, which is null if both stores accept the profile."""
    is_missing_dob = parse_iso_timestamp(col("dob.date")).isNull()
    validation_error = when(~_has_contact(), "missing_contact").when(
        is_missing_dob, MISSING_DOB
    )
    return profiles.withColumn("reason", coalesce("flaw", validation_error)).drop(
        "flaw"
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the reject ``reason`` to each message, parsing only the fields needed for validation."""
    return with_reject_reason(
        expand_profile(
            parse_messages(
                messages, prune_schema(PROFILE, [*CONTACT_FIELDS, "dob.date"])
            )
        )
    )


def is_history_eligible() -> Column:
    """Return a predicate on ``reason`` that matches rows eligible for the history table."""
    return col("reason").isNull() | (col("reason") == MISSING_DOB)


def reject_rows(validated: DataFrame) -> DataFrame:
    """Return rejected rows in the rejects table schema, with ``stage`` naming the store that rejected them."""
    stage = when(col("reason") == MISSING_DOB, "analytics").otherwise("history")
    return (
        validated.where(col("reason").isNotNull())
        .withColumn("stage", stage)
        .select(*REJECT.names)
    )


def route_rejects(messages: DataFrame) -> DataFrame:
    """Return the messages rejected by either store, with their stage and reason but without the payload."""
    return reject_rows(validate_messages(messages))


def outcome_counts() -> list[Column]:
    """Return aggregate expressions over ``reason`` that count the rows received and the rows per outcome."""
    reason = col("reason")
    conditions = (
        lit(True),
        reason.isNull(),
        reason == MISSING_DOB,
        reason != MISSING_DOB,
    )
    return [
        count_if(condition).alias(name) for name, condition in zip(OUTCOMES, conditions)
    ]


def ingest_counts(messages: DataFrame) -> DataFrame:
    """Return a single row with the :func:`outcome_counts` of all messages."""
    return validate_messages(messages).agg(*outcome_counts())


def encode_profiles(archive: DataFrame) -> DataFrame:
    """Serialize each distinct archived record as a message, so the archive can be replayed to the topic."""
    encoded = archive.select(
        "ingest_id", "arrival_ts", encode_message(struct(*PROFILE.names)).alias("value")
    )
    return encoded.distinct()


def _has_contact() -> Column:
    has_email, has_phone, has_cell = (col(name).isNotNull() for name in CONTACT_FIELDS)
    return has_email & has_phone & has_cell
