"""Schemas for the profile record and every table that holds profile data."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()


def build_struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``base_schemas``, followed by ``fields`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def walk_fields(schema: StructType, prefix: str = "") -> Iterator[tuple[str, DataType]]:
    """Recursively yield the dotted path and data type of every field."""
    for field in schema:
        yield prefix + field.name, field.dataType
        if isinstance(field.dataType, StructType):
            yield from walk_fields(field.dataType, f"{prefix}{field.name}.")


def leaf_paths(schema: StructType) -> list[str]:
    """Return the dotted paths of all non-struct fields."""
    return [
        path
        for path, data_type in walk_fields(schema)
        if not isinstance(data_type, StructType)
    ]


def prune_schema(schema: StructType, paths: Iterable[str]) -> StructType:
    """Prune ``schema`` to the given dotted paths, preserving field order."""
    paths = list(paths)
    selected_fields = {}
    for field in schema:
        nested_paths = [
            path.partition(".")[2]
            for path in paths
            if path.startswith(f"{field.name}.")
        ]
        if field.name in paths:
            selected_fields[field.name] = field.dataType
        elif nested_paths:
            selected_fields[field.name] = prune_schema(field.dataType, nested_paths)
    return build_struct(**selected_fields)


# A profile as returned by the API.
PROFILE = build_struct(
    gender=STRING,
    name=build_struct(title=STRING, first=STRING, last=STRING),
    location=build_struct(
        street=build_struct(number=INT, name=STRING),
        city=STRING,
        state=STRING,
        country=STRING,
        postcode=STRING,
        coordinates=build_struct(latitude=STRING, longitude=STRING),
        timezone=build_struct(offset=STRING, description=STRING),
    ),
    email=STRING,
    login=build_struct(
        uuid=STRING,
        username=STRING,
        password=STRING,
        salt=STRING,
        md5=STRING,
        sha1=STRING,
        sha256=STRING,
    ),
    dob=build_struct(date=STRING, age=INT),
    registered=build_struct(date=STRING, age=INT),
    phone=STRING,
    cell=STRING,
    id=build_struct(name=STRING, value=STRING),
    picture=build_struct(large=STRING, medium=STRING, thumbnail=STRING),
    nat=STRING,
)

# One attempt to fetch a profile. A null status means no response was received.
RESPONSE = build_struct(
    response_id=LONG,
    session_id=LONG,
    request_id=LONG,
    requested_at=TIMESTAMP,
    status=INT,
    error=STRING,
    body=STRING,
)

# A topic message. Its ingest_id is stable across replays.
MESSAGE = build_struct(
    ingest_id=LONG,
    topic_partition=LONG,
    topic_offset=LONG,
    sent_ts=TIMESTAMP,
    arrival_ts=TIMESTAMP,
    value=BINARY,
)

# A typed plaintext profile, not yet loaded into the stores.
ARCHIVE = build_struct(build_struct(ingest_id=LONG, arrival_ts=TIMESTAMP), PROFILE)

# A data subject request.
TICKET = build_struct(ticket_id=LONG, received_at=TIMESTAMP, kind=STRING, email=STRING)

_LOCATION_AND_DATE_FIELDS = build_struct(
    timezone_offset=STRING,
    timezone_description=STRING,
    dob_date=TIMESTAMP,
    dob_year=STRING,
    dob_month=STRING,
    dob_day=STRING,
    dob_hours=STRING,
    dob_minutes=STRING,
    registration_date=TIMESTAMP,
)
_IDENTIFICATION_FIELDS = build_struct(
    id_name=STRING, id_value=STRING, picture_thumbnail=STRING, nat=STRING
)

# One version of a profile.
HISTORY = build_struct(
    build_struct(email=BINARY, insertion_timestamp=TIMESTAMP, ingest_id=LONG),
    build_struct(gender=STRING, complete_name=BINARY, complete_address=BINARY),
    _LOCATION_AND_DATE_FIELDS,
    build_struct(phone=BINARY, cell=BINARY),
    _IDENTIFICATION_FIELDS,
)
HISTORY_KEY = ("email", "insertion_timestamp")

# An analytics document: a profile with age added and contact fields removed.
ANALYTICS = build_struct(
    build_struct(doc_id=LONG, ingest_id=LONG),
    build_struct(gender=STRING, age=INT, complete_name=BINARY, complete_address=BINARY),
    _LOCATION_AND_DATE_FIELDS,
    _IDENTIFICATION_FIELDS,
    insertion_timestamp=TIMESTAMP,
)

# A message rejected from one or both stores. Contains no payload data.
REJECT = build_struct(
    ingest_id=LONG, topic_partition=LONG, topic_offset=LONG, stage=STRING, reason=STRING
)

# Each store's encrypted columns and number of encryption layers.
HISTORY_ENCRYPTED_COLUMNS = (
    "email",
    "complete_name",
    "complete_address",
    "phone",
    "cell",
)
HISTORY_ENCRYPTION_LAYERS = 1
ANALYTICS_ENCRYPTED_COLUMNS = ("complete_name", "complete_address")
ANALYTICS_ENCRYPTION_LAYERS = 2

# The key check value for one version of a store's encryption key, numbered in rotation order.
KEY_CHECK = build_struct(number=INT, check_value=STRING)


class StoreSpec(NamedTuple):
    """Backend-independent store metadata: schema, primary key, encrypted columns and number of encryption layers."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    protected: tuple[str, ...] = ()
    layers: int = 0
    time_column: str | None = "insertion_timestamp"


HISTORY_STORE = StoreSpec(
    "history",
    HISTORY,
    HISTORY_KEY,
    HISTORY_ENCRYPTED_COLUMNS,
    HISTORY_ENCRYPTION_LAYERS,
)
ANALYTICS_STORE = StoreSpec(
    "analytics",
    ANALYTICS,
    ("doc_id",),
    ANALYTICS_ENCRYPTED_COLUMNS,
    ANALYTICS_ENCRYPTION_LAYERS,
)
REJECT_STORE = StoreSpec("rejects", REJECT, ("ingest_id",), time_column=None)
