"""Record linkage for stores with no shared id: assign ids that link each document to its history row."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    row_number,
    sha2,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    unhex,
    unix_micros,
    when,
    xxhash64,
)

from profilemill.functions.dates import to_microseconds
from profilemill.operators.ciphers import encrypt_columns
from profilemill.operators.frames import union_with_label, union_all
from profilemill.operators.ordered import SkewAwareWindow
from profilemill.operators.skew import HEAVY_KEY_ROWS, lookup_join
from profilemill.schemas import ANALYTICS, ANALYTICS_ENCRYPTED_COLUMNS, HISTORY_KEY
from profilemill.session import Scratch

LINK_WINDOW = timedelta(hours=24)

# Id layout: one bit for the store, a hash bucket of the row's key, and the row's rank within that bucket.
_BUCKET_BITS, _RANK_BITS = 44, 16
_SLICE_DURATION = timedelta(minutes=1)


def with_version_ids(history: DataFrame) -> DataFrame:
    """Assign a unique, deterministic ``ingest_id`` to every history row."""
    return _with_unique_ids(history, HISTORY_KEY, store=0)


def link_to_nearest_versions(
    history: DataFrame,
    analytics: DataFrame,
    key: bytes,
    scratch: Scratch,
    tolerance: timedelta = LINK_WINDOW,
    heavy_rows: int = HEAVY_KEY_ROWS,
) -> DataFrame:
    """Return each document with the ``ingest_id`` of its source history row, or null if there is no match.

    Rows match on birth date, name and address, using null-safe equality and without decrypting. The match nearest in
    time within ``tolerance`` is selected, with ties broken by earliest timestamp, then smallest email.

    To avoid joining each document to all its candidates, both stores' writes are merged into one timeline per person,
    and each timestamp is compared only with the preceding and following history rows.
    """
    person_hash = _person_hash().alias("person")
    timestamp = unix_micros("insertion_timestamp").alias("at")
    versions = encrypt_columns(history, ANALYTICS_ENCRYPTED_COLUMNS, key).select(
        person_hash, timestamp, struct(timestamp, "email", "ingest_id").alias("version")
    )
    documents = analytics.drop("ingest_id").select("*", person_hash, timestamp)
    grouped_writes = union_all([versions, documents.select("person", "at")]).groupBy(
        "person", "at"
    )
    timeline = SkewAwareWindow(
        scratch.keep(
            grouped_writes.agg(F.min("version").dropFields("email").alias("version"))
        ),
        "person",
        "at",
        floor(col("at") / to_microseconds(_SLICE_DURATION)),
        heavy_rows,
    )

    before = col("around.before")
    after = col("around.after")
    after_is_nearer = before.isNull() | (
        after["at"] - col("at") < col("at") - before["at"]
    )
    nearest = when(after_is_nearer, after).otherwise(before)
    candidates = timeline.with_surrounding(timeline.rows, "around", col("version"))
    links = candidates.where(
        F.abs(nearest["at"] - col("at")) <= to_microseconds(tolerance)
    )
    links = scratch.keep(
        links.select("person", "at", nearest["ingest_id"].alias("ingest_id"))
    )
    return lookup_join(documents, links, ["person", "at"], "left", heavy_rows).select(
        ANALYTICS.names
    )


def with_orphan_ids(documents: DataFrame) -> DataFrame:
    """Assign each unlinked document an ``ingest_id`` that is unique across both stores."""
    is_linked = col("ingest_id").isNotNull()
    return documents.where(is_linked).unionByName(
        _with_unique_ids(documents.where(~is_linked), ["doc_id"], store=1)
    )


def with_history_keys(history: DataFrame, analytics: DataFrame) -> DataFrame:
    """Union both stores, adding the ``email`` and ``history_timestamp`` of the matching history row, if any.

    ``ingest_id`` must be unique in ``history``.
    """
    versions = history.withColumn("history_timestamp", col("insertion_timestamp"))
    keys = versions.select("ingest_id", "email", "history_timestamp")
    return union_with_label(
        {
            "history": versions,
            "analytics": lookup_join(analytics, keys, ["ingest_id"], "left"),
        },
        "store",
    )


def _person_hash() -> Column:
    serialized = to_json(
        struct(unix_micros("dob_date").alias("born"), *ANALYTICS_ENCRYPTED_COLUMNS)
    )
    return unhex(sha2(serialized, 256))


def _with_unique_ids(df: DataFrame, key: Sequence[str], store: int) -> DataFrame:
    """Assign unique ids, avoiding both the collisions of a plain hash and the global sort of sequential ids."""
    bucketed = df.withColumn(
        "ingest_id", shiftrightunsigned(xxhash64(*key), 64 - _BUCKET_BITS)
    )
    rank = row_number().over(Window.partitionBy("ingest_id").orderBy(*key))
    bucket_offset = shiftleft(col("ingest_id") + (store << _BUCKET_BITS), _RANK_BITS)
    return bucketed.withColumn("ingest_id", bucket_offset + rank)
