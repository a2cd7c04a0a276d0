"""Streaming sessionization jobs: deduplicating resent payloads and detecting message bursts per email.

Spark's built-in session windows either drop messages behind a watermark or emit every session in every
batch, so these jobs store sessions in a table instead. A batch reads only the sessions near its own
time range and rewrites only those matching its keys, so late messages are always counted.
"""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, sha2, unhex

from profilemill.functions.crypto import encrypt
from profilemill.operators.frames import semi_join_on_keys
from profilemill.operators.messages import parse_valid_profiles
from profilemill.operators.sessions import (
    SESSION_SCHEMA,
    SESSION_KEY,
    merge_sessions,
    build_partial_sessions,
)
from profilemill.operators.spans import Span
from profilemill.schemas import BINARY, TIMESTAMP, LONG, MESSAGE, build_struct
from profilemill.session import cached
from profilemill.sources.tables import Table
from profilemill.streaming.job import StreamJob


class SessionJob(StreamJob):
    """Sessionizes messages by the ``session_key`` column that :meth:`transform` adds."""

    def __init__(self, spark: SparkSession, root: str, gap: timedelta):
        super().__init__(spark, root)
        self.gap = gap
        self._sessions = Table(
            spark,
            f"{root}/sessions",
            SESSION_SCHEMA,
            SESSION_KEY,
            time_column="last_at",
        )

    @abstractmethod
    def publish(
        self, batch: DataFrame, existing: DataFrame, merged: DataFrame, label: str
    ) -> None:
        """Update the output table from the affected sessions before (``existing``) and after (``merged``) the batch."""

    def write_batch(self, batch: DataFrame, label: str) -> None:
        with cached(self._sessions_near(batch)) as existing:
            with cached(
                merge_sessions(
                    build_partial_sessions(batch, self.gap).unionByName(existing),
                    self.gap,
                )
            ) as merged:
                # Write the sessions last: a replay must see their pre-batch state.
                self.publish(batch, existing, merged, label)
                self._sessions.upsert(merged, retire=existing, label=label)

    def _sessions_near(self, batch: DataFrame) -> DataFrame:
        if self._sessions.is_new():
            return self._sessions.read()
        lookup_span = Span.of(batch, "arrival_ts").widened(self.gap, self.gap)
        return semi_join_on_keys(
            self._sessions.read_within(lookup_span, start="first_at"),
            batch,
            ["session_key"],
        )


class ResendDeduplicator(SessionJob):
    """Deduplicates messages, dropping any whose payload matches one that arrived at most ``gap`` earlier."""

    def __init__(
        self, spark: SparkSession, root: str, gap: timedelta = timedelta(minutes=10)
    ):
        super().__init__(spark, root, gap)
        self.kept = Table(
            spark,
            f"{root}/kept_messages",
            MESSAGE,
            ["ingest_id"],
            time_column="arrival_ts",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        # Null payloads are never duplicates, so each gets a unique key that is too short to collide with a digest.
        digest = unhex(sha2("value", 256))
        return stream.withColumn(
            "session_key",
            coalesce(digest, col("ingest_id").cast("string").cast("binary")),
        )

    def publish(
        self, batch: DataFrame, existing: DataFrame, merged: DataFrame, label: str
    ) -> None:
        # A late-arriving original can turn a retained message into a duplicate, but never the reverse.
        old_first_ids, new_first_ids = (
            df.select(col("first_id").alias("ingest_id")) for df in (existing, merged)
        )
        superseded_ids = old_first_ids.join(new_first_ids, "ingest_id", "left_anti")
        self.kept.upsert(
            batch.join(new_first_ids, "ingest_id", "left_semi"), superseded_ids, label
        )

    def resend_counts(self) -> DataFrame:
        """Return the ID, arrival time and resend count of each retained message."""
        return self._sessions.read().select(
            col("first_id").alias("ingest_id"),
            col("first_at").alias("arrival_ts"),
            (col("event_count") - 1).alias("resend_count"),
        )


class EmailBursts(SessionJob):
    """Detects bursts of at least ``min_messages`` valid messages for one email, each within ``gap`` of the previous."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: bytes,
        gap: timedelta = timedelta(minutes=30),
        min_messages: int = 3,
    ):
        super().__init__(spark, root, gap)
        self.key = key
        self.least_messages = min_messages
        schema = build_struct(
            email=BINARY, burst_start=TIMESTAMP, burst_end=TIMESTAMP, message_count=LONG
        )
        self.bursts = Table(spark, f"{root}/bursts", schema, ["email", "burst_start"])

    def transform(self, stream: DataFrame) -> DataFrame:
        email = encrypt(col("email"), self.key)
        return parse_valid_profiles(stream).select(
            email.alias("session_key"), "arrival_ts", "ingest_id"
        )

    def publish(
        self, batch: DataFrame, existing: DataFrame, merged: DataFrame, label: str
    ) -> None:
        self.bursts.upsert(
            self._bursts_among(merged), self._bursts_among(existing), label
        )

    def _bursts_among(self, sessions: DataFrame) -> DataFrame:
        bursts = sessions.where(col("event_count") >= self.least_messages)
        return bursts.select("session_key", "first_at", "last_at", "event_count").toDF(
            *self.bursts.schema.names
        )
