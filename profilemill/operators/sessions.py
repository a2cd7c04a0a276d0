"""Sessionize events by key, starting a new session when the inactivity gap exceeds a limit.

A session is a row of :data:`SESSION_SCHEMA`. Sessions merge the same way within and across batches, so the
result does not depend on batching or arrival order.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, unix_micros

from profilemill.functions.dates import to_microseconds, time_bucket
from profilemill.schemas import BINARY, TIMESTAMP, LONG, build_struct

SESSION_SCHEMA = build_struct(
    session_key=BINARY,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    event_count=LONG,
    first_id=LONG,
)
SESSION_KEY = ("session_key", "first_at")


def build_partial_sessions(events: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate events (``session_key``, ``arrival_ts``, ``ingest_id``) into one session per key and time bucket.

    Buckets are ``gap`` wide, so a key's events in one bucket always share a session. Events are pre-aggregated
    before the shuffle, and even a hot key ends up with at most one row per bucket.
    """
    arrival_ts = col("arrival_ts")
    single_event_sessions = events.select(
        "session_key",
        arrival_ts.alias("first_at"),
        arrival_ts.alias("last_at"),
        lit(1).alias("event_count"),
        col("ingest_id").alias("first_id"),
    )
    return _aggregate_sessions(single_event_sessions, time_bucket(col("first_at"), gap))


def merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge sessions with the same key that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy("session_key").orderBy("first_at", "first_id")
    max_previous_end = F.max(unix_micros("last_at")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flag = sessions.withColumn(
        "opens", unix_micros("first_at") - max_previous_end > to_microseconds(gap)
    )
    numbered = with_start_flag.withColumn("number", count_if("opens").over(window))
    return _aggregate_sessions(numbered, col("number"))


def _aggregate_sessions(sessions: DataFrame, group_id: Column) -> DataFrame:
    merged = sessions.groupBy("session_key", group_id.alias("part")).agg(
        F.min(struct("first_at", "first_id")).alias("first"),
        F.max("last_at").alias("last_at"),
        F.sum("event_count").alias("event_count"),
    )
    return merged.select(
        "session_key", "first.first_at", "last_at", "event_count", "first.first_id"
    )
