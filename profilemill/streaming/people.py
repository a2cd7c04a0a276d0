"""Stateful streaming jobs keyed by email. Emails are stored only as ciphertext."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    current_timestamp,
    date_from_unix_date,
    grouping_id,
    lit,
    max_by,
    stack,
    struct,
)

from profilemill.functions.crypto import encrypt
from profilemill.functions.dates import utc_date
from profilemill.operators.curation import curate_stream
from profilemill.operators.frames import union_all
from profilemill.operators.messages import parse_valid_profiles, is_history_eligible
from profilemill.schemas import BINARY, DATE, HISTORY, TIMESTAMP, LONG, build_struct
from profilemill.sources.tables import Table
from profilemill.streaming.job import LARGE_STATE_SETTINGS, StreamJob

# grouping_id() values for the grouping sets over (email, day).
_PER_EMAIL_AND_DAY, _PER_EMAIL, _PER_DAY = range(3)


class CurrentProfiles(StreamJob):
    """Maintains one row per email with its latest message, first-seen timestamp and message count.

    The running aggregate is kept in Spark's state store, so a batch updates only the emails it contains.
    """

    output_mode = "update"
    settings = LARGE_STATE_SETTINGS

    def __init__(self, spark: SparkSession, root: str, key: bytes):
        super().__init__(spark, root)
        self.key = key
        schema = build_struct(HISTORY, first_seen=TIMESTAMP, message_count=LONG)
        self.profiles = Table(spark, f"{root}/current_profiles", schema, ["email"])

    def transform(self, stream: DataFrame) -> DataFrame:
        latest = max_by(
            struct(*HISTORY.names[1:]), struct("insertion_timestamp", "ingest_id")
        )
        profiles = (
            curate_stream(stream, self.key)
            .where(is_history_eligible())
            .groupBy("email")
            .agg(
                latest.alias("newest"),
                F.min("arrival_ts").alias("first_seen"),
                count("*").alias("message_count"),
            )
        )
        return profiles.select("email", "newest.*", "first_seen", "message_count")

    def write_batch(self, batch: DataFrame, label: str) -> None:
        self.profiles.upsert(batch, retire=batch, label=label)


class NewAndReturning(StreamJob):
    """Maintains daily counts of messages, active emails, and new emails (absent from ``history`` and earlier days).

    Each email's active days are kept in Spark's state store, so a batch updates only the emails it contains.
    If a late message changes an email's first active day, the stored counts for both days are corrected.

    The history is read once. Its emails seed the state through a second stream, with a minimum-date sentinel as day.
    While a large history is still loading, some of its emails count as new and are later corrected the same way.
    """

    output_mode = "update"
    settings = LARGE_STATE_SETTINGS

    def __init__(self, spark: SparkSession, root: str, key: bytes, history: DataFrame):
        super().__init__(spark, root)
        self.key = key
        schema = build_struct(
            day=DATE,
            message_count=LONG,
            active_emails=LONG,
            new_emails=LONG,
            returning_emails=LONG,
        )
        self.days = Table(spark, f"{root}/daily_users", schema)
        self._known = Table(spark, f"{root}/known_emails", build_struct(email=BINARY))
        self._known.append(history.select("email").dropna().distinct(), "history")

    def transform(self, stream: DataFrame) -> DataFrame:
        """Aggregate by (email, day), by email and by day. ``fresh`` flags groups first seen in the current batch."""
        email = encrypt(col("email"), self.key)
        day = utc_date(col("arrival_ts"))
        messages = parse_valid_profiles(stream).select(
            email.alias("email"), day.alias("day")
        )
        known_emails = self._known.stream().select(
            "email", _min_date_sentinel().alias("day")
        )
        # In a streaming query, current_timestamp() is constant within a batch and unchanged on replay.
        activity = messages.unionByName(known_emails).withColumn(
            "batch_time", current_timestamp()
        )
        return activity.groupingSets(
            [["email", "day"], ["email"], ["day"]], "email", "day"
        ).agg(
            grouping_id().alias("level"),
            count("*").alias("message_count"),
            collect_set("day").alias("days"),
            (F.min("batch_time") == F.max("batch_time")).alias("fresh"),
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        level = col("level")
        new_activity = batch.where((level == _PER_EMAIL_AND_DAY) & col("fresh")).select(
            "email", "day"
        )
        added_days = new_activity.groupBy("email").agg(
            collect_set("day").alias("added")
        )
        first_days = (
            batch.where(level == _PER_EMAIL)
            .join(added_days, "email")
            .select(
                array_min("days").alias("first_day"),
                array_min(array_except("days", "added")).alias("was"),
            )
        )
        new_email_deltas = stack(lit(2), "first_day", lit(1), "was", lit(-1))
        changes = [
            batch.where(level == _PER_DAY).select("day", "message_count"),
            new_activity.select("day", lit(1).alias("active_emails")),
            first_days.select(new_email_deltas.alias("day", "new_emails")).dropna(),
        ]
        self.days.replace(self._corrected(changes), label)

    def _corrected(self, changes: list[DataFrame]) -> DataFrame:
        """Merge ``changes`` with the stored counts. Email counts are deltas; message counts are running totals."""
        combined = union_all([self.days.read(), *changes]).where(
            ~col("day").eqNullSafe(_min_date_sentinel())
        )
        email_counts = (
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("active_emails", "new_emails")
        )
        totals = combined.groupBy("day").agg(
            F.max("message_count").alias("message_count"), *email_counts
        )
        return totals.withColumn(
            "returning_emails", col("active_emails") - col("new_emails")
        )


def _min_date_sentinel() -> Column:
    return date_from_unix_date(lit(-(2**30)))
