"""Streaming consumers that write topic messages to the history, analytics and rejects tables."""

from collections import Counter
from datetime import timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from profilemill.functions.crypto import encrypt
from profilemill.functions.text import normalize_text
from profilemill.operators import curation
from profilemill.operators.frames import union_all
from profilemill.operators.messages import (
    is_history_eligible,
    outcome_counts,
    reject_rows,
)
from profilemill.operators.skew import lookup_join
from profilemill.operators.subjects import earliest_erasures
from profilemill.session import materialize
from profilemill.sources.stores import Stores
from profilemill.sources.warehouse import Warehouse
from profilemill.streaming.job import StreamJob
from profilemill.streaming.totals import IngestTotals


class Consumer(StreamJob):
    """Parses and encrypts each message once, then writes it to every applicable table.

    Fails to start if the stores are encrypted with a different key.
    """

    def __init__(self, stores: Stores, key: bytes):
        super().__init__(stores.spark, stores.root)
        self.stores = stores
        self.key = key
        self.totals = IngestTotals(stores)

    @property
    def counts(self) -> Counter[str]:
        """Message counts across all runs: ``received``, ``inserted``, ``history_only`` and ``rejected``."""
        return self.totals.counts

    def start(
        self, stream: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        self.stores.claim_key(self.key)
        self.stores.ensure_tables()
        self.totals.listen()
        query = None
        try:
            query = super().start(stream, every)
        finally:
            self.totals.follow(query)
        return query

    def run(self, stream: DataFrame, every: timedelta | None = None) -> None:
        query = self.start(stream, every)
        try:
            query.awaitTermination()
        finally:
            query.stop()
            self.totals.settle()

    def transform(self, stream: DataFrame) -> DataFrame:
        return self.totals.observed(curation.curate_stream(stream, self.key))

    def write_batch(self, batch: DataFrame, label: str) -> None:
        is_replay = self.stores.senders.has(label)
        self.fan_out(batch, label)
        if is_replay:
            self.totals.recount(label)

    def fan_out(self, curated: DataFrame, label: str) -> None:
        """Write a batch to all stores, history before analytics, so that no document exists without its history row."""
        versions = curation.history_rows(curated)
        self.stores.senders.append(versions, label)
        self.stores.write_history(versions, label)
        self.stores.write_analytics(
            curation.project_analytics(
                curation.filter_analytics_eligible(versions), self.key
            ),
            label,
        )
        self.stores.write_rejects(reject_rows(curated), label)
        self.stores.ensure_tables()


class SuppressingConsumer(Consumer):
    """A consumer that suppresses messages from data subjects who have requested erasure.

    The tickets are read once, when the job is created. Emails are matched as ciphertext.
    """

    def __init__(self, stores: Stores, key: bytes, tickets: DataFrame):
        super().__init__(stores, key)
        self.blocked = stores.blocked
        subject = encrypt(col("subject_email"), key).alias("subject")
        self._erasures = materialize(
            earliest_erasures(tickets).select(subject, "received_at", "ticket_id")
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        subject = encrypt(normalize_text(col("email")), self.key)
        return curation.curate_profiles(
            curation.validate_profiles(stream).withColumn("subject", subject), self.key
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        """Log blocked messages first, then filter against that log so that a replay blocks the same messages."""
        eligible = batch.where(is_history_eligible()).select(
            "ingest_id", "arrival_ts", "subject"
        )
        erasure_matches = lookup_join(eligible, self._erasures, ["subject"])
        self.blocked.append(
            erasure_matches.where(col("received_at") <= col("arrival_ts")), label
        )
        allowed = batch.join(self.blocked.read_commit(label), "ingest_id", "left_anti")
        if self.stores.senders.has(label):
            super().write_batch(allowed, label)
            return
        # Stream-level metrics cannot distinguish blocked messages, so outcomes are counted during the first write.
        observation = Observation()
        self.stores.senders.append(
            curation.history_rows(allowed.observe(observation, *outcome_counts())),
            label,
        )
        self.fan_out(allowed, label)
        self.totals.count(label, observation.get)

    def decisions(self) -> DataFrame:
        """Return every history-eligible message so far, with a ``blocked`` flag and the blocking ticket, if any."""
        eligible = union_all([self.blocked.read(), self.stores.senders.read()])
        return eligible.select(
            "ingest_id", col("ticket_id").isNotNull().alias("blocked"), "ticket_id"
        )


class WarehouseConsumer(StreamJob):
    """A consumer that writes to plain catalog tables. Writes skip existing keys, so replays are idempotent."""

    def __init__(self, warehouse: Warehouse, key: bytes):
        super().__init__(warehouse.spark, warehouse.folder.path)
        self.warehouse = warehouse
        self.key = key

    def start(
        self, stream: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        self.warehouse.claim_key(self.key)
        self.warehouse.ensure_tables()
        return super().start(stream, every)

    def transform(self, stream: DataFrame) -> DataFrame:
        return curation.curate_stream(stream, self.key)

    def write_batch(self, batch: DataFrame, label: str) -> None:
        versions = curation.history_rows(batch)
        self.warehouse.write_history(versions)
        self.warehouse.write_analytics(
            curation.project_analytics(
                curation.filter_analytics_eligible(versions), self.key
            )
        )
        self.warehouse.write_rejects(reject_rows(batch))
