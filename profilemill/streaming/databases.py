"""Streaming consumer for deployments that store profiles only in their two databases.

No profiles are persisted to files, so erasure or key rotation in the databases leaves no stale copy behind. Every write
is an upsert on a key derived from the message. Replays are therefore idempotent and existing profiles never need to be
read, regardless of store size.
"""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from profilemill.functions.crypto import encrypt
from profilemill.functions.text import normalize_text
from profilemill.operators import curation
from profilemill.operators.messages import (
    OUTCOMES,
    is_history_eligible,
    outcome_counts,
    reject_rows,
)
from profilemill.operators.skew import lookup_join
from profilemill.operators.subjects import earliest_erasures
from profilemill.plans.databases import Databases
from profilemill.schemas import (
    ANALYTICS_STORE,
    HISTORY_STORE,
    LONG,
    REJECT_STORE,
    STRING,
    StoreSpec,
    build_struct,
)
from profilemill.session import materialize
from profilemill.sources.key_checks import claim_key, verify_key
from profilemill.streaming.job import StreamJob

log = logging.getLogger(__name__)

COUNTS = (*OUTCOMES, "blocked")
BATCH_COUNTS = StoreSpec(
    "ingest_counts",
    build_struct(batch_label=STRING, **dict.fromkeys(COUNTS, LONG)),
    ("batch_label",),
    time_column=None,
)


class DatabaseConsumer(StreamJob):
    """Writes topic messages to ``databases``, storing only its checkpoint under ``root``.

    Rejected messages and per-batch counts go to the ``rejects`` and ``ingest_counts`` report tables. When two messages
    share an email and millisecond, the history keeps the one from the later batch, or the higher ingest_id within a
    batch. With ``tickets``, which are read once, a message that arrives after its sender requested erasure is dropped
    and counted as ``blocked``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        databases: Databases,
        key: bytes,
        tickets: DataFrame | None = None,
    ):
        super().__init__(spark, root)
        self.databases = databases
        self.key = key
        self.rejects = databases.reports.part(REJECT_STORE.name)
        self._counts = databases.reports.part(BATCH_COUNTS.name)
        self._erasures = None
        if tickets is not None:
            subject = encrypt(col("subject_email"), key).alias("subject")
            self._erasures = materialize(
                earliest_erasures(tickets).select(subject, "received_at")
            )

    def start(
        self, stream: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        claim_key(self.spark, self.databases.shaped(), self.key)
        return super().start(stream, every)

    def transform(self, stream: DataFrame) -> DataFrame:
        profiles = curation.validate_profiles(stream)
        if self._erasures is not None:
            profiles = profiles.withColumn(
                "subject", encrypt(normalize_text(col("email")), self.key)
            )
        return curation.curate_profiles(profiles, self.key)

    def write_batch(self, batch: DataFrame, label: str) -> None:
        """Upsert the history first, so that no document exists without its history row, and the batch counts last."""
        # Verify on every batch so that a long-running consumer cannot keep writing with an old key after rotation.
        verify_key(self.spark, self.databases.shaped(), self.key)
        flagged = self._with_blocked(batch)
        counts = _counted(flagged)
        allowed = flagged.where(~col("blocked"))
        versions = curation.history_rows(allowed)
        if counts["inserted"] or counts["history_only"]:
            self.databases.history.upsert(
                curation.deduplicate_versions(versions), HISTORY_STORE
            )
        if counts["inserted"]:
            documents = curation.project_analytics(
                curation.filter_analytics_eligible(versions), self.key
            )
            self.databases.analytics.upsert(
                documents.dropDuplicates(["doc_id"]), ANALYTICS_STORE
            )
        if counts["rejected"] or counts["history_only"]:
            self.rejects.upsert(
                reject_rows(allowed).dropDuplicates(["ingest_id"]), REJECT_STORE
            )
        if counts["received"]:
            count_cols = (lit(counts[name]).cast(LONG).alias(name) for name in COUNTS)
            counts_df = self.spark.range(1, numPartitions=1).select(
                lit(label).alias("batch_label"), *count_cols
            )
            self._counts.upsert(counts_df, BATCH_COUNTS)
            log.info(
                "%(inserted)d of the batch's %(received)d messages written to both stores",
                counts,
            )

    def totals(self) -> dict[str, int]:
        """Return ``received``, ``inserted``, ``history_only``, ``rejected`` and ``blocked`` counts across all runs.

        A replayed batch is counted once. Messages reprocessed under a new checkpoint are counted again.
        """
        batch_counts = self._counts.scan(self.spark, BATCH_COUNTS)
        return (
            batch_counts.agg(
                *(coalesce(F.sum(name), lit(0)).alias(name) for name in COUNTS)
            )
            .first()
            .asDict()
        )

    def _with_blocked(self, batch: DataFrame) -> DataFrame:
        if self._erasures is None:
            return batch.withColumn("blocked", lit(False))
        is_blocked = is_history_eligible() & (col("received_at") <= col("arrival_ts"))
        joined = lookup_join(batch, self._erasures, ["subject"], "left")
        return joined.withColumn("blocked", coalesce(is_blocked, lit(False)))


def _counted(flagged: DataFrame) -> dict[str, int]:
    """Count messages by outcome. This populates the batch cache and avoids opening connections for empty writes."""
    counts_by_flag = {
        row["blocked"]: row
        for row in flagged.groupBy("blocked").agg(*outcome_counts()).collect()
    }
    allowed, blocked = (
        counts_by_flag.get(is_blocked, dict.fromkeys(OUTCOMES, 0))
        for is_blocked in (False, True)
    )
    counts = {name: allowed[name] for name in OUTCOMES}
    return counts | {
        "received": allowed["received"] + blocked["received"],
        "blocked": blocked["received"],
    }
