"""Recovery drill: crash the consumer between store writes, restart it, and reconcile every message."""

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from profilemill.operators.frames import union_with_label
from profilemill.sources.stores import Stores
from profilemill.sources.topics import Topic
from profilemill.streaming.consumer import Consumer

log = logging.getLogger(__name__)


class _CrashingStores(Stores):
    """Stores that inject a failure between a batch's history write and its analytics write."""

    def __init__(self, stores: Stores, batches_before_crash: int):
        super().__init__(stores.spark, stores.root)
        self._batches_left = batches_before_crash
        self.crashed = False

    def write_analytics(self, documents: DataFrame, label: str | None = None) -> None:
        if self._batches_left == 0:
            self.crashed = True
            raise RuntimeError("recovery drill: stopping between the two store writes")
        self._batches_left -= 1
        super().write_analytics(documents, label)


def run_recovery_drill(
    topic: Topic, stores: Stores, key: bytes, batches_before_crash: int = 1
) -> DataFrame:
    """Consume ``topic`` with an injected crash and a restart, and return the result of :func:`reconcile_messages`.

    A second restart checks idempotency: it should be a no-op, and any rows it writes show up in the counts.
    """
    crashing_stores = _CrashingStores(stores, batches_before_crash)
    try:
        Consumer(crashing_stores, key).catch_up(topic.stream())
        log.warning("the topic ended before the batch at which the drill was to crash")
    except StreamingQueryException:
        if not crashing_stores.crashed:
            raise
    consumer = Consumer(stores, key)
    consumer.catch_up(topic.stream())
    consumer.catch_up(topic.stream())
    return reconcile_messages(topic.read(), stores)


def reconcile_messages(messages: DataFrame, stores: Stores) -> DataFrame:
    """Count the history, analytics and reject rows for each ingest_id found in the topic or those tables."""
    tables = {
        "history_rows": stores.history,
        "analytics_rows": stores.analytics,
        "reject_rows": stores.rejects,
    }
    sources = {"topic": messages} | {
        name: table.read() for name, table in tables.items()
    }
    labeled_ids = union_with_label(
        {name: df.select("ingest_id") for name, df in sources.items()}, "place"
    )
    return labeled_ids.groupBy("ingest_id").agg(
        *(count_if(col("place") == name).alias(name) for name in tables)
    )


def message_outcomes(stores: Stores) -> DataFrame:
    """Return each recorded message's outcome, with a row count and one protected value from each store."""
    history_rejects = stores.rejects.read().where(col("stage") == "history")
    sources = {
        "rejected": history_rejects.select("ingest_id"),
        "erased": stores.erased.read().select("ingest_id"),
        "blocked": stores.blocked.read().select("ingest_id"),
        "stored": stores.senders.read().select("ingest_id"),
        "history": stores.history.read().select("ingest_id", "email"),
        "analytics": stores.analytics.read().select("ingest_id", "complete_name"),
    }
    source = col("place")
    return (
        union_with_label(sources, "place")
        .groupBy("ingest_id")
        .agg(
            F.min(when(~source.isin("history", "analytics"), source)).alias("outcome"),
            *(
                count_if(source == name).alias(f"{name}_rows")
                for name in ("history", "analytics")
            ),
            *(F.max(name).alias(name) for name in ("email", "complete_name")),
        )
    )
