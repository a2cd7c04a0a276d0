"""Running totals for the consumer, taken from Spark's observed metrics to avoid an extra pass over each batch."""

import logging
import threading
import uuid
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from profilemill.operators.frames import union_all
from profilemill.operators.messages import OUTCOMES, outcome_counts
from profilemill.sources.files import Folder
from profilemill.sources.stores import Stores
from profilemill.streaming.job import CHECKPOINT, batch_label, is_batch_label

log = logging.getLogger(__name__)

_EVENT_TIMEOUT_SECONDS = 60


class IngestTotals(StreamingQueryListener):
    """Accumulates a consumer's outcome counts, counting each batch exactly once across restarts.

    Each batch's counts are persisted in the name of an empty marker file in the checkpoint. Metrics for a replayed
    batch are unreliable because its writes may be skipped, and stopping a query can lose a progress event. Only those
    batches are recounted from their stored rows.
    """

    def __init__(self, stores: Stores):
        self._stores = stores
        self._folder = Folder(stores.spark, stores.root) / CHECKPOINT / "counts"
        self._metric = f"ingest_{uuid.uuid4().hex}"
        self._changed = threading.Condition()
        self._run: str | None = None
        self._ended_runs: set[str] = set()
        self._counted: set[str] = set()
        self.counts = Counter(dict.fromkeys(OUTCOMES, 0))
        self._load()

    def observed(self, validated: DataFrame) -> DataFrame:
        """Attach outcome metrics, reported with each batch's progress, to a stream that has a ``reason`` column."""
        return validated.observe(self._metric, *outcome_counts())

    def listen(self) -> None:
        """Restore the counts and register the listener. Call this before the query starts, and :meth:`follow` after."""
        self._load()
        self._recount_missing()
        self._stores.spark.streams.addListener(self)

    def follow(self, query: StreamingQuery | None) -> None:
        """Unregister the listener when ``query`` terminates, or immediately if it is ``None``."""
        with self._changed:
            self._run = query and str(query.runId)
            self._leave_if_ended()

    def settle(self) -> None:
        """Wait for a terminated query's final events and recount any missed batches, so ``counts`` is complete."""
        with self._changed:
            self._changed.wait_for(
                lambda: self._run in self._ended_runs, _EVENT_TIMEOUT_SECONDS
            )
        self._recount_missing()

    def count(self, label: str, metrics: Mapping[str, int]) -> None:
        """Count a completed batch from one write's metrics. Recount if Spark omitted them, as on an empty write."""
        if metrics:
            self._record(label, metrics)
        else:
            self.recount(label)

    def recount(self, label: str) -> None:
        """Count a fully written batch from its stored rows. Each message has either a document or a reject row."""
        if label not in self._counted:
            stored = union_all(
                table.read_commit(label)
                for table in (self._stores.analytics, self._stores.rejects)
            )
            self._record(label, stored.agg(*outcome_counts()).first().asDict())

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        pass

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.numInputRows and self._metric in progress.observedMetrics:
            self._record(
                batch_label(progress.id, progress.batchId),
                progress.observedMetrics[self._metric].asDict(),
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._changed:
            self._ended_runs.add(str(event.runId))
            if self._run is not None:
                self._leave_if_ended()
            self._changed.notify_all()

    def _leave_if_ended(self) -> None:
        if self._run is None or self._run in self._ended_runs:
            self._stores.spark.streams.removeListener(self)

    def _load(self) -> None:
        self._run = None
        for filename in self._folder.names():
            label, *counts = filename.split(".")
            self._add(label, dict(zip(OUTCOMES, map(int, counts))))

    def _recount_missing(self) -> None:
        for commit in self._stores.rejects.live_commits():
            if is_batch_label(commit.label):
                self.recount(commit.label)

    def _record(self, label: str, counts: Mapping[str, int]) -> None:
        with self._changed:
            if label not in self._counted:
                self._folder.add_empty_file(
                    ".".join([label, *(str(counts[outcome]) for outcome in OUTCOMES)])
                )
                self._add(label, counts)
                log.info(
                    "%(inserted)d of %(received)d messages written to both stores",
                    dict(self.counts),
                )

    def _add(self, label: str, counts: Mapping[str, int]) -> None:
        if label not in self._counted:
            self._counted.add(label)
            self.counts.update(counts)
