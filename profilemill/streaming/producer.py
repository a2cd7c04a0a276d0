"""Streaming producer that continuously polls the API and publishes profiles to the topic."""

import logging
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from profilemill.operators.polling import profile_messages
from profilemill.session import configure
from profilemill.sources import api_source
from profilemill.sources.api import RetryPolicy, Transport
from profilemill.sources.poller import Poller
from profilemill.sources.topics import Topic, namespace_ingest_ids
from profilemill.streaming.job import StreamJob, start_copy

log = logging.getLogger(__name__)


class TooManyFailures(RuntimeError):
    pass


class Producer(StreamJob):
    """Executes each micro-batch of API requests and publishes the returned profiles.

    API responses are not repeatable, so a batch's responses go to a write-ahead log before any is published.
    After a crash, the batch is completed from that log. ``sent`` and ``failures`` are per-instance counters.
    Once the policy's failure budget is exhausted, the stream fails with :class:`TooManyFailures`. Any
    unfinished requests are queued and executed first on the next run.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        transport: Transport,
        topic: Topic,
        policy: RetryPolicy = RetryPolicy(),
        source: str | None = None,
    ):
        super().__init__(spark, root)
        self.poller = Poller(spark, f"{root}/responses", transport, policy)
        self.responses = self.poller.log
        self.topic = topic
        self.policy = policy
        self.source = source
        self.sent = 0
        self.failures = 0

    def write_batch(self, batch: DataFrame, label: str) -> None:
        self.poller.poll(batch, label, self._publish)
        if self.policy.failure_budget and self.failures >= self.policy.failure_budget:
            raise TooManyFailures(f"giving up after {self.failures} failed attempts")

    def _publish(self, attempts: DataFrame, is_replay: bool) -> None:
        # Only replayed attempts can be partially published, so only a replay reads the topic to deduplicate.
        sent_count = (self.topic.publish if is_replay else self.topic.send)(
            namespace_ingest_ids(profile_messages(attempts), self.source)
        )
        self.sent += sent_count
        log.info("%d profiles sent", self.sent)
        if self.policy.failure_budget and not is_replay:
            self.failures += attempts.count() - sent_count


def log_api_responses(
    spark: SparkSession,
    root: str,
    requests_per_second: float,
    options: Mapping[str, object],
    every: timedelta | None = None,
    transport: Transport | None = None,
) -> StreamingQuery:
    """Poll at a fixed rate through :mod:`~profilemill.sources.api_source`, and log every attempt to ``root/rows``.

    Each batch is logged exactly once, and a restart resumes from the checkpoint.
    """
    api_source.register_profile_api(configure(spark), transport)
    reader = spark.readStream.format(api_source.FORMAT).options(
        requests_per_second=requests_per_second, **options
    )
    return start_copy(reader.load(), root, every)
