"""Producer jobs that publish profiles from the API or the archive to the topic."""

import logging
import uuid

from pyspark.sql import DataFrame

from profilemill.operators import polling
from profilemill.operators.messages import encode_profiles
from profilemill.sources.api import RetryPolicy, Transport
from profilemill.sources.poller import Poller
from profilemill.sources.progress import PublishProgress
from profilemill.sources.tables import write_report
from profilemill.sources.topics import Topic, namespace_ingest_ids

log = logging.getLogger(__name__)


def poll_api(
    requests: DataFrame,
    transport: Transport,
    target: str,
    policy: RetryPolicy = RetryPolicy(),
    label: str | None = None,
) -> DataFrame:
    """Send the requests, append every attempt to the log at ``target``, and return the log.

    Downstream jobs read the log because, unlike the API, it can be replayed. If the log already contains
    ``label``, only the requests left pending by an exhausted failure budget are sent.
    """
    poller = Poller(requests.sparkSession, target, transport, policy)
    poller.poll(requests, label or uuid.uuid4().hex)
    if policy.failure_budget and (pending_count := poller.waiting().count()):
        log.warning(
            "the failure budget is spent; %d requests wait for the next run",
            pending_count,
        )
    return poller.log.read()


def resolve_requests(responses: DataFrame, target: str) -> DataFrame:
    """Write each logged request's outcome after retries and its successful response. Return the outcomes."""
    outcomes = write_report(polling.retry_outcomes(responses), f"{target}/outcomes")
    write_report(
        polling.get_successful_responses(responses, outcomes), f"{target}/answers"
    )
    return outcomes


def publish_profiles(
    responses: DataFrame,
    topic: Topic,
    source: str | None = None,
    progress: str | None = None,
    scan_topic: bool = False,
) -> int:
    """Publish the profiles from accepted responses, skipping those already sent. Return the number sent.

    The ``progress`` directory tracks what each source has published to this topic. Without it, deduplication requires
    a full topic scan, and messages that the topic no longer retains are republished. Set ``scan_topic`` to scan the
    topic anyway and backfill a new or lost progress directory.
    """
    sent_count = _publish(
        polling.accepted_profiles(responses), topic, source, progress, scan_topic
    )
    log.info("%d profiles sent", sent_count)
    return sent_count


def replay_archive(
    archive: DataFrame,
    topic: Topic,
    source: str | None = None,
    progress: str | None = None,
    scan_topic: bool = False,
) -> int:
    """Publish archived records, skipping those already sent, as :func:`publish_profiles` does for responses."""
    sent_count = _publish(encode_profiles(archive), topic, source, progress, scan_topic)
    log.info("%d archived profiles sent", sent_count)
    return sent_count


def _publish(
    messages: DataFrame,
    topic: Topic,
    source: str | None,
    progress: str | None,
    scan_topic: bool,
) -> int:
    if progress is None:
        return topic.publish(namespace_ingest_ids(messages, source))
    return PublishProgress(messages.sparkSession, progress, source).publish(
        messages, topic, scan_topic
    )
