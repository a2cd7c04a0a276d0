"""Stateful polling, with a log of all attempts and a queue of requests deferred when the failure budget ran out."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from profilemill.operators.frames import union_all
from profilemill.operators.polling import get_pending_requests
from profilemill.schemas import INT, LONG, RESPONSE, build_struct
from profilemill.session import shuffle_partitions
from profilemill.sources.api import RetryPolicy, Transport, read_profile_api
from profilemill.sources.tables import Table, empty_dataframe

PENDING_REQUEST = build_struct(request_id=LONG, session_id=LONG, attempts=INT)

# Callback that receives newly logged attempts and a replay flag, set if an interrupted run may have delivered them.
OnLogged = Callable[[DataFrame, bool], None]


class Poller:
    """Sends requests and records their attempts in the ``log`` table at ``path``.

    Once the failure budget is exhausted, no new attempts are started. Requests that are untried or still have retries
    left are persisted in a queue. The next :meth:`poll` makes only their remaining attempts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        transport: Transport,
        policy: RetryPolicy = RetryPolicy(),
    ):
        self.spark = spark
        self.transport = transport
        self.policy = policy
        self.log = Table(spark, path, RESPONSE, time_column="requested_at")
        self._queue = Table(spark, f"{path}/_queue")

    def waiting(self) -> DataFrame:
        """Return the queued requests, each with the number of ``attempts`` made so far."""
        return (
            empty_dataframe(self.spark, PENDING_REQUEST)
            if self._queue.is_new()
            else self._queue.read()
        )

    def poll(
        self, requests: DataFrame, label: str, on_logged: OnLogged | None = None
    ) -> None:
        """Send the queued requests, plus ``requests`` unless their ``label`` is already in the log.

        If interrupted at any point, rerunning the same call finishes the work without repeating logged attempts.
        """
        if self.log.has(label):
            self._make(requests, label, self.waiting(), on_logged)
            self._resume(on_logged)
        else:
            self._resume(on_logged)
            self._make(requests, label, self.waiting(), on_logged)

    def _resume(self, on_logged: OnLogged | None) -> None:
        if self._queue.is_new() or self.waiting().isEmpty():
            return
        label = f"resumed-{self._queue.commits()[-1].number}"
        # Replace each aborted session with a new one, which likewise runs within a single task.
        new_session_id = shiftrightunsigned(xxhash64("session_id", lit(label)), 1)
        resumed = self.waiting().withColumn("session_id", new_session_id)
        sorted_df = resumed.repartition(
            shuffle_partitions(self.spark), "session_id"
        ).sortWithinPartitions("request_id")
        self._make(sorted_df, label, resumed.limit(0), on_logged)

    def _make(
        self,
        requests: DataFrame,
        label: str,
        already_queued: DataFrame,
        on_logged: OnLogged | None,
    ) -> None:
        """Send and log requests. The queue is derived from the log and written last, so its label marks completion."""
        if self._queue.has(label):
            return
        is_replay = self.log.has(label)
        self.log.append(read_profile_api(requests, self.transport, self.policy), label)
        attempts = self.log.read_commit(label)
        if on_logged:
            on_logged(attempts, is_replay)
        if self.policy.failure_budget or not self._queue.is_new():
            pending = get_pending_requests(requests, attempts, self.policy.max_attempts)
            self._queue.replace(union_all([already_queued, pending]), label)
