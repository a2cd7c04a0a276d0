"""Poll the profile API from the executors.

This module is pickled by value, so the library does not need to be installed on the executors.
"""

import heapq
import http.client
import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import count, islice
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from profilemill.operators.polling import MAX_FAILURES, WAIT_SECONDS
from profilemill.schemas import RESPONSE

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# response_id = request_id * _IDS_PER_REQUEST + the zero-based attempt number.
_IDS_PER_REQUEST = 100
_ROWS_PER_FLUSH = 1000


class Answer(NamedTuple):
    """The result of one attempt: a status and body, or an error if no response was received."""

    status: int | None
    body: str | None = None
    error: str | None = None


# Makes one attempt, given the request row and the zero-based attempt number. Returns None if no
# attempt could be made, which ends the request without emitting a row.
Transport = Callable[[dict[str, Any], int], Answer | None]


@dataclass(frozen=True)
class RetryPolicy:
    """Retry, concurrency and rate limit settings for one poller.

    The poller runs up to ``in_flight`` concurrent attempts, started at least ``min_interval_seconds`` apart. If
    ``failure_budget`` is set, it starts no new attempts after that many failures.
    """

    max_attempts: int = MAX_FAILURES
    wait_seconds: float = WAIT_SECONDS
    in_flight: int = 8
    min_interval_seconds: float = 0
    failure_budget: int | None = None

    def __post_init__(self) -> None:
        if not 1 <= self.max_attempts <= _IDS_PER_REQUEST:
            raise ValueError(f"max_attempts must lie between 1 and {_IDS_PER_REQUEST}")
        if self.in_flight < 1:
            raise ValueError("in_flight must be at least 1")


@dataclass(frozen=True)
class HttpTransport:
    """Send a GET to ``url`` with a socket timeout of ``timeout_seconds`` and a body limit of ``max_body_bytes``."""

    url: str
    timeout_seconds: float = 10
    max_body_bytes: int = 16 << 20

    def __call__(self, request: dict[str, Any], attempt: int) -> Answer:
        try:
            try:
                response = urllib.request.urlopen(
                    self.url, timeout=self.timeout_seconds
                )
            except urllib.error.HTTPError as http_error:
                response = http_error
            with response:
                body = response.read(self.max_body_bytes + 1)
            if len(body) > self.max_body_bytes:
                return Answer(
                    None, error=f"the body is longer than {self.max_body_bytes} bytes"
                )
            return Answer(response.status, body.decode("utf-8", "replace"))
        except (OSError, http.client.HTTPException) as exc:
            return Answer(None, error=f"{type(exc).__name__}: {exc}")


def plan_requests(
    spark: SparkSession, first_request_id: int, num_requests: int, workers: int
) -> DataFrame:
    """Generate ``num_requests`` sequential requests in ``workers`` partitions, with one polling session each."""
    requests_df = spark.range(
        first_request_id, first_request_id + num_requests, numPartitions=workers
    )
    return requests_df.select(
        col("id").alias("request_id"),
        (spark_partition_id() + lit(first_request_id).cast("long")).alias("session_id"),
    )


def stream_requests(spark: SparkSession, per_batch: int, workers: int) -> DataFrame:
    """Generate an unbounded request stream with ``per_batch`` rows per micro-batch and one polling session per worker."""
    rate_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=per_batch, numPartitions=workers)
        .load()
    )
    return rate_df.select(
        col("value").alias("request_id"),
        spark_partition_id().cast("long").alias("session_id"),
    )


def read_profile_api(
    requests_df: DataFrame, transport: Transport, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Retry each request until it returns a profile or runs out of attempts, emitting one row per attempt.

    ``requests_df`` must have ``request_id`` and ``session_id`` columns, and may be a stream. Each partition runs
    one poller, so the partition count and ``policy`` determine the load on the API. A request awaiting a retry does
    not block others. An optional ``attempts`` column gives the number of attempts already made. API responses are
    non-deterministic, so materialize the result before reading it more than once.
    """

    def poll_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from poll_requests(
            (request for batch in batches for request in batch.to_pylist()),
            transport,
            policy,
        )

    return requests_df.mapInArrow(poll_partition, RESPONSE)


def poll_requests(
    requests: Iterator[dict], transport: Transport, policy: RetryPolicy
) -> Iterator[pa.RecordBatch]:
    """Run one poller inside a Spark task and yield its attempt log as Arrow record batches."""
    log_rows = _run_attempts(requests, transport, policy)
    schema = to_arrow_schema(RESPONSE)
    while rows := list(islice(log_rows, _ROWS_PER_FLUSH)):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _run_attempts(
    requests: Iterator[dict], transport: Transport, policy: RetryPolicy
) -> Iterator[dict[str, Any]]:
    """Send the requests and yield one log row per attempt. Retries wait in a priority queue ordered by retry time."""
    retry_queue: list[tuple[float, int, dict, int]] = []
    in_flight: dict[Future, tuple[dict, int, datetime]] = {}
    tiebreaker, failures, next_start = count(), 0, 0.0
    next_request = next(requests, None)
    with ThreadPoolExecutor(policy.in_flight) as pool:
        while True:
            now = time.monotonic()
            can_start = len(in_flight) < policy.in_flight and failures < (
                policy.failure_budget or float("inf")
            )
            delay = (
                max(now if next_request else retry_queue[0][0], next_start) - now
                if can_start and (next_request or retry_queue)
                else None
            )
            if delay is not None and delay <= 0:
                if retry_queue and retry_queue[0][0] <= now:
                    _, _, request, attempt = heapq.heappop(retry_queue)
                else:
                    request, attempt, next_request = (
                        next_request,
                        next_request.get("attempts") or 0,
                        next(requests, None),
                    )
                started_at = datetime.now(UTC)
                in_flight[pool.submit(transport, request, attempt)] = (
                    request,
                    attempt,
                    started_at,
                )
                next_start = now + policy.min_interval_seconds
            elif in_flight:
                for future in wait(in_flight, delay, FIRST_COMPLETED).done:
                    request, attempt, started_at = in_flight.pop(future)
                    if (response := future.result()) is None:
                        continue
                    yield _build_log_row(request, attempt, started_at, response)
                    if response.status != 200 or not _contains_profile(response.body):
                        failures += 1
                        if attempt + 1 < policy.max_attempts:
                            retry_at = time.monotonic() + policy.wait_seconds
                            heapq.heappush(
                                retry_queue,
                                (retry_at, next(tiebreaker), request, attempt + 1),
                            )
            elif delay is None:
                return
            else:
                time.sleep(delay)


def _build_log_row(
    request: dict[str, Any], attempt: int, started_at: datetime, response: Answer
) -> dict[str, Any]:
    return {
        "response_id": request["request_id"] * _IDS_PER_REQUEST + attempt,
        "session_id": request["session_id"],
        "request_id": request["request_id"],
        "requested_at": started_at,
        **response._asdict(),
    }


def _contains_profile(body: str | None) -> bool:
    try:
        # NaN and Infinity are not valid JSON. Parsing them with int raises ValueError, which rejects the body.
        results = json.loads(body, parse_constant=int)["results"]
    except (TypeError, ValueError, KeyError, RecursionError):
        return False
    return isinstance(results, list) and bool(results) and results[0] is not None
