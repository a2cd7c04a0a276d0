"""The profile API as a Spark data source, for ``spark.read`` and ``spark.readStream``.

Each attempt produces one row with the :data:`profilemill.schemas.RESPONSE` schema. Supported options:

- ``url`` and ``timeout_seconds``, unless the source was registered with a custom transport;
- ``workers``, the number of pollers, each with its own task and polling session;
- ``max_attempts``, ``wait_seconds``, ``in_flight`` and ``min_interval_seconds``, as in :class:`RetryPolicy`;
- for batch reads, ``requests`` and ``first_request``;
- for streaming reads, ``requests_per_second`` and ``max_requests_per_batch``.

API responses are non-deterministic, so materialize the rows before reading them more than once. This module is
pickled by value and shipped with the job.
"""

import sys
import time
from collections.abc import Iterator, Mapping
from itertools import pairwise

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.types import StructType

from profilemill.schemas import RESPONSE
from profilemill.sources.api import HttpTransport, RetryPolicy, Transport, poll_requests

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORMAT = "profile_api"

_POLICY_OPTIONS = {
    "max_attempts": int,
    "wait_seconds": float,
    "in_flight": int,
    "min_interval_seconds": float,
}


def register_profile_api(
    spark: SparkSession, transport: Transport | None = None, name: str = FORMAT
) -> None:
    """Register the data source as format ``name``. If given, ``transport`` replaces the default HTTP transport."""

    class ProfileApi(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> StructType:
            return RESPONSE

        def reader(self, schema: StructType) -> DataSourceReader:
            return _BatchReader(self.options, transport)

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return _StreamReader(self.options, transport)

    spark.dataSource.register(ProfileApi)


class _BaseApiReader:
    def __init__(self, options: Mapping[str, str], transport: Transport | None):
        timeout = float(options.get("timeout_seconds", HttpTransport.timeout_seconds))
        self._transport = transport or HttpTransport(
            _get_required_option(options, "url"), timeout
        )
        policy_kwargs = {
            name: parse(options[name])
            for name, parse in _POLICY_OPTIONS.items()
            if name in options
        }
        self._policy = RetryPolicy(**policy_kwargs)
        self._workers = int(options.get("workers", 8))
        if self._workers < 1:
            raise ValueError("workers must be at least 1")

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        requests = (
            {"request_id": request_id, "session_id": partition.value.start}
            for request_id in partition.value
        )
        return poll_requests(requests, self._transport, self._policy)

    def _shared_out(self, request_ids: range) -> list[InputPartition]:
        num_partitions = max(1, min(self._workers, len(request_ids)))
        bounds = (
            len(request_ids) * i // num_partitions for i in range(num_partitions + 1)
        )
        return [
            InputPartition(request_ids[start:stop]) for start, stop in pairwise(bounds)
        ]


class _BatchReader(_BaseApiReader, DataSourceReader):
    def __init__(self, options: Mapping[str, str], transport: Transport | None):
        super().__init__(options, transport)
        first_request_id = int(options.get("first_request", 0))
        self._numbers = range(
            first_request_id,
            first_request_id + int(_get_required_option(options, "requests")),
        )

    def partitions(self) -> list[InputPartition]:
        return self._shared_out(self._numbers)


class _StreamReader(_BaseApiReader, DataSourceStreamReader):
    """Schedule requests at a fixed rate. Offsets are epoch microseconds, and a request's ID is its scheduled time.

    All state is therefore in the checkpoint: a replayed batch makes the same requests, and IDs are never reused, even
    if the rate changes. The API keeps no backlog while a poller is down, so after a pause only the latest
    ``max_requests_per_batch`` requests are backfilled.
    """

    def __init__(self, options: Mapping[str, str], transport: Transport | None):
        super().__init__(options, transport)
        rate = float(_get_required_option(options, "requests_per_second"))
        self._most = int(options.get("max_requests_per_batch", max(1, 60 * rate)))
        if not 0 < rate <= 1e6 or self._most < 1:
            raise ValueError(
                "requests_per_second must be above 0 and at most a million, and a batch hold a request"
            )
        self._interval = round(1e6 / rate)
        self._latest = 0
        self._initial = self.latestOffset()["micros"] - self._interval

    def initialOffset(self) -> dict:
        return {"micros": self._initial}

    def latestOffset(self) -> dict:
        now_micros = time.time_ns() // 1000
        self._latest = max(self._latest, now_micros - now_micros % self._interval)
        return {"micros": self._latest}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return self._shared_out(
            range(start["micros"], end["micros"], self._interval)[-self._most :]
        )


def _get_required_option(options: Mapping[str, str], name: str) -> str:
    if name not in options:
        raise ValueError(f"the option {name} is needed")
    return options[name]
