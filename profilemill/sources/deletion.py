"""Row-level database deletes, which Spark's DataFrame writers do not support.

Each task opens one connection with the database's native Python client, ``cassandra-driver`` or ``pymongo``. The client
is only required on the executors of jobs that delete rows. This module is pickled by value and shipped with the job.
"""

import ssl
import sys
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Connection settings of the Spark Cassandra connector, without the "spark.cassandra." prefix.
CASSANDRA_SETTINGS = (
    "connection.host",
    "connection.port",
    "connection.ssl.enabled",
    "auth.username",
    "auth.password",
)

_KEYS_PER_REQUEST = 1000

# Deletes the rows for one task's keys, which are passed in batches of bounded size. Missing keys are ignored.
Deleter = Callable[[Iterator[list[dict[str, Any]]]], None]


@dataclass(frozen=True)
class CassandraDeleter:
    keyspace: str
    table: str
    settings: Mapping[str, str] = field(repr=False)

    def __call__(self, requests: Iterator[list[dict[str, Any]]]) -> None:
        from cassandra.auth import PlainTextAuthProvider
        from cassandra.cluster import Cluster
        from cassandra.concurrent import execute_concurrent_with_args
        from cassandra.query import ConsistencyLevel

        hosts, port, ssl_enabled, user, password = map(
            self.settings.get, CASSANDRA_SETTINGS
        )
        with Cluster(
            (hosts or "localhost").split(","),
            port=int(port or 9042),
            ssl_context=ssl.create_default_context() if ssl_enabled == "true" else None,
            auth_provider=PlainTextAuthProvider(user, password) if user else None,
        ) as cluster:
            session, statement = cluster.connect(self.keyspace), None
            for keys in requests:
                if statement is None:
                    condition = " AND ".join(
                        f"{_quote_identifier(name)} = ?" for name in keys[0]
                    )
                    statement = session.prepare(
                        f"DELETE FROM {_quote_identifier(self.table)} WHERE {condition}"
                    )
                    statement.consistency_level = ConsistencyLevel.LOCAL_QUORUM
                execute_concurrent_with_args(
                    session, statement, [tuple(key.values()) for key in keys]
                )


@dataclass(frozen=True)
class MongoDeleter:
    uri: str = field(repr=False)
    database: str
    collection: str

    def __call__(self, requests: Iterator[list[dict[str, Any]]]) -> None:
        from pymongo import MongoClient

        with MongoClient(self.uri) as client:
            for keys in requests:
                client[self.database][self.collection].delete_many({"$or": keys})


def delete_keys(keys: DataFrame, deleter: Deleter) -> None:
    """Run the deleter on the executors for each partition of ``keys``. Task retries are idempotent."""

    def delete_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deleter(
            batch.slice(offset, _KEYS_PER_REQUEST).to_pylist()
            for batch in batches
            for offset in range(0, len(batch), _KEYS_PER_REQUEST)
        )
        return iter(())

    keys.mapInArrow(delete_partition, keys.schema).write.format("noop").mode(
        "append"
    ).save()


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
