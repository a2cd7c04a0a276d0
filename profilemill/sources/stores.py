"""Output tables for profiles: the history, the analytics store and the rejects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from profilemill.operators.curation import deduplicate_versions
from profilemill.operators.frames import union_all
from profilemill.operators.history import sort_partitions_by_email
from profilemill.operators.spans import Span
from profilemill.schemas import (
    ANALYTICS_STORE,
    BINARY,
    HISTORY_KEY,
    HISTORY_STORE,
    LONG,
    REJECT_STORE,
    build_struct,
)
from profilemill.session import cached
from profilemill.sources.catalog import Namespace
from profilemill.sources.connectors import Connector
from profilemill.sources.key_checks import claim_key, verify_key
from profilemill.sources.tables import Table

_INSERTION_TIME_COLUMN = "insertion_timestamp"
_TICKET_LOG_SCHEMA = build_struct(ingest_id=LONG, ticket_id=LONG)


class Stores:
    """The three output tables under ``root`` and their supporting logs.

    ``senders`` holds the encrypted email of every accepted message. It maps a data subject to their documents even
    after a history row has been overwritten or purged. ``blocked`` and ``erased`` list the messages that an erasure
    ticket suppressed or deleted.

    With a ``namespace``, the three tables are also registered in the Spark catalog. New rows are replicated to the
    ``history_copy`` and ``analytics_copy`` connectors with at-least-once delivery.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str | None = None,
        history_copy: Connector | None = None,
        analytics_copy: Connector | None = None,
    ):
        self.spark = spark
        self.root = str(root)
        specs = {
            "profile_history": HISTORY_STORE,
            "profile_analytics": ANALYTICS_STORE,
            "rejects": REJECT_STORE,
        }
        self.history, self.analytics, self.rejects = (
            Table(spark, f"{root}/{name}", spec.schema, spec.key, spec.time_column)
            for name, spec in specs.items()
        )
        self.senders = Table(
            spark, f"{root}/senders", build_struct(email=BINARY, ingest_id=LONG)
        )
        self.blocked = Table(spark, f"{root}/blocked_messages", _TICKET_LOG_SCHEMA)
        self.erased = Table(spark, f"{root}/erased_messages", _TICKET_LOG_SCHEMA)
        self.namespace = namespace
        self._catalog: Namespace | None = None
        self._history_copy = history_copy
        self._analytics_copy = analytics_copy
        self._encrypted = [
            *(
                (connector, HISTORY_STORE)
                for connector in (connector_of(self.history), history_copy)
                if connector
            ),
            *(
                (connector, ANALYTICS_STORE)
                for connector in (connector_of(self.analytics), analytics_copy)
                if connector
            ),
        ]

    def verify_key(self, key: bytes) -> None:
        """Raise :class:`~profilemill.functions.crypto.WrongKeyError` if a store or its replica uses a different key."""
        verify_key(self.spark, self._encrypted, key)

    def claim_key(self, key: bytes) -> None:
        """Verify the key and save its check value with the stores. Every job does this before writing ciphertext."""
        claim_key(self.spark, self._encrypted, key)

    def ensure_tables(self) -> None:
        """Create the namespace and its tables if they do not exist, and sync their catalog entries."""
        if self.namespace is None:
            return
        self._catalog = self._catalog or Namespace(
            self.spark, self.namespace, self.root
        )
        self._catalog.register("profile_history", self.history)
        self._catalog.register("profile_analytics", self.analytics)
        self._catalog.register("rejects", self.rejects)

    def write_history(
        self, rows: DataFrame, label: str | None = None, overwrite: bool = False
    ) -> None:
        """Upsert history rows, keeping one row per email and millisecond.

        On a key conflict the higher ingest_id wins, so writes are idempotent and order-independent.
        With ``overwrite``, an incoming row always replaces the existing one. Only existing keys near
        the time range of ``rows`` are read, and no existing row is rewritten.
        """
        if self.history.has(label):
            return
        versions = deduplicate_versions(rows)
        if self.history.is_new():
            self._add_history(versions, versions.limit(0), label)
            return
        with cached(self._clashes(rows, overwrite)) as conflicts:
            # count() populates the cache, giving the optimizer accurate size statistics for the joins below.
            if conflicts.count():
                versions = versions.join(
                    conflicts.where(~col("new_wins")), list(HISTORY_KEY), "left_anti"
                )
            self._add_history(versions, conflicts.where("new_wins"), label)

    def write_analytics(self, documents: DataFrame, label: str | None = None) -> None:
        """Append documents to the analytics store unchanged."""
        if self.analytics.has(label):
            return
        if self._analytics_copy:
            self._analytics_copy.write(documents)
        self.analytics.append(documents, label)

    def write_rejects(self, rejects: DataFrame, label: str | None = None) -> None:
        """Append rejected messages. Each task has only a few, so they are rebalanced to avoid small files."""
        self.rejects.append(rejects.hint("rebalance"), label)

    def totals(self) -> dict[str, int]:
        """Count the messages ``inserted`` into both stores and those ``rejected`` by one or both, across all runs."""
        return {
            "inserted": self.analytics.read().count(),
            "rejected": self.rejects.read().count(),
        }

    def _clashes(self, rows: DataFrame, overwrite: bool) -> DataFrame:
        """Return the keys in ``rows`` that already exist, each flagged with whether the incoming row wins."""
        incoming = rows.groupBy(*HISTORY_KEY).agg(F.max("ingest_id").alias("new_id"))
        existing = union_all(
            map(self.history.read_within, Span.covering(rows, _INSERTION_TIME_COLUMN))
        )
        new_wins = (
            lit(overwrite)
            | col("ingest_id").isNull()
            | (col("new_id") > col("ingest_id"))
        )
        return existing.join(incoming, list(HISTORY_KEY)).select(
            *HISTORY_KEY, new_wins.alias("new_wins")
        )

    def _add_history(
        self, versions: DataFrame, overwritten_keys: DataFrame, label: str | None
    ) -> None:
        if self._history_copy:
            self._history_copy.write(versions)
        self.history.upsert(sort_partitions_by_email(versions), overwritten_keys, label)


def connector_of(table: Table) -> Connector:
    """Wrap a store table in a connector, for jobs that also run against databases."""
    return Connector("parquet", {"path": table.folder.path})
