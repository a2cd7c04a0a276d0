"""The stores as standard Spark catalog tables, readable by any SQL client or Parquet reader.

Both stores are partitioned by insertion day or month. Writes are append-only and skip existing keys, so an interrupted
write is safe to retry. A newer history row for an existing key is also appended, and the ``profile_history`` view
returns the latest version. Filters on day, time or email are pushed down through the view to the scan.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from profilemill.operators.curation import deduplicate_versions
from profilemill.operators.frames import semi_join_on_keys
from profilemill.operators.history import INSERTION_DAY, PARTITION_PERIODS
from profilemill.schemas import (
    ANALYTICS_STORE,
    HISTORY,
    HISTORY_KEY,
    HISTORY_STORE,
    REJECT_STORE,
    StoreSpec,
)
from profilemill.session import Scratch, configure, overridden, shuffle_partitions
from profilemill.sources.catalog import quote_identifier, quote_literal
from profilemill.sources.connectors import open_connector
from profilemill.sources.files import Folder
from profilemill.sources.key_checks import claim_key

_TABLES = {
    "history": "history_writes",
    "analytics": "profile_analytics",
    "rejects": "rejects",
}

# The v2 committer makes each task's files visible as soon as the task ends. Otherwise, files from a failed job would be
# hidden from the next write's check for existing keys, and then be committed along with that write.
_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


class Warehouse:
    """The catalog namespace ``name``, with tables stored under ``location``. Supports only one writer at a time."""

    def __init__(
        self, spark: SparkSession, name: str, location: str, period: str = INSERTION_DAY
    ):
        self.spark = configure(spark)
        self.name = name
        self.period = period
        self.folder = Folder(spark, location)

    def ensure_tables(self) -> None:
        """Create the namespace, tables and view if they do not exist, registering any existing data files."""
        location = quote_literal(self.folder.address())
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.name)} LOCATION {location}"
        )
        for spec in (HISTORY_STORE, ANALYTICS_STORE, REJECT_STORE):
            if not self.spark.catalog.tableExists(self._table(spec)):
                self._create(spec)
        self.spark.sql(
            f"""CREATE VIEW IF NOT EXISTS {quote_identifier(self.name)}.profile_history AS
            SELECT {", ".join(HISTORY.names)}, {self.period} FROM (
                SELECT *, row_number() OVER (
                    PARTITION BY {self.period}, {", ".join(HISTORY_KEY)} ORDER BY ingest_id DESC
                ) AS precedence
                FROM {self._table(HISTORY_STORE)}
            ) WHERE precedence = 1"""
        )

    def claim_key(self, key: bytes) -> None:
        """Save the key's check value with the stores. Raise if they are encrypted with a different key."""
        specs = (HISTORY_STORE, ANALYTICS_STORE)
        claim_key(
            self.spark,
            [(open_connector(self._folder(spec).path), spec) for spec in specs],
            key,
        )

    def read(self, name: str) -> DataFrame:
        """Read ``profile_history``, ``profile_analytics`` or ``rejects`` by name."""
        return self.spark.table(
            f"{quote_identifier(self.name)}.{quote_identifier(name)}"
        )

    def write_history(self, rows: DataFrame) -> None:
        """Append history rows. For each email and millisecond, the highest ingest_id across all writes wins."""
        self._append(deduplicate_versions(rows), HISTORY_STORE)

    def write_analytics(self, documents: DataFrame) -> None:
        self._append(documents.dropDuplicates(["doc_id"]), ANALYTICS_STORE)

    def write_rejects(self, rejects: DataFrame) -> None:
        self._append(rejects.dropDuplicates(["ingest_id"]), REJECT_STORE)

    def _create(self, spec: StoreSpec) -> None:
        self._folder(spec).create()
        partition_clause = (
            f"PARTITIONED BY ({self.period} DATE)" if spec.time_column else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self._table(spec)} ({spec.schema.toDDL()}) USING parquet {partition_clause} "
            f"LOCATION {quote_literal(self._folder(spec).address())}"
        )
        if spec.time_column:
            self.spark.catalog.recoverPartitions(self._table(spec))

    def _append(self, rows: DataFrame, spec: StoreSpec) -> None:
        keys = list(spec.key)
        rows = rows.select(spec.schema.names)
        if spec.time_column:
            rows = rows.withColumn(
                self.period, PARTITION_PERIODS[self.period](col(spec.time_column))
            )
            keys.insert(0, self.period)
        with Scratch(self.spark) as scratch, overridden(
            rows.sparkSession, _COMMITTER_V2_OPTIONS
        ):
            rows = scratch.keep(rows)
            existing = semi_join_on_keys(self._same_periods(rows, spec), rows, keys)
            max_ids = scratch.keep(
                existing.groupBy(keys).agg(
                    struct(F.max("ingest_id").alias("ingest_id")).alias("held")
                )
            )
            is_new = col("held").isNull() | (struct("ingest_id") > col("held"))
            new_rows = (
                rows.join(max_ids, keys, "left").where(is_new).select(rows.columns)
            )
            partitioned = new_rows.repartitionByRange(
                shuffle_partitions(self.spark), *keys
            ).sortWithinPartitions(keys)
            partitioned.write.insertInto(self._table(spec))
        # Streaming queries write through a cloned session, which leaves this session's file listing stale.
        self.spark.catalog.refreshTable(self._table(spec))

    def _same_periods(self, rows: DataFrame, spec: StoreSpec) -> DataFrame:
        """Read only the partitions that ``rows`` fall in, including any rows left by an interrupted write."""
        table = self._table(spec)
        self.spark.catalog.refreshTable(table)
        if not spec.time_column:
            return self.spark.table(table)
        dates = [row[0] for row in rows.select(self.period).distinct().collect()]
        if dates:
            partitions = " ".join(
                f"PARTITION ({self.period} = '{date.isoformat()}')" for date in dates
            )
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partitions}")
        return self.spark.table(table).where(col(self.period).isin(dates))

    def _table(self, spec: StoreSpec) -> str:
        return f"{quote_identifier(self.name)}.{_TABLES[spec.name]}"

    def _folder(self, spec: StoreSpec) -> Folder:
        return self.folder / _TABLES[spec.name]
