"""Database access through Spark connectors. The connector packages must be on the classpath."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract
from pyspark.sql.types import NullType, StructField, StructType, TimestampNTZType

from profilemill.functions.dates import parse_stored_timestamp
from profilemill.schemas import (
    ANALYTICS_STORE,
    HISTORY,
    HISTORY_STORE,
    TIMESTAMP,
    StoreSpec,
    build_struct,
    prune_schema,
)
from profilemill.sources.changes import DELETED, INSERTED, UPDATED, ChangeSet
from profilemill.sources.deletion import (
    CASSANDRA_SETTINGS,
    CassandraDeleter,
    Deleter,
    MongoDeleter,
    delete_keys,
)
from profilemill.sources.files import Folder
from profilemill.sources.tables import COMMIT_NO, Table, empty_dataframe, read_rows

KEY_CHECKS = "key_checks"

_CASSANDRA = "cassandra://"
_CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


@dataclass(frozen=True)
class Connector:
    """A Spark data source and its options.

    Every source supports reads and appends. For Cassandra, MongoDB and Parquet, the constructor returns a subclass
    that also supports row-level upserts and deletes.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict)

    def __new__(
        cls, format: str | None = None, *_: object, **__: object
    ) -> "Connector":
        return super().__new__(
            _CONNECTORS_BY_FORMAT.get(format, cls) if cls is Connector else cls
        )

    @property
    def path(self) -> str | None:
        """The folder path for a :class:`FolderConnector`, otherwise ``None``."""
        return None

    def exists(self, spark: SparkSession) -> bool:
        return True

    def read(
        self, spark: SparkSession, schema: StructType, key: Sequence[str] = ()
    ) -> DataFrame:
        return (
            spark.read.schema(schema).format(self.format).options(**self.options).load()
        )

    def scan(self, spark: SparkSession, spec: StoreSpec) -> DataFrame:
        """Read a store and conform it to its declared schema.

        Each column is read with its stored type and then cast. Failed casts and missing columns become null.
        """
        df = self.read(spark, self._stored_schema(spark, spec), spec.key)
        casts = _build_schema_casts(df, spec.schema)
        return df.withColumns(casts).select(spec.schema.names) if casts else df

    def write(self, df: DataFrame) -> None:
        df.write.format(self.format).options(**self.options).mode("append").save()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the source with ``df``. A database table is truncated first, so ``df`` must not read from it."""
        if "path" in self.options:
            raise ValueError("files can be replaced only in the Parquet format")
        df.write.format(self.format).options(**self.options).mode("overwrite").save()

    def apply(self, changes: ChangeSet) -> dict[str, int]:
        """Apply a change set, touching only the changed keys. Return the deleted, updated and inserted row counts."""
        counts = changes.counts()
        if counts[DELETED]:
            self.delete(changes.deleted_keys, changes.shape)
        if counts[UPDATED] or counts[INSERTED]:
            self.upsert(changes.written_rows, changes.shape)
        return counts

    def upsert(self, df: DataFrame, spec: StoreSpec) -> None:
        """Write the rows, replacing any existing rows with the same key."""
        raise ValueError(f"rows cannot be changed by key in the format {self.format}")

    def delete(self, keys: DataFrame, spec: StoreSpec) -> None:
        """Delete the rows with these keys. Missing keys are ignored."""
        raise ValueError(f"rows cannot be changed by key in the format {self.format}")

    def part(self, name: str) -> "Connector":
        """Return a connector for the table, collection or folder ``name`` in this keyspace, database or folder."""
        return self._with({"table": name})

    def beside(self, name: str) -> "Connector":
        """Return a connector for sidecar metadata that is hidden from readers of this table, collection or folder."""
        if "path" in self.options:
            return open_connector(f"{self.options['path']}/_{name}")
        return self.part(
            f"{self.options.get('collection') or self.options.get('table')}_{name}"
        )

    def _with(self, options: Mapping[str, str]) -> "Connector":
        return replace(self, options={**self.options, **options})

    def _stored_schema(self, spark: SparkSession, spec: StoreSpec) -> StructType:
        """Return the declared columns that exist in the source, with their stored types."""
        try:
            inferred = self._inferred_schema(spark, spec) if self.exists(spark) else []
        except AnalysisException as exc:
            if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            inferred = []
        # TIMESTAMP_NTZ can be read directly as a UTC timestamp, which preserves predicate pushdown.
        types = {
            col.name: TIMESTAMP if col.dataType == TimestampNTZType() else col.dataType
            for col in inferred
        }
        return (
            build_struct(
                **{name: types[name] for name in spec.schema.names if name in types}
            )
            or spec.schema
        )

    def _inferred_schema(self, spark: SparkSession, spec: StoreSpec) -> StructType:
        return spark.read.format(self.format).options(**self.options).load().schema


class CassandraConnector(Connector):
    def replace(self, df: DataFrame) -> None:
        # Overwrite mode alone is not enough: the connector requires explicit confirmation to truncate a table.
        Connector.replace(self._with({"confirm.truncate": "true"}), df)

    def upsert(self, df: DataFrame, spec: StoreSpec) -> None:
        self.write(df)

    def delete(self, keys: DataFrame, spec: StoreSpec) -> None:
        delete_keys(keys, self.deleter(keys.sparkSession))

    def deleter(self, spark: SparkSession) -> Deleter:
        conf_keys = {name: f"spark.cassandra.{name}" for name in CASSANDRA_SETTINGS}
        settings = {
            name: self.options.get(key, spark.conf.get(key, None))
            for name, key in conf_keys.items()
        }
        return CassandraDeleter(
            self.options["keyspace"], self.options["table"], settings
        )


class MongoConnector(Connector):
    def upsert(self, df: DataFrame, spec: StoreSpec) -> None:
        self._with(
            {"operationType": "replace", "idFieldList": ",".join(spec.key)}
        ).write(df)

    def delete(self, keys: DataFrame, spec: StoreSpec) -> None:
        delete_keys(keys, self.deleter(keys.sparkSession))

    def deleter(self, spark: SparkSession) -> Deleter:
        return MongoDeleter(
            *(
                self.options[name]
                for name in ("connection.uri", "database", "collection")
            )
        )

    def part(self, name: str) -> Connector:
        return self._with({"collection": name, "operationType": "insert"})

    def _inferred_schema(self, spark: SparkSession, spec: StoreSpec) -> StructType:
        """Infer types from a sample. Unsampled fields keep their declared type, as other documents may have them."""
        sampled = {
            col.name: col
            for col in super()._inferred_schema(spark, spec)
            if col.dataType != NullType()
        }
        return StructType(
            [sampled.get(declared.name, declared) for declared in spec.schema]
        )


class FolderConnector(Connector):
    """A Parquet folder used in place of a database.

    Data is written as a :class:`Table`, so row changes are atomic and never delete files.
    """

    @property
    def path(self) -> str:
        return self.options["path"]

    def exists(self, spark: SparkSession) -> bool:
        return Folder(spark, self.path).exists()

    def read(
        self, spark: SparkSession, schema: StructType, key: Sequence[str] = ()
    ) -> DataFrame:
        return (
            read_rows(spark, self.path, schema, key)
            if self.exists(spark)
            else empty_dataframe(spark, schema)
        )

    def write(self, df: DataFrame) -> None:
        table = Table(df.sparkSession, self.path)
        if table.is_new() and table.folder.has_data():
            table.replace(self.read(table.spark, df.schema))
        table.append(df)

    def replace(self, df: DataFrame) -> None:
        Table(df.sparkSession, self.path).replace(df)

    def upsert(self, df: DataFrame, spec: StoreSpec) -> None:
        self._typed_table(df.sparkSession, spec).upsert(df, retire=df)

    def delete(self, keys: DataFrame, spec: StoreSpec) -> None:
        self._typed_table(keys.sparkSession, spec).upsert(
            empty_dataframe(keys.sparkSession, spec.schema), retire=keys
        )

    def part(self, name: str) -> Connector:
        return self._with({"path": f"{self.path}/{name}"})

    def compact(self, spark: SparkSession, spec: StoreSpec) -> None:
        """Rewrite the table so that files containing deleted rows are no longer read."""
        self._table(spark, spec).compact()

    def leftovers(self, spark: SparkSession, spec: StoreSpec) -> DataFrame:
        """Return each ``file`` that contains a deleted row or its key, and whether it is still ``in_use``."""
        table = self._table(spark, spec)
        key_schema = prune_schema(spec.schema, spec.key)
        paths = [
            folder.path
            for folder in (table.folder, table.retired_folder)
            if folder.exists()
        ]
        all_keys = (
            spark.read.schema(key_schema)
            .option("recursiveFileLookup", "true")
            .parquet(*paths)
        )
        file_keys = all_keys.withColumn("file", F.col("_metadata.file_path"))
        files = (
            file_keys.join(
                self.read(spark, key_schema, spec.key), key_schema.names, "left_anti"
            )
            .select("file")
            .distinct()
        )
        commit_no = regexp_extract("file", rf"/{COMMIT_NO}=(\d+)/[^/]+$", 1)
        return files.withColumn(
            "in_use",
            commit_no.isin([str(commit.number) for commit in table.live_commits()]),
        )

    def _inferred_schema(self, spark: SparkSession, spec: StoreSpec) -> StructType:
        table = Table(spark, self.path, key=spec.key)
        return (
            super()._inferred_schema(spark, spec)
            if table.is_new()
            else table.read().schema
        )

    def _table(self, spark: SparkSession, spec: StoreSpec) -> Table:
        return Table(spark, self.path, spec.schema, spec.key, spec.time_column)

    def _typed_table(self, spark: SparkSession, spec: StoreSpec) -> Table:
        """Return the table for row-level changes, rewriting it once if it is plain Parquet or its schema differs."""
        table = self._table(spark, spec)
        if self.exists(spark) and (
            table.is_new() or self._stored_schema(spark, spec) != spec.schema
        ):
            table.replace(self.scan(spark, spec))
        return table


_CONNECTORS_BY_FORMAT = {
    _CASSANDRA_FORMAT: CassandraConnector,
    "mongodb": MongoConnector,
    "parquet": FolderConnector,
}


def open_connector(address: str) -> Connector:
    """Return a connector for ``cassandra://keyspace.table``, ``mongodb://host/database.collection`` or a folder path.

    The table or collection may be omitted if the connector is only used through :meth:`Connector.part`.
    """
    if address.startswith(_CASSANDRA):
        keyspace, _, table = address.removeprefix(_CASSANDRA).partition(".")
        return cassandra_history(keyspace, table)
    if is_mongodb(address):
        return mongodb_analytics(
            address if "." in address.rpartition("/")[2] else f"{address}.reports"
        )
    return Connector("parquet", {"path": address})


def cassandra_history(keyspace: str, table: str) -> Connector:
    """Return a connector for a copy of the history. Cassandra upserts by key, so replaying a batch is idempotent."""
    return Connector(_CASSANDRA_FORMAT, {"keyspace": keyspace, "table": table})


def cassandra_history_ddl(
    keyspace: str, table: str, replication_factor: int = 3
) -> list[str]:
    """Return the CQL statements that set up Cassandra for :func:`cassandra_history`."""
    cql_types = {"string": "text", "binary": "blob"}
    spark_types = {column.name: column.dataType.simpleString() for column in HISTORY}
    columns = ", ".join(
        f"{name} {cql_types.get(spark_type, spark_type)}"
        for name, spark_type in spark_types.items()
    )
    return [
        f"CREATE KEYSPACE IF NOT EXISTS {keyspace} "
        f"WITH replication = {{'class': 'NetworkTopologyStrategy', 'replication_factor': {replication_factor}}}",
        f"CREATE TABLE IF NOT EXISTS {keyspace}.{table} ({columns}, PRIMARY KEY (email, insertion_timestamp)) "
        "WITH CLUSTERING ORDER BY (insertion_timestamp DESC)",
        f"CREATE INDEX IF NOT EXISTS ON {keyspace}.{table} (insertion_timestamp)",
        f"CREATE TABLE IF NOT EXISTS {keyspace}.{table}_{KEY_CHECKS} (number int PRIMARY KEY, check_value text)",
    ]


def mongodb_analytics(address: str) -> Connector:
    """Return a connector for the analytics documents at ``mongodb://host/database.collection``.

    Writes replace documents by doc_id, so replaying a batch is idempotent.
    """
    server, _, namespace = address.rpartition("/")
    database, _, collection = namespace.partition(".")
    if not is_mongodb(server) or not collection:
        raise ValueError("expected mongodb://host/database.collection")
    connection_options = {
        "connection.uri": server,
        "database": database,
        "collection": collection,
    }
    return Connector(
        "mongodb",
        {**connection_options, "operationType": "replace", "idFieldList": "doc_id"},
    )


def is_mongodb(address: str) -> bool:
    return address.startswith(("mongodb://", "mongodb+srv://"))


def scan_analytics(spark: SparkSession, source: Connector) -> DataFrame:
    """Read analytics documents from any source with the declared schema, even if dates are stored as strings."""
    return source.scan(spark, ANALYTICS_STORE)


def scan_history(spark: SparkSession, source: Connector) -> DataFrame:
    """Read history rows from any source with the declared schema, even if dates are stored as strings."""
    return source.scan(spark, HISTORY_STORE)


def coerce_timestamps(analytics: DataFrame) -> DataFrame:
    """Parse dates stored as strings into timestamps. Unparseable values become null."""
    return analytics.withColumns(
        _build_schema_casts(
            analytics, build_struct(dob_date=TIMESTAMP, registration_date=TIMESTAMP)
        )
    )


def write_reports(
    reports: Mapping[str, DataFrame], target: str | Connector
) -> dict[str, DataFrame]:
    """Write each report under ``target`` (a connector or its address), overwriting the previous refresh."""
    database = target if isinstance(target, Connector) else open_connector(target)
    for name, df in reports.items():
        database.part(name).replace(df)
    return {
        name: database.part(name).read(df.sparkSession, df.schema)
        for name, df in reports.items()
    }


def _build_schema_casts(df: DataFrame, target_schema: StructType) -> dict[str, Column]:
    """Return a cast expression for each target column that is missing from ``df`` or has a different type."""
    types = {column.name: column.dataType for column in df.schema}

    def cast_column(column: StructField) -> Column:
        value = F.col(column.name) if column.name in types else lit(None)
        is_timestamp = column.dataType == TIMESTAMP
        return (
            parse_stored_timestamp(value.cast("string"))
            if is_timestamp
            else value.try_cast(column.dataType)
        )

    return {
        column.name: cast_column(column)
        for column in target_schema
        if types.get(column.name) != column.dataType
    }
