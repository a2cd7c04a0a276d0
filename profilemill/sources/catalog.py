"""Register the library's tables in the Spark catalog so that they can be queried with plain SQL."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from profilemill.schemas import prune_schema
from profilemill.sources.files import Folder
from profilemill.sources.tables import COMMIT_NO, UPSERT, Table


class Namespace:
    """A catalog namespace, created at ``location`` if it does not exist."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self._partitions: dict[str, set[int]] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} LOCATION {quote_literal(location)}"
        )

    def register(self, name: str, table: Table) -> None:
        """Register the table as ``name`` if needed, and sync its partitions with the live commits.

        A keyed table is registered as two catalog tables and a view over them that filters out superseded rows.
        """
        live_commits = table.live_commits()
        commit_numbers = {commit.number for commit in live_commits}
        if not table.key:
            self._align(name, table.folder, table.schema, commit_numbers)
            return
        is_first_call = f"{name}_rows" not in self._partitions
        upsert_numbers = {
            commit.number for commit in live_commits if commit.kind == UPSERT
        }
        self._align(f"{name}_rows", table.folder, table.schema, commit_numbers)
        self._align(
            f"{name}_retired",
            table.retired_folder,
            prune_schema(table.schema, table.key),
            upsert_numbers,
        )
        if is_first_call:
            join_condition = " AND ".join(
                f"stored.{column} = retired.{column}" for column in table.key
            )
            self.spark.sql(f"""CREATE VIEW IF NOT EXISTS {self._qualified(name)} AS
                SELECT {", ".join(table.schema.names)} FROM {self._qualified(f"{name}_rows")} stored
                LEFT ANTI JOIN {self._qualified(f"{name}_retired")} retired
                ON {join_condition} AND stored.{COMMIT_NO} < retired.{COMMIT_NO}""")

    def _align(
        self, name: str, folder: Folder, schema: StructType, desired: set[int]
    ) -> None:
        """Add and drop partitions of the external table ``name`` to match ``desired``. Data files are not modified."""
        table = self._qualified(name)
        if name not in self._partitions:
            folder.create()
            columns = ", ".join(
                f"{field.name} {field.dataType.simpleString()}" for field in schema
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({columns}, {COMMIT_NO} INT) USING parquet "
                f"PARTITIONED BY ({COMMIT_NO}) LOCATION {quote_literal(folder.path)}"
            )
            partition_rows = self.spark.sql(f"SHOW PARTITIONS {table}").collect()
            self._partitions[name] = {
                int(row.partition.partition("=")[2]) for row in partition_rows
            }
        existing = self._partitions[name]
        if desired - existing:
            self.spark.sql(
                f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(_partition_specs(desired - existing))}"
            )
        if existing - desired:
            self.spark.sql(
                f"ALTER TABLE {table} DROP IF EXISTS {', '.join(_partition_specs(existing - desired))}"
            )
        self._partitions[name] = desired

    def _qualified(self, name: str) -> str:
        return f"{quote_identifier(self.name)}.{quote_identifier(name)}"


def _partition_specs(commit_numbers: set[int]) -> list[str]:
    return [f"PARTITION ({COMMIT_NO} = {number})" for number in sorted(commit_numbers)]


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
