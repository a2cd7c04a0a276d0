"""Helpers for moving test rows, represented as dictionaries, to and from Spark, DuckDB and Parquet."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from datetime import UTC, datetime
from decimal import Decimal
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from profilemill.sources.dataset import TABLES, table_path

Rows = list[dict]


def as_arrow(rows: Rows, schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Rows, schema: StructType) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing fields with null."""
    return spark.createDataFrame(as_arrow(rows, schema), schema)


def collect_rows(df: DataFrame) -> Rows:
    return df.toArrow().to_pylist()


def grouped(
    rows: Iterable, key: Callable[[dict], Hashable] | str
) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key] if isinstance(key, str) else key(row)].append(row)
    return dict(groups)


def deduplicate_by_key(rows: Rows, key: str) -> Rows:
    return list({row[key]: row for row in rows}.values())


def select_fields(row: dict, *names: str) -> dict:
    return {name: row.get(name) for name in names}


def drop_fields(row: dict, *names: str) -> dict:
    return {name: value for name, value in row.items() if name not in names}


def assert_same_rows(actual: DataFrame | Rows, expected: Rows) -> None:
    """Assert that the rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        _normalize_and_sort(actual), _normalize_and_sort(expected)
    ):
        assert actual_row == {
            name: (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for name, value in expected_row.items()
        }


def _normalize_and_sort(rows: Rows) -> Rows:
    def normalize(value: object) -> object:
        if isinstance(value, datetime):
            return value.astimezone(UTC)
        return int(value) if isinstance(value, Decimal) else value

    def sort_key(row: dict) -> str:
        return repr(
            sorted(
                (name, value)
                for name, value in row.items()
                if not isinstance(value, float | None)
            )
        )

    return sorted(
        ({name: normalize(value) for name, value in row.items()} for row in rows),
        key=sort_key,
    )


class DataFolder:
    """A directory containing the six dataset tables. Index by table name to get that table's rows."""

    def __init__(self, path: Path):
        self.path = str(path)
        self._rows: dict[str, Rows] = {}

    @classmethod
    def write(cls, path: Path, tables: dict[str, Rows]) -> "DataFolder":
        """Write every dataset table to Parquet. Tables missing from ``tables`` are written empty."""
        for name, schema in TABLES.items():
            pq.write_table(
                as_arrow(tables.get(name, []), schema), table_path(path, name)
            )
        return cls(path)

    def __getitem__(self, name: str) -> Rows:
        if name not in self._rows:
            self._rows[name] = pq.read_table(table_path(self.path, name)).to_pylist()
        return self._rows[name]

    def sql(self, statement: str) -> Rows:
        return self._database.sql(statement).to_arrow_table().to_pylist()

    @cached_property
    def _database(self) -> duckdb.DuckDBPyConnection:
        connection = duckdb.connect()
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.read_parquet(table_path(self.path, name)).create_view(name)
        return connection
