"""Copies of the history optimized for queries, using Spark's native partitioning and bucketing.

=================  ===========================  ======================================  ===================
Layout             Insertion time range         Lookup by email                         Latest versions
=================  ===========================  ======================================  ===================
by time            prunes partitions            skips row groups using Bloom filters    one shuffle
by email           scans every bucket           scans one bucket                        no shuffle
=================  ===========================  ======================================  ===================
"""

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from profilemill.operators.history import (
    INSERTION_DAY,
    PARTITION_PERIODS,
    order_history,
)
from profilemill.schemas import DATE, HISTORY, LONG, build_struct
from profilemill.session import configure, overridden, shuffle_partitions
from profilemill.sources.catalog import quote_literal
from profilemill.sources.connectors import Connector, scan_history
from profilemill.sources.files import Folder
from profilemill.sources.tables import Table

ORDERED_HISTORY = build_struct(HISTORY, version_no=LONG, version_count=LONG)

_BUCKETS, _SUCCESS = "_buckets", "_SUCCESS"


def write_by_time(
    history: DataFrame, target: str, period: str = INSERTION_DAY
) -> DataFrame:
    """Write the history to a new folder, partitioned by UTC insertion day or month, and return the stored data.

    Rows are range-partitioned, so a large period is split into several files, each covering its own range of emails.
    """
    spark = configure(history.sparkSession)
    period_df = history.select(
        *HISTORY.names,
        PARTITION_PERIODS[period](col("insertion_timestamp")).alias(period),
    )
    sort_keys = [period, "email", desc("insertion_timestamp")]
    sorted_df = period_df.repartitionByRange(
        shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    sorted_df.write.partitionBy(period).parquet(target)
    return _read_time_partitioned(spark, target, period)


def write_by_email(
    history: DataFrame, target: str, buckets: int | None = None
) -> DataFrame:
    """Append a load to the table at ``target``, which is bucketed by email and sorted newest first. Return the table.

    ``version_no`` and ``version_count`` are computed per load. The number of ``buckets`` is fixed by the first load.
    The versions of a skewed email are written by many tasks, so they span many files within their bucket.
    """
    spark = configure(history.sparkSession)
    folder = Folder(spark, target)
    if not _get_bucket_count(folder):
        (folder / _BUCKETS).add_empty_file(str(buckets or shuffle_partitions(spark)))
    table = _register_bucketed_table(folder)
    # With one partition per bucket, the shuffle that numbers the versions also routes each bucket to a single task.
    with overridden(
        spark, {"spark.sql.shuffle.partitions": str(_get_bucket_count(folder))}
    ):
        order_history(history.select(HISTORY.names)).write.insertInto(table)
    return spark.table(table)


def write_once(folder: Folder, write: Callable[[str], object]) -> None:
    """Populate a missing or empty folder by calling ``write`` with a staging path, unless an earlier call already did.

    Files are staged in a hidden directory and then moved into place. If interrupted, the next call moves the rest.
    """
    ready_dir = folder / "_ready"
    if (folder / _SUCCESS).exists():
        return
    if not ready_dir.exists():
        if folder.has_data():
            raise FileExistsError(f"{folder.path} holds other data")
        staging_dir = folder / f"_writing_{uuid.uuid4().hex}" / "rows"
        write(staging_dir.path)
        staging_dir.move_to(ready_dir)
    for name in sorted(ready_dir.names(), key=lambda name: name == _SUCCESS):
        (ready_dir / name).move_to(folder / name)


def scan_history_with_layout(spark: SparkSession, source: Connector) -> DataFrame:
    """Read the history from any source, keeping any layout columns that history operators use for data skipping."""
    if source.path is not None and Table(spark, source.path).is_new():
        folder = Folder(spark, source.path)
        if _get_bucket_count(folder):
            return spark.table(_register_bucketed_table(folder))
        for period in PARTITION_PERIODS.keys() & {
            name.partition("=")[0] for name in folder.names()
        }:
            return _read_time_partitioned(spark, source.path, period)
    return scan_history(spark, source)


def _read_time_partitioned(spark: SparkSession, path: str, period: str) -> DataFrame:
    return spark.read.schema(build_struct(HISTORY, **{period: DATE})).parquet(path)


def _get_bucket_count(folder: Folder) -> int | None:
    return next(map(int, (folder / _BUCKETS).names()), None)


def _register_bucketed_table(folder: Folder) -> str:
    """Register the folder as an external table, since Spark only reads bucketing metadata from the catalog."""
    location, spark = folder.address(), folder.spark
    name = f"history_by_email_{hashlib.sha256(location.encode()).hexdigest()[:16]}_{_get_bucket_count(folder)}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ORDERED_HISTORY.toDDL()}) USING parquet CLUSTERED BY (email) "
        f"SORTED BY (email, version_no) INTO {_get_bucket_count(folder)} BUCKETS LOCATION {quote_literal(location)}"
    )
    spark.catalog.refreshTable(name)
    return name
