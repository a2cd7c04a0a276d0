"""Tests for data skipping and shuffle avoidance in the history layouts, using query plans and scan metrics."""

import re
from datetime import UTC, datetime, timedelta, timezone
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, lit, timestamp_seconds, when

from profilemill.functions.crypto import encrypt
from profilemill.operators.history import (
    filter_by_insertion_time,
    latest_profiles,
    lookup_by_email,
)
from profilemill.queries import history as queries
from profilemill.queries import history_sql
from profilemill.queries.sample import KEY
from profilemill.schemas import HISTORY
from profilemill.session import overridden
from profilemill.sources import layouts
from profilemill.sources.connectors import open_connector
from profilemill.sources.dataset import read_table, table_path
from profilemill.sources.stores import Stores
from tests.support.awkward import START, make_history_row
from tests.support.data import assert_same_rows, make_df
from tests.support.scans import collect_scan_metrics

ROWS, EMAILS = 60_000, 20_000


@pytest.fixture(scope="module")
def crowd(spark):
    """Return skewed history versions ten seconds apart: one email has a third of them, the others two each."""
    row_id = col("id")
    local_part = when(row_id % 3 == 0, "hot").otherwise(
        (row_id % (ROWS // 2)).cast("string")
    )
    column_exprs = {
        "email": encrypt(concat(local_part, lit("@example.com")), KEY),
        "insertion_timestamp": timestamp_seconds(int(START.timestamp()) + 10 * row_id),
        "ingest_id": row_id,
    }
    columns = (
        column_exprs.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
        for field in HISTORY
    )
    return spark.range(0, ROWS, numPartitions=4).select(*columns)


@pytest.mark.parametrize("place", ["live store", "by day"])
def test_bloom_filters_skip_row_groups_without_matching_email(
    spark, crowd, tmp_path, place
):
    # Use high-cardinality emails, as in a real row group. Low-cardinality values would be dictionary-encoded,
    # and the dictionary acts as an exact filter.
    crowd = crowd.withColumn(
        "email", encrypt(concat("ingest_id", lit("@example.com")), KEY)
    )
    if place == "by day":
        history_df = layouts.write_by_time(crowd, str(tmp_path / "days"))
    else:
        Stores(spark, tmp_path).write_history(crowd)
        history_df = Stores(spark, tmp_path).history.read()

    def measure_lookup(email, bloom_enabled):
        with overridden(spark, {"parquet.filter.bloom.enabled": bloom_enabled}):
            count, _, _, rows_read = collect_scan_metrics(
                lookup_by_email(history_df, email, KEY)
            )
        return count, rows_read

    assert measure_lookup("absent@example.com", "true") == (0, 0)
    assert measure_lookup("absent@example.com", "false")[1] > ROWS / 4
    assert measure_lookup("7@example.com", "true")[0] == 1


def test_time_range_filter_prunes_day_partitions(spark, crowd, tmp_path):
    layouts.write_by_time(crowd, str(tmp_path / "days"))
    history_df = layouts.scan_history_with_layout(
        spark, open_connector(str(tmp_path / "days"))
    )
    start = datetime(2025, 1, 1, 20, tzinfo=timezone(timedelta(hours=-10)))
    filtered_df = filter_by_insertion_time(
        history_df, start, datetime(2025, 1, 3, tzinfo=UTC)
    )
    count, plan, files_read, _ = collect_scan_metrics(filtered_df)
    assert filtered_df.columns == HISTORY.names and count == 18 * 360
    assert re.search(r"PartitionFilters: \[[^\]]*insertion_day#\d+ >= 2025-01-02", plan)
    assert files_read == len(
        list((tmp_path / "days" / "insertion_day=2025-01-02").glob("*.parquet"))
    )


def test_bucketing_avoids_latest_profiles_shuffle_and_prunes_lookup_to_one_bucket(
    spark, crowd, tmp_path
):
    # AQE would otherwise coalesce this small dataset into a single partition.
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        history_df = layouts.write_by_email(crowd, str(tmp_path), buckets=6)
    count, plan, _, rows_read = collect_scan_metrics(latest_profiles(history_df, 3))
    assert (
        count == 2 * EMAILS + 3 and "Exchange" not in plan and "Bucketed: true" in plan
    )
    assert rows_read - 2 * EMAILS < ROWS / 3 / 3

    rows_per_file = [
        pq.read_metadata(path).num_rows for path in tmp_path.glob("*.parquet")
    ]
    assert len(rows_per_file) == 6 + 5 and max(rows_per_file) < ROWS / 4
    # Spark prunes the other buckets either way, but the plan only reports it for a bucketed scan.
    with overridden(
        spark, {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}
    ):
        count, plan, _, _ = collect_scan_metrics(
            lookup_by_email(history_df, "7@example.com", KEY)
        )
    assert count == 2 and re.search("SelectedBucketsCount: 1 out of 6", plan)


def test_incremental_load_appends_to_existing_buckets_in_new_catalog(spark, tmp_path):
    batches = [
        [make_history_row(days, START + timedelta(days=days)) for days in offsets]
        for offsets in ((1, 5, 2), (4, 0, 3))
    ]
    layouts.write_by_email(
        make_df(spark, batches[0], HISTORY), str(tmp_path), buckets=3
    )
    for table in spark.catalog.listTables("default", "history_by_email_*"):
        spark.sql(f"DROP TABLE {table.name}")
    history_df = layouts.write_by_email(
        make_df(spark, batches[1], HISTORY), str(tmp_path)
    )
    assert {
        row.version_no: row.ingest_id
        for row in latest_profiles(history_df, 2).collect()
    } == {1: 5, 2: 4}


@pytest.mark.parametrize(
    "write",
    [
        layouts.write_by_time,
        partial(layouts.write_by_time, period="insertion_month"),
        layouts.write_by_email,
    ],
    ids=["day", "month", "email"],
)
def test_named_queries_return_same_rows_for_each_layout(
    spark, awkward_data, tmp_path, write
):
    write(
        read_table(spark, awkward_data.path, "profile_history"),
        table_path(tmp_path, "profile_history"),
    )
    statements = {
        queries.lookup_by_email: history_sql.VERSIONS_BY_EMAIL,
        queries.history_by_insertion_time: history_sql.MARCH_HISTORY_ROWS,
        queries.latest_profiles: history_sql.LATEST_VERSIONS,
        queries.retention_purge: history_sql.RETAINED_VERSIONS,
    }
    for query, statement in statements.items():
        assert_same_rows(query(spark, str(tmp_path)), awkward_data.sql(statement))
    for path in tmp_path.rglob("part-*.parquet"):
        rows = pq.ParquetFile(path).read().to_pylist()
        sort_keys = [
            (row["email"], -row["insertion_timestamp"].timestamp()) for row in rows
        ]
        assert sort_keys == sorted(sort_keys)
