"""Tests for stores backed by plain catalog tables."""

import re
import uuid
from datetime import timedelta

import pytest

from profilemill.functions.crypto import WrongKeyError
from profilemill.operators.history import filter_by_insertion_time, lookup_by_email
from profilemill.queries.sample import KEY, NEXT_KEY
from profilemill.schemas import HISTORY
from profilemill.sources.topics import FolderTopic
from profilemill.sources.warehouse import Warehouse
from profilemill.streaming.consumer import WarehouseConsumer
from tests.support import expected
from tests.support.awkward import START, profile, make_history_row
from tests.support.data import assert_same_rows, make_df
from tests.support.scans import collect_scan_metrics
from tests.test_streaming import write_batch_files


@pytest.fixture
def open_warehouse(spark, tmp_path):
    """Return a factory that opens the same files under a new namespace on each call, simulating a fresh catalog."""
    return lambda: Warehouse(
        spark, f"warehouse_{uuid.uuid4().hex}", tmp_path / "it's here"
    )


def test_write_history_keeps_highest_ingest_id_and_skips_stale_or_duplicate_rows(
    spark, open_warehouse
):
    warehouse = open_warehouse()
    for ingest_id in (None, None, 9, 7, 9):
        warehouse.ensure_tables()
        warehouse.write_history(
            make_df(
                spark, [make_history_row(ingest_id, nat=str(ingest_id))] * 2, HISTORY
            )
        )
    assert_same_rows(
        warehouse.read("profile_history").drop("insertion_day"),
        [make_history_row(9, nat="9")],
    )
    assert warehouse.read("history_writes").count() == 2


def test_stale_catalog_does_not_cause_duplicate_writes(spark, open_warehouse):
    first = open_warehouse()
    second = open_warehouse()
    history_df = make_df(spark, [make_history_row(1)], HISTORY)
    for warehouse in (first, second):
        warehouse.ensure_tables()
    for warehouse in (first, second):
        warehouse.write_history(history_df)
    assert second.read("history_writes").count() == 1


def test_filters_are_pushed_down_through_view(spark, open_warehouse):
    warehouse = open_warehouse()
    warehouse.ensure_tables()
    warehouse.write_history(
        make_df(
            spark,
            [make_history_row(days, START + timedelta(days=days)) for days in range(9)],
            HISTORY,
        )
    )
    in_range_df = filter_by_insertion_time(
        warehouse.read("profile_history"), START, START + timedelta(hours=25)
    )
    row_count, plan, file_count, _ = collect_scan_metrics(
        lookup_by_email(in_range_df, profile()["email"], KEY)
    )
    assert row_count == file_count == 2 and re.search(
        r"PartitionFilters: \[[^\]]*insertion_day", plan
    )
    assert (
        collect_scan_metrics(lookup_by_email(in_range_df, "absent@example.com", KEY))[3]
        == 0
    )


def test_consumer_writes_no_duplicates_after_checkpoint_loss(
    spark, awkward_data, open_warehouse, tmp_path
):
    messages = awkward_data["profile_messages"]
    topic_dir = tmp_path / "topic"
    for batch, name in ((messages[0::2], "first"), (messages[1::2], "second")):
        consumer = WarehouseConsumer(open_warehouse(), KEY)
        consumer.root = str(tmp_path / name)
        consumer.catch_up(
            FolderTopic(spark, write_batch_files(topic_dir, [batch])).stream()
        )

    stored_dfs = {
        name: consumer.warehouse.read(name).drop("insertion_day")
        for name in ("profile_history", "profile_analytics")
    }
    assert_same_rows(
        stored_dfs["profile_history"], expected.ingest_history_stream(awkward_data)
    )
    assert_same_rows(
        stored_dfs["profile_analytics"].drop("doc_id"),
        expected.ingest_analytics_stream(awkward_data),
    )
    assert_same_rows(
        consumer.warehouse.read("rejects"), expected.route_rejects(awkward_data)
    )
    with pytest.raises(WrongKeyError):
        WarehouseConsumer(open_warehouse(), NEXT_KEY).catch_up(
            FolderTopic(spark, topic_dir).stream()
        )
