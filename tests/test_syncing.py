"""Tests for syncing source stores to replicas, using synthetic profiles and simulated data drift."""

from collections import Counter
from datetime import timedelta

import pytest

from profilemill.functions.crypto import WrongKeyError
from profilemill.plans.migration import StorePair
from profilemill.plans.syncing import TooManyDeletionsError, compare_keys, sync_stores
from profilemill.queries.sample import KEY, NEXT_KEY
from profilemill.schemas import ANALYTICS_STORE, HISTORY, HISTORY_STORE
from tests.support import model
from tests.support.awkward import START, make_history_row
from tests.support.crashes import run_with_write_failures
from tests.support.data import assert_same_rows, make_df, select_fields
from tests.support.databases import FakeDatabaseServer

STORE_SPECS = (HISTORY_STORE, ANALYTICS_STORE)


def stores(history=(), analytics=()):
    server = FakeDatabaseServer()
    return server, StorePair(
        server.connector("history", history), server.connector("analytics", analytics)
    )


def index_by_key(rows, spec):
    return {tuple(row[name] for name in spec.key): row for row in rows}


def make_versions(count):
    return [make_history_row(i, START + timedelta(days=i)) for i in range(count)]


@pytest.fixture
def drifted(awkward_data):
    """Return source and target rows, with some rows missing from each side and some stale in the target."""
    tables = [
        list(index_by_key(awkward_data[f"profile_{spec.name}"], spec).values())
        for spec in STORE_SPECS
    ]
    source_tables = [[row for i, row in enumerate(rows) if i % 7] for rows in tables]
    target_tables = [
        [
            row if i % 3 else row | {"nat": "stale"}
            for i, row in enumerate(rows)
            if i % 5
        ]
        for rows in tables
    ]
    return source_tables, target_tables


def test_sync_writes_only_changed_rows_without_orphaning_documents(spark, drifted):
    (_, source), (server, target) = (stores(*tables) for tables in drifted)
    planned_counts = sync_stores(spark, source, target, KEY, dry_run=True)
    assert not server.calls
    assert sync_stores(spark, source, target, KEY) == planned_counts

    for spec, *table_pair in zip(STORE_SPECS, *drifted):
        new, old = (index_by_key(rows, spec) for rows in table_pair)
        sent = server.sent(spec.name)
        assert_same_rows(server.tables[spec.name], list(new.values()))
        assert_same_rows(
            sent["upsert"], [row for key, row in new.items() if old.get(key) != row]
        )
        assert_same_rows(
            sent["delete"],
            [select_fields(old[key], *spec.key) for key in old.keys() - new.keys()],
        )
        matched_counts = Counter(
            "unchanged" if new[key] == old[key] else "updated"
            for key in new.keys() & old.keys()
        )
        assert planned_counts[spec.name] == {
            **matched_counts,
            "deleted": len(old.keys() - new),
            "inserted": len(new.keys() - old),
        }
    writes = [call[:2] for call in server.calls if call[1] != "write"]
    assert writes == [
        ("history", "upsert"),
        ("analytics", "upsert"),
        ("analytics", "delete"),
        ("history", "delete"),
    ]

    call_count = len(server.calls)
    sync_stores(spark, source, target, KEY)
    assert len(server.calls) == call_count


def test_rerun_recovers_from_any_failed_write(spark, drifted):
    (_, source), (server, target) = (stores(*tables) for tables in drifted)
    assert (
        run_with_write_failures(
            server,
            lambda: sync_stores(spark, source, target, KEY),
            ["history", "analytics"],
        )
        == 4
    )
    for spec, rows in zip(STORE_SPECS, drifted[0]):
        assert_same_rows(server.tables[spec.name], rows)


def test_value_shifted_to_adjacent_column_is_detected_as_update(spark):
    new, old = (
        make_history_row(None) | {"id_name": name, "id_value": value}
        for name, value in (("x", None), (None, "x"))
    )
    diff_df = compare_keys(
        make_df(spark, [new], HISTORY), make_df(spark, [old], HISTORY), HISTORY_STORE
    )
    assert [row.change for row in diff_df.collect()] == ["updated"]


def test_sync_deduplicates_keys_keeping_highest_ingest_id(spark):
    (_, source), (server, target) = (
        stores(
            [
                make_history_row(None),
                make_history_row(9),
                make_history_row(9),
                make_history_row(3),
            ]
        ),
        stores(),
    )
    assert sync_stores(spark, source, target, KEY)["history"]["inserted"] == 1
    assert_same_rows(server.tables["history"], [make_history_row(9)])


def test_sync_fails_before_writing_on_wrong_encryption_key_excess_deletions_or_null_keys(
    spark,
):
    server, target = stores(make_versions(3))
    with pytest.raises(WrongKeyError):
        sync_stores(spark, stores(make_versions(4))[1], target, NEXT_KEY)
    with pytest.raises(TooManyDeletionsError, match="2 of its 3"):
        sync_stores(spark, stores(make_versions(1))[1], target, KEY)
    with pytest.raises(ValueError, match="lack doc_id"):
        sync_stores(
            spark,
            stores(
                make_versions(4),
                [model.build_document(make_history_row(1)) | {"doc_id": None}],
            )[1],
            target,
            KEY,
        )
    assert not server.calls

    sync_stores(spark, stores()[1], target, KEY, max_deleted=1)
    assert server.tables["history"] == []
