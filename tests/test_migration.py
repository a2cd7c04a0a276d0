"""Tests for reading and migrating legacy stores, which have different column types and no shared record ID."""

from datetime import timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from profilemill.functions.crypto import WrongKeyError
from profilemill.operators import linking
from profilemill.plans.migration import MigrationError, StorePair, migrate_stores
from profilemill.queries import reports, reports_sql
from profilemill.queries.sample import KEY, NEXT_KEY
from profilemill.schemas import (
    ANALYTICS,
    ANALYTICS_STORE,
    HISTORY,
    TIMESTAMP,
    STRING,
    build_struct,
)
from profilemill.session import Scratch
from profilemill.sources.changes import ChangeSet
from profilemill.sources.connectors import Connector, open_connector, scan_analytics
from profilemill.sources.dataset import table_path
from profilemill.sources.files import Folder
from profilemill.sources.layouts import write_once
from tests.support import expected, model
from tests.support.awkward import START, make_history_row
from tests.support.crashes import Crash, run_with_crashes, run_with_write_failures
from tests.support.data import (
    as_arrow,
    assert_same_rows,
    make_df,
    grouped,
    collect_rows,
    drop_fields,
)
from tests.support.databases import FakeDatabaseServer

DATE_COLUMNS = ("dob_date", "registration_date")


def to_legacy_format(rows, schema):
    """Return the rows and schema with dates as ISO strings, dropping ingest_id from the schema."""
    field_types = {field.name: field.dataType for field in schema} | dict.fromkeys(
        DATE_COLUMNS, STRING
    )
    legacy_rows = [
        row | {name: row[name] and row[name].isoformat() for name in DATE_COLUMNS}
        for row in rows
    ]
    return legacy_rows, build_struct(**drop_fields(field_types, "ingest_id"))


@pytest.fixture
def old(awkward_data, tmp_path):
    for name, schema in (
        ("profile_history", HISTORY),
        ("profile_analytics", ANALYTICS),
    ):
        pq.write_table(
            as_arrow(*to_legacy_format(awkward_data[name], schema)),
            table_path(tmp_path, name),
        )
    return StorePair(
        *(
            open_connector(table_path(tmp_path, name))
            for name in ("profile_history", "profile_analytics")
        )
    )


def test_dashboard_reads_store_with_string_dates(spark, awkward_data, old, tmp_path):
    assert_same_rows(
        reports.dashboard_refresh(spark, str(tmp_path)),
        awkward_data.sql(reports_sql.CHART_SERIES),
    )


def test_scan_casts_valid_values_and_treats_naive_timestamps_as_utc(spark, tmp_path):
    dates = [
        "2024-12-30T22:00:00Z",
        "2024-12-30 22:00:00",
        "2024-12-31T03:45:00.0+05:45",
        "2024-12-30",
        "never",
        None,
    ]
    columns = {
        "doc_id": pa.array(range(6), pa.int32()),
        "age": ["30", "x"] * 3,
        "dob_date": dates,
        "_id": dates,
    }
    pq.write_table(pa.table(columns), tmp_path / "one.parquet")
    spark.read.parquet(str(tmp_path / "one.parquet")).write.json(
        str(tmp_path / "lines")
    )
    for source in (
        open_connector(str(tmp_path / "one.parquet")),
        Connector("json", {"path": str(tmp_path / "lines")}),
    ):
        analytics_df = scan_analytics(spark, source)
        rows = collect_rows(analytics_df.orderBy("doc_id"))
        assert (
            analytics_df.schema == ANALYTICS
            and [row["age"] for row in rows] == [30, None] * 3
        )
        assert [row["dob_date"] for row in rows] == [START] * 3 + [
            START - timedelta(hours=22),
            None,
            None,
        ]


def test_first_change_set_casts_string_dates_to_timestamps(spark, tmp_path):
    documents = [
        model.build_document(make_history_row(None)) | {"doc_id": doc_id}
        for doc_id in (1, 2)
    ]
    store = open_connector(str(tmp_path))
    store.write(make_df(spark, *to_legacy_format(documents, ANALYTICS)))
    store.apply(
        ChangeSet.of(
            ANALYTICS_STORE,
            updated=make_df(spark, [documents[0] | {"age": 9}], ANALYTICS),
        )
    )
    assert_same_rows(
        store.read(spark, ANALYTICS, ["doc_id"]),
        [documents[0] | {"age": 9}, documents[1]],
    )


@pytest.mark.parametrize("heavy_rows", [3, 10_000])
def test_links_to_nearest_version_breaking_ties_by_timestamp_then_email(
    spark, heavy_rows
):
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    history = [
        make_history_row(None, START + hours * hour, email=email)
        for hours in (0, 2, 100)
        for email in "abc"
    ]
    history += [
        make_history_row(None, START + hour, dob=None),
        make_history_row(None, START + 3 * hour) | {"complete_name": None},
    ]
    timestamps = [
        START + hours * hour + micros * microsecond
        for hours in (-24, 0, 1, 26, 50, 76, 124)
        for micros in (-1, 0, 1)
    ]
    documents = [
        model.build_document(row) | {"insertion_timestamp": ts}
        for row in history[-3:]
        for ts in timestamps * 2
    ]
    documents += [documents[4] | {"complete_name": b""}]
    documents = [row | {"doc_id": doc_id} for doc_id, row in enumerate(documents)]
    history = [row | {"ingest_id": ingest_id} for ingest_id, row in enumerate(history)]

    with Scratch(spark) as scratch:
        tables = make_df(spark, history, HISTORY), make_df(spark, documents, ANALYTICS)
        links = collect_rows(
            linking.link_to_nearest_versions(
                *tables, KEY, scratch, heavy_rows=heavy_rows
            )
        )
    history_keys = dict(enumerate(map(model.history_key, history)))
    assert {
        row["doc_id"]: history_keys.get(row["ingest_id"]) for row in links
    } == expected.nearest_versions(history, documents)


def test_ids_are_unique_despite_hash_collisions(spark, awkward_data, monkeypatch):
    monkeypatch.setattr(linking, "_BUCKET_BITS", 2)
    history_df = make_df(spark, awkward_data["profile_history"], HISTORY)
    orphans_df = make_df(spark, [{"doc_id": doc_id} for doc_id in range(50)], ANALYTICS)
    rows_with_ids = collect_rows(linking.with_version_ids(history_df))
    assert_same_rows(linking.with_version_ids(history_df.repartition(5)), rows_with_ids)
    assert (
        len(
            grouped(
                rows_with_ids + collect_rows(linking.with_orphan_ids(orphans_df)),
                "ingest_id",
            )
        )
        == len(rows_with_ids) + 50
    )


def test_folder_and_database_migrations_match_despite_failures(
    spark, awkward_data, old, tmp_path, monkeypatch
):
    root = open_connector(str(tmp_path / "new"))
    server = FakeDatabaseServer()
    folder_stores, db_stores = (
        StorePair(factory("history"), factory("analytics"))
        for factory in (root.part, server.connector)
    )
    with pytest.raises(WrongKeyError):
        migrate_stores(spark, old, folder_stores, NEXT_KEY)
    assert not (tmp_path / "new").exists()

    counts = []
    assert (
        run_with_crashes(
            monkeypatch,
            lambda: counts.append(migrate_stores(spark, old, folder_stores, KEY)),
        )
        == 2
    )
    assert (
        run_with_write_failures(
            server, lambda: migrate_stores(spark, old, db_stores, KEY), ["analytics"]
        )
        == 1
    )
    for store, spec in folder_stores.shaped():
        assert spark.read.parquet(store.path).schema["dob_date"].dataType == TIMESTAMP
        assert_same_rows(store.scan(spark, spec), server.tables[spec.name])
        assert_same_rows(
            store.scan(spark, spec).drop("ingest_id"),
            [
                drop_fields(row, "ingest_id")
                for row in awkward_data[f"profile_{spec.name}"]
            ],
        )
    expected_links = expected.nearest_versions(
        awkward_data["profile_history"], awkward_data["profile_analytics"]
    )
    history_keys = {
        row["ingest_id"]: model.history_key(row) for row in server.tables["history"]
    }
    assert {
        row["doc_id"]: history_keys.get(row["ingest_id"])
        for row in server.tables["analytics"]
    } == expected_links
    linked_count = sum(map(bool, expected_links.values()))
    assert counts == [
        {"linked": linked_count, "unlinked": len(expected_links) - linked_count}
    ] and 0 < linked_count < len(expected_links)
    assert list((tmp_path / "new" / "history").glob("insertion_day=2024-03-01"))


def test_write_once_is_idempotent_after_interrupted_move(spark, tmp_path, monkeypatch):
    target = Folder(spark, tmp_path)
    move_counter = count()
    original_move = Folder.move_to

    def move_or_crash(source, destination):
        if next(move_counter) == 2:
            raise Crash
        original_move(source, destination)

    monkeypatch.setattr(Folder, "move_to", move_or_crash)
    with pytest.raises(Crash):
        write_once(target, spark.range(0, 9, numPartitions=3).write.parquet)
    for _ in range(2):
        write_once(target, spark.range(99).write.parquet)
    assert sorted(row.id for row in spark.read.parquet(target.path).collect()) == list(
        range(9)
    )

    store = open_connector(target.path)
    store.write(spark.range(1))
    assert store.read(spark, spark.range(1).schema).count() == 10


def test_migration_fails_when_target_has_unexpected_documents(spark):
    server = FakeDatabaseServer()
    document = model.build_document(make_history_row(1))
    source = StorePair(
        server.connector("old_history", [make_history_row(1)]),
        server.connector("old", [document | {"doc_id": 1}]),
    )
    target = StorePair(
        server.connector("new_history"),
        server.connector("new", [document | {"doc_id": 2}]),
    )
    with pytest.raises(MigrationError, match="other charts"):
        migrate_stores(spark, source, target, KEY)
