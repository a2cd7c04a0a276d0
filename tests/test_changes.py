"""Tests for keyed upserts and deletes in connectors, maintenance and the redrive of rejected messages."""

import json
import sys
import uuid
from datetime import timedelta
from pathlib import Path
from unittest.mock import MagicMock
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from profilemill.functions.crypto import WrongKeyError
from profilemill.functions.dates import parse_iso_timestamp, normalize_date_string
from profilemill.plans import databases
from profilemill.plans.redrive import redrive_rejects
from profilemill.queries.sample import END_OF_2024, KEY, NEXT_KEY, START_OF_2024
from profilemill.schemas import (
    ANALYTICS,
    ANALYTICS_STORE,
    HISTORY,
    HISTORY_KEY,
    HISTORY_STORE,
    MESSAGE,
    TICKET,
)
from profilemill.session import overridden
from profilemill.sources.changes import ChangeSet
from profilemill.sources.connectors import Connector, open_connector, scan_history
from profilemill.sources.deletion import delete_keys
from profilemill.sources.tables import Table, write_export
from tests.support import expected, model
from tests.support.awkward import (
    DATES,
    INVALID_DATES,
    START,
    make_message,
    profile,
    make_history_row,
)
from tests.support.crashes import run_with_write_failures
from tests.support.data import (
    assert_same_rows,
    make_df,
    grouped,
    select_fields,
    collect_rows,
    drop_fields,
)
from tests.support.databases import FakeDatabaseServer

ALTERNATE_FORMAT_DATES = [
    *(
        "1990-03-07",
        "07/03/1990",
        "29/02/2000",
        "1969-12-31T23:59:59.999999999Z",
        "1990-03-07T04:05:06.7891Z",
    ),
    *(
        "29/02/1900",
        "03/13/1990",
        "7/3/1990",
        "1990-3-7",
        "1990-03-07 ",
        "1990-03-07\n",
        "0000-01-01",
        "١٩٩٠-03-07",
    ),
    *(
        "1990-03-07T04:05:06",
        "1990-03-07T04:05:06.Z",
        "1990-03-07T04:05:06.1234567890Z",
        "1990-03-07T23:59:60Z",
    ),
]


def make_history_rows(*ingest_ids, **overrides):
    return [
        make_history_row(ingest_id, email=f"user{ingest_id}@example.com", **overrides)
        for ingest_id in ingest_ids
    ]


@pytest.fixture
def changes(spark):
    row_sets = (
        make_history_rows(1, 9),
        make_history_rows(2, nat="XB"),
        make_history_rows(4),
    )
    return ChangeSet.of(
        HISTORY_STORE, *(make_df(spark, rows, HISTORY) for rows in row_sets)
    )


@pytest.mark.parametrize("as_plain_parquet", [False, True])
def test_applying_changes_to_file_store_is_idempotent(
    spark, tmp_path, changes, as_plain_parquet
):
    store = open_connector(str(tmp_path / "history"))
    history_df = make_df(spark, make_history_rows(1, 2, 3), HISTORY)
    (
        write_export(history_df, store.path)
        if as_plain_parquet
        else store.write(history_df)
    )
    saved_changes = changes.save(str(tmp_path / "changes"))
    for _ in range(2):
        assert store.apply(saved_changes) == {"deleted": 2, "updated": 1, "inserted": 1}
        assert_same_rows(
            scan_history(spark, store),
            make_history_rows(2, nat="XB") + make_history_rows(3, 4),
        )


def test_delete_records_contain_only_key_values(changes):
    keys = [select_fields(row, *HISTORY_KEY) for row in make_history_rows(1, 9)]
    deletions_df = changes.rows.where("change = 'deleted'").drop("change")
    assert_same_rows(deletions_df, [select_fields(key, *HISTORY.names) for key in keys])


def test_database_upserts_use_spark_connectors(spark, monkeypatch):
    write_options, df = [], spark.range(1)
    monkeypatch.setattr(
        Connector, "write", lambda connector, _: write_options.append(connector.options)
    )
    open_connector("cassandra://space.history").upsert(df, HISTORY_STORE)
    open_connector("mongodb://db.example/profiles").part("history").upsert(
        df, HISTORY_STORE
    )
    assert write_options[0] == {"keyspace": "space", "table": "history"}
    assert (write_options[1]["operationType"], write_options[1]["idFieldList"]) == (
        "replace",
        "email,insertion_timestamp",
    )
    for operation in (Connector.upsert, Connector.delete):
        with pytest.raises(ValueError, match="cannot be changed by key"):
            operation(Connector("json", {"path": "somewhere"}), df, HISTORY_STORE)


def test_deletes_are_batched_per_partition(spark, tmp_path):
    def record_batches(batches):
        (tmp_path / uuid.uuid4().hex).write_text(json.dumps(list(batches)))

    delete_keys(spark.range(0, 5000, numPartitions=2), record_batches)
    partition_batches = [json.loads(path.read_text()) for path in tmp_path.iterdir()]
    assert [list(map(len, batches)) for batches in partition_batches] == [
        [1000, 1000, 500]
    ] * 2
    assert sorted(
        key["id"] for batches in partition_batches for keys in batches for key in keys
    ) == list(range(5000))


def test_cassandra_deleter_uses_full_primary_key_and_session_config(spark, monkeypatch):
    client = MagicMock()
    for module in ("", ".auth", ".cluster", ".concurrent", ".query"):
        monkeypatch.setitem(sys.modules, f"cassandra{module}", client)
    with overridden(spark, {"spark.cassandra.connection.host": "one,two"}):
        deleter = open_connector("cassandra://space.history").deleter(spark)
    deleter(
        iter(
            [
                [{"email": b"a", "insertion_timestamp": START}],
                [{"email": b"b", "insertion_timestamp": START}],
            ]
        )
    )
    assert client.Cluster.call_args.args == (["one", "two"],)
    session = client.Cluster().__enter__().connect("space")
    session.prepare.assert_called_once_with(
        'DELETE FROM "history" WHERE "email" = ? AND "insertion_timestamp" = ?'
    )
    batches = [call.args[2] for call in client.execute_concurrent_with_args.mock_calls]
    assert batches == [[(b"a", START)], [(b"b", START)]]


def test_mongodb_deletes_only_specified_documents(spark, monkeypatch):
    client, collection = MagicMock(), MagicMock()
    client.MongoClient().__enter__.return_value = {
        "profiles": {"analytics": collection}
    }
    monkeypatch.setitem(sys.modules, "pymongo", client)
    open_connector("mongodb://db.example/profiles.analytics").deleter(spark)(
        iter([[{"doc_id": 1}, {"doc_id": 5}]])
    )
    client.MongoClient.assert_called_with("mongodb://db.example")
    collection.delete_many.assert_called_once_with(
        {"$or": [{"doc_id": 1}, {"doc_id": 5}]}
    )


def test_maintenance_writes_only_changed_keys_and_never_truncates(
    spark, awkward_data, tmp_path
):
    history = awkward_data["profile_history"]
    documents = awkward_data["profile_analytics"]
    server = FakeDatabaseServer()
    stores = databases.Databases(
        server.connector("history", history),
        server.connector("analytics", documents),
        server.connector("reports"),
    )

    def run(key=KEY):
        tickets_df = make_df(spark, awkward_data["subject_requests"], TICKET)
        databases.run_maintenance(
            stores, tickets_df, key, START_OF_2024, END_OF_2024, str(tmp_path)
        )

    with pytest.raises(WrongKeyError):
        run(NEXT_KEY)
    assert not server.calls and not list(tmp_path.iterdir())
    assert run_with_write_failures(server, run, ["history", "analytics"]) == 3

    expected_by_store = grouped(expected.database_upkeep(awkward_data), "store")
    assert_same_rows(
        stores.history.rows,
        [select_fields(row, *HISTORY.names) for row in expected_by_store["history"]],
    )
    assert_same_rows(
        [drop_fields(row, "doc_id") for row in stores.analytics.rows],
        [
            select_fields(row, *ANALYTICS.names[1:])
            for row in expected_by_store["analytics"]
        ],
    )
    assert server.sent("history").keys() == {"delete"} and server.sent(
        "analytics"
    ).keys() == {"delete", "upsert"}
    deleted_keys = [
        select_fields(row, *HISTORY_KEY)
        for row in history
        if row not in stores.history.rows
    ]
    assert_same_rows(server.sent("history")["delete"], deleted_keys)
    before, after = (
        {row["doc_id"]: row for row in rows}
        for rows in (documents, stores.analytics.rows)
    )
    sent_ids = {
        operation: {row["doc_id"] for row in rows}
        for operation, rows in server.sent("analytics").items()
    }
    assert sent_ids == {
        "delete": before.keys() - after,
        "upsert": {id_ for id_ in after if after[id_] != before.get(id_)},
    }


def test_file_store_maintenance_reports_files_still_containing_erased_rows(
    spark, tmp_path
):
    root = open_connector(str(tmp_path / "stores"))
    stores = databases.Databases(
        root.part("history"), root.part("analytics"), root.part("reports")
    )
    erased_row, retained_row = make_history_rows(1, 2)
    for row in (erased_row, retained_row):
        stores.history.write(make_df(spark, [row], HISTORY))
        stores.analytics.write(
            make_df(
                spark,
                [model.build_document(row) | {"doc_id": row["ingest_id"]}],
                ANALYTICS,
            )
        )
    ticket = {
        "ticket_id": 7,
        "received_at": START,
        "kind": "erase",
        "email": "user1@example.com",
    }

    def run(compact):
        tickets_df = make_df(spark, [ticket], TICKET)
        databases.run_maintenance(
            stores,
            tickets_df,
            KEY,
            START_OF_2024,
            END_OF_2024,
            str(tmp_path / "staging"),
            compact,
        )
        return collect_rows(
            Table(spark, stores.reports.part("files_to_delete").path).read()
        )

    assert [row["in_use"] for row in run(compact=False)] == [True] * 4
    for row in run(compact=True):
        assert not row["in_use"]
        Path(unquote(urlparse(row["file"]).path)).unlink()
    remaining_rows = [
        row
        for path in tmp_path.rglob("*.parquet")
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    assert not [
        row
        for row in remaining_rows
        if row.get("email") == erased_row["email"] or row.get("doc_id") == 1
    ]
    assert_same_rows(scan_history(spark, stores.history), [retained_row])
    assert stores.analytics.scan(spark, ANALYTICS_STORE).count() == 1


def test_normalizes_only_valid_dates_in_supported_formats(spark):
    date_strings = [*DATES, *INVALID_DATES, *ALTERNATE_FORMAT_DATES]
    dates_df = spark.createDataFrame([(text,) for text in date_strings], "text string")
    parsed_rows = collect_rows(
        dates_df.select(
            parse_iso_timestamp(normalize_date_string(col("text"))).alias("at")
        )
    )
    assert [row["at"] for row in parsed_rows] == list(
        map(model.lenient_instant, date_strings)
    )
    assert [bool(row["at"]) for row in parsed_rows[-len(ALTERNATE_FORMAT_DATES) :]] == [
        True
    ] * 5 + [False] * 12


class TestRedrive:
    """Messages 2 and 3 are recovered, although 4 overwrote 3's history row; 5 has an invalid date and 6 was erased."""

    MESSAGES = [
        make_message(
            ingest_id,
            profile(dob={"date": date, "age": 1}),
            START + timedelta(hours=hours),
        )
        for ingest_id, (date, hours) in enumerate(
            zip(
                [
                    DATES[0],
                    "07/03/1990",
                    "1991-04-08",
                    DATES[1],
                    "31/04/1990",
                    "1992-01-01",
                ],
                [0, 1, 2, 2, 3, 4],
            ),
            1,
        )
    ] + [make_message(7, profile(dob={"date": "1990-03-07", "age": 1}, cell=None))]

    @pytest.fixture
    def server(self):
        server = FakeDatabaseServer()
        reasons = {
            row["ingest_id"]: model.get_reject_reason(row["value"])
            for row in self.MESSAGES
        }
        server.connector(
            "history",
            [
                row
                for row in model.build_history(self.MESSAGES)
                if row["ingest_id"] != 6
            ],
        )
        server.connector(
            "analytics",
            [
                row | {"doc_id": row["ingest_id"]}
                for row in model.build_documents(self.MESSAGES)
            ],
        )
        server.connector(
            "rejects",
            [
                {"ingest_id": id_, "reason": reason}
                for id_, reason in reasons.items()
                if reason
            ],
        )
        return server

    def run(self, spark, server, key=KEY):
        connectors = map(server.connector, ("history", "analytics", "rejects"))
        return redrive_rejects(
            make_df(spark, self.MESSAGES * 2, MESSAGE), *connectors, key
        )

    def assert_recovered(self, server):
        versions = [
            row
            for row in expected.versions_after_redrive(self.MESSAGES)
            if row["ingest_id"] != 6
        ]
        documents = [
            model.build_document(row) | {"doc_id": row["ingest_id"]}
            for row in versions
            if row["dob_date"]
        ]
        assert_same_rows(server.tables["history"], model.deduplicate_versions(versions))
        assert_same_rows(server.tables["analytics"], documents)
        assert [row["ingest_id"] for row in server.tables["rejects"]] == [5, 6, 7]

    def test_writes_only_recovered_rows_and_is_idempotent(self, spark, server):
        with pytest.raises(WrongKeyError):
            self.run(spark, server, NEXT_KEY)
        assert not server.calls
        assert self.run(spark, server) == {"updated": 1, "inserted": 2, "deleted": 2}
        assert self.run(spark, server) == {"updated": 0, "inserted": 0, "deleted": 0}
        self.assert_recovered(server)
        writes = [
            (table, operation, len(rows))
            for table, operation, rows in server.calls
            if "key_checks" not in table
        ]
        assert writes == [
            ("history", "upsert", 1),
            ("analytics", "upsert", 2),
            ("rejects", "delete", 2),
        ]

    def test_recovers_from_failures_between_writes(self, spark, server):
        assert (
            run_with_write_failures(
                server, lambda: self.run(spark, server), ["analytics", "rejects"]
            )
            == 2
        )
        self.assert_recovered(server)

    def test_doc_id_collision_does_not_overwrite_existing_document(self, spark, server):
        server.tables["analytics"][0]["doc_id"] = 2
        self.run(spark, server)
        doc_id_by_ingest_id = {
            row["ingest_id"]: row["doc_id"] for row in server.tables["analytics"]
        }
        assert doc_id_by_ingest_id == {1: 2, 2: 2**62, 3: 3, 4: 4}
