"""Tests for the streaming consumer that writes directly to the databases. All profiles and tickets are synthetic."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from profilemill.functions.crypto import WrongKeyError
from profilemill.plans.databases import Databases
from profilemill.queries.sample import KEY, NEXT_KEY
from profilemill.schemas import TICKET
from profilemill.sources.key_checks import record_key_check
from profilemill.sources.topics import FolderTopic
from profilemill.streaming.databases import COUNTS, DatabaseConsumer
from tests.support import expected
from tests.support.awkward import START, make_message, profile, make_history_row
from tests.support.crashes import Crash
from tests.support.data import assert_same_rows, make_df, drop_fields
from tests.support.databases import FakeDatabaseServer
from tests.test_streaming import write_batch_files


class ConsumerHarness:
    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.server = FakeDatabaseServer()
        self.databases = Databases(
            *map(self.server.connector, ("history", "analytics", "reports"))
        )

    def consumer(self, key=KEY, tickets=None):
        return DatabaseConsumer(
            self.spark, self.folder / "job", self.databases, key, tickets
        )

    def topic(self, *batches):
        return FolderTopic(
            self.spark, write_batch_files(self.folder / "topic", batches)
        ).stream()

    def consume(self, *batches, **consumer_kwargs):
        job = self.consumer(**consumer_kwargs)
        job.catch_up(self.topic(*batches))
        return job.totals()

    def ids(self, table):
        return sorted(row["ingest_id"] for row in self.server.tables[table])


@pytest.fixture
def site(spark, tmp_path):
    return ConsumerHarness(spark, tmp_path)


def test_failure_before_each_write_causes_no_data_loss_or_duplicates(
    site, awkward_data, monkeypatch
):
    messages = awkward_data["profile_messages"]
    site.topic(messages)
    for failing_table in ("history", "analytics", "rejects", "ingest_counts"):

        def fail_before(table, _, failing_table=failing_table):
            if table == failing_table:
                raise Crash

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Crash"
        ):
            patch.setattr(site.server, "fail_before", fail_before)
            site.consume()
        assert not site.server.tables[failing_table]

    totals = site.consume()
    documents = expected.ingest_analytics_stream(awkward_data)
    assert_same_rows(
        site.server.tables["history"], expected.ingest_history_stream(awkward_data)
    )
    assert_same_rows(
        [drop_fields(row, "doc_id") for row in site.server.tables["analytics"]],
        documents,
    )
    assert_same_rows(
        site.server.tables["rejects"], expected.route_rejects(awkward_data)
    )
    assert totals.pop("received") == sum(totals.values()) == len(messages) and totals[
        "inserted"
    ] == len(documents)
    assert (
        site.server.sent("history").keys()
        == site.server.sent("analytics").keys()
        == {"upsert"}
    )
    assert not list((site.folder / "job").rglob("*.parquet"))


def test_batch_replayed_after_all_writes_is_counted_once(site, monkeypatch):
    original_write_batch = DatabaseConsumer.write_batch

    def write_and_crash(*args):
        original_write_batch(*args)
        raise Crash

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        patch.setattr(DatabaseConsumer, "write_batch", write_and_crash)
        site.consume([make_message(5, profile(nat="first"))])
    assert site.consume()["inserted"] == 1
    assert site.consume([make_message(2, profile(nat="later"))])["inserted"] == 2
    assert_same_rows(site.server.tables["history"], [make_history_row(2, nat="later")])
    assert site.ids("analytics") == [2, 5] and not site.server.sent("rejects")


def test_messages_after_erasure_request_are_counted_but_not_stored(site, spark):
    requested_at = START + timedelta(hours=1)
    one_second = timedelta(seconds=1)
    tickets = [
        {
            "ticket_id": 1,
            "received_at": requested_at,
            "kind": "erase",
            "email": " ADA@example.com",
        },
        {
            "ticket_id": 2,
            "received_at": requested_at,
            "kind": "access",
            "email": "bo@example.com",
        },
    ]
    messages = [
        make_message(1, profile(), requested_at - one_second),
        make_message(2, profile(), requested_at),
        make_message(
            3, profile(email="Ada@Example.com", dob=None), requested_at + one_second
        ),
        make_message(4, profile(cell=None), requested_at + one_second),
        make_message(5, profile(email="bo@example.com"), requested_at + one_second),
        make_message(6, None, requested_at + one_second),
    ]
    totals = site.consume(messages, tickets=make_df(spark, tickets, TICKET))
    assert totals == {
        "received": 6,
        "inserted": 2,
        "history_only": 0,
        "rejected": 2,
        "blocked": 2,
    }
    assert site.ids("history") == site.ids("analytics") == [1, 5] and site.ids(
        "rejects"
    ) == [4, 6]


def test_wrong_key_stops_consumer_at_startup_and_between_batches(site):
    assert site.consume([]) == dict.fromkeys(COUNTS, 0)
    with pytest.raises(WrongKeyError):
        site.consume(key=NEXT_KEY)

    query = site.consumer().start(
        site.topic([make_message(1, profile())]), every=timedelta(seconds=1)
    )
    try:
        query.processAllAvailable()
        record_key_check(site.spark, site.databases.history, NEXT_KEY)
        write_batch_files(
            site.folder / "next", [[make_message(2, profile(email="bo@example.com"))]]
        )
        (site.folder / "topic" / "next.parquet").hardlink_to(
            site.folder / "next" / "0.parquet"
        )
        with pytest.raises(StreamingQueryException, match="WrongKeyError"):
            query.awaitTermination(120)
    finally:
        query.stop()
    assert site.ids("history") == site.ids("analytics") == [1]
