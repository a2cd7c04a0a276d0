"""Tests for the API source, topics, JSON Lines and connectors. No test opens a connection."""

import io
import json
import time
import urllib.error
import urllib.request
import uuid
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from profilemill.plans import dashboard, producer
from profilemill.queries.sample import KEY
from profilemill.schemas import ARCHIVE, MESSAGE, PROFILE, STRING, build_struct
from profilemill.session import overridden
from profilemill.sources import connectors
from profilemill.sources.api import (
    Answer,
    HttpTransport,
    RetryPolicy,
    plan_requests,
    read_profile_api,
    stream_requests,
)
from profilemill.sources.dataset import read_table, stream_table
from profilemill.sources.json_lines import read_profile_json, write_profile_json
from profilemill.sources.stores import Stores
from profilemill.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from profilemill.streaming.consumer import Consumer
from profilemill.streaming.producer import Producer, TooManyFailures
from tests.support import expected, model
from tests.support.awkward import START, make_message, profile
from tests.support.crashes import Crash
from tests.support.data import assert_same_rows, make_df, grouped, collect_rows

VALID_RESPONSE_BODY = json.dumps({"results": [profile()]})


def test_requests_are_retried_until_success_or_max_attempts(spark, tmp_path):
    # Fake API where request n fails n times, cycling through every failure mode.
    failures = [
        Answer(None, error="timeout"),
        Answer(503, VALID_RESPONSE_BODY),
        Answer(200, "<html>"),
        Answer(200, '{"results":[null]}'),
    ]
    success = Answer(200, VALID_RESPONSE_BODY)

    def transport(request, attempt):
        return failures[attempt % 4] if attempt < request["request_id"] else success

    requests_df = plan_requests(spark, 0, 9, workers=3)
    log_path = str(tmp_path / "log")
    log_rows = collect_rows(
        producer.poll_api(
            requests_df, transport, log_path, RetryPolicy(wait_seconds=0), "first"
        )
    )
    assert {
        request_id: len(rows)
        for request_id, rows in grouped(log_rows, "request_id").items()
    } == {n: min(n + 1, 7) for n in range(9)}
    assert (
        len(grouped(log_rows, "response_id")),
        len(grouped(log_rows, "session_id")),
    ) == (len(log_rows), 3)

    rerun_df = producer.poll_api(
        requests_df, transport, log_path, RetryPolicy(wait_seconds=0), "first"
    )
    assert_same_rows(rerun_df, log_rows)
    outcomes_df = producer.resolve_requests(rerun_df, str(tmp_path / "settled"))
    assert [row.outcome for row in outcomes_df.orderBy("request_id").collect()] == [
        "ok"
    ] * 7 + ["gave_up"] * 2


def test_producer_recovers_crashed_batch_from_response_log(
    spark, tmp_path, monkeypatch
):
    # Fake API that never returns the same profile twice and always fails request 1.
    def transport(request, attempt):
        email = "NaN" if request["request_id"] == 1 else json.dumps(uuid.uuid4().hex)
        return Answer(200, f'{{"results": [{{"email": {email}}}]}}')

    def send_partial_batch_and_crash(messages_df):
        original_send(messages_df.orderBy("ingest_id").limit(2))
        raise Crash

    def run_batch():
        job = Producer(
            spark, tmp_path / "producer", transport, topic, RetryPolicy(wait_seconds=0)
        )
        job.catch_up(stream_requests(spark, per_batch=6, workers=2))
        return job

    topic = FolderTopic(spark, tmp_path / "topic")
    original_send = topic.send
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(topic, "send", send_partial_batch_and_crash)
        run_batch()
    run_batch()
    log_rows = collect_rows(run_batch().responses.read())

    attempts = {
        request_id: len(rows)
        for request_id, rows in grouped(log_rows, "request_id").items()
    }
    assert len(attempts) >= 12 and attempts == {
        request_id: 7 if request_id == 1 else 1 for request_id in range(len(attempts))
    }
    published = [
        {"id": row["ingest_id"], **json.loads(row["value"])}
        for row in collect_rows(topic.read())
    ]
    fetched = [
        {"id": row["response_id"], **model.first_result(row)}
        for row in log_rows
        if row["request_id"] != 1
    ]
    assert_same_rows(published, fetched)


def test_retries_wait_between_attempts(spark):
    throttled_response = Answer(429)
    log_df = read_profile_api(
        plan_requests(spark, 0, 1, 1),
        lambda request, attempt: throttled_response,
        RetryPolicy(3, 0.2),
    )
    request_times = sorted(row["requested_at"] for row in collect_rows(log_df))
    assert (
        len(request_times) == 3
        and (request_times[-1] - request_times[0]).total_seconds() >= 0.4
    )


def test_failing_or_slow_request_does_not_block_others(spark):
    def transport(request, attempt):
        time.sleep(2 * (request["request_id"] == 1))
        return (
            Answer(503)
            if request["request_id"] == 0
            else Answer(200, VALID_RESPONSE_BODY)
        )

    log_rows = collect_rows(
        read_profile_api(
            plan_requests(spark, 0, 40, 1), transport, RetryPolicy(2, wait_seconds=2)
        )
    )
    start_times = sorted(
        row["requested_at"] for row in log_rows if row["response_id"] % 100 == 0
    )
    assert (len(log_rows), len(start_times)) == (41, 40) and (
        start_times[-1] - start_times[0]
    ).total_seconds() < 1.5


def test_attempts_are_rate_limited(spark):
    response = Answer(200, VALID_RESPONSE_BODY)
    log_df = read_profile_api(
        plan_requests(spark, 0, 4, 1),
        lambda *_: response,
        RetryPolicy(min_interval_seconds=0.1),
    )
    request_times = sorted(row["requested_at"] for row in collect_rows(log_df))
    assert (request_times[-1] - request_times[0]).total_seconds() >= 0.29


def test_producer_stops_when_failure_budget_is_exhausted(spark, tmp_path):
    error_response = Answer(503)
    policy = RetryPolicy(wait_seconds=0, in_flight=1, failure_budget=7)
    job = Producer(
        spark,
        tmp_path / "job",
        lambda *_: error_response,
        FolderTopic(spark, tmp_path / "topic"),
        policy,
    )
    with pytest.raises(StreamingQueryException, match=TooManyFailures.__name__):
        job.start(
            stream_requests(spark, per_batch=50, workers=1), timedelta(seconds=1)
        ).awaitTermination(120)
    assert job.responses.read().count() == job.failures == 7


def test_retry_policy_rejects_zero_max_attempts():
    with pytest.raises(ValueError, match="max_attempts"):
        RetryPolicy(max_attempts=0)


class FakeResponse(io.BytesIO):
    status = 200


@pytest.mark.parametrize(
    ("outcome", "answer"),
    [
        (FakeResponse("Zoë".encode()), Answer(200, "Zoë")),
        (
            urllib.error.HTTPError("url", 503, "busy", {}, io.BytesIO(b"later")),
            Answer(503, "later"),
        ),
        (
            FakeResponse(b"x" * 11),
            Answer(None, error="the body is longer than 10 bytes"),
        ),
        (TimeoutError("timed out"), Answer(None, error="TimeoutError: timed out")),
    ],
)
def test_http_transport_maps_every_outcome_to_api_response(
    monkeypatch, outcome, answer
):
    def fake_urlopen(url, timeout):
        assert (url, timeout) == ("https://api.example/profiles", 3)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert (
        HttpTransport("https://api.example/profiles", 3, max_body_bytes=10)({}, 0)
        == answer
    )


def test_republishing_sends_only_unpublished_profiles(spark, awkward_data, tmp_path):
    responses_df = read_table(spark, awkward_data.path, "api_responses")
    topic = FolderTopic(spark, tmp_path / "topic")
    expected_ids = sorted(
        row["response_id"] for row in expected.sent_responses(awkward_data)
    )
    initial_count = producer.publish_profiles(
        responses_df.where("session_id < 3"), topic
    )
    assert 0 < initial_count < len(expected_ids)
    assert (
        producer.publish_profiles(responses_df, topic)
        == len(expected_ids) - initial_count
    )
    assert producer.publish_profiles(responses_df, topic) == 0
    assert sorted(row.ingest_id for row in topic.read().collect()) == expected_ids


@pytest.mark.parametrize(("sources", "ids"), [(("one", "two"), 10), ((None, None), 5)])
def test_sources_with_overlapping_ids_are_both_published(spark, tmp_path, sources, ids):
    topic = FolderTopic(spark, tmp_path / "topic")
    archives = [
        [{"ingest_id": n, "arrival_ts": START, **profile(nat=nat)} for n in range(5)]
        for nat in ("XA", "XB")
    ]
    for expected_count in (5, 0):
        for source, archive in zip(sources, archives):
            assert (
                producer.replay_archive(make_df(spark, archive, ARCHIVE), topic, source)
                == expected_count
            )
    assert len(grouped(collect_rows(topic.read()), "ingest_id")) == ids


def test_open_topic_infers_topic_type_from_uri(spark, tmp_path):
    assert isinstance(open_topic(spark, str(tmp_path)), FolderTopic)
    topic = open_topic(spark, "kafka://one:9092,two:9092/profiles")
    assert isinstance(topic, KafkaTopic) and topic.name == "profiles"
    with pytest.raises(ValueError, match="kafka://host"):
        open_topic(spark, "kafka://one:9092")


def test_kafka_records_are_unkeyed_and_preserve_ingest_id(spark):
    sent_df = to_kafka_records(make_df(spark, [make_message(41, b"ours")], MESSAGE))
    assert sent_df.columns == ["value", "headers"]
    external_df = spark.range(1).select(lit(b"theirs").alias("value"))
    kafka_metadata = {
        "partition": lit(3),
        "offset": lit(7).cast("long"),
        "timestamp": lit(START),
        "timestampType": lit(1),
    }
    received_df = from_kafka_records(
        sent_df.unionByName(external_df, allowMissingColumns=True).withColumns(
            kafka_metadata
        )
    )
    assert received_df.dtypes == make_df(spark, [], MESSAGE).dtypes
    position = {"topic_partition": 3, "topic_offset": 7}
    assert_same_rows(
        received_df,
        [
            make_message(41, b"ours") | position,
            make_message(-(2**63) + 3 * 2**48 + 7, b"theirs") | position,
        ],
    )


def test_json_lines_round_trip(spark, awkward_data, tmp_path):
    write_profile_json(
        read_table(spark, awkward_data.path, "raw_profiles"), str(tmp_path / "lines")
    )
    actual_df = read_profile_json(spark, str(tmp_path / "lines"))
    assert_same_rows(
        actual_df, [row | {"flaw": None} for row in awkward_data["raw_profiles"]]
    )


def test_json_lines_without_id_or_timestamp_get_deterministic_defaults(spark, tmp_path):
    # The last two lines are deliberately corrupted.
    (tmp_path / "a.jsonl").write_bytes(
        json.dumps(profile()).encode() + b"\n\n{cut\n\xff\n"
    )
    first_read, second_read = (
        collect_rows(read_profile_json(spark, str(tmp_path))) for _ in range(2)
    )
    assert first_read == second_read
    assert [row["flaw"] for row in first_read] == [None, "bad_json", "bad_payload"]
    assert {name: first_read[0][name] for name in PROFILE.names} == profile()
    assert len({row["ingest_id"] for row in first_read if row["ingest_id"] < 0}) == 3
    assert abs(first_read[0]["arrival_ts"].timestamp() - time.time()) < 600


def test_duplicate_lines_get_unique_ids_independent_of_input_splits(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text("{}\n" * 300)

    def read_ids():
        return sorted(
            row.ingest_id for row in read_profile_json(spark, str(tmp_path)).collect()
        )

    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "100",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        ids_with_splits = read_ids()
    assert ids_with_splits == read_ids() and len(set(ids_with_splits)) == 300


def test_connector_part_resolves_to_table_or_collection():
    assert connectors.open_connector("cassandra://space").part("ages").options == {
        "keyspace": "space",
        "table": "ages",
    }
    options = (
        connectors.open_connector("mongodb://db.example/profiles").part("ages").options
    )
    assert (options["database"], options["collection"]) == ("profiles", "ages")


def test_dashboard_parses_date_strings_and_writes_through_connector(spark, tmp_path):
    documents_df = spark.sql(
        "SELECT 'female' gender, 30 age, 'XA' nat, '2024-12-30T22:00:00Z' registration_date, '' dob_date"
    )
    for _ in range(2):
        charts = dashboard.refresh_dashboard(
            documents_df, connectors.Connector("parquet", {"path": str(tmp_path)})
        )
    assert collect_rows(charts["registration"]) == [
        {"registration_date": START, "age": 30}
    ]


def test_both_stores_are_replicated_to_connectors(spark, awkward_data, tmp_path):
    history_copy, analytics_copy = (
        connectors.Connector("parquet", {"path": str(tmp_path / name)}) for name in "ha"
    )
    stores = Stores(
        spark,
        tmp_path / "stores",
        history_copy=history_copy,
        analytics_copy=analytics_copy,
    )
    Consumer(stores, KEY).catch_up(
        stream_table(spark, awkward_data.path, "profile_messages")
    )
    assert_same_rows(
        connectors.scan_history(spark, history_copy),
        model.build_history(awkward_data["profile_messages"]),
    )
    assert_same_rows(
        connectors.scan_analytics(spark, analytics_copy),
        collect_rows(stores.analytics.read()),
    )


def test_date_strings_are_coerced_to_timestamps(spark):
    documents_df = make_df(
        spark,
        [{"dob_date": "2024-12-30T22:00:00Z", "registration_date": "never"}],
        build_struct(dob_date=STRING, registration_date=STRING),
    )
    assert collect_rows(connectors.coerce_timestamps(documents_df)) == [
        {"dob_date": START, "registration_date": None}
    ]


def test_mongodb_uri_is_parsed_into_server_database_and_collection():
    options = connectors.mongodb_analytics(
        "mongodb://db.example:27017/profiles.analytics.v2"
    ).options
    location = [options[name] for name in ("connection.uri", "database", "collection")]
    assert location == ["mongodb://db.example:27017", "profiles", "analytics.v2"]
    for invalid_uri in (
        "mongodb://db.example",
        "mongodb://db.example/profiles",
        "data/profiles.analytics",
    ):
        with pytest.raises(ValueError, match="expected mongodb"):
            connectors.mongodb_analytics(invalid_uri)


def test_cassandra_ddl_uses_history_primary_key():
    _, table_ddl, index_ddl, key_checks_ddl = connectors.cassandra_history_ddl(
        "profiles", "history"
    )
    assert index_ddl.endswith("ON profiles.history (insertion_timestamp)")
    assert (
        connectors.cassandra_history("profiles", "history")
        .beside("key_checks")
        .options["table"]
        in key_checks_ddl
    )
    assert (
        "email blob, insertion_timestamp timestamp, ingest_id bigint, gender text"
        in table_ddl
    )
    assert "PRIMARY KEY (email, insertion_timestamp)" in table_ddl
