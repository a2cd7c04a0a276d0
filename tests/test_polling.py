"""The producer's progress, the queue of requests that a budget cut off, and the API as a data source.

Every API here is made up, and no test opens a connection.
"""

import json
import time
import uuid

import pytest
from pyspark.errors import AnalysisException, PythonException, StreamingQueryException

from profilemill.plans import producer
from profilemill.schemas import ARCHIVE, RESPONSE
from profilemill.sources.api import Answer, RetryPolicy, plan_requests, stream_requests
from profilemill.sources.api_source import FORMAT, register_profile_api
from profilemill.sources.poller import Poller
from profilemill.sources.progress import PublishProgress, id_ranges
from profilemill.sources.topics import FolderTopic
from profilemill.streaming.producer import Producer, TooManyFailures, log_api_responses
from tests.support.awkward import START, profile
from tests.support.crashes import Crash, run_with_crashes
from tests.support.data import make_df, grouped, collect_rows

GOOD = Answer(200, json.dumps({"results": [profile()]}))
BUSY = Answer(503)
RETRY_POLICY = RetryPolicy(
    max_attempts=3, wait_seconds=0, in_flight=1, failure_budget=4
)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, tmp_path / "topic")


@pytest.fixture
def replay(spark, topic, tmp_path):
    def run(ids, source=None, ask_topic=False):
        archive = make_df(
            spark,
            [{"ingest_id": id_, "arrival_ts": START, "nat": source} for id_ in ids],
            ARCHIVE,
        )
        return producer.replay_archive(
            archive, topic, source, str(tmp_path / "progress"), ask_topic
        )

    return run


def read_ingest_ids(topic):
    return sorted(
        row.ingest_id
        for row in FolderTopic(topic.spark, topic.folder.path).read().collect()
    )


def count_attempts_per_request(log):
    return {request: len(rows) for request, rows in grouped(log, "request_id").items()}


def test_ranges_are_the_runs_of_consecutive_ids(spark):
    ids = [
        -(2**63),
        -2,
        -1,
        3,
        4,
        4,
        5,
        7,
        65_535,
        65_536,
        65_537,
        2**63 - 2,
        2**63 - 1,
    ]
    ranges = id_ranges(spark.createDataFrame([(id_,) for id_ in ids], "ingest_id long"))
    assert sorted(map(tuple, ranges.collect())) == [
        (-(2**63), -(2**63)),
        (-2, -1),
        (3, 5),
        (7, 7),
        (65_535, 65_535),
        (65_536, 65_537),
        (2**63 - 2, 2**63 - 1),
    ]


def test_a_rerun_neither_reads_the_topic_nor_sends_what_has_expired(
    spark, topic, replay, tmp_path, monkeypatch
):
    monkeypatch.setattr(topic, "read", None)
    assert replay([1, 2, 3, 8]) == 4
    for expired in (tmp_path / "topic").glob("*.parquet"):
        expired.unlink()
    assert (replay([1, 2, 3, 8]), replay(range(10)), replay([1], "another source")) == (
        0,
        6,
        1,
    )
    assert read_ingest_ids(topic)[:-1] == [0, 4, 5, 6, 7, 9]
    assert PublishProgress(spark, tmp_path / "progress").total() == 10


def test_ranges_of_any_length_and_sign_hold_just_their_ids(replay):
    sent = [-(2**63), *range(-70, 200), 255, 256, 320, 2**63 - 1]
    assert replay(sent) == len(sent)
    assert replay([*sent, -(2**63) + 1, -71, 200, 254, 257, 319, 321, 2**63 - 2]) == 8


def test_only_an_unfinished_send_is_checked_against_the_topic(
    topic, replay, monkeypatch
):
    reads, read, send = [], topic.read, topic.send

    def send_some_and_crash(messages):
        send(messages.where("ingest_id < 2"))
        raise Crash

    monkeypatch.setattr(topic, "read", lambda: reads.append(1) or read())
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(topic, "send", send_some_and_crash)
        replay(range(5))
    assert (replay([7]), len(reads)) == (1, 0)
    assert (replay(range(6)), len(reads)) == (4, 1)
    assert (replay(range(9)), len(reads)) == (2, 1)
    assert read_ingest_ids(topic) == list(range(9))


def test_asking_the_topic_once_makes_up_for_missing_progress(
    spark, topic, replay, tmp_path, monkeypatch
):
    producer.replay_archive(
        make_df(
            spark, [{"ingest_id": id_, "arrival_ts": START} for id_ in (1, 2)], ARCHIVE
        ),
        topic,
    )
    assert replay(range(4), ask_topic=True) == 2
    monkeypatch.setattr(topic, "read", None)
    assert replay(range(5)) == 1
    assert (
        read_ingest_ids(topic) == list(range(5))
        and PublishProgress(spark, tmp_path / "progress").total() == 5
    )


def test_a_stop_before_either_mark_of_a_send_publishes_nothing_twice(
    topic, replay, monkeypatch
):
    assert run_with_crashes(monkeypatch, lambda: replay(range(5))) == 2
    assert read_ingest_ids(topic) == list(range(5))


def test_a_rerun_makes_exactly_the_requests_that_the_budget_cut_off(
    spark, tmp_path, monkeypatch
):
    calls, good, busy = tmp_path / "calls", GOOD, BUSY
    calls.mkdir()

    def recovered(request, attempt):
        (calls / f"{request['request_id']} {attempt} {uuid.uuid4().hex}").touch()
        return good

    def poll(transport):
        requests = plan_requests(spark, 0, 8, 1)
        return collect_rows(
            producer.poll_api(
                requests, transport, str(tmp_path / "log"), RETRY_POLICY, "one"
            )
        )

    cut_off = poll(lambda request, _: good if request["request_id"] < 2 else busy)
    assert count_attempts_per_request(cut_off) == {0: 1, 1: 1, 2: 3, 3: 1}
    poller = Poller(spark, tmp_path / "log", recovered)
    assert {row.request_id: row.attempts for row in poller.waiting().collect()} == {
        3: 1,
        4: 0,
        5: 0,
        6: 0,
        7: 0,
    }

    resumed = [row for row in poll(recovered) if row not in cut_off]
    assert poller.waiting().isEmpty() and len(poll(recovered)) == len(cut_off) + 5
    assert sorted(path.name[:3] for path in calls.iterdir()) == [
        "3 1",
        "4 0",
        "5 0",
        "6 0",
        "7 0",
    ]
    assert sorted(row["response_id"] for row in resumed) == [301, 400, 500, 600, 700]
    assert (
        not grouped(resumed, "session_id").keys()
        & grouped(cut_off, "session_id").keys()
    )


def test_the_queue_survives_crashes_and_an_outage_of_several_runs(
    spark, tmp_path, monkeypatch
):
    good, busy = GOOD, BUSY

    def poll(first, answer):
        requests = plan_requests(spark, first, 5, 1)
        return producer.poll_api(
            requests, lambda *_: answer, str(tmp_path), RETRY_POLICY, f"from-{first}"
        )

    assert run_with_crashes(monkeypatch, lambda: poll(0, busy), "from-0") == 2
    assert run_with_crashes(monkeypatch, lambda: poll(5, good), "resumed-3") == 2
    log = collect_rows(poll(5, good))
    assert count_attempts_per_request(log) == {0: 3, 1: 3, 2: 3} | dict.fromkeys(
        range(3, 10), 1
    )
    assert len(grouped(log, "response_id")) == len(log)


def test_a_restarted_producer_publishes_what_the_budget_cut_off(spark, topic, tmp_path):
    def produce(answer):
        job = Producer(spark, tmp_path / "job", lambda *_: answer, topic, RETRY_POLICY)
        job.catch_up(stream_requests(spark, per_batch=10, workers=1))
        return job

    with pytest.raises(StreamingQueryException, match=TooManyFailures.__name__):
        produce(BUSY)
    assert produce(GOOD).poller.waiting().isEmpty()
    assert [id_ for id_ in read_ingest_ids(topic) if id_ < 1000] == [
        101,
        *range(200, 1000, 100),
    ]


def test_the_data_source_retries_each_request_in_its_worker(spark):
    good, busy = GOOD, BUSY
    register_profile_api(
        spark,
        lambda request, attempt: busy if attempt < request["request_id"] % 10 else good,
    )
    options = {
        "requests": 6,
        "first_request": 20,
        "workers": 3,
        "max_attempts": 4,
        "wait_seconds": 0,
    }
    attempts = spark.read.format(FORMAT).options(**options).load()
    assert attempts.schema == RESPONSE
    log = collect_rows(attempts)
    assert count_attempts_per_request(log) == {20: 1, 21: 2, 22: 3, 23: 4, 24: 4, 25: 4}
    assert grouped(log, "session_id").keys() == {20, 22, 24}


def test_the_data_source_says_which_option_it_lacks(spark):
    register_profile_api(spark)
    with pytest.raises(
        (AnalysisException, PythonException), match="option url is needed"
    ):
        spark.read.format(FORMAT).option("requests", 1).load().collect()


def test_a_stream_of_the_data_source_resumes_from_its_checkpoint(spark, tmp_path):
    def run(transport):
        options = {"workers": 2, "max_requests_per_batch": 10_000}
        log_api_responses(
            spark, str(tmp_path), 20, options, transport=transport
        ).awaitTermination()
        return sorted(
            row.request_id
            for row in spark.read.parquet(str(tmp_path / "rows")).collect()
        )

    def crash(request, attempt):
        raise RuntimeError("the executor is lost")

    good = GOOD
    first = run(lambda *_: good)
    with pytest.raises(StreamingQueryException):
        run(crash)
    failed_at = time.time_ns() // 1000
    run(lambda *_: good)
    every = run(lambda *_: good)
    assert (
        first
        and every[-1] > failed_at
        and every == list(range(first[0], every[-1] + 1, 50_000))
    )


def test_a_stream_makes_up_for_only_a_batch_of_a_long_pause(spark, tmp_path):
    good = GOOD
    for _ in range(2):
        options = {"workers": 1, "max_requests_per_batch": 3}
        log_api_responses(
            spark, str(tmp_path), 1e6, options, transport=lambda *_: good
        ).awaitTermination()
    assert 3 <= spark.read.parquet(str(tmp_path / "rows")).count() <= 6
