"""Test streaming jobs on out-of-order micro-batches, injecting a crash before each commit of the middle batch."""

import logging
import os
import random
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from profilemill.plans.loading import bootstrap_stores
from profilemill.plans.privacy import erase_and_rekey_stores
from profilemill.queries import monitoring_sql
from profilemill.queries.sample import KEY, NEXT_KEY
from profilemill.schemas import ANALYTICS, HISTORY, MESSAGE, TICKET
from profilemill.sources.dataset import read_table
from profilemill.sources.stores import Stores
from profilemill.sources.tables import SNAPSHOT, Table
from profilemill.sources.topics import FolderTopic, stream_parquet
from profilemill.streaming.consumer import Consumer, SuppressingConsumer
from profilemill.streaming.drill import message_outcomes, run_recovery_drill
from profilemill.streaming.people import CurrentProfiles, NewAndReturning
from profilemill.streaming.reports import (
    ConsoleReport,
    HourlyTraffic,
    IngestCounts,
    SummaryReports,
    TrendingDomains,
)
from profilemill.streaming.sessions import EmailBursts, ResendDeduplicator
from profilemill.streaming.store_lag import StoreLag, union_store_writes
from profilemill.streaming.totals import IngestTotals
from tests.support import aes, expected, model
from tests.support.awkward import START, make_message, profile, make_history_row
from tests.support.crashes import run_with_crashes
from tests.support.data import (
    as_arrow,
    assert_same_rows,
    make_df,
    select_fields,
    collect_rows,
)

MIDDLE_BATCH = "-1"


def write_batch_files(directory, batches, schema=MESSAGE):
    """Add one Parquet file per batch, with increasing modification times so a stream reads them in order."""
    directory.mkdir(exist_ok=True)
    for file_index, rows in enumerate(batches, start=len(list(directory.iterdir()))):
        path = directory / f"{file_index}.parquet"
        pq.write_table(as_arrow(rows, schema), path)
        os.utime(path, (1e9 + file_index, 1e9 + file_index))
    return str(directory)


def split_out_of_order_batches(rows):
    """Split rows randomly into three batches, delivering the earliest 10% last."""
    timestamp_column = (
        "arrival_ts" if "arrival_ts" in rows[0] else "insertion_timestamp"
    )
    sorted_rows = sorted(rows, key=lambda row: row[timestamp_column])
    earliest = sorted_rows[: len(rows) // 10]
    remaining = sorted_rows[len(rows) // 10 :]
    random.Random(3).shuffle(remaining)
    return [remaining[0::3], remaining[1::3], remaining[2::3] + earliest]


@pytest.fixture
def topic(spark, awkward_data, tmp_path):
    return FolderTopic(
        spark,
        write_batch_files(
            tmp_path / "topic",
            split_out_of_order_batches(awkward_data["profile_messages"]),
        ),
        files_per_batch=1,
    )


@pytest.fixture
def survive(monkeypatch, topic):
    """Provide a runner that recreates a job after each injected crash, then returns a fresh, unused instance."""

    def run(job_factory, tables, stream=topic.stream):
        assert (
            run_with_crashes(
                monkeypatch, lambda: job_factory().catch_up(stream()), MIDDLE_BATCH
            )
            == tables
        )
        return job_factory()

    return run


def test_consumer_writes_all_three_tables_exactly_once(
    spark, awkward_data, tmp_path, survive, topic
):
    job = survive(
        lambda: Consumer(Stores(spark, tmp_path / "stores", "after_crashes"), KEY),
        tables=4,
    )
    tables = (job.stores.history, job.stores.analytics, job.stores.rejects)
    commits = [table.commits() for table in tables]
    job.catch_up(topic.stream())
    assert [table.commits() for table in tables] == commits
    assert job.counts == count_outcomes(awkward_data["profile_messages"])

    assert_same_rows(
        job.stores.history.read(), expected.ingest_history_stream(awkward_data)
    )
    assert_same_rows(
        job.stores.analytics.read().drop("doc_id"),
        expected.ingest_analytics_stream(awkward_data),
    )
    assert_same_rows(job.stores.rejects.read(), expected.route_rejects(awkward_data))
    assert_same_rows(
        spark.table("after_crashes.profile_history"),
        expected.ingest_history_stream(awkward_data),
    )


def count_outcomes(messages):
    outcome_by_reason = {None: "inserted", "missing_dob": "history_only"}
    return Counter(
        (
            outcome_by_reason.get(model.get_reject_reason(row["value"]), "rejected")
            for row in messages
        ),
        received=len(messages),
    )


def test_counts_use_observed_metrics_without_extra_spark_job(
    spark, awkward_data, tmp_path, topic, monkeypatch
):
    monkeypatch.setattr(Table, "read_commit", None)
    job = Consumer(Stores(spark, tmp_path / "stores"), KEY)
    job.catch_up(topic.stream())
    assert job.counts == count_outcomes(awkward_data["profile_messages"])
    assert Consumer(job.stores, KEY).counts == job.counts
    assert not spark.streams._jsqm.listListeners()


def test_counts_are_correct_after_lost_progress_event_and_noop_replay(
    spark, tmp_path, monkeypatch
):
    batches = [
        [make_message(1, profile()), make_message(2, None)],
        [make_message(3, profile(dob=None))],
        [make_message(4, profile())],
    ]
    source = FolderTopic(
        spark, write_batch_files(tmp_path / "topic", batches[:2]), files_per_batch=1
    )
    with monkeypatch.context() as patch:
        patch.setattr(IngestTotals, "observed", lambda _, validated_df: validated_df)
        Consumer(Stores(spark, tmp_path / "stores"), KEY).start(
            source.stream()
        ).awaitTermination()
    for name in ("1", ".1.crc"):
        (tmp_path / "stores" / "_checkpoint" / "commits" / name).unlink()

    write_batch_files(tmp_path / "topic", batches[2:])
    job = Consumer(Stores(spark, tmp_path / "stores"), KEY)
    job.catch_up(source.stream())
    assert job.counts == count_outcomes(sum(batches, []))


def test_recovery_drill_resumes_from_crashed_batch(
    spark, awkward_data, tmp_path, topic
):
    stores = Stores(spark, tmp_path / "stores")
    assert_same_rows(
        run_recovery_drill(topic, stores, KEY), expected.message_accounts(awkward_data)
    )
    assert [commit.label[-2:] for commit in stores.history.commits()] == [
        "-0",
        "-1",
        "-2",
    ]


def test_consumer_logs_counts_and_persists_no_sensitive_plaintext(
    spark, tmp_path, caplog
):
    source_path = write_batch_files(
        tmp_path / "topic",
        [[make_message(1, profile()), make_message(2, profile(cell=None))]],
    )
    stores = Stores(spark, tmp_path / "stores")
    with caplog.at_level(logging.INFO, "profilemill"):
        Consumer(stores, KEY).catch_up(FolderTopic(spark, source_path).stream())
    assert "1 of 2 messages written to both stores" in caplog.text
    files = [path for path in (tmp_path / "stores").rglob("*") if path.is_file()]
    file_contents = repr(
        [
            (
                pq.ParquetFile(path).read().to_pylist()
                if path.suffix == ".parquet"
                else path.read_bytes()
            )
            for path in files
        ]
    )
    assert "Tanav" in file_contents
    assert not [
        secret
        for secret in ("fake-", "Ada", "Elm Way", "ada@", "555-0", KEY.hex().upper())
        if secret in file_contents
    ]


def test_running_consumer_picks_up_new_messages(spark, tmp_path):
    source_path = write_batch_files(tmp_path / "topic", [[make_message(1, profile())]])
    stores = Stores(spark, tmp_path / "stores")
    query = Consumer(stores, KEY).start(
        FolderTopic(spark, source_path).stream(), every=timedelta(milliseconds=200)
    )
    try:
        query.processAllAvailable()
        write_batch_files(tmp_path / "next", [[make_message(2, profile(nat="XB"))]])
        (tmp_path / "next" / "0.parquet").rename(tmp_path / "topic" / "1.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(stores.history.read(), [make_history_row(2, nat="XB")])
    assert stores.totals() == {"inserted": 2, "rejected": 0}


def test_file_with_old_modification_time_is_consumed(spark, tmp_path):
    source_path = write_batch_files(tmp_path / "topic", [[make_message(1, profile())]])
    os.utime(tmp_path / "topic" / "0.parquet")
    job = Consumer(Stores(spark, tmp_path / "stores"), KEY)
    job.catch_up(FolderTopic(spark, source_path).stream())
    write_batch_files(tmp_path / "topic", [[make_message(2, profile())]])
    job.catch_up(FolderTopic(spark, source_path).stream())
    assert job.stores.totals() == {"inserted": 2, "rejected": 0}


def test_blocked_messages_are_not_written_to_stores(
    spark, awkward_data, tmp_path, survive
):
    tickets_df = read_table(spark, awkward_data.path, "subject_requests")
    job = survive(
        lambda: SuppressingConsumer(
            Stores(spark, tmp_path / "stores"), KEY, tickets_df
        ),
        tables=5,
    )
    expected_decisions = expected.stream_erasure_suppression(awkward_data)
    assert_same_rows(job.decisions(), expected_decisions)
    blocked_ids = {row["ingest_id"] for row in expected_decisions if row["blocked"]}
    allowed_messages = [
        row
        for row in awkward_data["profile_messages"]
        if row["ingest_id"] not in blocked_ids
    ]
    assert blocked_ids and job.counts == count_outcomes(allowed_messages)
    assert_same_rows(job.stores.history.read(), model.build_history(allowed_messages))
    assert_same_rows(
        job.stores.analytics.read().drop("doc_id"),
        model.build_documents(allowed_messages),
    )


def test_counts_exclude_blocked_messages_without_extra_spark_job(
    spark, tmp_path, monkeypatch
):
    erased_profile = profile(email="leaver@example.com")
    allowed_messages = [
        make_message(1, profile()),
        make_message(2, None),
        make_message(3, profile(dob=None)),
        make_message(4, profile(cell=None)),
    ]
    tickets_df = make_df(
        spark,
        [
            {
                "ticket_id": 7,
                "received_at": START,
                "kind": "erase",
                "email": erased_profile["email"],
            }
        ],
        TICKET,
    )
    source = FolderTopic(
        spark,
        write_batch_files(
            tmp_path / "topic",
            [[*allowed_messages[:3], make_message(8, erased_profile)]],
        ),
        files_per_batch=1,
    )
    job = SuppressingConsumer(Stores(spark, tmp_path / "stores"), KEY, tickets_df)
    with monkeypatch.context() as patch:
        patch.setattr(job.stores.rejects, "read_commit", None)
        job.catch_up(source.stream())
    assert job.counts == count_outcomes(allowed_messages[:3])

    write_batch_files(
        tmp_path / "topic", [[make_message(9, erased_profile)], allowed_messages[3:]]
    )
    job.catch_up(source.stream())
    assert job.counts == count_outcomes(allowed_messages)


def test_replayed_batch_is_not_reevaluated_against_newer_tickets(
    spark, tmp_path, monkeypatch
):
    source = FolderTopic(
        spark, write_batch_files(tmp_path / "topic", [[make_message(1, profile())]])
    )
    ticket = {
        "ticket_id": 7,
        "received_at": START,
        "kind": "erase",
        "email": profile()["email"],
    }
    tickets_per_run = iter([[], [], *[[ticket]] * 5])
    stores = Stores(spark, tmp_path / "stores")
    stores.claim_key(KEY)

    def consume():
        SuppressingConsumer(
            stores, KEY, make_df(spark, next(tickets_per_run), TICKET)
        ).catch_up(source.stream())

    assert run_with_crashes(monkeypatch, consume) == 6
    assert (stores.history.read().count(), stores.analytics.read().count()) == (1, 1)


def test_consumer_resumes_on_rekeyed_stores_without_erased_subjects(
    spark, tmp_path, monkeypatch
):
    rotation_ts = START + timedelta(hours=1)
    erased_profile = profile(email=" Leaver@example.com")
    retained_profile = profile()
    # The second message overwrites the first one's history row, leaving only its analytics document for erasure to find.
    before_rotation = [
        make_message(1, erased_profile),
        make_message(2, erased_profile),
        make_message(3, retained_profile),
        make_message(4, profile(cell=None)),
    ]
    after_rotation = [
        make_message(5, erased_profile, rotation_ts),
        make_message(6, retained_profile, rotation_ts),
    ]
    ticket = {
        "ticket_id": 7,
        "received_at": START,
        "kind": "erase",
        "email": "leaver@example.com",
    }
    tickets_df = make_df(spark, [ticket], TICKET)
    source = FolderTopic(
        spark, write_batch_files(tmp_path / "topic", [before_rotation])
    )
    old_stores = Stores(spark, tmp_path / "old")
    new_stores = Stores(spark, tmp_path / "new")

    Consumer(old_stores, KEY).catch_up(source.stream())
    assert (
        run_with_crashes(
            monkeypatch,
            lambda: erase_and_rekey_stores(
                old_stores, tickets_df, KEY, NEXT_KEY, new_stores
            ),
        )
        == 11
    )
    write_batch_files(tmp_path / "topic", [after_rotation])
    SuppressingConsumer(new_stores, NEXT_KEY, tickets_df).catch_up(source.stream())
    erase_and_rekey_stores(old_stores, tickets_df, KEY, NEXT_KEY, new_stores)

    assert_same_rows(
        message_outcomes(new_stores),
        expected.outcomes_after_key_rotation(
            before_rotation + after_rotation, [ticket], rotation_ts
        ),
    )
    assert sorted(row.doc_id for row in new_stores.analytics.read().collect()) == [3, 6]
    assert new_stores.rejects.read().count() == 1
    file_contents = repr(
        [
            pq.ParquetFile(path).read().to_pylist()
            for path in (tmp_path / "new").rglob("*.parquet")
        ]
    )
    secrets = [
        aes.encrypt(erased_profile["email"], NEXT_KEY),
        aes.encrypt(retained_profile["email"], KEY),
        "example.com",
    ]
    assert not [
        secret for secret in secrets if repr(secret).strip("b'\"") in file_contents
    ]


def test_erase_and_rekey_rejects_missing_key_same_target_and_incomplete_batch(
    spark, tmp_path, monkeypatch
):
    old_stores = Stores(spark, tmp_path / "old")
    new_stores = Stores(spark, tmp_path / "new")
    tickets_df = make_df(spark, [], TICKET)
    with pytest.raises(ValueError, match="key is needed"):
        erase_and_rekey_stores(old_stores, tickets_df, KEY, None, new_stores)
    with pytest.raises(ValueError, match="new stores"):
        erase_and_rekey_stores(old_stores, tickets_df, KEY, NEXT_KEY, old_stores)
    monkeypatch.setattr(old_stores, "write_analytics", None)
    with pytest.raises(StreamingQueryException):
        Consumer(old_stores, KEY).catch_up(
            FolderTopic(
                spark,
                write_batch_files(tmp_path / "topic", [[make_message(1, profile())]]),
            ).stream()
        )
    with pytest.raises(RuntimeError, match="within a batch"):
        erase_and_rekey_stores(old_stores, tickets_df, KEY, NEXT_KEY, new_stores)


def test_console_report_prints_every_row_after_every_batch(
    spark, awkward_data, tmp_path, survive, capsys
):
    job = survive(lambda: ConsoleReport(spark, tmp_path / "job"), tables=1)
    expected_rows = expected.stream_console_report(awkward_data)
    assert_same_rows(job.report.read(), expected_rows)
    _, *printed_reports = capsys.readouterr().out.split("last_arrival")
    assert len(printed_reports) == 3
    assert printed_reports[-1].count("\n|") == len(expected_rows) > 20


def test_ingest_counts(spark, awkward_data, tmp_path, survive):
    job = survive(lambda: IngestCounts(spark, tmp_path / "job"), tables=1)
    assert_same_rows(job.days.read(), expected.stream_ingest_counts(awkward_data))


def test_hourly_traffic(spark, awkward_data, tmp_path, survive):
    job = survive(lambda: HourlyTraffic(spark, tmp_path / "job"), tables=1)
    assert_same_rows(
        job.windows.read(), awkward_data.sql(monitoring_sql.HOURLY_TRAFFIC)
    )


def test_summary_reports(spark, awkward_data, tmp_path, survive):
    job = survive(lambda: SummaryReports(spark, tmp_path / "job"), tables=3)
    assert_same_rows(job.read(), expected.store_aggregate_reports(awkward_data))


def test_trending_domains(spark, awkward_data, tmp_path, survive):
    job = survive(lambda: TrendingDomains(spark, tmp_path / "job"), tables=1)
    assert_same_rows(
        job.rankings.read(), expected.stream_trending_domains(awkward_data)
    )


def test_trending_domains_counts_arbitrarily_late_messages(spark, tmp_path):
    batches = [
        [make_message(ingest_id, profile(), START + timedelta(days=days))]
        for ingest_id, days in enumerate([0, 99, 99, 0])
    ]
    job = TrendingDomains(spark, tmp_path / "job")
    job.catch_up(
        FolderTopic(
            spark, write_batch_files(tmp_path / "topic", batches), files_per_batch=1
        ).stream()
    )
    assert [row["message_count"] for row in collect_rows(job.rankings.read())] == [
        2
    ] * 8


def test_hourly_traffic_writes_only_updated_windows(spark, tmp_path):
    messages = [
        make_message(hour, profile(), START + timedelta(hours=hour))
        for hour in range(50)
    ]
    job = HourlyTraffic(spark, tmp_path / "job")
    job.catch_up(
        FolderTopic(
            spark,
            write_batch_files(tmp_path / "topic", [messages, messages[:1]]),
            files_per_batch=1,
        ).stream()
    )
    assert job.windows.read_commit(job.windows.commits()[-1].label).count() == 1
    assert sorted(row["on_time_count"] for row in collect_rows(job.windows.read())) == [
        1
    ] * 49 + [2]


def test_current_profiles(spark, awkward_data, tmp_path, survive):
    job = survive(lambda: CurrentProfiles(spark, tmp_path / "job", KEY), tables=1)
    assert_same_rows(
        job.profiles.read(), expected.stream_current_profiles(awkward_data)
    )


def test_new_and_returning(spark, awkward_data, tmp_path, survive):
    history_df = read_table(spark, awkward_data.path, "profile_history")
    job = survive(
        lambda: NewAndReturning(spark, tmp_path / "job", KEY, history_df), tables=1
    )
    assert_same_rows(job.days.read(), expected.stream_new_vs_returning(awkward_data))


def test_late_message_updates_email_first_seen_date(spark, empty_data, tmp_path):
    batches = [
        [make_message(days, profile(), START + timedelta(days=days))]
        for days in (5, 2, 9)
    ]
    job = NewAndReturning(
        spark,
        tmp_path / "job",
        KEY,
        read_table(spark, empty_data.path, "profile_history"),
    )
    job.catch_up(
        FolderTopic(
            spark, write_batch_files(tmp_path / "topic", batches), files_per_batch=1
        ).stream()
    )
    assert [
        (row.new_emails, row.returning_emails)
        for row in job.days.read().orderBy("day").collect()
    ] == [
        (1, 0),
        (0, 1),
        (0, 1),
    ]


def test_resend_deduplicator_preserves_all_message_columns(
    spark, awkward_data, tmp_path, survive
):
    job = survive(lambda: ResendDeduplicator(spark, tmp_path / "job"), tables=2)
    messages_by_id = {row["ingest_id"]: row for row in awkward_data["profile_messages"]}
    expected_rows = awkward_data.sql(monitoring_sql.DEDUPLICATED_MESSAGES)
    assert_same_rows(job.resend_counts(), expected_rows)
    assert_same_rows(
        job.kept.read(), [messages_by_id[row["ingest_id"]] for row in expected_rows]
    )


def test_email_bursts(spark, awkward_data, tmp_path, survive):
    job = survive(lambda: EmailBursts(spark, tmp_path / "job", KEY), tables=2)
    assert_same_rows(job.bursts.read(), expected.stream_email_bursts(awkward_data))


def test_compaction_between_batches_preserves_data(
    spark, awkward_data, tmp_path, topic
):
    job = ResendDeduplicator(spark, tmp_path / "job")
    job.commits_between_compactions = 2
    job.catch_up(topic.stream())
    expected_rows = awkward_data.sql(monitoring_sql.DEDUPLICATED_MESSAGES)
    assert job.kept.live_commits()[0].kind == SNAPSHOT
    assert_same_rows(job.resend_counts(), expected_rows)
    assert_same_rows(
        job.kept.read().select("ingest_id"),
        [select_fields(row, "ingest_id") for row in expected_rows],
    )


def test_store_lag_clears_alerts_when_late_documents_arrive(
    spark, awkward_data, tmp_path, survive
):
    history_path = write_batch_files(
        tmp_path / "history",
        split_out_of_order_batches(awkward_data["profile_history"]),
        HISTORY,
    )
    analytics_path = write_batch_files(
        tmp_path / "analytics",
        split_out_of_order_batches(awkward_data["profile_analytics"]),
        ANALYTICS,
    )

    def stream_writes():
        return union_store_writes(
            stream_parquet(spark, history_path, HISTORY, 1),
            stream_parquet(spark, analytics_path, ANALYTICS, 1),
        )

    job = survive(
        lambda: StoreLag(spark, tmp_path / "job"), tables=3, stream=stream_writes
    )
    expected_rows = awkward_data.sql(monitoring_sql.STORE_LAG)
    assert_same_rows(job.verdicts.read(), expected_rows)
    assert_same_rows(
        job.overdue.read(),
        [
            select_fields(row, *job.overdue.schema.names)
            for row in expected_rows
            if row["overdue"]
        ],
    )


def test_store_lag_is_unaffected_by_duplicate_writes_or_compaction(
    spark, awkward_data, tmp_path, monkeypatch
):
    stores = Stores(spark, tmp_path / "stores")
    history_df = read_table(spark, awkward_data.path, "profile_history")
    analytics_df = read_table(spark, awkward_data.path, "profile_analytics")
    job = StoreLag(spark, tmp_path / "job")

    assert (
        run_with_crashes(
            monkeypatch, lambda: bootstrap_stores(stores, history_df, analytics_df)
        )
        == 2
    )
    job.catch_up(union_store_writes(stores.history.stream(), stores.analytics.stream()))
    stores.history.replace(history_df)
    stores.analytics.replace(analytics_df)
    job.catch_up(union_store_writes(stores.history.stream(), stores.analytics.stream()))
    assert_same_rows(job.verdicts.read(), awkward_data.sql(monitoring_sql.STORE_LAG))
