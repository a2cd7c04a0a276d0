"""End-to-end tests that chain CLI commands into typical operator workflows."""

import json

import pytest

from profilemill.cli import main
from profilemill.queries.sample import (
    MOST_FREQUENT_EMAIL,
    KEY,
    NEXT_KEY,
    PURPOSES,
    START_OF_2024,
)
from profilemill.schemas import ANALYTICS_STORE, HISTORY_STORE
from profilemill.sources.connectors import open_connector
from profilemill.sources.dataset import TABLES, table_path
from profilemill.sources.stores import Stores
from profilemill.sources.tables import Table
from tests.support import aes, expected, model
from tests.support.awkward import profile
from tests.support.data import assert_same_rows, collect_rows
from tests.test_streaming import write_batch_files


@pytest.fixture
def run(spark, awkward_data, tmp_path):
    """Return a CLI runner that expands ``{name}`` to an input table or key file and ``{tmp}`` to a temp directory."""
    paths = {name: table_path(awkward_data.path, name) for name in TABLES} | {
        "tmp": tmp_path,
        "data": awkward_data.path,
    }
    for name, key in (("key", KEY), ("next_key", NEXT_KEY)):
        paths[name] = tmp_path / name
        paths[name].write_text(key.hex() + "\n")
    return lambda command: main([arg.format(**paths) for arg in command.split()], spark)


def test_publish_consume_and_dashboard(spark, awkward_data, run, tmp_path):
    run("publish --responses {api_responses} --topic {tmp}/topic")
    run(
        "consume --topic {tmp}/topic --stores {tmp}/stores --key {key} --namespace by_command"
    )
    run("dashboard --analytics {tmp}/stores/profile_analytics --target {tmp}/charts")
    assert_same_rows(
        Table(spark, tmp_path / "charts" / "nationality").read().drop("share"),
        expected.api_to_dashboard(awkward_data),
    )

    document_count = spark.table("by_command.profile_analytics").count()
    run(
        "chain --responses {api_responses} --topic {tmp}/topic --stores {tmp}/stores --key {key} --target {tmp}/charts"
    )
    run("watch-lag --stores {tmp}/stores --target {tmp}/lag")
    assert Stores(spark, tmp_path / "stores").totals()["inserted"] == document_count
    assert Table(spark, tmp_path / "lag" / "overdue").read().isEmpty()
    assert not Table(spark, tmp_path / "lag" / "verdicts").read().isEmpty()


def test_poll_logs_requests_with_no_response(spark, run, tmp_path):
    run(
        "poll --url file://{tmp}/no-such-file --requests 2 --first-request 10 --wait 0 --target {tmp}/log"
    )
    assert {
        tuple(row)
        for row in Table(spark, tmp_path / "log")
        .read()
        .groupBy("request_id", "status")
        .count()
        .collect()
    } == {(10, None, 7), (11, None, 7)}


def test_producer_resumes_from_next_request_id(spark, run, tmp_path):
    for _ in range(2):
        run(
            "produce --url file://{tmp}/no-such-file --requests 3 --wait 0 --topic {tmp}/topic --target {tmp}/producer"
        )
    attempt_counts_df = (
        Table(spark, tmp_path / "producer" / "responses")
        .read()
        .groupBy("request_id")
        .count()
    )
    assert dict(attempt_counts_df.collect()) == dict.fromkeys(range(6), 7)


def test_lookup_requires_new_key_after_in_place_key_rotation(spark, run, tmp_path):
    store_args = "--history {tmp}/stores/profile_history --analytics {tmp}/stores/profile_analytics"
    lookup_cmd = (
        "lookup --history {tmp}/stores/profile_history --email " + MOST_FREQUENT_EMAIL
    )
    run(
        "adopt --history {profile_history} --analytics {profile_analytics} --stores {tmp}/stores"
    )
    run(
        "rekey "
        + store_args
        + " --quarantine {tmp}/quarantine --key {key} --new-key {next_key}"
    )
    with pytest.raises(SystemExit, match="wrong key"):
        run(lookup_cmd + " --key {key}")
    run(lookup_cmd + " --key {next_key} --target {tmp}/found")
    assert {
        bytes(row.email)
        for row in spark.read.parquet(str(tmp_path / "found")).select("email").collect()
    } == {aes.encrypt(MOST_FREQUENT_EMAIL, NEXT_KEY)}


def test_maintenance_commands_on_adopted_stores(spark, run, tmp_path):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "one.jsonl").write_text(json.dumps(profile(nat="backfilled")))
    store_args = "--stores {tmp}/stores --namespace kept_up"
    run(
        "adopt --history {profile_history} --analytics {profile_analytics} "
        + store_args
    )
    run("backfill --files {tmp}/lines --key {key} " + store_args)
    run("upsert --topic {profile_messages} --key {key} " + store_args)
    run("purge --cutoff 2024-01-01 " + store_args)
    run("repair --key {key} " + store_args)
    run("dedupe " + store_args)
    run("refresh-ages --as-of 2030-06-01 " + store_args)
    run("compact " + store_args)
    assert (
        spark.sql("SELECT age FROM kept_up.profile_analytics WHERE nat = 'backfilled'")
        .first()
        .age
        == 40
    )
    history_sql = "SELECT ingest_id FROM kept_up.profile_history WHERE dob_date IS NOT NULL AND ingest_id IS NOT NULL"
    assert spark.sql(
        f"{history_sql} EXCEPT SELECT ingest_id FROM kept_up.profile_analytics"
    ).isEmpty()


def test_subject_requests_and_key_rotation(spark, awkward_data, run, tmp_path):
    ticket_id = model.first_ticket_by_subject(
        awkward_data["subject_requests"], "access"
    )[MOST_FREQUENT_EMAIL]
    run(
        "export-access --tickets {subject_requests} --history {profile_history} --key {key} --target {tmp}/export"
    )
    run(f"hand-out --export {{tmp}}/export --ticket {ticket_id} --target {{tmp}}/one")
    assert [
        row[0]
        for row in spark.read.json(str(tmp_path / "one"))
        .select("subject_email")
        .distinct()
        .collect()
    ] == [MOST_FREQUENT_EMAIL]

    table_args = (
        "--history {profile_history} --analytics {profile_analytics} --key {key}"
    )
    run(
        "erase --tickets {subject_requests} --archive {raw_profiles} --target {tmp}/erased "
        + table_args
    )
    assert_same_rows(
        Table(spark, tmp_path / "erased" / "erasure_receipts").read(),
        expected.subject_erasure(awkward_data),
    )
    run(
        "rotate-key --new-key {next_key} --run-id one --target {tmp}/rotated "
        + table_args
    )
    assert not Stores(spark, tmp_path / "rotated").history.read().isEmpty()


def test_monitors_report_missing_required_options(spark, awkward_data, run, tmp_path):
    run("replay --archive {raw_profiles} --topic {tmp}/topic")
    with pytest.raises(SystemExit, match="needs --history and --key"):
        run("watch --monitor new-users --topic {tmp}/topic --target {tmp}/job")
    run("watch --monitor counts --topic {tmp}/topic --target {tmp}/job")
    daily_counts = Table(spark, tmp_path / "job" / "ingest_counts").read().collect()
    assert sum(row.received for row in daily_counts) == len(
        expected.archived_profiles(awkward_data)
    )


def test_named_queries_are_listed_and_run(spark, awkward_data, run, tmp_path, capsys):
    run("list")
    assert "top_email_domains" in capsys.readouterr().out
    run(
        "query --name top_email_domains --data {data} --key {key} --target {tmp}/result"
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        expected.top_email_domains(awkward_data),
    )


def test_missing_key_file_is_usage_error(run, capsys):
    with pytest.raises(SystemExit):
        run("consume --topic t --stores s --key {tmp}/absent")
    assert "cannot read a hexadecimal key" in capsys.readouterr().err


def test_query_never_falls_back_to_sample_key(run):
    with pytest.raises(SystemExit, match="needs --key$"):
        run("query --name decrypt_history --data {data}")
    with pytest.raises(SystemExit, match="needs --new-key$"):
        run("query --name rotate_encryption_key --data {data} --key {key}")


def test_lookup_by_email_and_time(spark, awkward_data, run, tmp_path):
    user_rows = [
        row
        for row in awkward_data["profile_history"]
        if row["email"] == aes.encrypt(MOST_FREQUENT_EMAIL, KEY)
    ]
    lookup_cmd = f"lookup --history {{profile_history}} --email {MOST_FREQUENT_EMAIL} --key {{key}}"
    run(lookup_cmd + " --target {tmp}/all")
    run(lookup_cmd + " --start 2024-01-01 --target {tmp}/new")
    assert_same_rows(spark.read.parquet(str(tmp_path / "all")), user_rows)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "new")),
        [row for row in user_rows if row["insertion_timestamp"] >= START_OF_2024],
    )


def test_upkeep_reconcile_and_renew_commands(spark, run, tmp_path):
    run(
        "adopt --history {profile_history} --analytics {profile_analytics} --stores {tmp}/stores"
    )
    store_args = "--history {tmp}/stores/profile_history --analytics {tmp}/stores/profile_analytics"
    maintenance_args = "--tickets {subject_requests} --key {key} --cutoff 2024-01-01 --as-of 2024-12-31"
    run(
        f"upkeep {store_args} {maintenance_args} --reports {{tmp}}/reports --staging {{tmp}}/staging"
    )
    run(f"reconcile {store_args} --target {{tmp}}/differences")
    assert (
        spark.read.parquet(str(tmp_path / "differences")).count()
        == Table(spark, tmp_path / "reports" / "differences").read().count()
    )
    run(
        "renew --stores {tmp}/stores --key {key} --new-key {next_key} --target {tmp}/renewed"
    )
    assert not Stores(spark, tmp_path / "renewed").history.read().isEmpty()


def test_migrate_latest_and_register_commands(spark, awkward_data, run, tmp_path):
    store_args = "--history {tmp}/history --analytics {tmp}/analytics"
    migrate_cmd = (
        "migrate --history {profile_history} --analytics {profile_analytics} "
        + store_args.replace("--", "--new-")
    )
    with pytest.raises(SystemExit, match="wrong key"):
        run(migrate_cmd + " --key {next_key}")
    run(migrate_cmd + " --key {key}")
    run("lay-out --history {tmp}/history --by email --target {tmp}/buckets")
    run("latest --history {tmp}/buckets --target {tmp}/latest")
    assert spark.read.parquet(str(tmp_path / "latest")).count() == len(
        model.latest_per_email(awkward_data["profile_history"])
    )

    (tmp_path / "purposes.json").write_text(json.dumps(PURPOSES | {"topic": " "}))
    register_cmd = "register --topic {profile_messages} --archive {raw_profiles} --purposes {tmp}/purposes.json --key {key}"
    with pytest.raises(ValueError, match="purpose is needed for topic"):
        run(f"{register_cmd} {store_args} --reports {{tmp}}/reports")
    (tmp_path / "purposes.json").write_text(json.dumps(PURPOSES))
    run(f"{register_cmd} {store_args} --reports {{tmp}}/reports")
    register_df = Table(spark, tmp_path / "reports" / "personal_data_register").read()
    assert register_df.count() == len(expected.personal_data_register(awkward_data))


def test_consumer_resumes_after_redrive(spark, awkward_data, run, tmp_path):
    consume_cmd = "consume --topic {profile_messages} --stores {tmp} --key {key} --namespace redriven"
    table_args = "--history {tmp}/profile_history --analytics {tmp}/profile_analytics --rejects {tmp}/rejects"
    for command in (
        consume_cmd,
        "redrive --topic {profile_messages} --key {key} " + table_args,
        consume_cmd,
    ):
        run(command)
    document_count = sum(
        row["analytics_rows"] for row in expected.redrive_rejects(awkward_data)
    )
    assert spark.table("redriven.profile_analytics").count() == document_count
    assert (
        spark.table("redriven.rejects").count()
        == len(awkward_data["profile_messages"]) - document_count
    )


def test_record_writes_publishable_response_log(spark, run, tmp_path):
    for _ in range(2):
        run(
            "record --url file://{tmp}/no-such-file --rate 5 --wait 0 --workers 1 --target {tmp}/log"
        )
    run("settle --responses {tmp}/log/rows --target {tmp}/settled")
    assert {
        row.outcome
        for row in Table(spark, tmp_path / "settled" / "outcomes").read().collect()
    } == {"gave_up"}


def test_ingest_into_databases_and_sync_replicas_after_erasure(
    spark, awkward_data, run, tmp_path
):
    store_args = "--history {tmp}/history --analytics {tmp}/analytics --key {key}"
    sync_cmd = f"sync {store_args} --history-copy {{tmp}}/history_copy --analytics-copy {{tmp}}/analytics_copy"

    def read_store(store_spec, suffix=""):
        return collect_rows(
            open_connector(f"{tmp_path}/{store_spec.name}{suffix}").scan(
                spark, store_spec
            )
        )

    write_batch_files(tmp_path / "topic", [awkward_data["profile_messages"]])
    run(
        f"ingest {store_args} --topic {{tmp}}/topic --reports {{tmp}}/reports --checkpoint {{tmp}}/job"
    )
    run(sync_cmd)
    assert_same_rows(
        read_store(HISTORY_STORE, "_copy"), expected.ingest_history_stream(awkward_data)
    )

    date_args = "--cutoff 2000-01-01 --as-of 2030-01-01"
    run(
        f"upkeep {store_args} {date_args} --reports {{tmp}}/reports --tickets {{subject_requests}} --staging {{tmp}}/staging"
    )
    with pytest.raises(SystemExit, match="would lose"):
        run(f"{sync_cmd} --max-deleted 0")
    run(f"{sync_cmd} --max-deleted 1")
    for store_spec in (HISTORY_STORE, ANALYTICS_STORE):
        assert_same_rows(read_store(store_spec, "_copy"), read_store(store_spec))
