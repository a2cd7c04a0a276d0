"""Tests comparing JSON parsing, encryption and record linkage queries with brute-force Python on the same rows."""

import pytest

from profilemill.functions.crypto import decrypt_randomized
from profilemill.queries import (
    consistency,
    consumer,
    identity,
    monitoring,
    privacy,
    producer,
    quality,
    reports,
)
from profilemill.queries.sample import KEY
from tests.support import aes, expected, model
from tests.support.data import assert_same_rows, collect_rows

QUERIES = [
    producer.fetch_with_retry,
    producer.api_session_totals,
    producer.api_to_dashboard,
    consumer.parse_profile_messages,
    consumer.route_rejects,
    consumer.ingest_history_stream,
    consumer.ingest_analytics_stream,
    consumer.history_upsert,
    consumer.current_profiles_merge,
    consumer.stream_current_profiles,
    consumer.stream_erasure_suppression,
    quality.schema_drift_report,
    reports.top_email_domains,
    consistency.store_content_audit,
    consistency.repair_analytics,
    privacy.decrypt_history,
    privacy.rotate_encryption_key,
    privacy.encryption_audit,
    privacy.subject_access_export,
    privacy.subject_erasure,
    monitoring.store_aggregate_reports,
    monitoring.stream_console_report,
    monitoring.stream_ingest_counts,
    monitoring.stream_trending_domains,
    monitoring.stream_email_bursts,
    monitoring.stream_new_vs_returning,
    identity.identity_clusters,
    identity.golden_profiles,
    identity.erasure_linked_accounts,
    identity.near_duplicate_profiles,
    consistency.database_upkeep,
    consumer.redrive_rejects,
    privacy.personal_data_register,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_brute_force(spark, data, query):
    assert_same_rows(query(spark, data.path), getattr(expected, query.__name__)(data))


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_edge_case_data_yields_nontrivial_expected_results(awkward_data, query):
    assert len(getattr(expected, query.__name__)(awkward_data)) >= 3


def test_published_messages_parse_to_first_api_result(spark, data):
    published_rows = [
        row | {"value": model.parse_strict_json(row["value"])}
        for row in collect_rows(producer.publish_profiles(spark, data.path))
    ]
    expected_rows = expected.publish_profiles(data)
    assert sorted(published_rows, key=lambda row: row["response_id"]) == sorted(
        expected_rows, key=lambda row: row["response_id"]
    )


def test_encoded_messages_round_trip(spark, data):
    def count_nulls(value):
        return (
            sum(map(count_nulls, value.values()))
            if isinstance(value, dict)
            else int(value is None)
        )

    messages = collect_rows(producer.encode_profile_messages(spark, data.path))
    records = expected.archived_profiles(data)
    assert len(messages) == len(records)
    assert {
        row["ingest_id"]: model.parse_strict_json(row["value"]) for row in messages
    } == records
    assert all(
        row["null_count"] == count_nulls(records[row["ingest_id"]])
        and b"\n" not in row["value"]
        for row in messages
    )


def test_randomized_columns_decrypt_and_use_unique_nonces(spark, data):
    field_paths = {
        "phone": "phone",
        "cell": "cell",
        "id_value": "id.value",
        "picture_thumbnail": "picture.thumbnail",
    }
    encrypted_df = privacy.protect_columns_randomized(spark, data.path)
    rows = collect_rows(
        encrypted_df.withColumns(
            {
                f"clear_{name}": decrypt_randomized(encrypted_df[name], KEY)
                for name in field_paths
            }
        )
    )
    records = expected.archived_profiles(data)
    assert sorted(row["ingest_id"] for row in rows) == sorted(records)
    nonces = []
    for row in rows:
        record = records[row["ingest_id"]]
        assert (row["email"], row["nat"]) == (
            aes.encrypt(record["email"], KEY),
            record["nat"],
        )
        for name, path in field_paths.items():
            plaintext = model.get_nested_value(record, path)
            assert row[f"clear_{name}"] == plaintext
            if plaintext is None:
                assert row[name] is None
            else:
                assert len(row[name]) == len(plaintext.encode()) + 28
                nonces.append(row[name][:12])
    assert len(set(nonces)) == len(nonces)
