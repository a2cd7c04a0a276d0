"""Compare SQL-expressible queries against DuckDB results over the same tables."""

import pytest

from profilemill.queries import (
    consistency,
    consistency_sql,
    consumer,
    consumer_sql,
    estimates,
    estimates_sql,
    history,
    history_sql,
    monitoring,
    monitoring_sql,
    privacy,
    privacy_sql,
    producer,
    producer_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    steps,
    steps_sql,
)
from tests.support import awkward
from tests.support.data import DataFolder, assert_same_rows

TYPED_INPUT_QUERIES = {
    quality.validate_ages: quality_sql.AGE_VALIDATION_RESULTS,
    quality.field_completeness: quality_sql.FIELD_COMPLETENESS,
    quality.topic_offset_audit: quality_sql.OFFSET_AUDIT,
    reports.dashboard_refresh: reports_sql.CHART_SERIES,
    reports.users_by_nationality: reports_sql.USERS_BY_NATIONALITY,
    reports.age_by_gender: reports_sql.AGE_BY_GENDER,
    reports.registration_age_density: reports_sql.REGISTRATION_AGE_DENSITY,
    reports.age_statistics: reports_sql.AGE_STATISTICS,
    reports.birth_date_hierarchy: reports_sql.BIRTH_DATE_HIERARCHY,
    reports.demographic_cube: reports_sql.DEMOGRAPHIC_CUBE,
    reports.users_by_email_domain: reports_sql.USERS_BY_EMAIL_DOMAIN,
    reports.people_by_nationality: reports_sql.PEOPLE_BY_NATIONALITY,
    reports.registration_growth: reports_sql.REGISTRATION_GROWTH,
    history.lookup_by_email: history_sql.VERSIONS_BY_EMAIL,
    history.history_by_insertion_time: history_sql.MARCH_HISTORY_ROWS,
    history.latest_profiles: history_sql.LATEST_VERSIONS,
    history.order_history: history_sql.NUMBERED_VERSIONS,
    history.history_as_of: history_sql.PROFILES_AS_OF,
    history.history_validity_periods: history_sql.VALIDITY_PERIODS,
    history.history_field_changes: history_sql.FIELD_CHANGES,
    history.retention_purge: history_sql.RETAINED_VERSIONS,
    consistency.reconcile_stores: consistency_sql.RECONCILIATION,
    consistency.dedupe_analytics: consistency_sql.DEDUPLICATED_DOCUMENTS,
    consistency.refresh_ages: consistency_sql.CHANGED_AGES,
    privacy.reidentification_risk: privacy_sql.REIDENTIFICATION_RISK,
    privacy.anonymized_release: privacy_sql.ANONYMIZED_RELEASE,
    monitoring.stream_hourly_windows: monitoring_sql.HOURLY_TRAFFIC,
    monitoring.stream_drop_resends: monitoring_sql.DEDUPLICATED_MESSAGES,
    monitoring.stream_store_lag: monitoring_sql.STORE_LAG,
    estimates.registration_age_trend: estimates_sql.REGISTRATION_AGE_TREND,
    steps.filter_ok_responses: steps_sql.OK_RESPONSES,
    steps.read_profile_stream: steps_sql.MESSAGES,
    steps.decode_message: steps_sql.MESSAGE_TEXTS,
    steps.admit_history: steps_sql.ACCEPTED_CONTACTS,
    steps.cast_to_string: steps_sql.STREET_NUMBERS,
    steps.full_name: steps_sql.FULL_NAMES,
    steps.full_address: steps_sql.FULL_ADDRESSES,
    steps.email_domain: steps_sql.EMAIL_DOMAINS,
    steps.parse_iso_timestamp: steps_sql.PARSED_DATES,
    steps.date_parts: steps_sql.BIRTH_DATE_PARTS,
    steps.calendar_age: steps_sql.CALENDAR_AGES,
    steps.validate_age: steps_sql.AGE_MATCHES,
    steps.insertion_time: steps_sql.INSERTION_TIMES,
    steps.extract_fields: steps_sql.PLAINTEXT_HISTORY_ROWS,
    steps.admit_analytics: steps_sql.ANALYTICS_ELIGIBLE_ROWS,
    steps.ensure_tables: steps_sql.STORE_ROW_COUNTS,
    steps.filter_by_insertion_time: steps_sql.JANUARY_TO_AUGUST_ROWS,
    steps.scan_analytics: steps_sql.DOCUMENTS,
    steps.coerce_timestamps: steps_sql.DOCUMENT_DATES,
    steps.registration_age_points: steps_sql.REGISTRATION_POINTS,
    steps.average_age: steps_sql.AVERAGE_AGE,
    steps.rank_nationalities: steps_sql.NATIONALITY_BARS,
    steps.write_reports: steps_sql.COMBINED_SUMMARIES,
}

JSON_INPUT_QUERIES = {
    producer.api_session_totals: producer_sql.SESSION_TOTALS,
    producer.fetch_with_retry: producer_sql.RETRY_OUTCOMES,
    consumer.route_rejects: consumer_sql.REJECTS,
    consumer.stream_erasure_suppression: consumer_sql.ERASURE_DECISIONS,
    monitoring.store_aggregate_reports: monitoring_sql.SUMMARY_REPORTS,
    monitoring.stream_console_report: monitoring_sql.USERS_BY_NATIONALITY_AND_GENDER,
    monitoring.stream_ingest_counts: monitoring_sql.DAILY_INGEST_COUNTS,
    monitoring.stream_trending_domains: monitoring_sql.TRENDING_DOMAINS,
    consumer.ingest_into_databases: consumer_sql.ROWS_IN_DATABASES,
    steps.fan_out: steps_sql.MESSAGE_RECONCILIATION,
    steps.ingest_counts: steps_sql.INGEST_COUNTS,
}


@pytest.fixture(scope="module")
def plain_json_data(tmp_path_factory):
    """Edge-case data excluding JSON that DuckDB parses leniently, which the brute-force tests cover."""
    return DataFolder.write(
        tmp_path_factory.mktemp("plain_json"),
        awkward.tables(seed=11, tricky_json=False),
    )


@pytest.mark.parametrize("query", TYPED_INPUT_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, data, query):
    assert_same_rows(query(spark, data.path), data.sql(TYPED_INPUT_QUERIES[query]))


@pytest.mark.parametrize("query", JSON_INPUT_QUERIES, ids=lambda query: query.__name__)
def test_json_query_matches_sql(spark, plain_json_data, query):
    assert_same_rows(
        query(spark, plain_json_data.path),
        plain_json_data.sql(JSON_INPUT_QUERIES[query]),
    )


def test_reference_sql_returns_rows_for_edge_case_data(awkward_data):
    assert all(
        awkward_data.sql(statement) for statement in TYPED_INPUT_QUERIES.values()
    )


def test_redrive_matches_sql_excluding_encrypted_name(spark, plain_json_data):
    expected_rows = plain_json_data.sql(consumer_sql.MESSAGES_AFTER_REDRIVE)
    assert any(row["outcome"] == "recovered" for row in expected_rows)
    assert_same_rows(
        consumer.redrive_rejects(spark, plain_json_data.path).drop("complete_name"),
        expected_rows,
    )


def test_personal_data_register_matches_sql_for_archive(spark, plain_json_data):
    archive_df = privacy.personal_data_register(spark, plain_json_data.path).where(
        "place = 'archive'"
    )
    metrics_df = archive_df.drop("place", "protection", "processing_purpose")
    assert_same_rows(
        metrics_df, plain_json_data.sql(privacy_sql.ARCHIVED_PERSONAL_FIELDS)
    )
