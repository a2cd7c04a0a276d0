"""Compare individual encryption and nested JSON steps against a pure Python reference implementation."""

import pytest

from profilemill.queries import steps
from profilemill.queries.sample import KEY
from profilemill.schemas import HISTORY_ENCRYPTED_COLUMNS, PROFILE
from tests.support import aes, expected, model
from tests.support.data import assert_same_rows, select_fields, collect_rows


def curated(data):
    return model.all_versions(
        [
            row
            for row in data["raw_profiles"]
            if None not in (row["email"], row["phone"], row["cell"])
        ]
    )


def parse_messages(data):
    return [
        (
            select_fields(row, "ingest_id"),
            model.coerce_to_type(model.parse_strict_json(row["value"])),
        )
        for row in data["profile_messages"]
    ]


def encrypt_emails(rows, id_column):
    return [
        {id_column: row[id_column], "email": aes.encrypt(row["email"], KEY)}
        for row in rows
    ]


EXPECTED = {
    steps.parse_profile: lambda data: [
        row | {"profile": profile} for row, profile in parse_messages(data)
    ],
    steps.expand_profile: lambda data: [
        row | select_fields(profile or {}, *PROFILE.names)
        for row, profile in parse_messages(data)
    ],
    steps.encrypt: lambda data: encrypt_emails(data["raw_profiles"], "ingest_id"),
    steps.encryptor: lambda data: encrypt_emails(data["subject_requests"], "ticket_id"),
    steps.reencrypt: lambda data: [
        select_fields(
            row | model.build_document(row),
            "email",
            "insertion_timestamp",
            "complete_name",
            "complete_address",
        )
        for row in data["profile_history"]
    ],
    steps.protect_columns: lambda data: [
        select_fields(row, "ingest_id", *HISTORY_ENCRYPTED_COLUMNS)
        for row in model.all_versions(data["raw_profiles"])
    ],
    steps.curate_profiles: curated,
    steps.curate_stream: lambda data: model.all_versions(
        model.accepted_profiles(data["profile_messages"])
    ),
    steps.project_analytics: lambda data: [
        model.build_document(row) for row in data["profile_history"] if row["dob_date"]
    ],
    steps.write_history: expected.backfilled_history,
    steps.write_analytics: lambda data: [
        model.build_document(row) for row in curated(data) if row["dob_date"]
    ],
}


@pytest.mark.parametrize("step", EXPECTED, ids=lambda step: step.__name__)
def test_step_matches_python_reference(spark, awkward_data, step):
    assert_same_rows(step(spark, awkward_data.path), EXPECTED[step](awkward_data))


def test_first_result_preserves_entire_element(spark, awkward_data):
    results = {
        row["response_id"]: row["result"] and model.parse_strict_json(row["result"])
        for row in collect_rows(steps.first_result(spark, awkward_data.path))
    }
    assert results == {
        row["response_id"]: model.first_result(row | {"status": 200})
        for row in awkward_data["api_responses"]
    }


def test_encoded_profiles_round_trip(spark, awkward_data):
    encoded_rows = collect_rows(steps.encode_message(spark, awkward_data.path))
    assert {
        row["ingest_id"]: model.parse_strict_json(row["value"]) for row in encoded_rows
    } == expected.archived_profiles(awkward_data)
