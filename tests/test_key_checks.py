"""Tests that every job rejects a wrong encryption key before writing any data."""

import pytest

from profilemill.functions.crypto import WrongKeyError, key_check_value
from profilemill.operators.register import DataLocations
from profilemill.plans import loading, privacy, upkeep
from profilemill.queries.sample import KEY, NEXT_KEY, PURPOSES
from profilemill.schemas import HISTORY, HISTORY_STORE
from profilemill.sources import key_checks
from profilemill.sources.connectors import open_connector
from profilemill.sources.dataset import read_table, stream_table
from profilemill.sources.stores import Stores
from profilemill.streaming.consumer import Consumer
from tests.support.awkward import make_history_row
from tests.support.data import make_df
from tests.support.databases import FakeDatabaseServer

THIRD_KEY = bytes(range(32, 64))


def test_key_check_values_differ_between_keys():
    assert (
        len({key_check_value(key) for key in (KEY, NEXT_KEY, THIRD_KEY, KEY + KEY)})
        == 4
    )
    assert key_check_value(bytes(16)) != key_check_value(bytes(32))


@pytest.mark.parametrize("in_folder", [True, False])
def test_verify_key_uses_latest_check_value_without_scanning_rows(
    spark, tmp_path, monkeypatch, in_folder
):
    store = (
        open_connector(str(tmp_path / "history"))
        if in_folder
        else FakeDatabaseServer().connector("history")
    )
    store.write(make_df(spark, [make_history_row(1)], HISTORY))
    stores = [(store, HISTORY_STORE)]
    with pytest.raises(WrongKeyError, match="reads 0 of its 1 rows"):
        key_checks.claim_key(spark, stores, NEXT_KEY)
    key_checks.claim_key(spark, stores, KEY)

    monkeypatch.setattr(key_checks, "require_readable", None)
    for correct_key, wrong_key in ((KEY, NEXT_KEY), (NEXT_KEY, KEY), (KEY, NEXT_KEY)):
        key_checks.record_key_check(spark, store, correct_key)
        key_checks.verify_key(spark, stores, correct_key)
        with pytest.raises(
            WrongKeyError, match=f"under the key {key_check_value(correct_key)}"
        ):
            key_checks.verify_key(spark, stores, wrong_key)
    assert store.scan(spark, HISTORY_STORE).count() == 1


@pytest.mark.parametrize("is_recorded", [False, True])
def test_jobs_fail_before_writing_when_key_decrypts_few_rows(
    spark, awkward_data, tmp_path, is_recorded
):
    table_names = (
        "profile_messages",
        "raw_profiles",
        "profile_history",
        "profile_analytics",
        "subject_requests",
    )
    messages_df, archive_df, history_df, analytics_df, requests_df = (
        read_table(spark, awkward_data.path, name) for name in table_names
    )
    stores = Stores(spark, tmp_path / "stores")
    target = Stores(spark, tmp_path / "target")
    loading.bootstrap_stores(stores, history_df, analytics_df)
    if is_recorded:
        stores.claim_key(KEY)
    jobs = [
        lambda key: Consumer(stores, key).catch_up(
            stream_table(spark, awkward_data.path, "profile_messages")
        ),
        lambda key: loading.backfill_json_files(str(tmp_path), stores, key),
        lambda key: loading.upsert_history(messages_df, stores, key),
        lambda key: upkeep.repair_analytics(history_df, stores, key),
        lambda key: privacy.erase_and_rekey_stores(
            stores, requests_df, key, THIRD_KEY, target
        ),
        lambda key: privacy.rotate_stores(
            history_df, analytics_df, key, THIRD_KEY, target, "first"
        ),
        lambda key: privacy.erase_subjects(
            requests_df, history_df, analytics_df, archive_df, key, target
        ),
        lambda key: privacy.export_access_requests(
            requests_df, history_df, key, target.root
        ),
        lambda key: privacy.compile_register(
            DataLocations(messages_df, archive_df, history_df, analytics_df),
            PURPOSES,
            key,
            target.root,
        ),
    ]
    files_before = set(tmp_path.rglob("*"))
    for job in jobs:
        with pytest.raises(WrongKeyError):
            job(NEXT_KEY)
    assert set(tmp_path.rglob("*")) == files_before


def test_in_place_key_rotation_updates_check_value(spark, tmp_path):
    stores = Stores(spark, tmp_path)
    stores.claim_key(KEY)
    stores.write_history(make_df(spark, [make_history_row(1)], HISTORY))
    privacy.rotate_stores(
        stores.history.read(), stores.analytics.read(), KEY, NEXT_KEY, stores, "first"
    )
    with pytest.raises(WrongKeyError):
        privacy.rotate_stores(
            stores.history.read(),
            stores.analytics.read(),
            KEY,
            THIRD_KEY,
            stores,
            "first",
        )
    with pytest.raises(WrongKeyError):
        stores.verify_key(KEY)
    stores.verify_key(NEXT_KEY)
