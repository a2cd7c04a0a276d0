"""Tests for in-place database key rotation. All profiles and corrupt values are synthetic."""

from collections import Counter

import pytest

from profilemill.functions.crypto import WrongKeyError
from profilemill.plans import databases
from profilemill.plans.rekeying import rekey_databases
from profilemill.queries.sample import END_OF_2024, KEY, NEXT_KEY, START_OF_2024
from profilemill.schemas import ANALYTICS_STORE, HISTORY_STORE, TICKET
from profilemill.sources.key_checks import verify_key
from tests.support import aes, model
from tests.support.awkward import make_history_row
from tests.support.crashes import Crash, run_with_write_failures
from tests.support.data import assert_same_rows, make_df
from tests.support.databases import FakeDatabaseServer

STORE_SPECS = (HISTORY_STORE, ANALYTICS_STORE)
THIRD_KEY = bytes(range(32, 64))


class RekeyingHarness:
    def __init__(self, spark, history=(), analytics=()):
        self.spark = spark
        self.server = FakeDatabaseServer()
        self.aside = FakeDatabaseServer()
        self.stores = self.server.connector("history", history), self.server.connector(
            "analytics", analytics
        )

    def rekey(self, old_key=KEY, new_key=NEXT_KEY):
        return rekey_databases(
            self.spark,
            *self.stores,
            self.aside.connector("quarantine"),
            old_key,
            new_key,
        )

    def verify(self, key):
        verify_key(self.spark, zip(self.stores, STORE_SPECS), key)

    def crash(self, job, before):
        def fail_before(*operation):
            if operation == before:
                raise Crash

        with pytest.MonkeyPatch.context() as patch, pytest.raises(Crash):
            patch.setattr(self.server, "fail_before", fail_before)
            job()


def expected_rekeyed_row(row, spec):
    """Return the row re-encrypted with NEXT_KEY, or None if neither key decrypts all its encrypted columns."""
    for key in (KEY, NEXT_KEY):
        decrypted = {
            name: aes.decrypt(row[name], key, spec.layers)
            for name in spec.protected
            if row[name] is not None
        }
        if None not in decrypted.values():
            return row | {
                name: aes.encrypt(plaintext, NEXT_KEY, spec.layers)
                for name, plaintext in decrypted.items()
            }
    return None


def test_every_row_is_rekeyed_or_quarantined_despite_write_failures(
    spark, awkward_data
):
    harness = RekeyingHarness(
        spark, awkward_data["profile_history"], awkward_data["profile_analytics"]
    )
    tables = [
        spec.name + suffix for spec in STORE_SPECS for suffix in ("", "_key_checks")
    ]
    assert run_with_write_failures(harness.server, harness.rekey, tables) == 6
    for spec in STORE_SPECS:
        rows = awkward_data[f"profile_{spec.name}"]
        expected_rows = [expected_rekeyed_row(row, spec) for row in rows]
        assert_same_rows(
            harness.server.tables[spec.name], list(filter(None, expected_rows))
        )
        assert_same_rows(
            harness.aside.tables[spec.name],
            [row for row, rekeyed in zip(rows, expected_rows) if not rekeyed],
        )
        assert harness.server.sent(spec.name).keys() == {"upsert", "delete"}
    harness.verify(NEXT_KEY)

    call_count = len(harness.server.calls)
    assert harness.rekey() == {"history": Counter(), "analytics": Counter()}
    assert len(harness.server.calls) == call_count


def test_no_key_is_accepted_until_rotation_completes(spark):
    harness = RekeyingHarness(spark, [make_history_row(1)])
    with pytest.raises(WrongKeyError):
        harness.rekey(old_key=THIRD_KEY)
    with pytest.raises(ValueError, match="must differ"):
        harness.rekey(new_key=KEY)
    assert not harness.server.calls

    harness.crash(harness.rekey, before=("history", "delete"))
    for job, key in (
        (harness.verify, KEY),
        (harness.verify, NEXT_KEY),
        (lambda key: harness.rekey(new_key=key), THIRD_KEY),
    ):
        with pytest.raises(WrongKeyError, match="changing"):
            job(key)
    assert harness.rekey() == {"history": {"rotated": 1}, "analytics": {}}
    assert_same_rows(
        harness.server.tables["history"],
        [expected_rekeyed_row(make_history_row(1), HISTORY_STORE)],
    )


def test_rekeyed_row_is_not_deleted_on_primary_key_collision_with_corrupt_row(spark):
    rekeyed_row = expected_rekeyed_row(make_history_row(1), HISTORY_STORE)
    corrupt_row = rekeyed_row | {"ingest_id": 2, "phone": b"cut short"}
    harness = RekeyingHarness(spark, [make_history_row(1), corrupt_row])
    assert harness.rekey()["history"] == {"rotated": 1, "quarantined": 1}
    assert_same_rows(harness.server.tables["history"], [rekeyed_row])
    assert_same_rows(harness.aside.tables["history"], [corrupt_row])


def test_maintenance_does_not_write_rows_staged_with_old_key(spark, tmp_path):
    harness = RekeyingHarness(spark, [make_history_row(1)])
    stores = databases.Databases(*harness.stores, harness.server.connector("reports"))

    def run_maintenance(key):
        databases.run_maintenance(
            stores,
            make_df(spark, [], TICKET),
            key,
            START_OF_2024,
            END_OF_2024,
            str(tmp_path),
        )

    harness.crash(lambda: run_maintenance(KEY), before=("analytics", "upsert"))
    harness.rekey()
    run_maintenance(NEXT_KEY)
    expected_name = expected_rekeyed_row(
        model.build_document(make_history_row(1)), ANALYTICS_STORE
    )["complete_name"]
    assert [row["complete_name"] for row in harness.server.tables["analytics"]] == [
        expected_name
    ]
