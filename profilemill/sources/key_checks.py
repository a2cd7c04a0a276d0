"""Verify that a job has the correct encryption key for the stores it uses.

Using the wrong key fails silently: an erasure would match no rows and report success, and a consumer would write
unreadable rows. Each store therefore records a key check value, as the name of an empty marker file in a folder or in a
small sidecar table in a database. A store without a check value is verified by trying to decrypt its rows.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from profilemill.functions.crypto import WrongKeyError, key_check_value
from profilemill.operators.encryption import require_readable
from profilemill.schemas import KEY_CHECK, StoreSpec
from profilemill.sources.connectors import KEY_CHECKS, Connector
from profilemill.sources.files import Folder

EncryptedStores = Iterable[tuple[Connector, StoreSpec]]


def verify_key(spark: SparkSession, stores: EncryptedStores, key: bytes) -> None:
    """Raise :class:`WrongKeyError` unless every store is encrypted with ``key``. This check is read-only."""
    check_value = key_check_value(key)
    for store, spec in stores:
        if recorded := _read_check_values(spark, store):
            if recorded[-1] != check_value:
                raise WrongKeyError(
                    f"the {spec.name} is under the key {recorded[-1]}, not under {check_value}"
                )
        elif store.exists(spark):
            require_readable(store.scan(spark, spec), spec, key)


def claim_key(spark: SparkSession, stores: EncryptedStores, key: bytes) -> None:
    """Verify the key for all stores, then record its check value in those that do not have one yet."""
    stores = list(stores)
    verify_key(spark, stores, key)
    for store, _ in stores:
        record_key_check(spark, store, key)


def record_key_check(spark: SparkSession, store: Connector, key: bytes) -> None:
    """Record that the store is now encrypted with ``key``. Earlier check values are retained but superseded."""
    _record(spark, store, key_check_value(key))


@contextmanager
def changing_key(
    spark: SparkSession, stores: EncryptedStores, old_key: bytes, new_key: bytes
) -> Iterator[None]:
    """Mark a key rotation as in progress until the block succeeds, so that neither key passes verification.

    An interrupted rotation can only be resumed with the same pair of keys.
    """
    old_check = key_check_value(old_key)
    new_check = key_check_value(new_key)
    if old_check == new_check:
        raise ValueError("the new key must differ from the old one")
    stores, marker = list(stores), f"{old_check}-changing-to-{new_check}"
    unmarked = [
        (store, spec)
        for store, spec in stores
        if _read_latest_check_value(spark, store) not in (marker, new_check)
    ]
    verify_key(spark, unmarked, old_key)
    for store, _ in unmarked:
        _record(spark, store, marker)
    yield
    for store, _ in stores:
        _record(spark, store, new_check)


def _read_latest_check_value(spark: SparkSession, store: Connector) -> str | None:
    return next(reversed(_read_check_values(spark, store)), None)


def _record(spark: SparkSession, store: Connector, check_value: str) -> None:
    recorded = _read_check_values(spark, store)
    sidecar = store.beside(KEY_CHECKS)
    if recorded[-1:] == [check_value]:
        return
    if sidecar.path is None:
        entry = {"number": lit(len(recorded)), "check_value": lit(check_value)}
        sidecar.write(spark.range(1).withColumns(entry).select(KEY_CHECK.names))
    else:
        Folder(spark, sidecar.path).add_empty_file(f"{len(recorded):06}.{check_value}")


def _read_check_values(spark: SparkSession, store: Connector) -> list[str]:
    """Return all key check values recorded for the store, oldest first."""
    sidecar = store.beside(KEY_CHECKS)
    if sidecar.path is not None:
        return [name.partition(".")[2] for name in Folder(spark, sidecar.path).names()]
    try:
        return [
            row.check_value for row in sorted(sidecar.read(spark, KEY_CHECK).collect())
        ]
    except AnalysisException:
        # The database was set up without the sidecar table, so the key must be verified against the rows.
        return []
