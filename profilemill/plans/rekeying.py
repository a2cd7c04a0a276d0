"""In-place encryption key rotation for the history and analytics databases.

Database writes are not atomic, so rows encrypted with the old and new keys temporarily coexist. A row's encryption key
can be determined from the row itself, and no row is deleted before its replacement is written. The job therefore needs
no checkpoint: a rerun after an interruption writes the remaining rows. All other jobs reject both keys until the
rotation completes.
"""

import logging
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from profilemill.operators.encryption import is_decryptable, rotate_key
from profilemill.schemas import ANALYTICS_STORE, HISTORY_STORE, StoreSpec
from profilemill.session import Scratch
from profilemill.sources.changes import ChangeSet
from profilemill.sources.connectors import Connector
from profilemill.sources.key_checks import changing_key

log = logging.getLogger(__name__)

ROTATED, QUARANTINED = "rotated", "quarantined"


def rekey_databases(
    spark: SparkSession,
    history: Connector,
    analytics: Connector,
    quarantine: Connector,
    old_key: bytes,
    new_key: bytes,
) -> dict[str, Counter[str]]:
    """Re-encrypt both stores with ``new_key``. Return this run's ``rotated`` and ``quarantined`` row counts per store.

    Rows that neither key can fully decrypt are moved unchanged to the ``quarantine`` part named after their store.
    Plaintext exists only within a task, and no store is ever truncated. A wrong ``old_key`` raises before any write.
    The stores must have no concurrent writers. A consumer's directory contains additional encrypted tables, so use
    :func:`profilemill.plans.privacy.erase_and_rekey_stores` for it instead.
    """
    stores = [(history, HISTORY_STORE), (analytics, ANALYTICS_STORE)]
    counts = {}
    with changing_key(spark, stores, old_key, new_key):
        for store, spec in stores:
            with Scratch(spark) as scratch:
                pending = scratch.keep(
                    _prepare_rekey_rows(
                        store.scan(spark, spec), spec, old_key, new_key
                    ),
                    partition_by="status",
                )
                counts[spec.name] = Counter(
                    dict(pending.groupBy("status").count().collect())
                )
                _write_rekeyed_rows(pending, spec, store, quarantine.part(spec.name))
            log.info("%s: %s", spec.name, dict(counts[spec.name]))
    return counts


def _prepare_rekey_rows(
    df: DataFrame, spec: StoreSpec, old_key: bytes, new_key: bytes
) -> DataFrame:
    """Rotate or flag rows not yet using ``new_key``, adding ``status`` and the original row key as ``stored_as``."""
    encrypted = df.where(coalesce(*spec.protected).isNotNull()).withColumn(
        "stored_as", struct(*spec.key)
    )
    rotation_result = rotate_key(
        encrypted, spec.protected, spec.layers, old_key, new_key
    )
    pending = rotation_result.where(col("rotated") | ~is_decryptable(spec, new_key))
    return pending.select(
        *encrypted.columns,
        when(col("rotated"), ROTATED).otherwise(QUARANTINED).alias("status")
    )


def _write_rekeyed_rows(
    pending: DataFrame, spec: StoreSpec, store: Connector, quarantine: Connector
) -> None:
    """Update documents in place. History is keyed by encrypted email, so write the new rows, then delete the old."""
    rotated, undecryptable = (
        pending.where(col("status") == status) for status in (ROTATED, QUARANTINED)
    )
    stale_keys = pending.select("stored_as.*").join(
        rotated, list(spec.key), "left_anti"
    )
    quarantine.apply(ChangeSet.of(spec, inserted=undecryptable))
    store.apply(ChangeSet.of(spec, updated=rotated))
    store.apply(ChangeSet.of(spec, deleted=stale_keys))
