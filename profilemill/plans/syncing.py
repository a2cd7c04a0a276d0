"""Sync replicas of the two stores by writing only the rows that differ.

A consumer only appends to its Cassandra and MongoDB replicas. This job propagates later changes from erasures, purges,
repairs and age refreshes, and backfills replicas that are new or were restored from an old backup. It compares the
current state of the stores, so it can safely be rerun after an interruption.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, struct, when, xxhash64

from profilemill.operators.skew import first_per_key
from profilemill.plans.migration import StorePair
from profilemill.schemas import StoreSpec
from profilemill.session import Scratch
from profilemill.sources.changes import DELETED, INSERTED, KINDS, UPDATED
from profilemill.sources.key_checks import record_key_check, verify_key

log = logging.getLogger(__name__)

UNCHANGED = "unchanged"


class TooManyDeletionsError(RuntimeError):
    """A sync would exceed the deletion threshold, which suggests that the wrong source was specified."""


def sync_stores(
    spark: SparkSession,
    source: StorePair,
    replica: StorePair,
    key: bytes,
    max_deleted: float = 0.5,
    dry_run: bool = False,
) -> dict[str, dict[str, int]]:
    """Sync ``replica`` to match ``source``. Return row key counts per store and change type, including unchanged.

    Nothing is written with ``dry_run``. Raises before any write if a store is not encrypted with ``key``, a row key is
    null, or the fraction of a replica's rows to delete exceeds ``max_deleted``. History rows are written before their
    documents and deleted after them. Neither side may have concurrent writers.
    """
    replica_stores = replica.shaped()
    verify_key(spark, source.shaped() + replica_stores, key)
    with Scratch(spark) as scratch:
        source_dfs = {
            spec.name: store.scan(spark, spec) for store, spec in source.shaped()
        }
        diffs = {
            spec.name: scratch.keep(
                compare_keys(source_dfs[spec.name], store.scan(spark, spec), spec),
                "change",
            )
            for store, spec in replica_stores
        }
        counts = {
            spec.name: _counted(diffs[spec.name], spec) for _, spec in replica_stores
        }
        if dry_run:
            return counts
        for name, store_counts in counts.items():
            total = (
                store_counts[DELETED] + store_counts[UPDATED] + store_counts[UNCHANGED]
            )
            if store_counts[DELETED] > max_deleted * total:
                raise TooManyDeletionsError(
                    f"the copy of the {name} would lose {store_counts[DELETED]} of its {total} rows"
                )

        for store, _ in replica_stores:
            record_key_check(spark, store, key)
        for store, spec in replica_stores:
            if counts[spec.name][UPDATED] or counts[spec.name][INSERTED]:
                store.upsert(
                    scratch.keep(
                        _get_rows_to_upsert(
                            source_dfs[spec.name], diffs[spec.name], spec
                        )
                    ),
                    spec,
                )
        for store, spec in reversed(replica_stores):
            if counts[spec.name][DELETED]:
                store.delete(_filter_keys_by_change(diffs[spec.name], DELETED), spec)
        return counts


def compare_keys(
    source_df: DataFrame, replica_df: DataFrame, spec: StoreSpec
) -> DataFrame:
    """Return every key from either side with the ``change`` needed to make ``replica_df`` match ``source_df``.

    Only keys, ids and 64-bit digests are shuffled. For duplicate keys, the row with the highest id is used.
    """
    new, old = (
        _with_content_digest(df, spec)
        .groupBy(*spec.key)
        .agg(F.max("content").alias(side))
        for df, side in ((source_df, "new"), (replica_df, "old"))
    )
    change = (
        when(col("new").isNull(), DELETED)
        .when(col("old").isNull(), INSERTED)
        .when(col("new.digest") != col("old.digest"), UPDATED)
        .otherwise(UNCHANGED)
    )
    return new.join(old, list(spec.key), "full_outer").select(
        *spec.key, change.alias("change")
    )


def _with_content_digest(df: DataFrame, spec: StoreSpec) -> DataFrame:
    # Spark's hash functions skip nulls, so include null flags to detect a value moving to an adjacent column.
    digest = xxhash64(
        *spec.schema.names, *(col(name).isNull() for name in spec.schema.names)
    )
    return df.withColumn("content", struct("ingest_id", digest.alias("digest")))


def _counted(diff: DataFrame, spec: StoreSpec) -> dict[str, int]:
    """Count keys by change type. Raise on null keys, which a database would match to every row without a key."""
    null_key_count = F.count("*") - expr(f"count({', '.join(spec.key)})")
    count_exprs = (
        count_if(col("change") == change_type).alias(change_type)
        for change_type in (*KINDS, UNCHANGED)
    )
    counts = diff.agg(null_key_count.alias("keyless"), *count_exprs).first().asDict()
    if counts.pop("keyless"):
        raise ValueError(
            f"rows of the {spec.name} lack {' or '.join(spec.key)}; migrate that store first"
        )
    log.info(
        "%s: %s",
        spec.name,
        ", ".join(
            f"{count} rows {change_type}" for change_type, count in counts.items()
        ),
    )
    return counts


def _get_rows_to_upsert(
    source_df: DataFrame, diff: DataFrame, spec: StoreSpec
) -> DataFrame:
    changed = source_df.join(
        _filter_keys_by_change(diff, UPDATED, INSERTED), list(spec.key), "left_semi"
    )
    return first_per_key(
        _with_content_digest(changed, spec), spec.key, [desc("content")]
    ).select(spec.schema.names)


def _filter_keys_by_change(diff: DataFrame, *change_types: str) -> DataFrame:
    return diff.where(col("change").isin(*change_types)).drop("change")
