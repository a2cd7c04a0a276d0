"""Migrate an existing installation's two stores to typed, queryable stores that share record ids."""

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from profilemill.operators import linking
from profilemill.operators.history import INSERTION_DAY
from profilemill.plans.dashboard import chart_series, build_chart_data
from profilemill.schemas import ANALYTICS_STORE, HISTORY_STORE, StoreSpec
from profilemill.session import Scratch
from profilemill.sources.connectors import Connector, scan_analytics, scan_history
from profilemill.sources.files import Folder
from profilemill.sources.key_checks import record_key_check, verify_key
from profilemill.sources.layouts import write_by_time, write_once
from profilemill.sources.tables import write_export

log = logging.getLogger(__name__)


class MigrationError(RuntimeError):
    pass


class StorePair(NamedTuple):
    history: Connector
    analytics: Connector

    def shaped(self) -> list[tuple[Connector, StoreSpec]]:
        return [(self.history, HISTORY_STORE), (self.analytics, ANALYTICS_STORE)]


def migrate_stores(
    spark: SparkSession,
    old: StorePair,
    new: StorePair,
    key: bytes,
    period: str = INSERTION_DAY,
) -> dict[str, int]:
    """Copy the ``old`` stores, which may have string dates, to ``new``. Return ``linked`` and ``unlinked`` counts.

    Every history row is assigned an ingest_id. A linked document inherits the id of its history row (see
    :func:`~profilemill.operators.linking.link_to_nearest_versions`), and an unlinked document gets its own. A
    file-based target history is partitioned by ``period``. The old stores are not modified, and reruns produce the
    same output, even after an interruption.

    Raises :class:`MigrationError` if the history keys or the analytics chart data differ between the old and new
    stores, for example because a target already contained other data.
    """
    verify_key(spark, [*old.shaped(), *new.shaped()], key)
    old_history = scan_history(spark, old.history)
    old_documents = scan_analytics(spark, old.analytics)

    with Scratch(spark) as scratch:
        history = scratch.keep(linking.with_version_ids(old_history))
        documents = scratch.keep(
            linking.link_to_nearest_versions(history, old_documents, key, scratch)
        )
        is_linked = col("ingest_id").isNotNull()
        counts = documents.agg(
            count_if(is_linked).alias("linked"), count_if(~is_linked).alias("unlinked")
        ).first()
        _populate_store(
            new.history,
            HISTORY_STORE,
            history,
            key,
            partial(write_by_time, period=period),
        )
        _populate_store(
            new.analytics,
            ANALYTICS_STORE,
            linking.with_orphan_ids(documents),
            key,
            write_export,
        )
        id_cols = [*HISTORY_STORE.key, "ingest_id"]
        if _rows_differ(
            history.select(id_cols), scan_history(spark, new.history).select(id_cols)
        ):
            raise MigrationError(
                "the new history has other keys or ids than the old one gives"
            )

    if _rows_differ(
        *(
            chart_series(build_chart_data(df))
            for df in (old_documents, scan_analytics(spark, new.analytics))
        )
    ):
        raise MigrationError(
            "the new analytics store gives other charts than the old one"
        )
    log.info(
        "%(linked)d documents are linked to a history row, and %(unlinked)d are not",
        counts.asDict(),
    )
    return counts.asDict()


def _populate_store(
    target: Connector,
    spec: StoreSpec,
    df: DataFrame,
    key: bytes,
    write_fn: Callable[..., object],
) -> None:
    if target.path is None:
        target.upsert(df, spec)
    else:
        write_once(
            Folder(df.sparkSession, target.path), lambda path: write_fn(df, path)
        )
    record_key_check(df.sparkSession, target, key)


def _rows_differ(left: DataFrame, right: DataFrame) -> bool:
    """Return whether the DataFrames differ as multisets. Identical rows are aggregated before the shuffle."""
    signed = left.withColumn("sign", lit(1)).unionByName(
        right.withColumn("sign", lit(-1))
    )
    return (
        not signed.groupBy(*left.columns)
        .agg(F.sum("sign").alias("excess"))
        .where("excess != 0")
        .isEmpty()
    )
