"""Queries that reconcile the stores and repair the analytics store."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from profilemill.operators import consistency
from profilemill.operators.frames import union_with_label
from profilemill.plans import databases, loading, upkeep
from profilemill.queries import sample
from profilemill.schemas import HISTORY
from profilemill.session import work_folder
from profilemill.sources.connectors import open_connector, scan_analytics, scan_history
from profilemill.sources.dataset import read_table


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's presence and row count in both stores, and whether the counts are as expected."""
    return consistency.reconcile_stores(
        _read_history(spark, data_dir), _read_analytics(spark, data_dir)
    )


def store_content_audit(
    spark: SparkSession, data_dir: str, key: bytes = sample.KEY
) -> DataFrame:
    """Return the field-level mismatches between documents and their history rows."""
    return consistency.audit_content(
        _read_history(spark, data_dir), _read_analytics(spark, data_dir), key
    )


def repair_analytics(
    spark: SparkSession, data_dir: str, key: bytes = sample.KEY
) -> DataFrame:
    """Backfill missing documents into a copy of the analytics store, and return them."""
    stores = sample.create_temp_stores(spark)
    loading.bootstrap_stores(stores, analytics=_read_analytics(spark, data_dir))
    return upkeep.repair_analytics(_read_history(spark, data_dir), stores, key)


def dedupe_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the analytics store without duplicates caused by replays, and return the deduplicated documents."""
    return upkeep.dedupe_analytics(
        _read_analytics(spark, data_dir), sample.create_temp_stores(spark).analytics
    )


def refresh_ages(
    spark: SparkSession, data_dir: str, as_of: date = sample.END_OF_2024
) -> DataFrame:
    """Write the analytics store with ages as of ``as_of``, and return the ages that changed."""
    return upkeep.refresh_ages(
        _read_analytics(spark, data_dir),
        sample.create_temp_stores(spark).analytics,
        as_of,
    )


def database_upkeep(
    spark: SparkSession,
    data_dir: str,
    key: bytes = sample.KEY,
    cutoff: datetime = sample.START_OF_2024,
    as_of: date = sample.END_OF_2024,
) -> DataFrame:
    """Run routine maintenance on copies of both stores, and return the resulting rows with their ``change``."""
    root = open_connector(work_dir := work_folder(spark, "databases"))
    stores = databases.Databases(
        root.part("history"), root.part("analytics"), root.part("reports")
    )
    stores.history.write(_read_history(spark, data_dir))
    stores.analytics.write(_read_analytics(spark, data_dir))
    databases.run_maintenance(
        stores,
        read_table(spark, data_dir, "subject_requests"),
        key,
        cutoff,
        as_of,
        f"{work_dir}/staging",
    )

    original_ages = _read_analytics(spark, data_dir).select(
        "doc_id", struct("age").alias("was")
    )
    is_existing = col("was").isNotNull()
    change = (
        when(~is_existing, "repaired")
        .when(col("age").eqNullSafe(col("was.age")), "kept")
        .otherwise("aged")
    )
    documents = scan_analytics(spark, stores.analytics).join(
        original_ages, "doc_id", "left"
    )
    dfs_by_store = {
        "history": scan_history(spark, stores.history).withColumn(
            "change", lit("kept")
        ),
        "analytics": documents.withColumns(
            {"change": change, "doc_id": when(is_existing, col("doc_id"))}
        ),
    }
    leading_cols = [
        "email",
        "insertion_timestamp",
        "doc_id",
        "ingest_id",
        "gender",
        "age",
    ]
    return union_with_label(dfs_by_store, "store").select(
        "store",
        *leading_cols,
        *(name for name in HISTORY.names if name not in leading_cols),
        "change",
    )


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_history")


def _read_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_analytics")
