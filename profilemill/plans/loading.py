"""Idempotent batch loads into the stores. Rerunning one after a crash writes only the missing rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, when, xxhash64

from profilemill.operators import curation
from profilemill.operators.messages import reject_rows, with_reject_reason
from profilemill.operators.skew import first_per_key, lookup_join
from profilemill.session import materialize
from profilemill.sources.json_lines import read_profile_json
from profilemill.sources.stores import Stores
from profilemill.sources.tables import Table


def bootstrap_stores(
    stores: Stores, history: DataFrame | None = None, analytics: DataFrame | None = None
) -> None:
    """Initialize new stores with unmodified rows from legacy systems."""
    for table, df in ((stores.history, history), (stores.analytics, analytics)):
        if df is not None:
            table.append(df, "adopted")
    stores.ensure_tables()


def backfill_json_files(input_dir: str, stores: Stores, key: bytes) -> None:
    """Load a directory of JSON Lines files into both stores, applying the same rules as the consumer."""
    stores.claim_key(key)
    stores.ensure_tables()
    profiles = with_reject_reason(
        read_profile_json(stores.spark, input_dir, curation.STORED_PROFILE_SCHEMA)
    )
    null_topic_cols = {
        name: lit(None).cast("long") for name in ("topic_partition", "topic_offset")
    }
    records = curation.curate_profiles(profiles, key).withColumns(null_topic_cols)
    curated = materialize(
        first_per_key(
            records.withColumn("check", _id_collision_check("email")),
            ["ingest_id", "check"],
            ["arrival_ts"],
        )
    )

    versions = curation.history_rows(curated)
    stores.senders.append(_filter_new_rows(stores.senders, versions, "email"))
    stores.write_history(versions)
    documents = curation.project_analytics(
        curation.filter_analytics_eligible(versions), key
    )
    stores.write_analytics(
        _filter_new_rows(stores.analytics, documents, "complete_name", "dob_date")
    )
    stores.write_rejects(
        _filter_new_rows(stores.rejects, reject_rows(curated), "reason")
    )
    stores.ensure_tables()


def upsert_history(messages: DataFrame, stores: Stores, key: bytes) -> DataFrame:
    """Upsert messages into the history, overwriting existing keys. Return the history with each row's ``change``."""
    stores.claim_key(key)
    curated = materialize(curation.curate_stream(messages, key))
    stores.write_history(curation.history_rows(curated), overwrite=True)
    stores.write_rejects(
        _filter_new_rows(stores.rejects, reject_rows(curated), "reason")
    )
    stores.ensure_tables()
    return stores.history.read_with_change()


def merge_current_profiles(
    messages: DataFrame, profiles: Table, key: bytes
) -> DataFrame:
    """Upsert the latest message per email into a table keyed by email, unless the table has a newer row.

    Returns the table with ``action``: ``inserted``, ``updated``, ``stale`` or ``untouched``.
    """
    newest_first = [desc("insertion_timestamp"), desc("ingest_id")]
    candidates = first_per_key(
        curation.history_rows(curation.curate_stream(messages, key)),
        ["email"],
        newest_first,
    )
    existing = profiles.read().select(
        "email", col("insertion_timestamp").alias("stored_at")
    )
    action_expr = (
        when(col("stored_at").isNull(), "inserted")
        .when(col("insertion_timestamp") >= col("stored_at"), "updated")
        .otherwise("stale")
    )
    classified = materialize(
        candidates.join(existing, "email", "left").withColumn("action", action_expr)
    )
    action = col("action")
    profiles.upsert(
        classified.where(action != "stale"),
        retire=classified.where(action == "updated"),
    )
    return (
        profiles.read()
        .join(classified.select("email", action), "email", "left")
        .fillna("untouched", ["action"])
    )


def _id_collision_check(*content_cols: str) -> Column:
    """Return a checksum of ``content_cols`` for negative ids, which are hashes and can collide, and 0 otherwise."""
    return when(col("ingest_id") < 0, xxhash64(*content_cols)).otherwise(0)


def _filter_new_rows(table: Table, df: DataFrame, *content_cols: str) -> DataFrame:
    if table.is_new():
        return df
    join_keys = ["ingest_id", "check"]
    incoming, existing = (
        side.withColumn("check", _id_collision_check(*content_cols))
        for side in (df, table.read())
    )
    matched_keys = lookup_join(
        existing.select(join_keys), incoming.select(join_keys), join_keys, "left_semi"
    )
    return incoming.join(matched_keys.distinct(), join_keys, "left_anti").select(
        df.columns
    )
