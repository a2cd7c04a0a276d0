"""Queries that ingest messages from the topic into the stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, when

from profilemill.operators import messages
from profilemill.operators.frames import union_with_label
from profilemill.operators.history import current_profiles
from profilemill.plans import loading, redrive
from profilemill.plans.databases import Databases
from profilemill.queries import sample
from profilemill.schemas import HISTORY, REJECT_STORE
from profilemill.session import work_folder
from profilemill.sources.connectors import open_connector
from profilemill.sources.dataset import read_table, stream_table
from profilemill.sources.stores import Stores, connector_of
from profilemill.sources.tables import Table
from profilemill.streaming.consumer import Consumer, SuppressingConsumer
from profilemill.streaming.databases import DatabaseConsumer
from profilemill.streaming.people import CurrentProfiles


def parse_profile_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse topic messages into a flat, typed table with all 34 profile leaf fields."""
    return messages.flatten_messages(read_table(spark, data_dir, "profile_messages"))


def route_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the messages rejected from either store, with the rejection stage and reason."""
    stores = sample.create_temp_stores(spark)
    stores.write_rejects(
        messages.route_rejects(read_table(spark, data_dir, "profile_messages"))
    )
    return stores.rejects.read()


def ingest_history_stream(
    spark: SparkSession, data_dir: str, key: bytes = sample.KEY
) -> DataFrame:
    """Ingest the topic into empty stores and return the full version history of each email."""
    return _consume_into_stores(spark, data_dir, key).history.read()


def ingest_analytics_stream(
    spark: SparkSession, data_dir: str, key: bytes = sample.KEY
) -> DataFrame:
    """Ingest the topic into empty stores and return the analytics documents."""
    return _consume_into_stores(spark, data_dir, key).analytics.read().drop("doc_id")


def ingest_into_databases(
    spark: SparkSession, data_dir: str, key: bytes = sample.KEY
) -> DataFrame:
    """Ingest the topic using only connectors, suppress subjects who requested erasure, and return the stored rows."""
    root = open_connector(folder := work_folder(spark, "databases"))
    stores = Databases(
        root.part("history"), root.part("analytics"), root.part("reports")
    )
    job = DatabaseConsumer(
        spark, folder, stores, key, read_table(spark, data_dir, "subject_requests")
    )
    job.catch_up(stream_table(spark, data_dir, "profile_messages"))
    store_dfs = {
        spec.name: store.scan(spark, spec)
        for store, spec in [*stores.shaped(), (job.rejects, REJECT_STORE)]
    }
    return union_with_label(store_dfs, "store").select(
        "store", "ingest_id", "insertion_timestamp", "nat", "dob_date", "age", "reason"
    )


def history_upsert(
    spark: SparkSession, data_dir: str, key: bytes = sample.KEY
) -> DataFrame:
    """Upsert topic messages into a copy of the history and report which rows were inserted, replaced or kept."""
    stores = sample.create_temp_stores(spark)
    loading.bootstrap_stores(
        stores, history=read_table(spark, data_dir, "profile_history")
    )
    return loading.upsert_history(
        read_table(spark, data_dir, "profile_messages"), stores, key
    )


def current_profiles_merge(
    spark: SparkSession, data_dir: str, key: bytes = sample.KEY
) -> DataFrame:
    """Merge topic messages into a table of current profiles. Late-arriving messages never overwrite newer data."""
    profiles = Table(spark, work_folder(spark, "current_profiles"), HISTORY, ["email"])
    profiles.append(current_profiles(read_table(spark, data_dir, "profile_history")))
    return loading.merge_current_profiles(
        read_table(spark, data_dir, "profile_messages"), profiles, key
    )


def stream_current_profiles(
    spark: SparkSession, data_dir: str, key: bytes = sample.KEY
) -> DataFrame:
    """Maintain the latest encrypted profile for each email from the stream and return the table."""
    job = CurrentProfiles(spark, work_folder(spark, "current_profiles"), key)
    job.catch_up(stream_table(spark, data_dir, "profile_messages"))
    return job.profiles.read()


def stream_erasure_suppression(
    spark: SparkSession, data_dir: str, key: bytes = sample.KEY
) -> DataFrame:
    """Ingest the topic, suppress subjects who requested erasure, and return each message's blocking ticket, if any."""
    job = SuppressingConsumer(
        sample.create_temp_stores(spark),
        key,
        read_table(spark, data_dir, "subject_requests"),
    )
    job.catch_up(stream_table(spark, data_dir, "profile_messages"))
    return job.decisions()


def redrive_rejects(
    spark: SparkSession, data_dir: str, key: bytes = sample.KEY
) -> DataFrame:
    """Ingest the topic, redrive rejects with alternative birth date formats, and return each message's outcome."""
    stores = _consume_into_stores(spark, data_dir, key)
    initial_rejects = stores.rejects.read()
    connectors = map(connector_of, (stores.history, stores.analytics, stores.rejects))
    redrive.redrive_rejects(
        read_table(spark, data_dir, "profile_messages"), *connectors, key
    )
    stores.ensure_tables()

    dob_columns = [name for name in HISTORY.names if name.startswith("dob_")]
    analytics_columns = ["age", "complete_name", "insertion_timestamp"]
    source_dfs = {
        "history": stores.history.read().select("ingest_id", *dob_columns),
        "analytics": stores.analytics.read().select("ingest_id", *analytics_columns),
        "rejects": stores.rejects.read().select("ingest_id", "reason"),
        "once_rejected": initial_rejects.select("ingest_id"),
    }
    row_counts = {name: count_if(col("place") == name) for name in source_dfs}
    outcome = coalesce(
        F.max("reason"),
        when(row_counts["once_rejected"] > 0, "recovered").otherwise("stored"),
    )
    return (
        union_with_label(source_dfs, "place")
        .groupBy("ingest_id")
        .agg(
            outcome.alias("outcome"),
            *(
                row_counts[name].alias(f"{name}_rows")
                for name in ("history", "analytics")
            ),
            *(F.max(name).alias(name) for name in dob_columns + analytics_columns),
        )
    )


def _consume_into_stores(spark: SparkSession, data_dir: str, key: bytes) -> Stores:
    stores = sample.create_temp_stores(spark, in_catalog=True)
    Consumer(stores, key).catch_up(stream_table(spark, data_dir, "profile_messages"))
    return stores
