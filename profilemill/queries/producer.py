"""Queries that publish profiles from API responses or the archive to the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, parse_json

from profilemill.functions.json_text import null_count, get_string_field
from profilemill.operators import polling
from profilemill.operators.messages import parse_messages
from profilemill.plans import dashboard, producer
from profilemill.queries import sample
from profilemill.schemas import LONG, MESSAGE, PROFILE, build_struct
from profilemill.session import work_folder
from profilemill.sources.dataset import read_table
from profilemill.sources.topics import FolderTopic


def publish_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the profile from each valid response until its session's seventh failure, and return the messages."""
    topic = FolderTopic(spark, work_folder(spark, "topic"))
    producer.publish_profiles(
        read_table(spark, data_dir, "api_responses"), topic, progress=topic.progress
    )
    email = get_string_field(parse_json(col("value").cast("string")), "$.email")
    published = topic.read(build_struct(MESSAGE, session_id=LONG))
    return published.select(
        col("ingest_id").alias("response_id"),
        "session_id",
        email.alias("email"),
        "value",
    )


def fetch_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged request's outcome after up to seven attempts, ten seconds apart, and store valid responses."""
    return producer.resolve_requests(
        read_table(spark, data_dir, "api_responses"), work_folder(spark, "requests")
    )


def api_session_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each polling session's sent, skipped and failed counts, and when it reached the failure limit."""
    return polling.session_totals(read_table(spark, data_dir, "api_responses"))


def encode_profile_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive to a topic and return each message with its count of explicit JSON nulls."""
    topic = FolderTopic(spark, work_folder(spark, "topic"))
    producer.replay_archive(
        read_table(spark, data_dir, "raw_profiles"), topic, progress=topic.progress
    )
    parsed = parse_messages(topic.read().withColumn("message", col("value")))
    return parsed.select(
        "ingest_id",
        col("message").alias("value"),
        null_count(col("profile"), PROFILE).alias("null_count"),
    )


def api_to_dashboard(
    spark: SparkSession, data_dir: str, key: bytes = sample.KEY
) -> DataFrame:
    """Run the producer, consumer and dashboard end to end and return the nationality chart data."""
    stores = sample.create_temp_stores(spark, in_catalog=True)
    topic = FolderTopic(spark, f"{stores.root}/topic")
    responses = read_table(spark, data_dir, "api_responses")
    charts, _ = dashboard.run_pipeline(
        responses, topic, stores, key, f"{stores.root}/dashboard"
    )
    return charts["nationality"].select("nat", "user_count", "total_age", "position")
