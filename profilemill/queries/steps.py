"""Individual pipeline steps, each run in isolation over a full table.

Use these to debug an unexpected stored value by inspecting each step's output. Several return PII
in plaintext.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, struct

from profilemill.functions import crypto, dates, json_text, text
from profilemill.operators import curation, history, messages, people, polling, reports
from profilemill.operators.frames import union_with_label
from profilemill.queries import sample
from profilemill.schemas import HISTORY, HISTORY_ENCRYPTED_COLUMNS, PROFILE
from profilemill.session import work_folder
from profilemill.sources import connectors, layouts
from profilemill.sources.dataset import read_table, stream_table, table_connector
from profilemill.streaming.consumer import Consumer
from profilemill.streaming.drill import reconcile_messages
from profilemill.streaming.job import copy_stream


def filter_ok_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the API responses with status 200."""
    return polling.filter_ok_responses(read_table(spark, data_dir, "api_responses"))


def first_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first profile from each response body as a JSON string."""
    result = json_text.first_result_text(col("body"))
    return read_table(spark, data_dir, "api_responses").select(
        "response_id", result.alias("result")
    )


def encode_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each archived profile as UTF-8 JSON."""
    return _select_from_archive(
        spark, data_dir, value=json_text.encode_message(struct(*PROFILE.names))
    )


def read_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic as a stream and return the messages a subscriber receives."""
    return copy_stream(
        stream_table(spark, data_dir, "profile_messages"),
        work_folder(spark, "topic_copy"),
    )


def decode_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message to a string, or null if it is not valid UTF-8."""
    return _read_messages(spark, data_dir).select(
        "ingest_id", text.decode_message(col("value")).alias("text")
    )


def parse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into a profile struct, or null if it is not a single JSON object."""
    profile = json_text.parse_profile(text.decode_message(col("value")))
    return _read_messages(spark, data_dir).select("ingest_id", profile.alias("profile"))


def expand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the twelve top-level profile fields of each message into columns."""
    return messages.expand_profile(
        messages.parse_messages(_read_messages(spark, data_dir))
    ).select("ingest_id", *PROFILE.names)


def admit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contact fields of archived records that are eligible for the history store."""
    return messages.filter_history_eligible(_read_archive(spark, data_dir)).select(
        "ingest_id", *messages.CONTACT_FIELDS
    )


def cast_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each archived street number to the string used in the full address."""
    return _select_from_archive(
        spark,
        data_dir,
        street_number=text.cast_to_string(col("location.street.number")),
    )


def full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived record's full name before encryption."""
    return _select_from_archive(
        spark, data_dir, complete_name=text.full_name(col("name"))
    )


def full_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived record's full address before encryption."""
    return _select_from_archive(
        spark, data_dir, complete_address=text.full_address(col("location"))
    )


def email_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the domain from each archived email address."""
    return _select_from_archive(
        spark, data_dir, email_domain=text.email_domain(col("email"))
    )


def parse_iso_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived birth and registration dates as timestamps. Invalid dates become null."""
    return _select_from_archive(
        spark,
        data_dir,
        dob_date=_parse_dob(),
        registration_date=dates.parse_iso_timestamp(col("registered.date")),
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each archived birth date into year, month, day, hours and minutes."""
    return _select_from_archive(
        spark,
        data_dir,
        **{
            f"dob_{name}": part for name, part in dates.date_parts(_parse_dob()).items()
        },
    )


def calendar_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calendar-year age that the analytics store would hold for each archived record."""
    return _select_from_archive(
        spark, data_dir, age=dates.calendar_age(_parse_dob(), col("arrival_ts"))
    )


def validate_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each archived record's age in completed years and check it against the stated age."""
    exact_age = dates.exact_age(_parse_dob(), col("arrival_ts"))
    return _select_from_archive(
        spark, data_dir, exact_age=exact_age, age_matches=exact_age == col("dob.age")
    )


def insertion_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's insertion timestamp, at millisecond precision."""
    return _read_messages(spark, data_dir).select(
        "ingest_id",
        dates.insertion_time(col("arrival_ts")).alias("insertion_timestamp"),
    )


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each archived record into an unencrypted history row."""
    return curation.extract_fields(_read_archive(spark, data_dir)).select(
        *HISTORY.names
    )


def encrypt(spark: SparkSession, data_dir: str, key: bytes = sample.KEY) -> DataFrame:
    """Encrypt each archived email as it would appear in the history store."""
    return _select_from_archive(
        spark, data_dir, email=crypto.encrypt(col("email"), key)
    )


def encryptor(spark: SparkSession, data_dir: str, key: bytes = sample.KEY) -> DataFrame:
    """Encrypt the email of each data subject request for manual lookup in the history store."""
    encrypt_col = crypto.make_encryptor(key)
    return read_table(spark, data_dir, "subject_requests").select(
        "ticket_id", encrypt_col(col("email")).alias("email")
    )


def reencrypt(spark: SparkSession, data_dir: str, key: bytes = sample.KEY) -> DataFrame:
    """Apply the analytics store's second encryption layer to each name and address in the history."""
    reencrypted_cols = (
        crypto.reencrypt(col(name), key).alias(name)
        for name in ("complete_name", "complete_address")
    )
    return _read_history(spark, data_dir).select(
        "email", "insertion_timestamp", *reencrypted_cols
    )


def protect_columns(
    spark: SparkSession, data_dir: str, key: bytes = sample.KEY
) -> DataFrame:
    """Encrypt the five PII columns of each archived record."""
    return curation.protect_columns(
        extract_fields(spark, data_dir), HISTORY_ENCRYPTED_COLUMNS, key
    ).select("ingest_id", *HISTORY_ENCRYPTED_COLUMNS)


def curate_profiles(
    spark: SparkSession, data_dir: str, key: bytes = sample.KEY
) -> DataFrame:
    """Convert each eligible archived record to an encrypted history row."""
    return curation.curate_profiles(
        messages.filter_history_eligible(_read_archive(spark, data_dir)), key
    ).select(*HISTORY.names)


def curate_stream(
    spark: SparkSession, data_dir: str, key: bytes = sample.KEY
) -> DataFrame:
    """Convert each eligible stream message to an encrypted history row, without deduplicating by key."""
    curated_df = curation.curate_stream(
        stream_table(spark, data_dir, "profile_messages"), key
    )
    return copy_stream(curation.history_rows(curated_df), work_folder(spark, "curated"))


def admit_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows that are eligible for the analytics store."""
    return curation.filter_analytics_eligible(_read_history(spark, data_dir))


def project_analytics(
    spark: SparkSession, data_dir: str, key: bytes = sample.KEY
) -> DataFrame:
    """Build the analytics document for each eligible history row."""
    return curation.project_analytics(admit_analytics(spark, data_dir), key).drop(
        "doc_id"
    )


def ensure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the tables in a new catalog namespace, load both stores, and query each table's row count with SQL."""
    warehouse = sample.create_temp_warehouse(spark)
    warehouse.write_history(_read_history(spark, data_dir))
    warehouse.write_analytics(_read_analytics(spark, data_dir))
    table_names = ("profile_history", "profile_analytics", "rejects")
    count_queries = (
        f"SELECT '{name}' AS name, count(*) AS row_count FROM {warehouse.name}.{name}"
        for name in table_names
    )
    return spark.sql(" UNION ALL ".join(count_queries))


def write_history(
    spark: SparkSession, data_dir: str, key: bytes = sample.KEY
) -> DataFrame:
    """Upsert the curated archive into an empty history table and read it back."""
    warehouse = sample.create_temp_warehouse(spark)
    warehouse.write_history(curate_profiles(spark, data_dir, key))
    return warehouse.read("profile_history").select(HISTORY.names)


def write_analytics(
    spark: SparkSession, data_dir: str, key: bytes = sample.KEY
) -> DataFrame:
    """Append a document for each eligible archived record to an empty analytics store and read it back."""
    stores = sample.create_temp_stores(spark)
    stores.write_analytics(
        curation.project_analytics(
            curation.filter_analytics_eligible(curate_profiles(spark, data_dir, key)),
            key,
        )
    )
    return stores.analytics.read().drop("doc_id")


def fan_out(spark: SparkSession, data_dir: str, key: bytes = sample.KEY) -> DataFrame:
    """Consume the topic and report which tables each message was written to."""
    stores = sample.create_temp_stores(spark)
    Consumer(stores, key).catch_up(stream_table(spark, data_dir, "profile_messages"))
    return reconcile_messages(_read_messages(spark, data_dir), stores)


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's messages, in total and by ingestion outcome."""
    return messages.ingest_counts(_read_messages(spark, data_dir))


def filter_by_insertion_time(
    spark: SparkSession,
    data_dir: str,
    start: datetime = sample.START_OF_2024,
    end: datetime = sample.SEPTEMBER_2024,
) -> DataFrame:
    """Partition the history by day and read only the range from ``start`` (inclusive) to ``end`` (exclusive)."""
    partitioned_df = layouts.write_by_time(
        _read_history(spark, data_dir), work_folder(spark, "history_by_day")
    )
    return history.filter_by_insertion_time(partitioned_df, start, end)


def scan_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the analytics store through a connector that uses its storage types, and apply the declared schema."""
    return connectors.scan_analytics(
        spark, table_connector(spark, data_dir, "profile_analytics")
    )


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each document's birth and registration dates to the timestamps used by the charts."""
    documents_df = connectors.coerce_timestamps(scan_analytics(spark, data_dir))
    return documents_df.select("doc_id", "dob_date", "registration_date")


def registration_age_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (registration date, age) points for the registration chart."""
    return reports.registration_age_points(_read_analytics(spark, data_dir))


def average_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean age across all analytics documents."""
    return reports.average_age(_read_analytics(spark, data_dir))


def rank_nationalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank nationalities by user count for the nationality bar chart."""
    return reports.rank_nationalities(
        reports.users_by_nationality(_read_analytics(spark, data_dir))
    )


def write_reports(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Write users by nationality, the average age and the ``top`` email domains as tables, and return their union."""
    analytics_df = _read_analytics(spark, data_dir)
    top_domains_df = (
        people.users_by_email_domain(_read_archive(spark, data_dir))
        .orderBy(desc("user_count"), "email_domain")
        .limit(top)
    )
    summaries = {
        "nationality": reports.users_by_nationality(analytics_df).select(
            col("nat").alias("item"), "user_count"
        ),
        "average_age": reports.average_age(analytics_df),
        "email_domain": top_domains_df.select(
            col("email_domain").alias("item"), "user_count"
        ),
    }
    return union_with_label(
        connectors.write_reports(summaries, work_folder(spark, "reports")), "report"
    )


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_messages")


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_profiles")


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_history")


def _read_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_analytics")


def _select_from_archive(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return _read_archive(spark, data_dir).select(
        "ingest_id", *(column.alias(name) for name, column in columns.items())
    )


def _parse_dob() -> Column:
    return dates.parse_iso_timestamp(col("dob.date"))
