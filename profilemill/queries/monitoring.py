"""Streaming queries that monitor the topic and stores. Each processes the available data and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from profilemill.queries import sample
from profilemill.session import work_folder
from profilemill.sources.dataset import read_table, stream_table
from profilemill.streaming.people import NewAndReturning
from profilemill.streaming.reports import (
    ConsoleReport,
    HourlyTraffic,
    IngestCounts,
    SummaryReports,
    TrendingDomains,
)
from profilemill.streaming.sessions import EmailBursts, ResendDeduplicator
from profilemill.streaming.store_lag import StoreLag, union_store_writes


def store_aggregate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user counts by nationality, average age and the top ten email domains."""
    job = SummaryReports(spark, work_folder(spark, "summary_reports"))
    job.catch_up(_read_topic_stream(spark, data_dir))
    return job.read()


def stream_console_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user count and mean age by nationality and gender, printing the report after each micro-batch."""
    job = ConsoleReport(spark, work_folder(spark, "console_report"))
    job.catch_up(_read_topic_stream(spark, data_dir))
    return job.report.read()


def stream_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages received, stored and rejected per day."""
    job = IngestCounts(spark, work_folder(spark, "ingest_counts"))
    job.catch_up(_read_topic_stream(spark, data_dir))
    return job.days.read()


def stream_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late messages in hourly event-time windows, based on send time."""
    job = HourlyTraffic(spark, work_folder(spark, "hourly_traffic"))
    job.catch_up(_read_topic_stream(spark, data_dir))
    return job.windows.read()


def stream_trending_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five email domains in each 24-hour sliding window."""
    job = TrendingDomains(spark, work_folder(spark, "trending_domains"))
    job.catch_up(_read_topic_stream(spark, data_dir))
    return job.rankings.read()


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent messages and return each original with its resend count."""
    job = ResendDeduplicator(spark, work_folder(spark, "resends"))
    job.catch_up(_read_topic_stream(spark, data_dir))
    return job.resend_counts()


def stream_email_bursts(
    spark: SparkSession, data_dir: str, key: bytes = sample.KEY
) -> DataFrame:
    """Detect message bursts per email, which suggest a stuck poller or an automated account."""
    job = EmailBursts(spark, work_folder(spark, "bursts"), key)
    job.catch_up(_read_topic_stream(spark, data_dir))
    return job.bursts.read()


def stream_new_vs_returning(
    spark: SparkSession, data_dir: str, key: bytes = sample.KEY
) -> DataFrame:
    """Report daily active emails, split into new and returning."""
    job = NewAndReturning(
        spark,
        work_folder(spark, "new_users"),
        key,
        read_table(spark, data_dir, "profile_history"),
    )
    job.catch_up(_read_topic_stream(spark, data_dir))
    return job.days.read()


def stream_store_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each eligible history row has a matching analytics document within ten minutes, and the lag."""
    job = StoreLag(spark, work_folder(spark, "store_lag"))
    history, analytics = (
        stream_table(spark, data_dir, name)
        for name in ("profile_history", "profile_analytics")
    )
    job.catch_up(union_store_writes(history, analytics))
    return job.verdicts.read()


def _read_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "profile_messages")
