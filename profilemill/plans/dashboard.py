"""Dashboard tables and the end-to-end pipeline that builds them from API responses."""

import logging

from pyspark.sql import DataFrame

from profilemill.operators import reports
from profilemill.operators.frames import union_with_label
from profilemill.plans.producer import publish_profiles
from profilemill.schemas import DATE, DOUBLE, LONG, STRING, build_struct
from profilemill.sources.connectors import Connector, coerce_timestamps, write_reports
from profilemill.sources.progress import PublishProgress
from profilemill.sources.stores import Stores
from profilemill.sources.tables import Table
from profilemill.sources.topics import Topic
from profilemill.streaming.consumer import Consumer

log = logging.getLogger(__name__)

DAILY_SUMMARY_SCHEMA = build_struct(
    day=DATE,
    nat=STRING,
    user_count=LONG,
    age_count=LONG,
    total_age=LONG,
    avg_age=DOUBLE,
)


def build_chart_data(analytics: DataFrame) -> dict[str, DataFrame]:
    """Return the data for the three charts, keyed by chart name."""
    analytics = coerce_timestamps(analytics)
    return {
        "age_by_gender": reports.total_age_by_gender(analytics),
        "registration": reports.registration_age_points(analytics),
        "nationality": reports.rank_nationalities(
            reports.users_by_nationality(analytics)
        ),
    }


def refresh_dashboard(
    analytics: DataFrame, target: str | Connector
) -> dict[str, DataFrame]:
    """Overwrite the three chart tables in a folder or database, and return them by name."""
    return write_reports(build_chart_data(analytics), target)


def chart_series(charts: dict[str, DataFrame]) -> DataFrame:
    """Union the charts from :func:`refresh_dashboard` into a common schema: ``label`` or ``x_time``, and ``y``."""
    column_mappings = {
        "age_by_gender": {"gender": "label", "total_age": "y"},
        "registration": {"registration_date": "x_time", "age": "y"},
        "nationality": {"nat": "label", "user_count": "y"},
    }
    series = {
        name: charts[name].withColumnsRenamed(mapping)
        for name, mapping in column_mappings.items()
    }
    return union_with_label(series, "chart").select(
        "chart", "label", "x_time", "y", "position"
    )


def merge_daily_summary(batch: DataFrame, batch_id: str, target: str) -> DataFrame:
    """Incrementally merge a batch of documents into the daily summary at ``target``, and return the summary.

    Earlier batches are not reread, and merging the same ``batch_id`` again is a no-op.
    """
    summary = Table(batch.sparkSession, target, DAILY_SUMMARY_SCHEMA)
    summary.replace(
        reports.merge_summaries(summary.read(), reports.daily_summary(batch)), batch_id
    )
    return summary.read()


def run_pipeline(
    responses: DataFrame,
    topic: Topic,
    stores: Stores,
    key: bytes,
    target: str,
    source: str | None = None,
    progress_path: str | None = None,
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Publish and consume profiles, then refresh the dashboard. Return the charts and the totals across all runs.

    Each stage reads the previous stage's persisted output and skips completed work, so the pipeline can be
    rerun after an interruption at any point. The producer's ``progress_path`` defaults to ``topic.progress``.
    """
    progress_path = progress_path or topic.progress
    if progress_path is None:
        raise ValueError("a chain over a broker needs a folder for its progress")
    publish_profiles(responses, topic, source, progress_path)
    Consumer(stores, key).catch_up(topic.stream())
    charts = refresh_dashboard(stores.analytics.read(), target)
    totals = {
        "sent": PublishProgress(stores.spark, progress_path, source).total(),
        **stores.totals(),
    }
    log.info("%(sent)d sent, %(inserted)d inserted, %(rejected)d rejected", totals)
    return charts, totals
