"""Run the library's jobs from the command line or through spark-submit."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from profilemill.functions.crypto import WrongKeyError
from profilemill.operators import consistency
from profilemill.operators.encryption import require_readable
from profilemill.operators.history import (
    INSERTION_DAY,
    PARTITION_PERIODS,
    filter_by_insertion_time,
    latest_profiles,
    lookup_by_email,
)
from profilemill.operators.register import DataLocations
from profilemill.plans import (
    dashboard,
    databases,
    loading,
    migration,
    privacy,
    producer,
    redrive,
    rekeying,
    upkeep,
)
from profilemill.plans.syncing import TooManyDeletionsError, sync_stores
from profilemill.queries.listing import named_queries
from profilemill.schemas import ARCHIVE, HISTORY_STORE, RESPONSE, TICKET
from profilemill.session import build_session
from profilemill.sources import layouts
from profilemill.sources.api import (
    HttpTransport,
    RetryPolicy,
    plan_requests,
    stream_requests,
)
from profilemill.sources.connectors import (
    Connector,
    cassandra_history,
    mongodb_analytics,
    open_connector,
    scan_analytics,
    scan_history,
)
from profilemill.sources.files import Folder
from profilemill.sources.stores import Stores
from profilemill.sources.tables import empty_dataframe, read_rows, write_export
from profilemill.sources.topics import Topic, open_topic, read_profile_stream
from profilemill.sources.warehouse import Warehouse
from profilemill.streaming import people, reports, sessions
from profilemill.streaming.consumer import (
    Consumer,
    SuppressingConsumer,
    WarehouseConsumer,
)
from profilemill.streaming.databases import DatabaseConsumer
from profilemill.streaming.producer import Producer, log_api_responses
from profilemill.streaming.store_lag import StoreLag, union_store_writes


def _key(path: str) -> bytes:
    """Read a hex-encoded key from a file, which keeps it out of the shell history and the process list."""
    try:
        return bytes.fromhex(Path(path).read_text())
    except (OSError, ValueError) as exc:
        raise argparse.ArgumentTypeError(
            f"cannot read a hexadecimal key from {path}"
        ) from exc


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _load_purposes(path: str) -> dict[str, str]:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as exc:
        raise argparse.ArgumentTypeError(f"cannot read JSON from {path}") from exc


_MONITORS = {
    "console": reports.ConsoleReport,
    "counts": reports.IngestCounts,
    "hourly": reports.HourlyTraffic,
    "summaries": reports.SummaryReports,
    "trending": reports.TrendingDomains,
    "resends": sessions.ResendDeduplicator,
    "bursts": sessions.EmailBursts,
    "current": people.CurrentProfiles,
    "new-users": people.NewAndReturning,
}

# Each command parameter maps to the CLI option of the same name.
_OPTIONS: dict[str, dict] = {
    "analytics": {
        "help": "analytics documents: a table of this library, plain Parquet, or a MongoDB address"
    },
    "analytics_copy": {
        "help": "the copy of the analytics store: a MongoDB address, or a folder"
    },
    "archive": {"help": "archived profiles: a table of this library, or plain Parquet"},
    "as_of": {"type": date.fromisoformat, "help": "day for which ages are computed"},
    "ask_topic": {
        "action": "store_true",
        "help": "read the topic once, to make up for progress that is missing",
    },
    "by": {
        "choices": ["time", "email"],
        "help": "partition by the time of insertion, or bucket by email",
    },
    "cassandra": {"help": "KEYSPACE.TABLE that receives a copy of the history"},
    "checkpoint": {"help": "folder in which the consumer keeps its place in the topic"},
    "compact": {
        "action": "store_true",
        "help": "rewrite stores in folders, so that their old files can be deleted",
    },
    "cutoff": {
        "type": _parse_timestamp,
        "help": "ISO instant, UTC unless it says otherwise",
    },
    "data": {"help": "folder with the input tables"},
    "dry_run": {"action": "store_true", "help": "only count the changes"},
    "email": {"help": "an email, exactly as it was typed"},
    "end": {
        "type": _parse_timestamp,
        "help": "ISO instant before which rows were inserted",
    },
    "every": {
        "type": _parse_seconds,
        "help": "keep running with a batch every so many seconds; else stop when caught up",
    },
    "export": {"help": "folder that export-access wrote"},
    "failure_budget": {
        "type": int,
        "help": "number of failed attempts after which polling ends",
    },
    "files": {"help": "folder of JSON Lines files"},
    "first_request": {
        "type": int,
        "help": "number of the first request; continue where the last run ended",
    },
    "history": {
        "help": "history rows: a table of this library, plain Parquet, or cassandra://KEYSPACE.TABLE"
    },
    "history_copy": {
        "help": "the copy of the history: cassandra://KEYSPACE.TABLE, or a folder"
    },
    "key": {
        "type": _key,
        "metavar": "FILE",
        "help": "file that holds the AES key in hexadecimal",
    },
    "max_deleted": {
        "type": float,
        "help": "share of a copy's rows, from 0 to 1, that may be deleted",
    },
    "mongodb": {
        "help": "mongodb://HOST/DATABASE.COLLECTION that receives a copy of the analytics store"
    },
    "monitor": {"choices": list(_MONITORS), "help": "what to keep track of"},
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "NAME",
        "help": "see the list command",
    },
    "namespace": {"help": "catalog namespace in which the stores are kept"},
    "new_key": {
        "type": _key,
        "metavar": "FILE",
        "help": "file that holds the next AES key in hexadecimal",
    },
    "new_analytics": {
        "help": "the new analytics store: a folder that does not exist yet, or a MongoDB address"
    },
    "new_history": {
        "help": "the new history: a folder that does not exist yet, or cassandra://KEYSPACE.TABLE"
    },
    "period": {
        "choices": list(PARTITION_PERIODS),
        "help": "what a partition holds; months suit a small store",
    },
    "progress": {
        "help": "folder that remembers what was sent to this topic; needed unless the topic is a folder"
    },
    "purposes": {
        "type": _load_purposes,
        "metavar": "FILE",
        "help": "JSON object that says why each place holds its data",
    },
    "quarantine": {
        "help": "where unreadable rows go: a folder, mongodb://HOST/DATABASE or cassandra://KEYSPACE"
    },
    "rate": {"type": float, "help": "requests per second"},
    "rejects": {
        "help": "the rejects: a table of this library, plain Parquet, or a database address"
    },
    "reports": {
        "help": "where reports go: a folder, mongodb://HOST/DATABASE or cassandra://KEYSPACE"
    },
    "requests": {
        "type": int,
        "help": "number of profiles to fetch; for produce, in each batch",
    },
    "responses": {
        "help": "log of the API's answers: a table of this library, or plain Parquet"
    },
    "run_id": {
        "help": "name of this run; a restart under the same name skips what is done"
    },
    "staging": {
        "help": "shared folder in which the changes are saved before they are sent"
    },
    "start": {
        "type": _parse_timestamp,
        "help": "ISO instant from which on rows were inserted",
    },
    "stores": {"help": "folder of the history, analytics and rejects tables"},
    "target": {
        "help": "folder to write to; for dashboard, also a database as in --reports"
    },
    "ticket": {"type": int, "help": "ticket_id of the subject"},
    "tickets": {"help": "people's requests: a table of this library, or plain Parquet"},
    "timeout": {"type": float, "help": "seconds to wait for an answer"},
    "topic": {"help": "kafka://HOST:PORT/TOPIC, or a folder"},
    "url": {"help": "address of the profile API"},
    "versions": {"type": int, "help": "number of versions per email"},
    "wait": {"type": float, "help": "seconds between the attempts of a request"},
    "workers": {"type": int, "help": "number of concurrent pollers"},
}

_COMMANDS: dict[str, Callable[..., None]] = {}


def _register_command(
    name: str,
) -> Callable[[Callable[..., None]], Callable[..., None]]:
    return lambda handler: _COMMANDS.setdefault(name, handler)


@_register_command("produce")
def _produce(
    spark: SparkSession,
    url: str,
    requests: int,
    topic: str,
    target: str,
    workers: int = 8,
    timeout: float = 10,
    wait: float = RetryPolicy.wait_seconds,
    every: timedelta | None = None,
    failure_budget: int | None = None,
) -> None:
    """Fetch profiles from the API in batches, log the responses to the target, and publish profiles to the topic."""
    policy = RetryPolicy(wait_seconds=wait, failure_budget=failure_budget)
    job = Producer(
        spark,
        target,
        HttpTransport(url, timeout),
        open_topic(spark, topic),
        policy,
        _resolve_source_uri(spark, target),
    )
    job.run(stream_requests(spark, requests, workers), every)


@_register_command("poll")
def _poll(
    spark: SparkSession,
    url: str,
    requests: int,
    first_request: int,
    target: str,
    workers: int = 8,
    timeout: float = 10,
    wait: float = RetryPolicy.wait_seconds,
    failure_budget: int | None = None,
) -> None:
    """Fetch profiles from the API and log every attempt. Requests left pending by a failure budget run first."""
    requests_df = plan_requests(spark, first_request, requests, workers)
    label = f"requests-{first_request}-{requests}"
    policy = RetryPolicy(wait_seconds=wait, failure_budget=failure_budget)
    producer.poll_api(requests_df, HttpTransport(url, timeout), target, policy, label)


@_register_command("record")
def _record(
    spark: SparkSession,
    url: str,
    rate: float,
    target: str,
    workers: int = 8,
    timeout: float = 10,
    wait: float = RetryPolicy.wait_seconds,
    every: timedelta | None = None,
) -> None:
    """Poll the API at a fixed rate and log every attempt as plain Parquet in the target's rows subdirectory."""
    options = {
        "url": url,
        "workers": workers,
        "timeout_seconds": timeout,
        "wait_seconds": wait,
    }
    log_api_responses(spark, target, rate, options, every).awaitTermination()


@_register_command("settle")
def _resolve_requests(spark: SparkSession, responses: str, target: str) -> None:
    """Write the outcome of each logged request, along with the successful responses."""
    producer.resolve_requests(read_rows(spark, responses, RESPONSE), target)


@_register_command("publish")
def _publish(
    spark: SparkSession,
    responses: str,
    topic: str,
    progress: str | None = None,
    ask_topic: bool = False,
) -> None:
    """Publish profiles from a response log to the topic, up to the seventh failure of each polling session."""
    target_topic = open_topic(spark, topic)
    responses_df = read_rows(spark, responses, RESPONSE)
    producer.publish_profiles(
        responses_df,
        target_topic,
        _resolve_source_uri(spark, responses),
        _resolve_progress_path(target_topic, progress),
        ask_topic,
    )


@_register_command("replay")
def _replay(
    spark: SparkSession,
    archive: str,
    topic: str,
    progress: str | None = None,
    ask_topic: bool = False,
) -> None:
    """Publish archived profiles to the topic."""
    target_topic = open_topic(spark, topic)
    archive_df = read_rows(spark, archive, ARCHIVE)
    producer.replay_archive(
        archive_df,
        target_topic,
        _resolve_source_uri(spark, archive),
        _resolve_progress_path(target_topic, progress),
        ask_topic,
    )


@_register_command("consume")
def _consume(
    spark: SparkSession,
    topic: str,
    stores: str,
    key: bytes,
    namespace: str | None = None,
    every: timedelta | None = None,
    tickets: str | None = None,
    cassandra: str | None = None,
    mongodb: str | None = None,
) -> None:
    """Stream the topic into both stores. If tickets are given, suppress subjects who requested erasure."""
    history_copy = cassandra_history(*cassandra.split(".")) if cassandra else None
    analytics_copy = mongodb_analytics(mongodb) if mongodb else None
    target = Stores(spark, stores, namespace, history_copy, analytics_copy)
    job = (
        SuppressingConsumer(target, key, read_rows(spark, tickets, TICKET))
        if tickets
        else Consumer(target, key)
    )
    job.run(read_profile_stream(spark, topic), every)


@_register_command("ingest")
def _ingest(
    spark: SparkSession,
    topic: str,
    history: str,
    analytics: str,
    reports: str,
    checkpoint: str,
    key: bytes,
    tickets: str | None = None,
    every: timedelta | None = None,
) -> None:
    """Stream the topic directly into both databases. If tickets are given, suppress subjects who requested erasure."""
    stores = databases.Databases(*map(open_connector, (history, analytics, reports)))
    tickets_df = read_rows(spark, tickets, TICKET) if tickets else None
    DatabaseConsumer(spark, checkpoint, stores, key, tickets_df).run(
        read_profile_stream(spark, topic), every
    )


@_register_command("warehouse")
def _warehouse(
    spark: SparkSession,
    topic: str,
    namespace: str,
    target: str,
    key: bytes,
    period: str = INSERTION_DAY,
    every: timedelta | None = None,
) -> None:
    """Stream the topic into plain, time-partitioned catalog tables under the target. Deletes are not supported."""
    job = WarehouseConsumer(Warehouse(spark, namespace, target, period), key)
    job.run(read_profile_stream(spark, topic), every)


@_register_command("dashboard")
def _dashboard(spark: SparkSession, analytics: str, target: str) -> None:
    """Refresh the tables behind the three dashboard charts."""
    dashboard.refresh_dashboard(_read_analytics(spark, analytics), target)


@_register_command("chain")
def _run_pipeline(
    spark: SparkSession,
    responses: str,
    topic: str,
    stores: str,
    key: bytes,
    target: str,
    namespace: str | None = None,
    progress: str | None = None,
) -> None:
    """Run the publish, consume and dashboard steps in sequence."""
    target_topic = open_topic(spark, topic)
    responses_df = read_rows(spark, responses, RESPONSE)
    source_uri = _resolve_source_uri(spark, responses)
    progress = _resolve_progress_path(target_topic, progress)
    dashboard.run_pipeline(
        responses_df,
        target_topic,
        Stores(spark, stores, namespace),
        key,
        target,
        source_uri,
        progress,
    )


@_register_command("adopt")
def _bootstrap_stores(
    spark: SparkSession,
    history: str,
    analytics: str,
    stores: str,
    namespace: str | None = None,
) -> None:
    """Bootstrap new stores from existing history rows and analytics documents."""
    loading.bootstrap_stores(
        Stores(spark, stores, namespace),
        _read_history(spark, history),
        _read_analytics(spark, analytics),
    )


@_register_command("migrate")
def _migrate(
    spark: SparkSession,
    history: str,
    analytics: str,
    new_history: str,
    new_analytics: str,
    key: bytes,
    period: str = INSERTION_DAY,
) -> None:
    """Migrate two stores with no shared record id to typed, searchable stores, linking each document to its row."""
    old_stores = migration.StorePair(
        _get_existing_connector(spark, history),
        _get_existing_connector(spark, analytics),
    )
    new_stores = migration.StorePair(
        open_connector(new_history), open_connector(new_analytics)
    )
    migration.migrate_stores(spark, old_stores, new_stores, key, period)


@_register_command("redrive")
def _redrive(
    spark: SparkSession,
    topic: str,
    history: str,
    analytics: str,
    rejects: str,
    key: bytes,
) -> None:
    """Reprocess messages rejected for their birth date format, updating only the affected rows."""
    connectors = (
        _get_existing_connector(spark, uri) for uri in (history, analytics, rejects)
    )
    redrive.redrive_rejects(open_topic(spark, topic).read(), *connectors, key)


@_register_command("backfill")
def _backfill(
    spark: SparkSession,
    files: str,
    stores: str,
    key: bytes,
    namespace: str | None = None,
) -> None:
    """Load JSON Lines files into both stores."""
    loading.backfill_json_files(files, Stores(spark, stores, namespace), key)


@_register_command("upsert")
def _upsert(
    spark: SparkSession,
    topic: str,
    stores: str,
    key: bytes,
    namespace: str | None = None,
) -> None:
    """Upsert the topic's messages into the history, overwriting rows with matching keys."""
    loading.upsert_history(
        open_topic(spark, topic).read(), Stores(spark, stores, namespace), key
    )


@_register_command("watch")
def _watch(
    spark: SparkSession,
    monitor: str,
    topic: str,
    target: str,
    key: bytes | None = None,
    history: str | None = None,
    every: timedelta | None = None,
) -> None:
    """Run a streaming monitor on the topic. Some monitors require the key; new-users also requires the history."""
    available_args = {"key": key, "history": history and _read_history(spark, history)}
    required_args = {
        name: available_args[name]
        for name in available_args.keys()
        & inspect.signature(_MONITORS[monitor]).parameters
    }
    if missing := [
        f"--{name}" for name, value in required_args.items() if value is None
    ]:
        raise SystemExit(f"the {monitor} monitor needs {' and '.join(sorted(missing))}")
    _MONITORS[monitor](spark, target, **required_args).run(
        read_profile_stream(spark, topic), every
    )


@_register_command("watch-lag")
def _watch_lag(
    spark: SparkSession, stores: str, target: str, every: timedelta | None = None
) -> None:
    """Flag history rows whose analytics document is late or missing."""
    monitored_stores = Stores(spark, stores)
    writes_df = union_store_writes(
        monitored_stores.history.stream(), monitored_stores.analytics.stream()
    )
    StoreLag(spark, target).run(writes_df, every)


@_register_command("repair")
def _repair(
    spark: SparkSession, stores: str, key: bytes, namespace: str | None = None
) -> None:
    """Backfill missing analytics documents from the history."""
    target = Stores(spark, stores, namespace)
    upkeep.repair_analytics(target.history.read(), target, key)


@_register_command("dedupe")
def _dedupe(spark: SparkSession, stores: str, namespace: str | None = None) -> None:
    """Deduplicate the analytics store, keeping one document per message."""
    target = Stores(spark, stores, namespace)
    upkeep.dedupe_analytics(target.analytics.read(), target.analytics)
    target.ensure_tables()


@_register_command("refresh-ages")
def _refresh_ages(
    spark: SparkSession, stores: str, as_of: date, namespace: str | None = None
) -> None:
    """Recompute the ages in the analytics store as of the given date."""
    target = Stores(spark, stores, namespace)
    upkeep.refresh_ages(target.analytics.read(), target.analytics, as_of)
    target.ensure_tables()


@_register_command("purge")
def _purge(
    spark: SparkSession, stores: str, cutoff: datetime, namespace: str | None = None
) -> None:
    """Delete history versions older than the cutoff, always keeping the latest version of each email."""
    target = Stores(spark, stores, namespace)
    upkeep.purge_history(target.history.read(), target.history, cutoff)
    target.ensure_tables()


@_register_command("compact")
def _compact(spark: SparkSession, stores: str, namespace: str | None = None) -> None:
    """Compact the stores by merging small files and dropping superseded rows."""
    upkeep.compact_stores(Stores(spark, stores, namespace))


@_register_command("upkeep")
def _run_maintenance(
    spark: SparkSession,
    history: str,
    analytics: str,
    reports: str,
    tickets: str,
    key: bytes,
    cutoff: datetime,
    as_of: date,
    staging: str,
    compact: bool = False,
) -> None:
    """Erase, purge, deduplicate, repair and refresh ages in both databases, and rebuild the dashboard reports."""
    stores = databases.Databases(
        _get_existing_connector(spark, history),
        _get_existing_connector(spark, analytics),
        open_connector(reports),
    )
    databases.run_maintenance(
        stores, read_rows(spark, tickets, TICKET), key, cutoff, as_of, staging, compact
    )


@_register_command("sync")
def _sync(
    spark: SparkSession,
    history: str,
    analytics: str,
    history_copy: str,
    analytics_copy: str,
    key: bytes,
    max_deleted: float = 0.5,
    dry_run: bool = False,
) -> None:
    """Sync both stores to their replicas, sending only the rows that differ."""
    source = migration.StorePair(
        _get_existing_connector(spark, history),
        _get_existing_connector(spark, analytics),
    )
    replica = migration.StorePair(
        open_connector(history_copy), open_connector(analytics_copy)
    )
    try:
        sync_stores(spark, source, replica, key, max_deleted, dry_run)
    except TooManyDeletionsError as exc:
        raise SystemExit(f"{exc}; if that is meant, raise --max-deleted") from exc


@_register_command("reconcile")
def _reconcile(
    spark: SparkSession, history: str, analytics: str, target: str | None = None
) -> None:
    """List the messages that are inconsistent between the two stores."""
    reconciliation_df = consistency.reconcile_stores(
        _read_history(spark, history), _read_analytics(spark, analytics)
    )
    _write_or_show(reconciliation_df.where(~reconciliation_df["expected"]), target)


@_register_command("lookup")
def _lookup(
    spark: SparkSession,
    history: str,
    email: str | None = None,
    key: bytes | None = None,
    start: datetime = datetime(1, 1, 2, tzinfo=UTC),
    end: datetime = datetime(9999, 12, 30, tzinfo=UTC),
    target: str | None = None,
) -> None:
    """Look up history rows by email, insertion time range, or both."""
    if email is not None and key is None:
        raise SystemExit("looking up an email needs --key")
    history_df = layouts.scan_history_with_layout(
        spark, _get_existing_connector(spark, history)
    )
    if email is not None:
        require_readable(history_df, HISTORY_STORE, key)
    filtered_df = filter_by_insertion_time(history_df, start, end)
    _write_or_show(
        filtered_df if email is None else lookup_by_email(filtered_df, email, key),
        target,
    )


@_register_command("latest")
def _latest(
    spark: SparkSession, history: str, versions: int = 1, target: str | None = None
) -> None:
    """List the latest profile versions for each email."""
    _write_or_show(
        latest_profiles(
            layouts.scan_history_with_layout(
                spark, _get_existing_connector(spark, history)
            ),
            versions,
        ),
        target,
    )


@_register_command("lay-out")
def _optimize_layout(
    spark: SparkSession, history: str, by: str, target: str, period: str = INSERTION_DAY
) -> None:
    """Write a partitioned or bucketed copy of the history, so that lookup and latest scan or shuffle less data."""
    if by == "time":
        layouts.write_by_time(_read_history(spark, history), target, period)
    else:
        layouts.write_by_email(_read_history(spark, history), target)


@_register_command("register")
def _build_data_register(
    spark: SparkSession,
    topic: str,
    archive: str,
    history: str,
    analytics: str,
    purposes: dict[str, str],
    key: bytes,
    reports: str,
) -> None:
    """Build the data protection register for the topic, archive, history and analytics locations."""
    plaintext_dfs = open_topic(spark, topic).read(), read_rows(spark, archive, ARCHIVE)
    locations = DataLocations(
        *plaintext_dfs, _read_history(spark, history), _read_analytics(spark, analytics)
    )
    privacy.compile_register(locations, purposes, key, reports)


@_register_command("renew")
def _rebuild_stores(
    spark: SparkSession,
    stores: str,
    key: bytes,
    target: str,
    tickets: str | None = None,
    new_key: bytes | None = None,
    namespace: str | None = None,
) -> None:
    """Apply erasure requests, key rotation or both to a paused consumer's stores. Resume the consumer on the target."""
    tickets_df = (
        read_rows(spark, tickets, TICKET) if tickets else empty_dataframe(spark, TICKET)
    )
    privacy.erase_and_rekey_stores(
        Stores(spark, stores),
        tickets_df,
        key,
        new_key or key,
        Stores(spark, target, namespace),
    )


@_register_command("export-access")
def _export_access(
    spark: SparkSession, tickets: str, history: str, key: bytes, target: str
) -> None:
    """Export, in plaintext, the stored profile versions of every subject with an access request."""
    privacy.export_access_requests(
        read_rows(spark, tickets, TICKET), _read_history(spark, history), key, target
    )


@_register_command("hand-out")
def _export_subject_data(
    spark: SparkSession, export: str, ticket: int, target: str
) -> None:
    """Write one subject's records from an access export as JSON Lines."""
    privacy.write_subject_export(spark.read.parquet(export), ticket, target)


@_register_command("erase")
def _erase(
    spark: SparkSession,
    tickets: str,
    history: str,
    analytics: str,
    archive: str,
    key: bytes,
    target: str,
    namespace: str | None = None,
) -> None:
    """Copy history, analytics and archive data, excluding subjects who requested erasure. For live stores, see renew."""
    tables = (
        _read_history(spark, history),
        _read_analytics(spark, analytics),
        read_rows(spark, archive, ARCHIVE),
    )
    privacy.erase_subjects(
        read_rows(spark, tickets, TICKET),
        *tables,
        key,
        Stores(spark, target, namespace),
    )


@_register_command("rotate-key")
def _rotate_key(
    spark: SparkSession,
    history: str,
    analytics: str,
    key: bytes,
    new_key: bytes,
    target: str,
    run_id: str,
    namespace: str | None = None,
) -> None:
    """Copy history and analytics data, re-encrypting it with a new key. For live stores, see renew."""
    tables = _read_history(spark, history), _read_analytics(spark, analytics)
    privacy.rotate_stores(
        *tables, key, new_key, Stores(spark, target, namespace), run_id
    )


@_register_command("rekey")
def _rekey(
    spark: SparkSession,
    history: str,
    analytics: str,
    quarantine: str,
    key: bytes,
    new_key: bytes,
) -> None:
    """Rotate the encryption key of both databases in place, and quarantine rows that cannot be decrypted."""
    stores = _get_existing_connector(spark, history), _get_existing_connector(
        spark, analytics
    )
    rekeying.rekey_databases(spark, *stores, open_connector(quarantine), key, new_key)


@_register_command("query")
def _query(
    spark: SparkSession,
    name: str,
    data: str,
    key: bytes | None = None,
    new_key: bytes | None = None,
    target: str | None = None,
) -> None:
    """Run a named query on a data directory. Write the result as Parquet, or show its first rows without a target."""
    query = named_queries()[name]
    # Require explicit keys: queries default to the publicly known sample key, which must never be used on real data.
    available_args = {
        "key": ("--key", key),
        "old_key": ("--key", key),
        "new_key": ("--new-key", new_key),
    }
    required_args = {
        parameter: available_args[parameter]
        for parameter in inspect.signature(query).parameters
        if parameter in available_args
    }
    if missing := [option for option, value in required_args.values() if value is None]:
        raise SystemExit(f"the query {name} needs {' and '.join(missing)}")
    _write_or_show(
        query(
            spark,
            data,
            **{parameter: value for parameter, (_, value) in required_args.items()},
        ),
        target,
    )


@_register_command("list")
def _list_queries() -> None:
    """List the named queries."""
    for name, query in sorted(named_queries().items()):
        print(f"{name:<28} {inspect.getdoc(query)}")


def _read_history(spark: SparkSession, uri: str) -> DataFrame:
    return scan_history(spark, _get_existing_connector(spark, uri))


def _read_analytics(spark: SparkSession, uri: str) -> DataFrame:
    return scan_analytics(spark, _get_existing_connector(spark, uri))


def _get_existing_connector(spark: SparkSession, uri: str) -> Connector:
    connector = open_connector(uri)
    if "path" in connector.options and not Folder(spark, uri).exists():
        raise SystemExit(f"there is nothing at {uri}")
    return connector


def _resolve_progress_path(topic: Topic, progress_path: str | None) -> str:
    if not (progress_path or topic.progress):
        raise SystemExit("publishing to a broker needs --progress")
    return progress_path or topic.progress


def _resolve_source_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so that equivalent paths identify the same message source."""
    return Folder(spark, path).address()


def _write_or_show(df: DataFrame, target: str | None) -> None:
    if target:
        write_export(df, target)
    else:
        df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="profilemill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for parameter in inspect.signature(handler).parameters.values():
            if parameter.name != "spark":
                required_or_default = (
                    {"required": True}
                    if parameter.default is parameter.empty
                    else {"default": parameter.default}
                )
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_OPTIONS[parameter.name],
                    **required_or_default,
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    handler = _COMMANDS[options.pop("command")]
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("profilemill").setLevel(logging.INFO)
    if "spark" in inspect.signature(handler).parameters:
        options["spark"] = spark or build_session()
    try:
        handler(**options)
    except WrongKeyError as exc:
        raise SystemExit(f"wrong key: {exc}") from exc
