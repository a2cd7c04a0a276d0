"""Fault injection helpers that crash a job between writes."""

from collections.abc import Callable, Collection
from contextlib import suppress

import pytest
from pyspark.errors import StreamingQueryException

from profilemill.sources.files import Folder
from tests.support.databases import FakeDatabaseServer


class Crash(Exception):
    pass


def run_with_crashes(
    monkeypatch: pytest.MonkeyPatch, job: Callable[[], object], label_suffix: str = ""
) -> int:
    """Retry ``job`` until it succeeds and return the number of injected crashes.

    For each table, the first write whose label ends with ``label_suffix`` fails after its files are written
    but before they are committed.
    """
    commit = Folder.add_empty_file
    crashed_paths = set()

    def commit_or_crash(marker_dir: Folder, name: str) -> None:
        if name.endswith(label_suffix) and marker_dir.path not in crashed_paths:
            crashed_paths.add(marker_dir.path)
            raise Crash
        commit(marker_dir, name)

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "add_empty_file", commit_or_crash)
        while True:
            previous_crash_count = len(crashed_paths)
            try:
                job()
                return previous_crash_count
            except (Crash, StreamingQueryException):
                if len(crashed_paths) == previous_crash_count:
                    raise


def run_with_write_failures(
    server: FakeDatabaseServer, job: Callable[[], object], tables: Collection[str]
) -> int:
    """Retry ``job`` until it succeeds and return the number of injected failures.

    Each type of write operation fails once for each table in ``tables``.
    """
    failed_writes = set()

    def fail_once(table: str, operation: str) -> None:
        if table in tables and (table, operation) not in failed_writes:
            failed_writes.add((table, operation))
            raise Crash

    server.fail_before = fail_once
    while True:
        with suppress(Crash):
            job()
            return len(failed_writes)
