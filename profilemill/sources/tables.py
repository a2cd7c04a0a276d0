"""Parquet tables with atomic commits that are safe to retry after a crash.

Plain Parquet has no transactions or primary keys, so each write goes to its own directory and becomes
visible only once an empty commit marker exists::

    _staged/3/                     staging directory for the third write; rows are moved once its marker exists
    commit_no=3/                   the rows that it added
    _retired/commit_no=3/          tombstones: the keys whose earlier rows it overwrote, if any
    _commits/3.upsert.<span>.<label>   the commit marker, with the min and max timestamp of the rows

Files are immutable, so a job can read a table while writing to it. A write that reuses the label of
an earlier commit is a no-op, which makes replayed batches and redelivered loads idempotent.
A table supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros
from pyspark.sql.types import StructType

from profilemill.operators.frames import estimated_bytes
from profilemill.operators.spans import Span
from profilemill.schemas import INT, build_struct, prune_schema
from profilemill.session import configure
from profilemill.sources.files import Folder, parquet_reader

COMMIT_NO = "commit_no"
APPEND = "append"
UPSERT = "upsert"
SNAPSHOT = "snapshot"

_MIN_GROWTH_RATIO = 0.25


class Commit(NamedTuple):
    number: int
    kind: str
    earliest: int | None
    latest: int | None
    label: str

    @classmethod
    def parse(cls, marker: str) -> "Commit":
        commit_no, kind, *timestamps, label = marker.split(".", 4)
        return cls(
            int(commit_no), kind, *(int(ts) if ts else None for ts in timestamps), label
        )

    def marker(self) -> str:
        return ".".join("" if field is None else str(field) for field in self)

    def may_reach(self, span: Span) -> bool:
        return span.first is not None and (
            self.latest is None
            or span.first <= self.latest
            and self.earliest <= span.last
        )


class Table:
    """A transactional Parquet table stored at ``path``.

    If ``schema`` is omitted, it is inferred from the data written. Only :meth:`upsert` requires a ``key``.
    With a ``time_column``, :meth:`read_within` can prune commits by time, and :meth:`compact`
    range-partitions the files by time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        key: Sequence[str] = (),
        time_column: str | None = None,
    ):
        self.spark = configure(spark)
        self.folder = Folder(spark, path)
        self.retired_folder = self.folder / "_retired"
        self.schema = schema
        self.key = list(key)
        self.time_column = time_column
        self._markers = self.folder / "_commits"
        self._written_here: list[tuple[int, Folder]] = []
        self._known: list[Commit] = []

    def commits(self) -> list[Commit]:
        """Return all commits in order. The cached list is refreshed only if another instance has started a write."""
        if self._staged(self._known[-1].number + 1 if self._known else 1).exists():
            self._known = sorted(map(Commit.parse, self._markers.names()))
            if self._known:
                self._publish(self._known[-1].number)
        return list(self._known)

    def live_commits(self) -> list[Commit]:
        """Return the commits that make up the current table state: the latest snapshot and all later commits."""
        commits = self.commits()
        start = max(
            (index for index, commit in enumerate(commits) if commit.kind == SNAPSHOT),
            default=0,
        )
        return commits[start:]

    def has(self, label: str | None) -> bool:
        return any(commit.label == label for commit in self.commits())

    def is_new(self) -> bool:
        return not self.commits()

    def read(self) -> DataFrame:
        """Read the current table state. Later writes do not affect the returned DataFrame."""
        live = self.live_commits()
        return self._rows_of(live, live)

    def read_within(self, span: Span, start: str | None = None) -> DataFrame:
        """Read the rows whose timestamp, or interval from the ``start`` column to that timestamp, overlaps ``span``.

        Commits entirely outside the span are pruned without listing their files.
        """
        live = self.live_commits()
        rows = self._rows_of(
            [commit for commit in live if commit.may_reach(span)], live
        )
        return rows.where(span.meets(start or self.time_column, self.time_column))

    def read_commit(self, label: str) -> DataFrame:
        """Read the rows added by the commit with ``label``, ignoring any later changes to them."""
        matching_commits = [
            commit for commit in self.commits() if commit.label == label
        ]
        return self._scan(self.folder, self.schema, matching_commits).drop(COMMIT_NO)

    def read_with_change(self) -> DataFrame:
        """Read the table with a ``change`` column for the latest commit: ``inserted``, ``replaced`` or ``kept``."""
        live = self.live_commits()
        unchanged = self._rows_of(live[:-1], live).withColumn("change", lit("kept"))
        replaced_keys = self._retired_keys(live[-1:]).select(
            *self.key, lit("replaced").alias("change")
        )
        changed = (
            self._rows_of(live[-1:], live)
            .join(replaced_keys, self.key, "left")
            .fillna("inserted", ["change"])
        )
        return unchanged.unionByName(changed)

    def stream(self) -> DataFrame:
        """Stream all committed rows, including overwritten ones, in bounded batches. Snapshots re-emit their rows."""
        self.commits()
        return parquet_reader(self.spark, self.schema).parquet(
            f"{self.folder.path}/{COMMIT_NO}=*"
        )

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        self._commit(APPEND, label, rows)

    def upsert(
        self, rows: DataFrame, retire: DataFrame, label: str | None = None
    ) -> None:
        """Tombstone the existing rows whose key is in ``retire`` and add ``rows``, without rewriting the rest."""
        self._commit(
            UPSERT, label, rows, None if self.is_new() else retire.select(*self.key)
        )

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``rows`` as a new snapshot.

        Directories written by this instance are deleted once two newer snapshots exist, which gives
        in-flight readers time to finish. Directories from earlier runs are never deleted.
        """
        previous = self.live_commits()[:1]
        if self._commit(SNAPSHOT, label, rows) and previous:
            while self._written_here and self._written_here[0][0] < previous[0].number:
                self._written_here.pop(0)[1].remove()

    def compact_if_grown(self, commit_interval: int) -> None:
        """Every ``commit_interval`` live commits, :meth:`compact` if the table has grown enough since its base commit.

        The growth threshold limits write amplification to a few rewrites per row, however long the table is in use.
        """
        live = self.live_commits()
        if not live or len(live) % commit_interval:
            return
        base_bytes, added_bytes = (
            estimated_bytes(self._scan(self.folder, self.schema, commits))
            for commits in (live[:1], live[1:])
        )
        if added_bytes > _MIN_GROWTH_RATIO * base_bytes:
            self.compact()

    def compact(self) -> None:
        """Rewrite the table as a single snapshot, merging small files and dropping overwritten rows."""
        if len(self.live_commits()) <= 1:
            return
        rows = self.read()
        if self.time_column is None:
            self.replace(rows.hint("rebalance"))
            return
        # Partitioning by key spreads a skewed timestamp over several files; sorting by it enables data skipping.
        key = self.key or rows.columns[:1]
        self.replace(
            rows.repartitionByRange(self.time_column, *key).sortWithinPartitions(*key)
        )

    def _commit(
        self,
        kind: str,
        label: str | None,
        rows: DataFrame,
        retire: DataFrame | None = None,
    ) -> bool:
        label = label or uuid.uuid4().hex
        if not re.fullmatch(r"[\w.-]+", label, re.ASCII):
            raise ValueError(
                f"a label may hold letters, digits, dots, dashes and underscores, not {label!r}"
            )
        commits = self.commits()
        if any(commit.label == label for commit in commits):
            return False

        # Skip commit numbers taken by crashed writes, which leave a staging directory without a marker.
        commit_no = commits[-1].number + 1 if commits else 1
        while self._staged(commit_no).exists():
            commit_no += 1

        self.schema = self.schema or rows.schema.toNullable()
        if missing_columns := set(self.schema.names) - set(rows.columns):
            raise ValueError(
                f"the rows for {self.folder.path} lack {sorted(missing_columns)}"
            )
        commit = Commit(
            commit_no, kind, *self._stage(rows.to(self.schema), commit_no), label
        )
        if retire is not None:
            retire.write.parquet(
                _commit_partition_folder(self.retired_folder, commit_no).path
            )
        # Record an upsert without tombstones as an append, so that readers can skip the anti-join.
        if kind == UPSERT and (
            retire is None or self._retired_keys([commit]).isEmpty()
        ):
            commit = commit._replace(kind=APPEND)
        self._markers.add_empty_file(commit.marker())
        self._publish(commit_no)
        self._known.append(commit)
        self._written_here += [
            (commit_no, _commit_partition_folder(base, commit_no))
            for base in (self.folder, self.retired_folder)
        ]
        return True

    def _staged(self, commit_no: int) -> Folder:
        """Return a commit's staging directory. It is left in place, empty, to reserve the commit number."""
        return self.folder / f"_staged/{commit_no}"

    def _stage(self, rows: DataFrame, commit_no: int) -> Span:
        """Write a commit's rows to staging, hidden from readers, and return their time span, if any."""
        self._staged(commit_no).create()
        target = (self._staged(commit_no) / "rows").path
        if self.time_column is None:
            rows.write.parquet(target)
            return Span(None, None)
        observation = Observation()
        micros = unix_micros(self.time_column)
        rows.observe(
            observation, F.min(micros).alias("first"), F.max(micros).alias("last")
        ).write.parquet(target)
        return Span(*map(observation.get.get, Span._fields))

    def _publish(self, commit_no: int) -> None:
        """Move committed rows from staging into the table. After a crash, the next reader or writer does this."""
        staged_folder = self._staged(commit_no) / "rows"
        if staged_folder.exists():
            staged_folder.move_to(_commit_partition_folder(self.folder, commit_no))

    def _rows_of(self, commits: list[Commit], live: list[Commit]) -> DataFrame:
        """Read the rows of ``commits`` that no ``live`` commit has tombstoned.

        Only commits before the latest upsert can contain overwritten rows, so only those need the anti-join.
        """
        if self.schema is None:
            if not live:
                raise ValueError(f"nothing has been written to {self.folder.path}")
            self.schema = self.spark.read.parquet(
                _commit_partition_folder(self.folder, live[0].number).path
            ).schema
        last_upsert_no = max(
            (commit.number for commit in live if commit.kind == UPSERT), default=0
        )
        older_commits = [commit for commit in commits if commit.number < last_upsert_no]
        unaffected_rows = self._scan(
            self.folder, self.schema, commits[len(older_commits) :]
        )
        if not older_commits:
            return unaffected_rows.drop(COMMIT_NO)
        if not self.key:
            raise ValueError(
                f"{self.folder.path} has overwritten rows and cannot be read without its key"
            )
        rows = self._scan(self.folder, self.schema, older_commits)
        tombstones = self._retired_keys(live[live.index(older_commits[0]) + 1 :])
        is_deleted = [
            *(rows[name] == tombstones[name] for name in self.key),
            rows[COMMIT_NO] < tombstones[COMMIT_NO],
        ]
        return (
            rows.join(tombstones, is_deleted, "left_anti")
            .union(unaffected_rows)
            .drop(COMMIT_NO)
        )

    def _retired_keys(self, commits: list[Commit]) -> DataFrame:
        upserts = [commit for commit in commits if commit.kind == UPSERT]
        return self._scan(
            self.retired_folder, prune_schema(self.schema, self.key), upserts
        )

    def _scan(
        self, base: Folder, schema: StructType, commits: list[Commit]
    ) -> DataFrame:
        schema = build_struct(schema, **{COMMIT_NO: INT})
        if not commits:
            return empty_dataframe(self.spark, schema)
        paths = [f"{base.path}/{COMMIT_NO}={commit.number}" for commit in commits]
        return (
            self.spark.read.schema(schema).option("basePath", base.path).parquet(*paths)
        )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so that joins with it are optimized away."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_rows(
    spark: SparkSession, path: str, schema: StructType, key: Sequence[str] = ()
) -> DataFrame:
    """Read ``path``, which may be a :class:`Table` or plain Parquet."""
    table = Table(spark, path, schema, key)
    return (
        spark.read.schema(schema).parquet(path).select(*schema.names)
        if table.is_new()
        else table.read()
    )


def write_report(rows: DataFrame, target: str) -> DataFrame:
    """Overwrite the table at ``target`` with ``rows`` and read it back."""
    table = Table(rows.sparkSession, target)
    table.replace(rows)
    return table.read()


def write_export(rows: DataFrame, target: str) -> DataFrame:
    """Export ``rows`` as plain Parquet and read them back. ``target`` must not already exist."""
    spark = configure(rows.sparkSession)
    rows.write.parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


def _commit_partition_folder(base: Folder, commit_no: int) -> Folder:
    return base / f"{COMMIT_NO}={commit_no}"
