"""Base class and helpers for streaming jobs: checkpoint management and idempotent batch replay."""

import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from profilemill.session import cached, configure, overridden
from profilemill.sources.files import Folder
from profilemill.sources.tables import Table

CHECKPOINT = "_checkpoint"

# Each state partition writes a file per batch, and a report of a few thousand rows needs only a few partitions.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}

# Keep unbounded state off-heap in RocksDB, and checkpoint only each batch's changelog.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming query whose tables and checkpoint are stored under ``root``.

    After a crash, Spark replays the last batch with the same label. Writes are idempotent because a
    :class:`~profilemill.sources.tables.Table` skips any label it has already committed.
    Tables held as attributes of the job are compacted between batches as needed.
    """

    output_mode = "append"
    settings: Mapping[str, str] = {}
    commits_between_compactions = 100

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = str(root)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch of :meth:`transform` output. The batch is cached, so it can be read repeatedly."""

    def start(
        self, stream: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``. If omitted, process the available data and stop."""
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )
        with overridden(self.spark, self.settings):
            return (
                writer.option("checkpointLocation", f"{self.root}/{CHECKPOINT}")
                .trigger(**_trigger(every))
                .start()
            )

    def run(self, stream: DataFrame, every: timedelta | None = None) -> None:
        """Call :meth:`start` and block until the query terminates."""
        self.start(stream, every).awaitTermination()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data available since the last checkpoint, then stop."""
        self.run(stream)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a new checkpoint cannot reuse the labels of an old one.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with cached(batch):
            if self.output_mode != "append":
                # Force evaluation: an aggregation commits state only when consumed, and a replay may skip every write.
                batch.count()
            self.write_batch(batch, batch_label(query_id, batch_id))
        for table in vars(self).values():
            if isinstance(table, Table):
                table.compact_if_grown(self.commits_between_compactions)


def batch_label(query_id: uuid.UUID | str, batch_id: int) -> str:
    return f"{query_id}-{batch_id}"


def is_batch_label(label: str) -> bool:
    return bool(re.fullmatch(r"[0-9a-f-]{36}-\d+", label))


def require_paused(spark: SparkSession, root: str) -> None:
    """Raise if a job at ``root`` has started a batch that it has not committed."""
    checkpoint = Folder(spark, root) / CHECKPOINT
    started_ids, committed_ids = (
        {name for name in (checkpoint / log_dir).names() if name.isdigit()}
        for log_dir in ("offsets", "commits")
    )
    if max(map(int, started_ids), default=None) != max(
        map(int, committed_ids), default=None
    ):
        raise RuntimeError(
            f"the job at {root} stopped within a batch; let it finish that batch first"
        )


def copy_checkpoint(spark: SparkSession, root: str, new_root: str) -> None:
    """Copy the checkpoint at ``root`` so a job at ``new_root`` can resume from it, unless it already has one."""
    source, target = (Folder(spark, path) / CHECKPOINT for path in (root, new_root))
    if source.exists() and not target.exists():
        staging_dir = Folder(spark, new_root) / f"_copying_{uuid.uuid4().hex}"
        source.copy_to(staging_dir)
        staging_dir.move_to(target)


def start_copy(
    stream: DataFrame, root: str, every: timedelta | None = None
) -> StreamingQuery:
    """Append ``stream`` to Parquet files in ``root/rows`` exactly once, at each interval or until caught up."""
    writer = stream.writeStream.option(
        "checkpointLocation", f"{root}/{CHECKPOINT}"
    ).trigger(**_trigger(every))
    return writer.format("parquet").start(f"{root}/rows")


def copy_stream(stream: DataFrame, root: str) -> DataFrame:
    """Copy the data currently available in ``stream``, and return the rows written across all runs."""
    start_copy(stream, root).awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{root}/rows")


def _trigger(every: timedelta | None) -> dict[str, str | bool]:
    return (
        {"processingTime": f"{every.total_seconds()} seconds"}
        if every
        else {"availableNow": True}
    )
