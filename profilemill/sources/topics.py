"""The message topic between producer and consumer, backed by a Parquet directory or Kafka."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from profilemill.schemas import MESSAGE
from profilemill.session import configure
from profilemill.sources.files import Folder, parquet_reader
from profilemill.sources.tables import empty_dataframe

_MAX_MESSAGES_PER_BATCH = 50_000_000
_ID_HEADER = "ingest_id"
_OFFSET_BITS = 48


class Topic(ABC):
    """A topic of unkeyed messages with the :data:`profilemill.schemas.MESSAGE` schema."""

    # Default path for producer progress. None for brokers, which have nowhere to store it.
    progress: str | None = None

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the messages currently in the topic."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Stream all existing and new messages in bounded micro-batches."""

    @abstractmethod
    def _append(self, messages: DataFrame) -> None:
        """Append the messages to the topic."""

    def send(self, messages: DataFrame) -> int:
        """Send all messages and return the number sent."""
        observation = Observation()
        self._append(messages.observe(observation, count("*").alias("messages")))
        return observation.get.get("messages", 0)

    def publish(self, messages: DataFrame) -> int:
        """:meth:`send` the messages that are not already in the topic, matching on ingest_id and value.

        This scans the whole topic, so it is intended for resuming an interrupted send. A message is never skipped
        just because a different message has the same id.
        """
        digest = xxhash64("value")
        existing = self.read().select("ingest_id", digest.alias("digest"))
        return self.send(
            messages.withColumn("digest", digest)
            .join(existing, existing.columns, "left_anti")
            .drop("digest")
        )


def namespace_ingest_ids(messages: DataFrame, source: str | None) -> DataFrame:
    """Hash ingest ids with the ``source`` name, if given, so that sources with overlapping ids can share a topic."""
    if source is None:
        return messages
    return messages.withColumn(
        "ingest_id", shiftrightunsigned(xxhash64(lit(source), "ingest_id"), 2)
    )


class FolderTopic(Topic):
    """A topic backed by Parquet files. Columns outside the message schema are also stored."""

    def __init__(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ):
        self.spark = configure(spark)
        self.folder = Folder(spark, path)
        self.progress = f"{self.folder.path}/_published"
        self._files_per_batch = files_per_batch

    def read(self, schema: StructType = MESSAGE) -> DataFrame:
        if not self.folder.exists():
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.folder.path)

    def stream(self) -> DataFrame:
        if not self.folder.exists():
            self.folder.create()
        return stream_parquet(
            self.spark, self.folder.path, MESSAGE, self._files_per_batch
        )

    def _append(self, messages: DataFrame) -> None:
        messages.write.mode("append").parquet(self.folder.path)


class KafkaTopic(Topic):
    """A Kafka topic. Requires the Spark Kafka connector on the classpath."""

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = configure(spark)
        self.name = name
        self._options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self._reader_options()).load()
        )

    def stream(self) -> DataFrame:
        options = {
            "maxOffsetsPerTrigger": _MAX_MESSAGES_PER_BATCH,
            **self._reader_options(),
        }
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def _append(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            topic=self.name, **self._options
        ).save()

    def _reader_options(self) -> dict[str, str]:
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self._options,
        }


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """The topic at ``kafka://host:port/name``, or else the one in the folder ``address``."""
    if not uri.startswith("kafka://"):
        return FolderTopic(spark, uri)
    servers, _, name = uri.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://host:port/topic, not {uri}")
    return KafkaTopic(spark, servers, name)


def read_profile_stream(spark: SparkSession, uri: str) -> DataFrame:
    return open_topic(spark, uri).stream()


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    if Folder(spark, path).is_file():
        # The file source accepts only directories and globs, so use a glob that matches just this file.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return (
        parquet_reader(configure(spark), schema, files_per_batch)
        .parquet(path)
        .select(*schema.names)
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to unkeyed Kafka records, with the ingest_id in a header."""
    header = struct(
        lit(_ID_HEADER).alias("key"),
        col("ingest_id").cast("string").cast("binary").alias("value"),
    )
    return messages.select("value", array(header).alias("headers"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages.

    Records from other producers, which lack a valid id header, get a negative id derived from partition and offset.
    """
    header = get(F.filter("headers", lambda entry: entry["key"] == _ID_HEADER), 0)
    position = shiftleft(col("partition").cast("long"), _OFFSET_BITS) + col("offset")
    is_create_time = col("timestampType") == 0
    return records.select(
        coalesce(
            header["value"].cast("string").try_cast("long"), lit(-(2**63)) + position
        ).alias("ingest_id"),
        col("partition").cast("long").alias("topic_partition"),
        col("offset").alias("topic_offset"),
        when(is_create_time, col("timestamp")).alias("sent_ts"),
        col("timestamp").alias("arrival_ts"),
        "value",
    )
