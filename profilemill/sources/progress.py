"""Producer-side tracking of published ids, which avoids scanning the topic for duplicates."""

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    explode,
    expr,
    getbit,
    sequence,
    shiftright,
)

from profilemill.schemas import LONG, build_struct
from profilemill.session import Scratch, shuffle_partitions
from profilemill.sources.files import Folder
from profilemill.sources.tables import empty_dataframe
from profilemill.sources.topics import Topic, namespace_ingest_ids

ID_RANGE = build_struct(first_id=LONG, last_id=LONG)

# Ranges never cross a multiple of 2**_BLOCK_BITS, which bounds the cost of building or exploding one.
_BLOCK_BITS = 16


class PublishProgress:
    """Tracks the id ranges that one ``source`` has published to one topic. State is stored under ``path``.

    Each send writes its ranges and a ``_begun`` marker first, then a ``_finished`` marker once the topic has accepted
    every message. Only ids from unfinished sends need to be checked against the topic.
    """

    def __init__(self, spark: SparkSession, path: str, source: str | None = None):
        self.spark = spark
        self.source = source
        self._folder = (
            Folder(spark, path)
            / hashlib.sha256((source or "").encode()).hexdigest()[:32]
        )
        self._begun, self._finished = (
            self._folder / "_begun",
            self._folder / "_finished",
        )

    def published(self) -> DataFrame:
        """Return the inclusive ``first_id`` to ``last_id`` ranges that are confirmed as published."""
        return self._ranges(self._finished.names())

    def total(self) -> int:
        """Return the number of published ids."""
        return (
            self.published().agg(F.sum(col("last_id") - col("first_id") + 1)).first()[0]
            or 0
        )

    def publish(
        self, messages: DataFrame, topic: Topic, check_topic: bool = False
    ) -> int:
        """Send the messages with unpublished ids and return the number sent.

        Published ids are skipped even if they have since expired from the topic. With ``check_topic``, messages already
        in the topic are recorded as published without being resent. One such run backfills progress that was lost, or
        that was not yet tracked when the source sent its first messages.
        """
        finished = self._finished.names()
        unfinished = sorted(set(self._begun.names()) - set(finished))
        with Scratch(self.spark) as scratch:
            pending = scratch.keep(
                self._joined(messages, finished, "left_anti", scratch)
                if finished
                else messages
            )
            if pending.isEmpty():
                return 0
            needs_dedup = check_topic or (
                unfinished
                and not self._joined(
                    pending, unfinished, "left_semi", scratch
                ).isEmpty()
            )
            send_id = uuid.uuid4().hex
            id_ranges(pending).write.parquet((self._folder / send_id).path)
            self._begun.add_empty_file(send_id)
            sent_count = (topic.publish if needs_dedup else topic.send)(
                namespace_ingest_ids(pending, self.source)
            )
            self._finished.add_empty_file(send_id)
            return sent_count

    def _joined(
        self, messages: DataFrame, send_ids: list[str], how: str, scratch: Scratch
    ) -> DataFrame:
        """Join ``messages`` against the id ranges of the given sends.

        Ranges are encoded as 64-bit bitmaps to allow an equi-join, and materialized so that Spark knows their size.
        """
        ranges = self._ranges(send_ids).repartition(shuffle_partitions(self.spark))
        words = ranges.withColumn(
            "word",
            explode(sequence(*(shiftright(bound, 6) for bound in ID_RANGE.names))),
        )
        bitmask = expr(
            "shiftleft(-1L, int(greatest(first_id - 64 * word, 0)))"
            " & shiftrightunsigned(-1L, int(63 - least(last_id - 64 * word, 63)))"
        )
        bitmaps = scratch.keep(words.select("word", bitmask.alias("bits")))
        id_col = messages["ingest_id"]
        in_range = (bitmaps["word"] == shiftright(id_col, 6)) & (
            getbit(bitmaps["bits"], id_col.bitwiseAND(63)) == 1
        )
        return messages.join(bitmaps, in_range, how)

    def _ranges(self, send_ids: list[str]) -> DataFrame:
        if not send_ids:
            return empty_dataframe(self.spark, ID_RANGE)
        return self.spark.read.schema(ID_RANGE).parquet(
            *(f"{self._folder.path}/{send_id}" for send_id in send_ids)
        )


def id_ranges(messages: DataFrame) -> DataFrame:
    """Collapse consecutive ``ingest_id`` values into ranges (gaps and islands)."""
    id_col = col("ingest_id")
    ids = messages.select(id_col, shiftright(id_col, _BLOCK_BITS).alias("block"))
    run_id = id_col.bitwiseAND(2**_BLOCK_BITS - 1) - dense_rank().over(
        Window.partitionBy("block").orderBy(id_col)
    )
    runs = ids.withColumn("run", run_id).groupBy("block", "run")
    return runs.agg(
        F.min(id_col).alias("first_id"), F.max(id_col).alias("last_id")
    ).select(ID_RANGE.names)
