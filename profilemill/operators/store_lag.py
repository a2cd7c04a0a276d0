"""Check that each history write has a matching analytics document within the allowed lag."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from profilemill.functions.dates import to_microseconds
from profilemill.operators.skew import lookup_join

# Allow for clock skew between the stores: a document may be timestamped slightly before its history row.
MAX_EARLY = timedelta(minutes=1)
MAX_LATE = timedelta(minutes=10)

_SLICE_DURATION = timedelta(hours=1)
_EVENT_KEY = ["ingest_id", "insertion_timestamp"]


def match_documents(writes: DataFrame, documents: DataFrame) -> DataFrame:
    """Annotate each write with the count of on-time documents for its message, and the earliest one's ID and lag.

    A range join would emit every write-document pair for a heavily replayed message. Instead, both sides are
    unioned and partitioned by message and hour, and each count is the difference of two running sums.
    """
    max_early_us = to_microseconds(MAX_EARLY)
    max_late_us = to_microseconds(MAX_LATE)
    event_time = col("at")

    def slice_index(time_us: Column) -> Column:
        return floor(time_us / to_microseconds(_SLICE_DURATION))

    combined = documents.select(*_EVENT_KEY, "doc_id").unionByName(
        writes.select(*_EVENT_KEY), allowMissingColumns=True
    )
    events = combined.groupBy(*_EVENT_KEY).agg(
        count("doc_id").alias("documents"),
        F.min("doc_id").alias("doc_id"),
        bool_or(isnull("doc_id")).alias("has_write"),
    )
    # Replicate each event to every time slice that could contain a matching write.
    timeline = events.withColumn("at", unix_micros("insertion_timestamp")).withColumn(
        "slice",
        explode(
            sequence(
                slice_index(event_time - max_late_us),
                slice_index(event_time + max_early_us),
            )
        ),
    )
    slice_window = Window.partitionBy("ingest_id", "slice")

    def count_documents_up_to(offset_us: int) -> Column:
        running_total = F.sum("documents").over(
            slice_window.orderBy(event_time).rangeBetween(
                Window.unboundedPreceding, offset_us
            )
        )
        return coalesce(running_total, lit(0))

    candidate_window = slice_window.orderBy(event_time.desc()).rangeBetween(
        Window.unboundedPreceding, max_early_us
    )
    with_matches = timeline.withColumns(
        {
            "match_count": count_documents_up_to(max_late_us)
            - count_documents_up_to(-max_early_us - 1),
            "next": F.min(
                when(col("documents") > 0, struct(event_time, "doc_id"))
            ).over(candidate_window),
        }
    )
    is_overdue = col("match_count") == 0
    match_results = with_matches.where(
        col("has_write") & (col("slice") == slice_index(event_time))
    ).select(
        *_EVENT_KEY,
        "match_count",
        when(~is_overdue, col("next.doc_id")).alias("doc_id"),
        when(~is_overdue, col("next.at") - event_time).alias("lag_us"),
        is_overdue.alias("overdue"),
    )
    return lookup_join(writes, match_results, _EVENT_KEY)
