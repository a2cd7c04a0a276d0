"""Monitor write lag between the two stores and flag history rows whose analytics document is overdue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType

from profilemill.operators.skew import lookup_join
from profilemill.operators.spans import Span
from profilemill.operators.store_lag import MAX_EARLY, MAX_LATE, match_documents
from profilemill.schemas import BINARY, TIMESTAMP, LONG, build_struct
from profilemill.session import cached
from profilemill.sources.tables import Table
from profilemill.streaming.job import StreamJob

_HISTORY_WRITE_SCHEMA = build_struct(
    email=BINARY, insertion_timestamp=TIMESTAMP, ingest_id=LONG
)
_DOCUMENT_SCHEMA = build_struct(
    doc_id=LONG, insertion_timestamp=TIMESTAMP, ingest_id=LONG
)
_LAG_RESULT_SCHEMA = build_struct(
    _HISTORY_WRITE_SCHEMA,
    match_count=LONG,
    doc_id=LONG,
    lag_us=LONG,
    overdue=BooleanType(),
)
_INSERTION_TIME_COLUMN = "insertion_timestamp"


def union_store_writes(history: DataFrame, analytics: DataFrame) -> DataFrame:
    """Union the analytics documents with the history rows that expect one, as the input to :class:`StoreLag`."""
    eligible_history = history.where(col("dob_date").isNotNull()).select(
        *_HISTORY_WRITE_SCHEMA.names
    )
    return eligible_history.unionByName(
        analytics.select(*_DOCUMENT_SCHEMA.names), allowMissingColumns=True
    )


class StoreLag(StreamJob):
    """Maintains a lag result for every history row, plus a separate table of overdue rows.

    A stream-stream outer join requires watermarks and never revises its output. This job instead re-evaluates
    a message's stored results when its document arrives late, which clears false positives.
    Redelivered rows, for example after a store is compacted, are deduplicated.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.verdicts = Table(
            spark,
            f"{root}/verdicts",
            _LAG_RESULT_SCHEMA,
            _HISTORY_WRITE_SCHEMA.names,
            time_column=_INSERTION_TIME_COLUMN,
        )
        self.overdue = Table(
            spark, f"{root}/overdue", _HISTORY_WRITE_SCHEMA, _HISTORY_WRITE_SCHEMA.names
        )
        self._documents = Table(
            spark,
            f"{root}/documents",
            _DOCUMENT_SCHEMA,
            time_column=_INSERTION_TIME_COLUMN,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.where(col("ingest_id").isNotNull())

    def write_batch(self, batch: DataFrame, label: str) -> None:
        is_document = col("doc_id").isNotNull()
        self._documents.append(batch.where(is_document), label)
        history_span = Span.of(batch, _INSERTION_TIME_COLUMN).widened(
            MAX_LATE, MAX_EARLY
        )
        stored_documents = self._documents.read_within(
            history_span.widened(MAX_EARLY, MAX_LATE)
        )
        # A single late row can widen the time range to much of the table, so also filter by the batch's ingest IDs.
        documents = _filter_to_batch_ids(stored_documents, batch).distinct()
        with cached(self._judged_before(batch, history_span)) as prior_writes:
            writes = (
                batch.where(~is_document)
                .select(*_HISTORY_WRITE_SCHEMA.names)
                .union(prior_writes)
                .distinct()
            )
            with cached(match_documents(writes, documents)) as lag_results:
                # Write the lag results last: a replay must see their pre-batch state.
                self.overdue.upsert(
                    lag_results.where("overdue"), retire=prior_writes, label=label
                )
                self.verdicts.upsert(lag_results, retire=prior_writes, label=label)

    def _judged_before(self, batch: DataFrame, span: Span) -> DataFrame:
        """Return previously evaluated history rows within ``span`` whose ingest_id appears in ``batch``."""
        prior_writes = self.verdicts.read_within(span).select(
            *_HISTORY_WRITE_SCHEMA.names
        )
        return (
            prior_writes
            if self.verdicts.is_new()
            else _filter_to_batch_ids(prior_writes, batch)
        )


def _filter_to_batch_ids(df: DataFrame, batch: DataFrame) -> DataFrame:
    return lookup_join(
        df, batch.select("ingest_id").distinct(), ["ingest_id"], "left_semi"
    ).select(*df.columns)
