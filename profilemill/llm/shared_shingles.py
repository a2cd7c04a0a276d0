"""Find the shingles that each document shares with other documents, in ascending order of document frequency.

Counting with one Spark row per shingle would shuffle many times the size of the corpus. Instead, documents are
pre-aggregated in chunks, and each chunk emits one packed message of partial counts per hash bucket, with one entry per
distinct shingle. Each bucket sums its partial counts and sends every chunk the totals of its shingles that occur more
than once. A bucket receives at most one entry per chunk for a shingle, however frequent that shingle is.
"""

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from profilemill.llm.arrays import Ragged, lengths_to_offsets, mark_run_starts
from profilemill.llm.corpus import BATCH_BYTES, limit_arrow_batch_size, count_text_bytes
from profilemill.llm.shingles import shingle_sets
from profilemill.session import shuffle_partitions

# In a partial count, a ``holders`` entry is the index of the only document in the chunk that contains the shingle, or
# the negated document count if several do. Those documents are listed in the chunk's manifest, the one row per chunk
# with non-null ``docs``.
_DOC_INDEX_DTYPE = np.dtype("<i2")
_COUNT_DTYPE = np.dtype("<u4")
_DOC_TYPE = pa.struct(
    [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary())]
)
_MESSAGE_SCHEMA = pa.schema(
    [
        ("chunk", pa.int64()),
        ("bucket", pa.int64()),
        ("shingles", pa.binary()),
        ("holders", pa.binary()),
        ("counts", pa.binary()),
        ("docs", pa.list_(_DOC_TYPE)),
    ]
)
_MESSAGE_DDL = (
    "chunk long, bucket long, shingles binary, holders binary, counts binary,"
    " docs array<struct<doc_id: long, n_shingles: long, digest: binary>>"
)

SummarizeFn = Callable[[pa.StructArray, Ragged, Ragged], pa.Table]


def summarize_shared_shingles(
    docs: DataFrame, width: int, summarize_fn: SummarizeFn, output_schema: str
) -> DataFrame:
    """Apply ``summarize_fn`` to each chunk of documents and return its rows, which must match ``output_schema``.

    The function receives three arguments: the document metadata (``doc_id``, ``n_shingles`` and a ``digest`` of the
    shingle set), each document's shared shingles, and the number of rows in the corpus that contain each of them.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    n_buckets = max(
        2 * shuffle_partitions(spark), count_text_bytes(docs) // BATCH_BYTES
    )

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        max_docs = np.iinfo(_DOC_INDEX_DTYPE).max
        chunks = (
            batch.slice(start, max_docs)
            for batch in batches
            for start in range(0, len(batch), max_docs)
        )
        for chunk_id, chunk in enumerate(chunks, TaskContext.get().partitionId() << 32):
            yield from _build_shingle_messages(chunk_id, chunk, width, n_buckets)

    def summarize_chunk(messages: pa.Table) -> pa.Table:
        return summarize_fn(*_merge_shared_shingles(messages))

    # Sort so that a retried task produces the same chunks regardless of input row order.
    sorted_docs = docs.selectExpr(
        "cast(doc_id as long) as doc_id", "text"
    ).sortWithinPartitions("doc_id", "text")
    responses = (
        sorted_docs.mapInArrow(emit_partial_counts, _MESSAGE_DDL)
        .groupBy("bucket")
        .applyInArrow(_aggregate_shingle_counts, _MESSAGE_DDL)
    )
    return responses.groupBy("chunk").applyInArrow(summarize_chunk, output_schema)


def _build_message_batch(**columns: pa.Array | np.ndarray | list) -> pa.RecordBatch:
    n_rows = len(columns["chunk"])
    arrays = [
        (
            pa.array(columns[f.name], f.type)
            if f.name in columns
            else pa.nulls(n_rows, f.type)
        )
        for f in _MESSAGE_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_MESSAGE_SCHEMA)


def _unpack_column(column: pa.ChunkedArray, dtype: np.dtype | type) -> np.ndarray:
    return Ragged.of_bytes(column.combine_chunks()).values.view(dtype)


def _build_shingle_messages(
    chunk_id: int, docs: pa.RecordBatch, width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    doc_shingles = shingle_sets(Ragged.of_bytes(docs["text"]), width)
    digests = [
        hashlib.blake2b(doc_shingles.row(i), digest_size=16).digest()
        for i in range(doc_shingles.size)
    ]
    doc_metadata = pa.StructArray.from_arrays(
        [docs["doc_id"], pa.array(doc_shingles.lengths), pa.array(digests)],
        fields=list(_DOC_TYPE),
    )

    order = np.argsort(doc_shingles.values.view(np.uint64))
    shingles = doc_shingles.values[order]
    doc_indices = np.repeat(
        np.arange(doc_shingles.size, dtype=_DOC_INDEX_DTYPE), doc_shingles.lengths
    )[order]
    group_starts = np.flatnonzero(mark_run_starts(shingles))
    counts = np.diff(group_starts, append=len(shingles))
    is_repeated = np.repeat(counts > 1, counts)
    yield _build_message_batch(
        chunk=[chunk_id],
        bucket=[-1 - chunk_id],
        shingles=[shingles[is_repeated].tobytes()],
        holders=[doc_indices[is_repeated].tobytes()],
        docs=pa.ListArray.from_arrays([0, len(doc_metadata)], doc_metadata),
    )

    shingles = shingles[group_starts]
    doc_indices = np.where(counts > 1, -counts, doc_indices[group_starts]).astype(
        _DOC_INDEX_DTYPE
    )
    bucket_ids = (shingles.view(np.uint64) >> np.uint64(32)) * np.uint64(
        n_buckets
    ) >> np.uint64(32)
    bounds = np.append(np.flatnonzero(mark_run_starts(bucket_ids)), len(bucket_ids))
    yield _build_message_batch(
        chunk=np.full(len(bounds) - 1, chunk_id),
        bucket=bucket_ids[bounds[:-1]].astype(np.int64),
        shingles=Ragged(shingles, bounds).to_binary(),
        holders=Ragged(doc_indices, bounds).to_binary(),
    )


def _aggregate_shingle_counts(tallies: pa.Table) -> pa.Table:
    if tallies["docs"][0].is_valid:
        return tallies
    lengths = (
        pc.binary_length(tallies["holders"]).to_numpy() // _DOC_INDEX_DTYPE.itemsize
    )
    shingles = _unpack_column(tallies["shingles"], np.int64)
    doc_indices = _unpack_column(tallies["holders"], _DOC_INDEX_DTYPE)
    order = np.argsort(shingles)
    group_starts = np.flatnonzero(mark_run_starts(shingles[order]))
    totals = np.add.reduceat(
        np.maximum(-doc_indices[order].astype(np.int64), 1), group_starts
    )
    counts = np.empty(len(shingles), _COUNT_DTYPE)
    counts[order] = np.repeat(
        np.minimum(totals, np.iinfo(_COUNT_DTYPE).max),
        np.diff(group_starts, append=len(shingles)),
    )

    is_shared = counts > 1
    shared_shingles = Ragged(shingles, lengths_to_offsets(lengths)).where(is_shared)
    messages = _build_message_batch(
        chunk=tallies["chunk"].combine_chunks(),
        shingles=shared_shingles.to_binary(),
        holders=Ragged(doc_indices[is_shared], shared_shingles.offsets).to_binary(),
        counts=Ragged(counts[is_shared], shared_shingles.offsets).to_binary(),
    )
    return pa.Table.from_batches([messages.filter(shared_shingles.lengths > 0)])


def _merge_shared_shingles(messages: pa.Table) -> tuple[pa.StructArray, Ragged, Ragged]:
    manifest = messages.filter(pc.is_valid(messages["docs"]))
    responses = messages.filter(pc.is_null(messages["docs"]))
    docs = manifest["docs"][0].values
    shingles = _unpack_column(responses["shingles"], np.int64)
    doc_indices = _unpack_column(responses["holders"], _DOC_INDEX_DTYPE)
    counts = _unpack_column(responses["counts"], _COUNT_DTYPE)

    is_single_doc = doc_indices >= 0
    multi_doc_positions = np.flatnonzero(doc_indices < 0)
    multi_doc_positions = multi_doc_positions[np.argsort(shingles[multi_doc_positions])]
    manifest_shingles = _unpack_column(manifest["shingles"], np.int64)
    counts = np.concatenate(
        [
            counts[is_single_doc],
            counts[multi_doc_positions][
                np.searchsorted(shingles[multi_doc_positions], manifest_shingles)
            ],
        ]
    )
    shingles = np.concatenate([shingles[is_single_doc], manifest_shingles])
    doc_indices = np.concatenate(
        [
            doc_indices[is_single_doc],
            _unpack_column(manifest["holders"], _DOC_INDEX_DTYPE),
        ]
    )

    order = np.lexsort((shingles, counts, doc_indices))
    offsets = lengths_to_offsets(np.bincount(doc_indices, minlength=len(docs)))
    return docs, Ragged(shingles[order], offsets), Ragged(counts[order], offsets)
