"""Resolve most windows of hot anchors with a distributed sort that keeps their spans intact.

The suffixes starting at the anchors are range-partitioned, sorted and split into contiguous shards. A window that
extends past its suffix's common prefix with the shard's first and last suffixes can only repeat within that shard, so
the shard's suffix array resolves it. A second pass sorts the rest of each span by the text preceding the anchor.

At the boundary of a common passage, this resolves the windows that extend past it. Only the passage itself remains,
and its copies can then be deduplicated.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, length
from pyspark.sql.pandas.types import from_arrow_schema

from profilemill.llm.anchors import find_pivoted_spans
from profilemill.llm.arrays import Ragged, concat_ranges, make_struct_array
from profilemill.llm.difference_cover import SHARD_BYTES, mark_repeated_windows
from profilemill.llm.shingles import word_spans
from profilemill.operators.frames import union_all
from profilemill.session import Scratch, shuffle_partitions

# The unresolved part of a span, the context used as its next sort key, and the repeated runs found in the last pass.
_PART_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "copies": pa.int64(),
        "offset": pa.int32(),
        "data": pa.binary(),
        "pivot": pa.int32(),
        "context": pa.binary(),
        "runs": pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()})),
    }
)


def resolve_repeats_by_context(
    hot_spans_df: DataFrame, window_length: int, anchor_length: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Find repeated windows in rows of ``key``, ``data`` and ``copies``, and return two DataFrames.

    The first holds runs of repeated windows from ``start`` to ``stop``. The second holds the ``offset`` and ``data`` of
    the unresolved parts, whose windows never match a resolved window.
    """

    def split_into_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(_deduplicate_parts(batch, window_length, anchor_length)),
                _PART_SCHEMA,
            )

    def trim_parts(
        batches: Iterator[pa.RecordBatch], backwards: bool
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in Ragged.of_bytes(batch["data"]).slices(SHARD_BYTES):
                yield _trim_shared_context(
                    batch[: shard.size], window_length, anchor_length, backwards
                )
                batch = batch[shard.size :]

    output_schema = from_arrow_schema(_PART_SCHEMA)
    unresolved_df = scratch.keep(
        hot_spans_df.mapInArrow(split_into_parts, output_schema)
    )
    pass_dfs = [unresolved_df]
    for backwards in (False, True):
        partitioned_df = unresolved_df.drop("runs").repartitionByRange(
            shuffle_partitions(hot_spans_df.sparkSession), "context", "key"
        )
        trimmed_df = partitioned_df.sortWithinPartitions("context").mapInArrow(
            partial(trim_parts, backwards=backwards), output_schema
        )
        pass_dfs.append(scratch.keep(trimmed_df))
        unresolved_df = pass_dfs[-1].where(length("data") >= window_length)
    return union_all(pass_dfs).select("key", inline("runs")), unresolved_df.select(
        "key", "copies", "offset", "data"
    )


def _deduplicate_parts(
    batch: pa.RecordBatch, window_length: int, anchor_length: int
) -> Iterator[dict]:
    """Split each span into one part per anchor position and yield its distinct parts.

    In periodic text most parts are identical. Every occurrence after the first is recorded as a repeated run.
    """
    records = batch.select(["key", "copies", "data"]).to_pylist()
    spans = find_pivoted_spans(
        Ragged.of_bytes(batch["data"]), window_length, anchor_length
    ).T.tolist()
    for row, row_spans in groupby(spans, itemgetter(0)):
        record, parts = records[row], {}
        for _, start, num_windows, pivot in row_spans:
            data = record["data"][start : start + num_windows + window_length - 1]
            if data not in parts:
                parts[data] = record | dict(
                    offset=start, data=data, pivot=pivot, context=data[pivot:], runs=[]
                )
                continue
            parts[data]["copies"] += record["copies"]
            runs = parts[data]["runs"]
            run_start = (
                runs.pop()["start"] if runs and runs[-1]["stop"] == start else start
            )
            runs.append({"start": run_start, "stop": start + num_windows})
        yield from parts.values()


def _trim_shared_context(
    shard: pa.RecordBatch, window_length: int, anchor_length: int, backwards: bool
) -> pa.RecordBatch:
    texts = Ragged.of_bytes(shard["data"])
    offsets = shard["offset"].to_numpy()
    window_counts = texts.lengths - window_length + 1
    resolved_counts = np.minimum(
        _unshared_suffix_lengths(Ragged.of_bytes(shard["context"])), window_counts
    )
    is_resolved = np.zeros(len(texts.values), bool)
    is_resolved[
        concat_ranges(
            texts.offsets[:-1] + (0 if backwards else window_counts - resolved_counts),
            resolved_counts,
        )
    ] = True

    is_repeated = np.repeat(shard["copies"].to_numpy() > 1, texts.lengths)
    if (is_resolved & ~is_repeated).any():
        is_repeated |= mark_repeated_windows(texts, window_length)
    run_starts, run_lengths = word_spans(texts, is_repeated & is_resolved)
    starts = (
        run_starts.values + (offsets - texts.offsets[:-1])[run_starts.row_numbers()]
    )
    runs = make_struct_array(
        start=starts.astype(np.int32), stop=(starts + run_lengths).astype(np.int32)
    )

    left_trim = resolved_counts if backwards else np.zeros_like(resolved_counts)
    pivots = shard["pivot"].to_numpy() - left_trim
    spans = zip(left_trim, left_trim + texts.lengths - resolved_counts)
    remainders = [
        text[start:stop]
        for text, (start, stop) in zip(shard["data"].to_pylist(), spans)
    ]
    contexts = [
        b"" if backwards else text[: pivot + anchor_length][::-1]
        for text, pivot in zip(remainders, pivots)
    ]
    columns = (
        offsets + left_trim,
        remainders,
        pivots,
        contexts,
        Ragged(runs, run_starts.offsets).to_lists(),
    )
    return pa.record_batch([shard["key"], shard["copies"], *columns], _PART_SCHEMA)


def _unshared_suffix_lengths(contexts: Ragged) -> np.ndarray:
    """Count the bytes of each sorted context past its longest common prefix with the first or last context."""
    padded = np.full((contexts.size, contexts.lengths.max() + 1), -1, np.int16)
    padded[contexts.row_numbers(), concat_ranges(0, contexts.lengths)] = contexts.values
    prefix_lengths = [
        ((padded != boundary) | (padded < 0)).argmax(axis=1)
        for boundary in (padded[0], padded[-1])
    ]
    return contexts.lengths - np.maximum(*prefix_lengths)
