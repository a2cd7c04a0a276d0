"""Exact substring deduplication of a corpus using a distributed suffix array.

A global suffix sort would shuffle dozens of bytes per byte of text. Only suffixes with a common prefix need to be
co-located, so they are sharded by anchor instead (:mod:`profilemill.llm.anchors`). Spark drops anchors that occur only
once, since they cannot be part of a repeat, deduplicates identical text spans and shuffles the rest. Each shard is then
sorted with the difference-cover algorithm, and adjacent suffixes are compared byte by byte.

A skewed anchor, such as one at the end of a very common passage, may have too much text for one shard. Its spans are
range-partitioned and sorted across the cluster (:mod:`profilemill.llm.context_sort`). The few unresolved spans are
deduplicated, split into about four pieces with longer anchors and resharded, until no anchor is skewed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
)

from profilemill.llm.anchors import AnchorSpans, stretches
from profilemill.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    make_struct_array,
    mark_run_starts,
    rebatch_by_key,
)
from profilemill.llm.context_sort import resolve_repeats_by_context
from profilemill.llm.corpus import (
    make_arrow_udf,
    left_join_replacing_columns,
    limit_arrow_batch_size,
    with_struct_fields,
)
from profilemill.llm.difference_cover import SHARD_BYTES, mark_repeated_windows
from profilemill.llm.shingles import word_spans
from profilemill.operators.skew import lookup_join
from profilemill.session import Scratch, materialize, shuffle_partitions

_PIECES_PER_SPLIT = 4
_OCCURRENCE_SCHEMA = "key binary, offset int, anchor long, copies long, data binary"
_RUNS_SCHEMA = "key binary, runs array<struct<start: int, stop: int>>"


@dataclass(frozen=True)
class _Dealing:
    """Sharding strategy that assigns anchors to windows of ``length`` bytes."""

    length: int
    cut_every: int | None = None

    @property
    def anchor_length(self) -> int:
        return max(1, self.length // 3)

    def stretches(self, texts: Ragged) -> AnchorSpans:
        return stretches(texts, self.length, self.anchor_length, self.cut_every)

    def finer(self) -> "_Dealing | None":
        """Return a strategy with smaller spans, or None once spans are down to two windows.

        Two-window spans with the same anchor differ in at most two bytes, so there are few of them.
        """
        n_windows = self.cut_every or 2 ** int(
            math.log2(self.length - self.anchor_length + 1)
        )
        return (
            replace(self, cut_every=max(2, n_windows // _PIECES_PER_SPLIT))
            if n_windows > 2
            else None
        )


def remove_repeated_text(
    docs: DataFrame, length: int = 200, crowded_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add ``removed``, the maximal repeated byte ranges (``start``, exclusive ``end``), and ``kept``, the other bytes.

    A byte of the UTF-8 ``text`` is removed if it lies in a substring of ``length`` bytes that also occurs at another
    position, in the same row or a different one. Every occurrence is removed, including both copies of a duplicate row.
    Matches never cross rows, and texts are never truncated. Null text is treated as empty, and empty input gives empty
    output. ``kept`` is binary because a range boundary can fall inside a character. Existing columns with these names
    are replaced. ``crowded_bytes`` is the size threshold for splitting a skewed anchor and does not affect the result.
    """
    if length < 1:
        raise ValueError("length must be positive")
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    data = coalesce(col("text").cast("binary"), lit(b""))

    with Scratch(spark) as scratch:
        texts = docs.select(
            _digest(data).alias("key"),
            data.alias("data"),
            lit(1).cast("long").alias("copies"),
        )
        runs = _find_repeated_windows(texts, _Dealing(length), crowded_bytes, scratch)
        byte_ranges = transform(
            "runs",
            lambda run: struct(
                run["start"].alias("start"), (run["stop"] + length - 1).alias("end")
            ),
        )
        ranges_by_key = materialize(runs.select("key", byte_ranges.alias("removed")))

    remove_ranges_udf = make_arrow_udf(
        spark,
        _remove_ranges,
        "removed array<struct<start: long, end: long>>, kept binary",
    )
    return with_struct_fields(
        left_join_replacing_columns(docs, _digest(data), ranges_by_key),
        remove_ranges_udf(data, "removed"),
    )


def _digest(data: Column) -> Column:
    return unhex(substring(sha2(data, 256), 1, 32))


def _find_repeated_windows(
    texts: DataFrame, sharding: _Dealing, crowded_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return the maximal ``runs`` of repeated-window start offsets in ``data`` for each ``key``.

    The ``copies`` column of ``texts`` holds the number of occurrences that each row represents.
    """
    occurrences = scratch.keep(_find_shared_anchor_spans(texts, sharding, scratch))
    distinct_spans = scratch.keep(
        occurrences.groupBy("anchor", "data").agg(F.sum("copies").alias("copies"))
    )
    keyed_spans = distinct_spans.withColumn("key", _digest(col("data")))
    anchor_sizes = distinct_spans.groupBy("anchor").agg(
        F.sum(F.length("data")).alias("bytes")
    )

    if (
        not sharding.finer()
        or (
            skewed_anchors := scratch.keep(
                anchor_sizes.where(col("bytes") > crowded_bytes)
            )
        ).isEmpty()
    ):
        return _merge_runs(
            _propagate_runs(
                occurrences,
                scratch.keep(_find_runs_by_shard(keyed_spans, sharding.length)),
            )
        )
    unskewed_runs = scratch.keep(
        _find_runs_by_shard(
            lookup_join(keyed_spans, skewed_anchors, ["anchor"], "left_anti"),
            sharding.length,
        )
    )
    skewed_runs = _find_skewed_repeats(
        lookup_join(keyed_spans, skewed_anchors, ["anchor"], "left_semi"),
        sharding,
        crowded_bytes,
        scratch,
    )
    return _merge_runs(
        _propagate_runs(
            occurrences, unskewed_runs.unionByName(scratch.keep(skewed_runs))
        )
    )


def _find_skewed_repeats(
    skewed_spans: DataFrame, sharding: _Dealing, crowded_bytes: int, scratch: Scratch
) -> DataFrame:
    if sharding.cut_every:
        return _find_repeated_windows(
            scratch.keep(skewed_spans.drop("anchor")),
            sharding.finer(),
            crowded_bytes,
            scratch,
        )
    resolved_runs, unresolved_spans = resolve_repeats_by_context(
        skewed_spans, sharding.length, sharding.anchor_length, scratch
    )
    distinct_spans = (
        unresolved_spans.groupBy("data")
        .agg(F.sum("copies").alias("copies"))
        .withColumn("key", _digest(col("data")))
    )
    runs = scratch.keep(
        _find_repeated_windows(
            scratch.keep(distinct_spans), sharding.finer(), crowded_bytes, scratch
        )
    )
    return _merge_runs(
        resolved_runs.unionByName(_propagate_runs(unresolved_spans, runs))
    )


def _propagate_runs(occurrences: DataFrame, runs: DataFrame) -> DataFrame:
    """Map the ``runs`` of each occurrence's ``data`` to ``start`` and ``stop`` offsets in its source text, ``key``."""
    sources = occurrences.select(
        col("key").alias("owner"), "offset", _digest(col("data")).alias("key")
    )
    matched_runs = lookup_join(sources, runs, ["key"]).select(
        col("owner").alias("key"), "offset", inline("runs")
    )
    return matched_runs.select(
        "key",
        *((col("offset") + col(bound)).alias(bound) for bound in ("start", "stop")),
    )


def _merge_runs(runs: DataFrame) -> DataFrame:
    bounds_by_key = runs.groupBy("key").agg(
        *(collect_list(bound).alias(bound) for bound in ("start", "stop"))
    )
    # Runs never overlap, so adjacent runs can be merged by dropping any offset that is both a start and a stop.
    starts, stops = (
        sort_array(array_except(a, b)).alias(a)
        for a, b in (("start", "stop"), ("stop", "start"))
    )
    return bounds_by_key.select("key", arrays_zip(starts, stops).alias("runs"))


def _find_shared_anchor_spans(
    texts: DataFrame, sharding: _Dealing, scratch: Scratch
) -> DataFrame:
    """Return the ``data`` and ``offset`` of every span whose ``anchor`` occurs more than once across all texts."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = sharding.stretches(Ragged.of_bytes(batch["data"]))
            yield pa.record_batch(
                {
                    "key": batch["key"].take(spans.row),
                    "offset": spans.start.astype(np.int32),
                    "bytes": (spans.windows + sharding.length - 1).astype(np.int32),
                    "anchor": spans.anchor,
                    "twice": spans.recurs | (batch["copies"].to_numpy()[spans.row] > 1),
                }
            )

    anchors = scratch.keep(
        texts.mapInArrow(
            extract_anchors,
            "key binary, offset int, bytes int, anchor long, twice boolean",
        )
    )
    shared_anchors = scratch.keep(
        anchors.groupBy("anchor")
        .agg(F.sum(1 + col("twice").cast("int")).alias("n"))
        .where("n > 1")
    )
    candidate_spans = lookup_join(
        anchors.drop("twice"), shared_anchors, ["anchor"], "left_semi"
    )
    spans_by_text = scratch.keep(
        candidate_spans.groupBy("key").agg(
            collect_set(struct("offset", "bytes", "anchor")).alias("wanted")
        )
    )
    distinct_texts = texts.groupBy("key").agg(
        F.first("data").alias("data"), F.sum("copies").alias("copies")
    )
    return distinct_texts.join(spans_by_text, "key").mapInArrow(
        _extract_spans, _OCCURRENCE_SCHEMA
    )


def _extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = Ragged.of_bytes(batch["data"])
        candidates = batch["wanted"].flatten()
        rows = pc.list_parent_indices(batch["wanted"]).to_numpy()
        starts = texts.offsets[rows] + candidates.field("offset").to_numpy()
        data = memoryview(texts.values)
        spans = zip(starts.tolist(), candidates.field("bytes").to_pylist())
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "offset": candidates.field("offset"),
                "anchor": candidates.field("anchor"),
                "copies": batch["copies"].take(rows),
                "data": pa.array(
                    [data[start : start + size].tobytes() for start, size in spans],
                    pa.binary(),
                ),
            }
        )


def _find_runs_by_shard(distinct_spans: DataFrame, length: int) -> DataFrame:
    def find_partition_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "anchor"):
            yield from _find_runs_in_batch(batch, length)

    partitioned_spans = distinct_spans.repartition(
        shuffle_partitions(distinct_spans.sparkSession), "anchor"
    ).sortWithinPartitions("anchor")
    return partitioned_spans.mapInArrow(find_partition_runs, _RUNS_SCHEMA)


def _find_runs_in_batch(batch: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Yield the runs of repeated windows for the spans in ``batch``.

    Every window of a duplicated span is a repeat, so such a span is suffix-sorted only if a unique span with the same
    anchor must be compared against it.
    """
    is_unique = batch["copies"].to_numpy() == 1
    duplicates = batch.filter(~is_unique)
    window_counts = pc.binary_length(duplicates["data"]).to_numpy() - length + 1
    yield _build_runs_batch(
        duplicates["key"],
        Ragged(np.zeros(len(duplicates)), np.arange(len(duplicates) + 1)),
        window_counts,
    )

    group_starts = np.flatnonzero(mark_run_starts(batch["anchor"].to_numpy()))
    needs_sort = np.repeat(
        np.logical_or.reduceat(is_unique, group_starts),
        np.diff(group_starts, append=len(batch)),
    )
    batch = batch.filter(needs_sort)
    is_unique = is_unique[needs_sort]
    if not len(batch):
        return
    texts = Ragged.of_bytes(batch["data"])
    by_anchor = texts.grouped(
        np.append(
            np.flatnonzero(mark_run_starts(batch["anchor"].to_numpy())), len(batch)
        )
    )
    repeat_masks, shard_start = [], 0
    for shard in by_anchor.slices(SHARD_BYTES):
        first, last = np.searchsorted(
            texts.offsets, [shard_start, shard_start + len(shard.values)]
        )
        repeat_masks.append(
            mark_repeated_windows(
                Ragged(shard.values, texts.offsets[first : last + 1] - shard_start),
                length,
            )
        )
        shard_start += len(shard.values)

    starts, lengths = word_spans(
        texts, np.concatenate(repeat_masks) & np.repeat(is_unique, texts.lengths)
    )
    relative_starts = starts.values - texts.offsets[starts.row_numbers()]
    yield _build_runs_batch(
        batch["key"], Ragged(relative_starts, starts.offsets), lengths
    ).filter(starts.lengths > 0)


def _build_runs_batch(
    keys: pa.Array, starts: Ragged, lengths: np.ndarray
) -> pa.RecordBatch:
    runs = make_struct_array(
        start=starts.values.astype(np.int32),
        stop=(starts.values + lengths).astype(np.int32),
    )
    return pa.record_batch(
        {"key": keys, "runs": Ragged(runs, starts.offsets).to_lists()}
    )


def _remove_ranges(data: pa.Array, covered: pa.Array) -> pa.Array:
    texts = Ragged.of_bytes(data)
    spans = covered.flatten()
    base_offsets = np.repeat(
        texts.offsets[:-1], pc.list_value_length(covered).fill_null(0).to_numpy()
    )
    starts, ends = (
        base_offsets + spans.field(bound).to_numpy() for bound in ("start", "end")
    )
    starts[1:] = np.maximum(starts[1:], np.maximum.accumulate(ends)[:-1])
    is_removed = np.zeros(len(texts.values), bool)
    is_removed[concat_ranges(starts, np.maximum(ends - starts, 0))] = True

    merged_starts, lengths = word_spans(texts, is_removed)
    relative_starts = merged_starts.values - texts.offsets[merged_starts.row_numbers()]
    removed = pa.ListArray.from_arrays(
        pa.array(merged_starts.offsets, pa.int32()),
        make_struct_array(start=relative_starts, end=relative_starts + lengths),
    )
    return make_struct_array(
        removed=removed,
        kept=Ragged(
            texts.values[~is_removed],
            lengths_to_offsets(texts.lengths - merged_starts.sums(lengths)),
        ).to_binary(),
    )
