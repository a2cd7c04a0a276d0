"""Assign the fixed-length windows of texts to anchors, so that identical windows always get the same anchor.

A window's anchor is its minimizer: the minimum hash among its shorter substrings. Adjacent windows usually share
it, so a text splits into a small number of spans, each covering consecutive windows with the same anchor.

A span can optionally be split at a fixed interval of windows, counted from its minimizer. The bytes common to all
windows of a segment then serve as a longer anchor, which is still the same for identical windows.
"""

from typing import NamedTuple

import numpy as np

from profilemill.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    sliding_uint64,
    mix64,
    mark_run_starts,
)

_MAX_WINDOWS = 4096
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_SLICE_BYTES = 1 << 16


class AnchorSpans(NamedTuple):
    """Spans of ``windows`` windows from ``start`` in text ``row``. ``recurs`` flags spans whose anchor repeats."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def stretches(
    texts: Ragged,
    window_length: int,
    anchor_length: int,
    split_interval: int | None = None,
) -> AnchorSpans:
    rows, starts, window_counts, _, anchors = _split_by_anchor_position(
        texts, window_length, anchor_length, split_interval
    )
    # In periodic text the anchor position changes with almost every window while its hash stays the same.
    run_starts = np.flatnonzero(
        mark_run_starts(anchors)
        | mark_run_starts(rows)
        | mark_run_starts(starts // _MAX_WINDOWS)
    )
    recurs = np.diff(run_starts, append=len(starts)) > 1
    return AnchorSpans(
        rows[run_starts],
        starts[run_starts],
        np.add.reduceat(window_counts, run_starts),
        anchors[run_starts],
        recurs,
    )


def find_pivoted_spans(
    texts: Ragged, window_length: int, anchor_length: int
) -> np.ndarray:
    """Return the row, start, window count and relative anchor offset of each span with a single anchor position."""
    return _split_by_anchor_position(texts, window_length, anchor_length, None)[:4]


def _split_by_anchor_position(
    texts: Ragged, window_length: int, anchor_length: int, split_interval: int | None
) -> np.ndarray:
    spans = [np.zeros((5, 0), np.int64)]
    row_offset = 0
    for chunk in texts.slices(_SLICE_BYTES):
        if chunk.lengths.max() >= window_length:
            spans.append(
                _find_spans_in_slice(
                    chunk, window_length, anchor_length, split_interval
                )
            )
            spans[-1][0] += row_offset
        row_offset += chunk.size
    return np.hstack(spans)


def _find_spans_in_slice(
    texts: Ragged, window_length: int, anchor_length: int, split_interval: int | None
) -> np.ndarray:
    hashes = _hash_substrings(texts.values, anchor_length)
    # Pack the position into the low bits so that ties between equal hashes resolve to the leftmost.
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    num_candidates = window_length - anchor_length + 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    if split_interval:
        positions = np.arange(len(minimizers), dtype=np.uint64)
        minimizers = positions + (
            (minimizers & _POSITION_MASK) - positions
        ) % np.uint64(split_interval)
        hashes = _hash_substrings(texts.values, window_length - split_interval + 1)

    eligible_rows = np.flatnonzero(texts.lengths >= window_length)
    row_starts = texts.offsets[eligible_rows]
    row_stops = texts.offsets[eligible_rows + 1] - window_length + 1
    is_boundary = np.append(mark_run_starts(minimizers), True)
    is_boundary[row_starts] = is_boundary[row_stops] = True
    bounds = np.flatnonzero(is_boundary)
    row_indices = np.searchsorted(row_starts, bounds[:-1], "right") - 1
    in_row = (row_indices >= 0) & (bounds[:-1] < row_stops[row_indices])
    starts = bounds[:-1][in_row]
    window_counts = np.diff(bounds)[in_row]
    row_indices = row_indices[in_row]
    positions = (minimizers[starts] & _POSITION_MASK).astype(np.intp)
    return np.stack(
        [
            eligible_rows[row_indices],
            starts - row_starts[row_indices],
            window_counts,
            positions - starts,
            hashes[positions].view(np.int64),
        ]
    )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes starting at each position. Collisions affect performance but not correctness."""
    covered = min(length, 8)
    hashes = mix64(
        sliding_uint64(data)[: len(data) - covered + 1] << np.uint64(64 - 8 * covered)
    )
    while covered < length:
        step = min(covered, length - covered)
        hashes = (
            hashes[:-step] * (GOLDEN_GAMMA + np.uint64(2 * covered)) + hashes[step:]
        )
        covered = covered + step
    return hashes
