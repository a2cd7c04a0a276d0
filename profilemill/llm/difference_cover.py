"""Vectorized suffix array construction by difference cover modulo 3 (DC3; Kärkkäinen and Sanders, 2003)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from profilemill.llm.arrays import Ragged, concat_ranges, mark_run_starts

# Bytes of text sorted at a time, chosen so that the working arrays fit in the CPU cache.
SHARD_BYTES = 1 << 16

_WINDOWS_PER_COMPARISON = 1 << 14


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. ``symbols`` must be positive.

    The sample suffixes, at positions 1 or 2 modulo 3, are sorted by their leading triples, recursing on the triple
    ranks if there are ties. Every other suffix starts one or two symbols before a sample suffix, so can be merged in.
    """
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols, np.zeros(4, np.int64)])
    nonsample = np.arange(0, size, 3)
    sample = np.concatenate([nonsample + 1, np.arange(2, size, 3)])

    triples = _pack_sort_keys(text[sample], text[sample + 1], text[sample + 2])
    order = np.argsort(triples)
    triple_ranks = np.empty(len(sample), np.int64)
    triple_ranks[order] = np.cumsum(mark_run_starts(triples[order]))
    if triple_ranks[order[-1]] < len(sample):
        order = suffix_array(triple_ranks)
    sample = sample[order]
    ranks = np.zeros(size + 4, np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)
    sample = sample[sample < size]

    nonsample = nonsample[
        np.argsort(_pack_sort_keys(text[nonsample], ranks[nonsample + 1]))
    ]
    is_mod1 = sample % 3 == 1
    merge_positions = np.arange(len(nonsample))
    for shift, sample_group in ((1, sample[is_mod1]), (2, sample[~is_mod1])):
        combined = np.concatenate([sample_group, nonsample])
        keys = _pack_sort_keys(
            *(text[combined + offset] for offset in range(shift)),
            ranks[combined + shift]
        )
        merge_positions += np.searchsorted(
            keys[: len(sample_group)], keys[len(sample_group) :]
        )

    merged = np.empty(size, np.int64)
    is_sample_slot = np.ones(size, bool)
    merged[merge_positions], is_sample_slot[merge_positions] = nonsample, False
    merged[is_sample_slot] = sample
    return merged


def mark_repeated_windows(texts: Ragged, window_length: int) -> np.ndarray:
    """Mark the first byte of each window that occurs more than once. Windows do not cross text boundaries."""
    is_window_start = np.zeros(len(texts.values), bool)
    is_window_start[
        concat_ranges(
            texts.offsets[:-1], np.maximum(texts.lengths - window_length + 1, 0)
        )
    ] = True
    is_repeated = np.zeros(len(is_window_start), bool)
    if not is_window_start.any():
        return is_repeated
    suffixes = suffix_array(texts.values.astype(np.int64) + 1)
    suffixes = suffixes[is_window_start[suffixes]]
    windows = sliding_window_view(texts.values, window_length)
    for batch_start in range(0, len(suffixes), _WINDOWS_PER_COMPARISON):
        starts = suffixes[batch_start : batch_start + _WINDOWS_PER_COMPARISON + 1]
        prefixes = windows[starts]
        matches_next = (prefixes[1:] == prefixes[:-1]).all(axis=1)
        is_repeated[starts[1:][matches_next]] = is_repeated[
            starts[:-1][matches_next]
        ] = True
    return is_repeated


def _pack_sort_keys(*columns: np.ndarray) -> np.ndarray:
    """Pack non-negative columns into one integer key per row, preserving lexicographic order."""
    keys = columns[0]
    for column in columns[1:]:
        base = int(column.max()) + 1
        if (int(keys.max()) + 1) * base >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * base + column
    return keys
