"""Tokenize batches of text and compute 64-bit hashes of their words and word shingles."""

import numpy as np

from profilemill.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    hash_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) << 5)


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space and the control characters from tab to carriage return."""
    return (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)


def word_spans(texts: Ragged, word_mask: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return the start offsets and lengths of each text's words. A word is a run of bytes selected by ``word_mask``."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    np.logical_and(word_mask[1:], word_mask[:-1], out=continues_word[1:-1])
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    lengths = np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - starts
    return Ragged(starts, np.searchsorted(starts, texts.offsets)), lengths


def shingle_sets(texts: Ragged, width: int) -> Ragged:
    """Return each text's distinct shingles of ``width`` words as signed hashes in ascending order.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``width`` words produces a
    single shingle of all its words, and a text with no words produces none.
    """
    return Ragged.joined(
        [_compute_shingle_sets(chunk, width) for chunk in texts.slices()]
    )


def _compute_shingle_sets(texts: Ragged, width: int) -> Ragged:
    starts, lengths = word_spans(texts, ~is_white_space(texts.values))
    word_hashes = Ragged(
        hash_spans(lower_ascii(texts.values), starts.values, lengths), starts.offsets
    )
    counts = np.where(
        word_hashes.lengths > 0, np.maximum(word_hashes.lengths - width + 1, 1), 0
    )

    word_hashes = word_hashes.padded(0, width, 0)
    n_windows = len(word_hashes.values) - width + 1
    hashes = word_hashes.values[:n_windows].copy()
    for offset in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes.values[offset : n_windows + offset]
    shingles = Ragged(
        mix64(hashes[concat_ranges(word_hashes.offsets[:-1], counts)]).view(np.int64),
        lengths_to_offsets(counts),
    )

    for i in range(shingles.size):
        shingles.row(i).sort()
    is_first_occurrence = mark_run_starts(shingles.values)
    is_first_occurrence[shingles.offsets[:-1][counts > 0]] = True
    return shingles.where(is_first_occurrence)
