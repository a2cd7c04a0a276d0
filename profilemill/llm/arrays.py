"""NumPy views of Arrow batches, plus ragged-array and hashing utilities shared across tasks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_CACHE_BYTES = 1 << 18
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Ragged(NamedTuple):
    """Variable-length rows stored contiguously. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Build from the bytes of a string or binary column, treating nulls as empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build from a numeric list column, treating nulls as empty rows."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @classmethod
    def joined(cls, parts: "list[Ragged]") -> "Ragged":
        lengths = np.concatenate([part.lengths for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(self.size), self.lengths)

    def sums(self, addends: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``addends``, which has one entry per value."""
        totals = np.zeros(self.size, addends.dtype)
        nonempty_rows = np.flatnonzero(self.lengths)
        totals[nonempty_rows] = np.add.reduceat(addends, self.offsets[nonempty_rows])
        return totals

    def take(self, indices: np.ndarray | pa.Array) -> "Ragged":
        return Ragged.of_bytes(self.to_binary().take(indices)).viewed(self.values.dtype)

    def viewed(self, dtype: np.dtype | type) -> "Ragged":
        """Reinterpret rows of bytes as rows of ``dtype`` values."""
        return Ragged(self.values.view(dtype), self.offsets // np.dtype(dtype).itemsize)

    def grouped(self, bounds: np.ndarray) -> "Ragged":
        """Merge the rows between each pair of consecutive bounds into a single row."""
        return Ragged(self.values, self.offsets[bounds])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by ``mask``, preserving the number of rows."""
        positions = np.flatnonzero(mask)
        return Ragged(self.values[positions], np.searchsorted(positions, self.offsets))

    def padded(self, before: int, after: int, fill_value: int) -> "Ragged":
        """Pad both ends of each row with ``fill_value``."""
        positions = (
            np.stack([self.offsets[:-1]] * before + [self.offsets[1:]] * after, axis=1)
            if before + after
            else []
        )
        values = np.insert(
            self.values, np.ravel(positions).astype(np.int64), fill_value
        )
        return Ragged(
            values, self.offsets + (before + after) * np.arange(self.size + 1)
        )

    def slices(self, target_size: int = _CACHE_BYTES) -> "Iterator[Ragged]":
        """Yield slices of whole rows with about ``target_size`` values, so each working set fits in the CPU cache."""
        start = 0
        while start < self.size:
            stop = max(
                start + 1,
                np.searchsorted(
                    self.offsets, self.offsets[start] + target_size, "right"
                )
                - 1,
            )
            bounds = self.offsets[start : stop + 1]
            yield Ragged(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])
            start = stop

    def to_lists(self, null: np.ndarray | pa.Array | None = None) -> pa.Array:
        mask = None if null is None else pa.array(null)
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values), mask=mask
        )

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array holding the raw bytes of each row."""
        offsets_buffer = pa.array(
            self.offsets * self.values.itemsize, pa.int32()
        ).buffers()[1]
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), self.size, [None, offsets_buffer, data_buffer]
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span in ``data``. Spans must be non-empty."""
    words = sliding_uint64(data)
    hashes = mix64(
        words[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) >> 3
    tail_offsets = 8 * concat_ranges(1, tail_counts)
    tail_words = words[np.repeat(starts[long_spans], tail_counts) + tail_offsets]
    tail_words &= _LOW_BYTE_MASKS[
        np.minimum(np.repeat(lengths[long_spans], tail_counts) - tail_offsets, 8)
    ]
    hashes[long_spans] += np.add.reduceat(
        mix64(mix64(tail_words) + tail_offsets.astype(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(tail_counts)[:-1],
    )
    return mix64(hashes)


def lookup_sorted(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each key in the sorted, non-empty ``table``, and a mask of the keys that were found."""
    indices = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return indices, table[indices] == keys


def split_at(texts: Ragged, split_mask: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each marked byte. Return the segments and their per-text offsets, ending with the total."""
    is_boundary = np.append(split_mask, True)
    is_boundary[texts.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return Ragged(texts.values, bounds).to_binary(), np.searchsorted(
        bounds, texts.offsets
    )


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans two batches. Input must be sorted by the integer column ``key_col``."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        keys = batch[key_col].to_numpy()
        last_key_start = np.searchsorted(keys, keys[-1])
        pending = batch[last_key_start:]
        if last_key_start:
            yield batch[:last_key_start]
    if pending is not None:
        yield pending


def make_struct_array(**fields: pa.Array | np.ndarray | list) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
