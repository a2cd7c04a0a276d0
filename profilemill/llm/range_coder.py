"""An adaptive context-mixing range coder for blocks of token ids.

The model mixes three predictions of the next id: id frequencies (order 0), the id that recently followed the previous
id (order 1), and the id that recently followed the previous two ids (order 2). The mixing weights are learned online,
separately for each combination of the two candidates' confidences.

A block is split into lanes that share the model and advance in lockstep, so each step is a few vectorised operations.
The model is reset for each block and uses only integer arithmetic, so blocks decode independently on any platform.

Block layout (little-endian): a CRC-32 of the remaining bytes, the header, the zlib-compressed alphabet of distinct
ids, the digit count of each lane, and the 32-bit digits.
"""

import struct
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from profilemill.llm.arrays import lengths_to_offsets, concat_ranges

_MAGIC = b"CMR1"
# Header fields: magic bytes, id count, lane count, compressed alphabet size in bytes, CRC-32 of the ids.
_HEADER_FORMAT = "<4sQIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_WORD_DTYPE = np.dtype("<u4")

_STEPS_PER_LANE = 1024
_MAX_LANES = 4096
_REFRESH_STEPS = 64
_WEIGHT_BITS = 10
_MIN_ORDER0_BITS = 18
_MAX_ORDER0_BITS = 21
_ORDER2_BITS = 18
_NUM_MIXER_CONTEXTS = 512
# Confidence deltas, indexed by the current confidence on a miss and by 16 + confidence on a hit.
_CONFIDENCE_CHANGE = np.array([0] + [-1] * 15 + [3] * 13 + [2, 1, 0], np.int32)

# The coder uses a 63-bit window. The 64th bit holds the carry, which is propagated to earlier digits at the end.
_FULL_RANGE = np.uint64(1 << 63)
_NARROW_RANGE = np.uint64(1 << 31)


class CorruptBlockError(ValueError):
    pass


class _ContextMixingModel:
    """Adaptive probability model. Each table entry is ``candidate_symbol * 16 + confidence``, with confidence 0-15."""

    def __init__(self, num_symbols: int, num_lanes: int):
        self.order0_bits = max(_MIN_ORDER0_BITS, num_symbols.bit_length() + 1)
        if self.order0_bits > _MAX_ORDER0_BITS:
            raise ValueError("a block has too many different ids")
        self.bits = np.uint64(self.order0_bits + _WEIGHT_BITS)
        self.symbols = num_symbols
        self.table = np.zeros(num_symbols + (1 << _ORDER2_BITS), np.int32)
        self.contexts = np.repeat([[0], [num_symbols]], num_lanes, axis=1)
        self.missed = np.zeros(num_symbols, np.int64)
        self.outcomes = np.zeros((_NUM_MIXER_CONTEXTS, 4), np.int64)
        self.log: list[tuple[np.ndarray, np.ndarray]] = []
        self.steps = 0
        self._refresh()

    def predict(self) -> None:
        self.entries = self.table.take(self.contexts)
        self.confidences = self.entries & 15
        self.first, self.second = self.candidates = self.entries >> 4
        same_candidate = self.first == self.second
        self.situation = (
            self.confidences[0] << 5 | self.confidences[1] << 1 | same_candidate
        ).astype(np.intp)
        self.w0, self.w1, self.w2 = (
            weights.take(self.situation) for weights in self.weights
        )

    def symbol_at(self, cum_freq: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains ``cum_freq`` in each lane.

        Each candidate's extra frequency lies at the start of its interval. Subtracting these leaves an order-0 lookup.
        """
        if self.owners is None:
            self.owners = np.repeat(
                np.arange(self.symbols, dtype=np.int32), self.shares
            )
        first_precedes = self.first <= self.second
        start1, start2 = self.w0 * self.below.take(self.candidates)
        extra1 = np.minimum(
            np.maximum(cum_freq - start1 - self.w2 * ~first_precedes, 0), self.w1
        )
        extra2 = np.minimum(
            np.maximum(cum_freq - start2 - self.w1 * first_precedes, 0), self.w2
        )
        return self.owners.take((cum_freq - extra1 - extra2) // self.w0)

    def learn(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with ``symbol`` and return the start and width of its interval before the update."""
        hits = self.candidates == symbol
        precedes = self.candidates < symbol
        index = symbol.astype(np.intp)
        start = (
            self.w0 * self.below.take(index)
            + self.w1 * precedes[0]
            + self.w2 * precedes[1]
        )
        width = (
            self.w0 * self.shares.take(index) + self.w1 * hits[0] + self.w2 * hits[1]
        )

        # Hits are unpredictable, so branchless arithmetic is much faster here than ``np.where``.
        delta_idx = hits.view(np.uint8) * np.uint8(16) + self.confidences
        updated = (
            self.entries
            + _CONFIDENCE_CHANGE.take(delta_idx)
            + (delta_idx == 0) * ((symbol << 4) - self.entries)
        )
        self.table[self.contexts.ravel()] = updated.ravel()
        pair_hash = (self.contexts[0] * 0x9E3779B1 + index) * 0x2F1B >> 13
        self.contexts[0], self.contexts[1] = index, self.symbols + (
            pair_hash & (1 << _ORDER2_BITS) - 1
        )

        self.log.append(
            (
                self.situation << 2 | hits[1].view(np.uint8) * np.uint8(2) + hits[0],
                index,
            )
        )
        self.steps += 1
        if (
            self.steps % _REFRESH_STEPS == 0
            or self.steps < _REFRESH_STEPS
            and self.steps.bit_count() == 1
        ):
            self._refresh()
        return start.view(np.uint64), width.view(np.uint64)

    def _refresh(self) -> None:
        if self.log:
            outcomes, symbols = map(np.concatenate, zip(*self.log))
            self.outcomes += np.bincount(
                outcomes, minlength=self.outcomes.size
            ).reshape(self.outcomes.shape)
            self.missed += np.bincount(symbols, outcomes & 3 == 0, self.symbols).astype(
                np.int64
            )
            self.log = []
        scale = 1 << _WEIGHT_BITS
        totals = self.outcomes.sum(axis=1) + 1
        w1 = self.outcomes[:, 1] * scale // totals
        w2 = self.outcomes[:, 2:].sum(axis=1) * scale // totals
        # The order-0 weight is spread over all symbols, while orders 1 and 2 each put their full weight on a candidate.
        self.weights = scale - w1 - w2, w1 << self.order0_bits, w2 << self.order0_bits
        counts = 8 * self.missed + 1
        self.shares = (
            1 + counts * ((1 << self.order0_bits) - self.symbols) // counts.sum()
        )
        self.below = lengths_to_offsets(self.shares)
        self.owners = None


def encode_block(ids: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ids, with fewer than a million distinct values, as one block."""
    ids = np.ascontiguousarray(ids, _WORD_DTYPE)
    num_lanes = min(max(len(ids) // _STEPS_PER_LANE, 1), _MAX_LANES)
    num_steps = -(-len(ids) // num_lanes)
    encoded = pc.dictionary_encode(pa.array(ids))
    symbols = np.zeros(num_lanes * num_steps, np.int32)
    symbols[: len(ids)] = encoded.indices.to_numpy()

    model = _ContextMixingModel(max(len(encoded.dictionary), 1), num_lanes)
    low = np.zeros(num_lanes, np.uint64)
    range_size = np.full(num_lanes, _FULL_RANGE)
    digits = np.empty(num_lanes * (num_steps + 2), np.uint64)
    offsets = np.arange(num_lanes) * (num_steps + 2)
    write_pos = offsets.copy()
    for symbol in np.ascontiguousarray(symbols.reshape(num_lanes, num_steps).T):
        model.predict()
        start, width = model.learn(symbol)
        range_size >>= model.bits
        low += range_size * start
        range_size *= width
        renorm_lanes = np.flatnonzero(range_size < _NARROW_RANGE)
        renorm_low = low[renorm_lanes]
        digits[write_pos[renorm_lanes]] = renorm_low >> 31
        low[renorm_lanes] = renorm_low << 33 >> 1
        range_size[renorm_lanes] <<= 32
        write_pos[renorm_lanes] += 1
    digits[write_pos], digits[write_pos + 1] = low >> 31, low << 33 >> 32

    lengths = write_pos + 2 - offsets
    digits = digits[concat_ranges(offsets, lengths)]
    while (carries := digits >> 32).any():
        digits &= 0xFFFFFFFF
        digits[:-1] += carries[1:]
    alphabet = zlib.compress(
        encoded.dictionary.to_numpy().astype(_WORD_DTYPE).tobytes()
    )
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, len(ids), num_lanes, len(alphabet), zlib.crc32(ids)
    )
    body = b"".join(
        [
            header,
            alphabet,
            lengths.astype(_WORD_DTYPE).tobytes(),
            digits.astype(_WORD_DTYPE).tobytes(),
        ]
    )
    return _checksum(body) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into its ids. Raises :class:`CorruptBlockError` if either checksum does not match."""
    body = memoryview(block)[_WORD_DTYPE.itemsize :]
    if (
        len(body) < _HEADER_BYTES
        or body[:4] != _MAGIC
        or not block.startswith(_checksum(body))
    ):
        raise CorruptBlockError("a token block is damaged or is not a token block")
    _, num_ids, num_lanes, alphabet_bytes, checksum = struct.unpack_from(
        _HEADER_FORMAT, body
    )
    alphabet = np.frombuffer(
        zlib.decompress(body[_HEADER_BYTES : _HEADER_BYTES + alphabet_bytes]),
        _WORD_DTYPE,
    )
    words = np.frombuffer(body[_HEADER_BYTES + alphabet_bytes :], _WORD_DTYPE).astype(
        np.uint64
    )
    offsets = lengths_to_offsets(words[:num_lanes].astype(np.int64))[:-1]
    digits = words[num_lanes:]

    # The window is one bit narrower than two digits, so each refill word spans two adjacent digits.
    refill_words = (np.roll(digits, 1) & 1) << 31 | digits >> 1
    code = digits[offsets] << 31 | digits[offsets + 1] >> 1
    range_size = np.full(num_lanes, _FULL_RANGE)
    read_pos = offsets + 2
    model = _ContextMixingModel(max(len(alphabet), 1), num_lanes)
    symbols = np.empty((-(-num_ids // num_lanes), num_lanes), np.int32)
    for symbol in symbols:
        model.predict()
        range_size >>= model.bits
        symbol[:] = model.symbol_at((code // range_size).view(np.int64))
        start, width = model.learn(symbol)
        code -= range_size * start
        range_size *= width
        renorm_lanes = np.flatnonzero(range_size < _NARROW_RANGE)
        code[renorm_lanes] = (
            code[renorm_lanes] << 32 | refill_words[read_pos[renorm_lanes]]
        )
        range_size[renorm_lanes] <<= 32
        read_pos[renorm_lanes] += 1

    ids = alphabet.take(symbols.T.ravel()[:num_ids])
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError(
            "a token block does not decode to the ids that were written"
        )
    return ids


def _checksum(data: bytes | memoryview) -> bytes:
    return zlib.crc32(data).to_bytes(_WORD_DTYPE.itemsize, "little")
