"""AES-128-ECB with PKCS#7 padding, implemented from FIPS 197 to compute expected values independently of Spark."""

from functools import cache


def _gf_multiply(left: int, right: int) -> int:
    product = 0
    for bit in range(8):
        product ^= left * (right >> bit & 1)
        left = (left << 1) ^ (0x11B if left & 0x80 else 0)
    return product


def _substitute(byte: int) -> int:
    inverse = next(
        (candidate for candidate in range(256) if _gf_multiply(byte, candidate) == 1), 0
    )
    shifted_xor = inverse ^ inverse << 1 ^ inverse << 2 ^ inverse << 3 ^ inverse << 4
    return (shifted_xor ^ shifted_xor >> 8 ^ 0x63) & 0xFF


_S_BOX = bytes(map(_substitute, range(256)))
_INVERSE_S_BOX = bytes(map(_S_BOX.index, range(256)))
_PRODUCTS = {
    factor: bytes(_gf_multiply(byte, factor) for byte in range(256))
    for factor in (1, 2, 3, 9, 11, 13, 14)
}


def _xor(left: bytes, right: bytes) -> bytes:
    return (int.from_bytes(left) ^ int.from_bytes(right)).to_bytes(len(left))


@cache
def _expand_key(key: bytes) -> list[bytes]:
    words = [key[i : i + 4] for i in range(0, 16, 4)]
    round_constant = 1
    while len(words) < 44:
        word = words[-1]
        if len(words) % 4 == 0:
            word = _xor(
                (word[1:] + word[:1]).translate(_S_BOX),
                bytes([round_constant, 0, 0, 0]),
            )
            round_constant = _gf_multiply(round_constant, 2)
        words.append(_xor(words[-4], word))
    return [b"".join(words[i : i + 4]) for i in range(0, 44, 4)]


def _shift_rows(state: bytes, direction: int) -> bytes:
    return bytes(state[(i + direction * 4 * (i % 4)) % 16] for i in range(16))


def _mix_columns(state: bytes, factors: tuple[int, ...]) -> bytes:
    mixed = bytes(16)
    for shift, factor in enumerate(factors):
        rotated = bytes(state[i - i % 4 + (i + shift) % 4] for i in range(16))
        mixed = _xor(mixed, rotated.translate(_PRODUCTS[factor]))
    return mixed


@cache
def _encrypt_block(block: bytes, key: bytes) -> bytes:
    first_key, *middle_keys, last_key = _expand_key(key)
    state = _xor(block, first_key)
    for round_key in middle_keys:
        state = _xor(
            _mix_columns(_shift_rows(state.translate(_S_BOX), 1), (2, 3, 1, 1)),
            round_key,
        )
    return _xor(_shift_rows(state.translate(_S_BOX), 1), last_key)


@cache
def _decrypt_block(block: bytes, key: bytes) -> bytes:
    first_key, *middle_keys, last_key = _expand_key(key)
    state = _shift_rows(_xor(block, last_key), -1).translate(_INVERSE_S_BOX)
    for round_key in reversed(middle_keys):
        state = _shift_rows(
            _mix_columns(_xor(state, round_key), (14, 11, 13, 9)), -1
        ).translate(_INVERSE_S_BOX)
    return _xor(state, first_key)


def encrypt(value: str | bytes | None, key: bytes, layers: int = 1) -> bytes | None:
    if value is None:
        return None
    data = value.encode() if isinstance(value, str) else value
    for _ in range(layers):
        padding = 16 - len(data) % 16
        data += bytes([padding]) * padding
        data = b"".join(
            _encrypt_block(data[i : i + 16], key) for i in range(0, len(data), 16)
        )
    return data


def decrypt(data: bytes | None, key: bytes, layers: int = 1) -> str | None:
    """Return the plaintext, or None if the input is null or does not decrypt to valid UTF-8."""
    for _ in range(layers):
        if not data or len(data) % 16:
            return None
        data = b"".join(
            _decrypt_block(data[i : i + 16], key) for i in range(0, len(data), 16)
        )
        padding = data[-1]
        if not 1 <= padding <= 16 or data[-padding:] != bytes([padding]) * padding:
            return None
        data = data[:-padding]
    try:
        return data.decode()
    except UnicodeDecodeError:
        return None
