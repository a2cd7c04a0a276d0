"""Batched multi-column versions of the encryption and decryption in :mod:`profilemill.functions.crypto`.

Spark initializes a new cipher for every value, which costs ten times as much as encrypting it. ECB processes
each block independently, so a row's values can be padded, concatenated, passed through a single cipher call
and split again. The output is byte-identical to making one call per value.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char,
    coalesce,
    col,
    concat,
    length,
    lit,
    repeat,
    substring,
    when,
)

from profilemill.functions.crypto import BLOCK_BYTES, decrypt_blocks, encrypt
from profilemill.functions.text import decode_message


def encrypt_columns(
    df: DataFrame, columns: Sequence[str], key: bytes, layers: int = 1
) -> DataFrame:
    """Replace each of ``columns`` with its ciphertext from :func:`~profilemill.functions.crypto.encrypt`."""
    for _ in range(layers if columns else 0):
        padded = {name: _pkcs7_pad(col(name).cast("binary")) for name in columns}
        df = _apply_cipher(df, padded, lambda blocks: encrypt(blocks, key))
    return df


def decrypt_columns(
    df: DataFrame, columns: Mapping[str, str], key: bytes, layers: int = 1
) -> DataFrame:
    """For each ``target: source`` in ``columns``, decrypt the source into the target as text; null on failure."""
    for layer in range(layers):
        blocks = {
            target: _null_if_unaligned(col(target if layer else source))
            for target, source in columns.items()
        }
        df = _apply_cipher(
            df, blocks, lambda ciphertext: decrypt_blocks(ciphertext, key)
        )
        df = df.withColumns({target: _pkcs7_unpad(col(target)) for target in columns})
    return df.withColumns({target: decode_message(col(target)) for target in columns})


def _apply_cipher(
    df: DataFrame, blocks: Mapping[str, Column], cipher: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``cipher`` to the concatenated ``blocks`` and split the result into the named columns, preserving nulls."""
    empty_bytes = lit(b"")
    concatenated = concat(*(coalesce(name, empty_bytes) for name in blocks))
    slices, start = {}, lit(1)
    for name in blocks:
        size = length(name)
        slices[name] = substring("_ciphered", start, size)
        start = start + coalesce(size, lit(0))
    return (
        df.withColumns(dict(blocks))
        .withColumn("_ciphered", cipher(concatenated))
        .withColumns(slices)
        .drop("_ciphered")
    )


def _pkcs7_pad(value: Column) -> Column:
    """Append PKCS#7 padding: 1 to 16 bytes, each equal to the padding length."""
    return concat(value, _pkcs7_padding(BLOCK_BYTES - length(value) % BLOCK_BYTES))


def _pkcs7_unpad(value: Column) -> Column:
    """Strip PKCS#7 padding from ``value``, or return null if the padding is invalid."""
    pad_len = F.ascii(substring(value, -1, 1))
    is_valid = pad_len.between(1, BLOCK_BYTES) & (
        substring(value, -pad_len, pad_len) == _pkcs7_padding(pad_len)
    )
    return when(is_valid, substring(value, 1, length(value) - pad_len))


def _pkcs7_padding(pad_len: Column) -> Column:
    return repeat(char(pad_len), pad_len).cast("binary")


def _null_if_unaligned(value: Column) -> Column:
    return when(length(value) % BLOCK_BYTES == 0, value)
