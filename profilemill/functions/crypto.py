"""Column-level AES encryption.

The stores use ECB because it is deterministic: an encrypted email still works as a lookup or join key.
The trade-off is that equal plaintexts produce equal ciphertexts. GCM avoids this leak, and suits columns
that are never searched.

Every result is aliased, because Spark's auto-generated column name would expose the key.
"""

import hmac
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    concat,
    lit,
    nullif,
    spark_partition_id,
    try_aes_decrypt,
    when,
)

from profilemill.functions.text import decode_message

BLOCK_BYTES = 16
_KEY_BYTES = (16, 24, 32)


class WrongKeyError(ValueError):
    pass


def encrypt(value: Column, key: bytes, layers: int = 1) -> Column:
    """Encrypt a string or binary column ``layers`` times using AES-ECB with PKCS#7 padding. Nulls are preserved."""
    for _ in range(layers):
        value = aes_encrypt(value, _key_literal(key), lit("ECB"), lit("PKCS"))
    return value.alias("encrypted")


def reencrypt(ciphertext: Column, key: bytes) -> Column:
    """Add another encryption layer to a ciphertext, as the analytics store does for names and addresses."""
    return encrypt(ciphertext, key)


def decrypt(ciphertext: Column, key: bytes, layers: int = 1) -> Column:
    """Decrypt ``layers`` layers of :func:`encrypt` to a string, returning null on failure.

    Every layer must consist of complete blocks with valid padding, and the plaintext must be valid UTF-8.
    """
    for _ in range(layers):
        # Empty input would decrypt to an empty string, but encryption never produces an empty ciphertext.
        blocks = nullif(ciphertext, lit(b""))
        ciphertext = try_aes_decrypt(blocks, _key_literal(key), lit("ECB"), lit("PKCS"))
    return decode_message(ciphertext).alias("decrypted")


def decrypt_blocks(blocks: Column, key: bytes) -> Column:
    """Decrypt complete AES-ECB blocks without validating or stripping their padding."""
    # Spark requires valid padding, so append a block that contains only padding.
    padded = concat(blocks, encrypt(lit(""), key))
    return aes_decrypt(padded, _key_literal(key), lit("ECB"), lit("PKCS")).alias(
        "decrypted"
    )


def encrypt_randomized(value: Column, key: bytes) -> Column:
    """Encrypt a string or binary column with AES-GCM into a random 12-byte nonce, the ciphertext and a 16-byte tag."""
    # Spark treats aes_encrypt as deterministic, so constant folding or subexpression elimination would reuse one
    # result. An always-true condition that Spark considers nondeterministic prevents both.
    nondeterministic_value = when(spark_partition_id() >= 0, value)
    return aes_encrypt(nondeterministic_value, _key_literal(key), lit("GCM")).alias(
        "encrypted"
    )


def decrypt_randomized(ciphertext: Column, key: bytes) -> Column:
    """Decrypt the output of :func:`encrypt_randomized`, returning null if it was tampered with or the key is wrong."""
    return decode_message(
        try_aes_decrypt(ciphertext, _key_literal(key), lit("GCM"))
    ).alias("decrypted")


def make_encryptor(key: bytes, randomized: bool = False) -> Callable[[Column], Column]:
    """Return a function that encrypts a column with ``key``, for use in place of a UDF."""
    encrypt_fn = encrypt_randomized if randomized else encrypt
    return lambda value: encrypt_fn(value, key)


def validate_key(key: bytes | None) -> None:
    if key is None:
        raise ValueError("an AES key is needed")
    if len(key) not in _KEY_BYTES:
        raise ValueError(f"an AES key has 16, 24 or 32 bytes, not {len(key)}")


def key_check_value(key: bytes) -> str:
    """Return a 16-digit hex fingerprint that reveals neither the key nor any ciphertext produced with it."""
    validate_key(key)
    return hmac.digest(
        key, f"check value of an AES-{8 * len(key)} key".encode(), "sha256"
    )[:8].hex()


def _key_literal(key: bytes) -> Column:
    validate_key(key)
    return lit(bytes(key))
