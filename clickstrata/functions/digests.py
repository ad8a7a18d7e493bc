"""Keyed hash functions."""

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, sha2, unhex


def hmac_sha256(key: str, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of `message`."""
    secret = key.encode()
    key_block = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(
        64, b"\0"
    )

    def keyed_hash(pad: int, data: Column) -> Column:
        return sha2(concat(lit(bytes(byte ^ pad for byte in key_block)), data), 256)

    return keyed_hash(0x5C, unhex(keyed_hash(0x36, message.cast("binary"))))
