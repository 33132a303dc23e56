"""Lasting pseudonyms: keyed hashes that cannot be reversed or guessed without the secret."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 64  # bytes that SHA-256 works on at a time


def pseudonym(text: Column, secret: str) -> Column:
    """HMAC-SHA-256 of the text's UTF-8 bytes as lower-case hex; NULL stays NULL.

    A plain hash of a ten-digit number falls to trying them all; a keyed one needs
    the secret. The key is a literal of the query's plan, so keep event logs and
    saved plans as private as the secret itself.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)
