"""Tokenization and encryption of identifiers using Spark's built-in AES functions."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.text import regexp_extract_or_null

# Canonical Base64 of one or more 16-byte blocks. Three blocks encode to exactly 64 characters.
_BASE64 = "[A-Za-z0-9+/]"
_TOKEN_PATTERN = rf"\A(?=.)(?:{_BASE64}{{64}})*+(?:{_BASE64}{{21}}[AQgw]==|{_BASE64}{{42}}[AEIMQUYcgkosw048]=)?\z"


class Cipher:
    """AES encryption and decryption with a single key.

    The key is passed as a scalar subquery rather than a literal, so it never appears in query plans, event
    logs or generated code.
    """

    def __init__(self, spark: SparkSession, key: str | bytes):
        key_bytes = key.encode() if isinstance(key, str) else key
        if len(key_bytes) not in (16, 24, 32):
            raise ValueError("an AES key has 16, 24 or 32 bytes")
        self._key = spark.createDataFrame(pa.table({"key": [key_bytes]})).scalar()

    def tokenize(self, plaintext: Column | str) -> Column:
        """Encrypt to a reversible, single-line token. Tokens are deterministic, so they can be joined and counted."""
        ciphertext = F.aes_encrypt(plaintext, self._key, F.lit("ECB"), F.lit("PKCS"))
        return F.replace(F.base64(ciphertext), F.lit("\r\n"))

    def reveal(self, token: Column | str) -> Column:
        """Decrypt a token, returning null for any value that :meth:`tokenize` could not have produced."""
        ciphertext = F.unbase64(regexp_extract_or_null(token, _TOKEN_PATTERN, 0))
        plaintext = F.try_aes_decrypt(
            ciphertext, self._key, F.lit("ECB"), F.lit("PKCS")
        )
        return F.try_validate_utf8(plaintext.cast("string"))

    def seal(self, plaintext: Column | str) -> Column:
        """Apply randomized, authenticated encryption (GCM), for values that are never used as join keys."""
        return F.aes_encrypt(plaintext, self._key)

    def unseal(self, ciphertext: Column | str) -> Column:
        """Decrypt the output of :meth:`seal`. A wrong key fails the job."""
        return F.aes_decrypt(ciphertext, self._key).cast("string")
