"""Column encryption with AES-256 in GCM mode, run inside Spark's own expressions.

GCM draws a fresh random IV for every value, so equal plaintexts give different
ciphertexts, and its tag makes decryption with another key or of altered bytes fail
instead of returning text. The key is data, not text: expressions read it from a one-row
frame by a scalar subquery, so that it enters no plan, setting or log.
"""

from __future__ import annotations

import hashlib
import hmac
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def new_key() -> bytes:
    """A random 256-bit key."""
    return os.urandom(32)


def derive_key(passphrase: str, salt: bytes, iterations: int = 200_000) -> bytes:
    """A 256-bit key from a passphrase with salted PBKDF2-HMAC-SHA256 (done once, on the
    driver, never per row)."""
    return hashlib.pbkdf2_hmac("sha256", passphrase.encode("utf-8"), salt, iterations, dklen=32)


def _key_column(spark: SparkSession, key: bytes) -> Column:
    if len(key) not in (16, 24, 32):
        raise ValueError("AES keys are 16, 24 or 32 bytes")
    return spark.createDataFrame([(bytearray(key),)], "key binary").scalar()


def encrypt_column(df: DataFrame, column: str, key: bytes, output: str, keep_plain: bool = True) -> DataFrame:
    """Adds ``output``: the UTF-8 bytes of ``column`` encrypted under ``key``; NULL stays NULL."""
    out = df.withColumn(output, F.aes_encrypt(F.col(column), _key_column(df.sparkSession, key), F.lit("GCM")))
    return out if keep_plain else out.drop(column)


def decrypt_column(df: DataFrame, column: str, key: bytes, output: str, strict: bool = True) -> DataFrame:
    """Adds ``output``: the plaintext of ``column``. With ``strict`` a wrong key or altered
    ciphertext fails the job; otherwise such values come back NULL."""
    fn = F.aes_decrypt if strict else F.try_aes_decrypt
    plain = fn(F.col(column), _key_column(df.sparkSession, key), F.lit("GCM"))
    return df.withColumn(output, plain.cast("string"))


def search_token(spark: SparkSession, text: Column, key: bytes) -> Column:
    """A keyed hash (HMAC-SHA256) of ``text``, to find equal texts without decrypting them.

    Equal texts have equal tokens under one key, and none under another; without the key nobody can
    make the token of a guess. The hash has its own key, derived from ``key``."""
    own = hmac.new(key, b"search token", hashlib.sha256).digest().ljust(64, b"\0")
    inner, outer = (bytearray(b ^ pad for b in own) for pad in (0x36, 0x5C))
    keys = spark.createDataFrame([(inner, outer)], "inner binary, outer binary")
    hashed = F.unhex(F.sha2(F.concat(keys.select("inner").scalar(), text.cast("binary")), 256))
    return F.unhex(F.sha2(F.concat(keys.select("outer").scalar(), hashed), 256))
