"""Masking, pseudonymization and encryption of PII. Invalid input returns null, never the plaintext."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cartload.functions.columns import ColumnOrName, as_column, if_matches

# Mobile number and email validation patterns for each business.
SHOP_PHONE = r"1[3-9][0-9]{9}"
SHOP_EMAIL = r"[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9.-]+"
FREIGHT_PHONE = (
    r"(13[0-9]|14[01456879]|15[0-35-9]|16[2567]|17[0-8]|18[0-9]|19[0-35-9])[0-9]{8}"
)
FREIGHT_EMAIL = r"[a-zA-Z0-9_-]+@[a-zA-Z0-9_-]+(\.[a-zA-Z0-9_-]+)+"

_AES_KEY_BYTES = (16, 24, 32)


def mask_name(name: ColumnOrName) -> Column:
    return F.concat(F.substring(name, 1, 1), F.lit("*"))


def mask_phone(phone: ColumnOrName, valid: str = SHOP_PHONE) -> Column:
    """Mask digits four to seven with asterisks."""
    return F.overlay(if_matches(phone, valid), F.lit("****"), 4)


def mask_email(email: ColumnOrName, valid: str = SHOP_EMAIL) -> Column:
    """Mask the local part of an email address, keeping only the domain."""
    return F.concat(F.lit("***@"), F.substring_index(if_matches(email, valid), "@", -1))


def _secret_column(value: str | bytes) -> Column:
    """Wrap a secret in a scalar subquery. Query plans and event logs expose literals, but not table rows."""
    return SparkSession.active().createDataFrame(pa.table({"secret": [value]})).scalar()


def pseudonymize(
    value: ColumnOrName, valid: str | None = None, salt: str | None = None
) -> Column:
    """Hash a value deterministically, so it can still be used in joins and distinct counts.

    Downstream tables join on unsalted MD5, but short values such as phone numbers can be brute-forced from it.
    Passing a secret `salt` switches to salted SHA-256, which prevents this.
    """
    value = if_matches(value, valid) if valid else as_column(value)
    return (
        F.md5(value)
        if salt is None
        else F.sha2(F.concat(_secret_column(salt), value), 256)
    )


def _key_column(key: bytes) -> Column:
    if len(key) not in _AES_KEY_BYTES:
        raise ValueError(
            f"an AES key has one of {_AES_KEY_BYTES} bytes, not {len(key)}"
        )
    return _secret_column(key)


def encrypt(plaintext: ColumnOrName, key: bytes) -> Column:
    """Encrypt with AES-GCM. Return the random 12-byte IV, ciphertext and 16-byte tag as one lowercase hex string."""
    return F.lower(
        F.hex(F.aes_encrypt(as_column(plaintext), _key_column(key), F.lit("GCM")))
    )


def decrypt(ciphertext: ColumnOrName, key: bytes) -> Column:
    """Decrypt the output of `encrypt`. Return null for invalid hex, tampered data or the wrong key."""
    return F.try_aes_decrypt(F.unhex(ciphertext), _key_column(key), F.lit("GCM")).cast(
        "string"
    )
