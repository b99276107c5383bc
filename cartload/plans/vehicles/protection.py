"""Encryption and decryption of the identifying columns in vehicle messages. Keys are never stored."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.privacy import decrypt, encrypt
from cartload.sources.inputs import Inputs
from cartload.sources.warehouse import Warehouse

SENSITIVE_COLUMNS = {"vehicleno": "plate_cipher", "data_hex": "payload_cipher"}


def encrypt_columns(df: DataFrame, columns: Mapping[str, str], key: bytes) -> DataFrame:
    """Replace plaintext columns with ciphertext columns. Every evaluation generates new IVs, so persist the result."""
    return df.withColumns(
        {
            cipher_col: encrypt(plain_col, key)
            for plain_col, cipher_col in columns.items()
        }
    ).drop(*columns)


def decrypt_column(
    df: DataFrame, cipher_col: str, plain_col: str, key: bytes
) -> DataFrame:
    """Add the plaintext column and an `outcome` column: 'missing', 'ok', or 'rejected' if authentication fails."""
    outcome_sql = f"CASE WHEN {cipher_col} IS NULL THEN 'missing' WHEN {plain_col} IS NULL THEN 'rejected' ELSE 'ok' END"
    return df.withColumn(plain_col, decrypt(cipher_col, key)).withColumn(
        "outcome", F.expr(outcome_sql)
    )


def store_encrypted(inputs: Inputs, warehouse: Warehouse, key: bytes) -> DataFrame:
    """Deduplicate messages, encrypt the plate and payload, and overwrite `vehicle_message_encrypted`."""
    encrypted = encrypt_columns(
        inputs.read("vehicle_messages").dropDuplicates(["message_id"]),
        SENSITIVE_COLUMNS,
        key,
    )
    return warehouse.replace("vehicle_message_encrypted", encrypted)


def decrypt_plates(encrypted: DataFrame, warehouse: Warehouse, key: bytes) -> DataFrame:
    """Decrypt `plate_cipher` and write rejected rows to `vehicle_plate_rejected`. Plaintext is returned, not stored."""
    decrypted = decrypt_column(encrypted, "plate_cipher", "vehicleno", key)
    warehouse.replace(
        "vehicle_plate_rejected",
        decrypted.filter("outcome = 'rejected'").select(*encrypted.columns),
    )
    return decrypted.select("message_id", "outcome", "vehicleno")
