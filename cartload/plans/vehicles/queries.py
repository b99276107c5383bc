"""Predefined vehicle queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartload.plans.vehicles import protection, telemetry
from cartload.sources.inputs import Inputs
from cartload.sources.warehouse import Warehouse

# Publicly known key (bytes 0 to 15) for demos only. It provides no security.
DEMO_ENCRYPTION_KEY = bytes(range(16))


def vehicle_daily_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance driven per vehicle and day."""
    return telemetry.compute_daily_mileage(
        telemetry.get_valid_gps_fixes(Inputs(spark, data_dir).read("vehicle_messages"))
    )


def hex_payload_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the 256-bit words of each payload into exact decimal numbers."""
    return telemetry.decode_payload_words(
        Inputs(spark, data_dir).read("vehicle_messages")
    )


def vehicle_column_encryption(
    spark: SparkSession, data_dir: str, key: bytes = DEMO_ENCRYPTION_KEY
) -> DataFrame:
    """Store the messages with the plate and payload encrypted, and return the ciphertexts and their sizes in bytes."""
    encrypted = protection.store_encrypted(
        Inputs(spark, data_dir), Warehouse.scratch(spark), key
    )
    cipher_cols = protection.SENSITIVE_COLUMNS.values()
    return encrypted.selectExpr(
        "message_id",
        *cipher_cols,
        *(f"int(length({name}) / 2) AS {name}_bytes" for name in cipher_cols),
    )
