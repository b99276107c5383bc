"""Daily mileage and decoded payload values derived from vehicle telemetry messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.clock import day_of_millis, parse_compact_clock
from cartload.functions.columns import if_matches
from cartload.functions.geodesy import distance_metres
from cartload.functions.wide_numbers import hex_to_decimal, shift_decimal_point
from cartload.operators.ordering import with_row_numbers
from cartload.sources.inputs import Inputs
from cartload.sources.warehouse import Warehouse

WORD_DIGITS = 64
WORD_SCALE = 18


def get_valid_gps_fixes(messages: DataFrame) -> DataFrame:
    """Return deduplicated GPS fixes with a vehicle, valid timestamp and valid coordinates. (0, 0) means no position."""
    fixes = messages.select(
        "message_id",
        "vehicleno",
        "fix.lon",
        "fix.lat",
        parse_compact_clock("fix.date_time").alias("ts"),
    )
    valid_fixes = fixes.dropna().filter(
        "abs(lon) <= 180 AND abs(lat) <= 90 AND NOT (lon = 0 AND lat = 0)"
    )
    return valid_fixes.distinct().withColumn("dt", day_of_millis("ts"))


def compute_daily_mileage(fixes: DataFrame) -> DataFrame:
    """Sum the metres between consecutive fixes per vehicle and day. Legs with a null distance count as failed."""
    legs = with_row_numbers(
        fixes, ["vehicleno", "dt"], ["ts", "message_id"], following=["lon", "lat"]
    )
    return (
        legs.withColumn("leg", distance_metres("lon", "lat", "next.lon", "next.lat"))
        .groupBy("vehicleno", "dt")
        .agg(
            F.count("*").alias("fix_count"),
            F.expr("coalesce(sum(leg), 0) AS metres"),
            F.expr("count(next) - count(leg) AS failed_legs"),
        )
    )


def decode_payload_words(messages: DataFrame) -> DataFrame:
    """Explode valid hex payloads into one row per complete 256-bit word, with its raw and scaled decimal values."""
    payloads = messages.select(
        "message_id", if_matches("data_hex", "0x[0-9a-fA-F]*").alias("payload")
    )
    hex_words = F.regexp_extract_all(
        F.substr("payload", F.lit(3)), F.lit(f".{{{WORD_DIGITS}}}"), 0
    )
    words = (
        payloads.dropna()
        .distinct()
        .select("message_id", F.posexplode(hex_words).alias("pos", "word"))
    )
    decoded = words.select(
        "message_id",
        "pos",
        F.concat(F.lit("0x"), "word").alias("word_hex"),
        hex_to_decimal("word").alias("word_decimal"),
    )
    return decoded.withColumn(
        "word_scaled", shift_decimal_point("word_decimal", WORD_SCALE)
    )


def load_telemetry(inputs: Inputs, warehouse: Warehouse) -> None:
    """Overwrite the daily mileage and payload word tables."""
    messages = inputs.read("vehicle_messages")
    warehouse.replace_all(
        {
            "vehicle_mileage": compute_daily_mileage(get_valid_gps_fixes(messages)),
            "vehicle_payload_word": decode_payload_words(messages),
        }
    )
