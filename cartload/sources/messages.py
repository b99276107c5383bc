"""Encoding and decoding of Kafka JSON messages: a `key`, and a `value` that is null for a tombstone."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.sources.inputs import Inputs
from cartload.sources.json_text import parse_objects

_ENVELOPE_SCHEMA = "op:string, before:map<string,string>, after:map<string,string>, source:map<string,string>, ts_ms:bigint"
_PARTITION_BITS = 16


def to_messages(
    df: DataFrame,
    key_col: str,
    topic: Column | None = None,
    is_deleted: Column | None = None,
) -> DataFrame:
    """Serialize each row as a JSON message keyed by `key_col`, or as a tombstone where `is_deleted` is true."""
    value = F.to_json(F.struct(*df.columns))
    if is_deleted is not None:
        value = F.when(is_deleted, None).otherwise(value)
    topic_cols = [] if topic is None else [topic.alias("topic")]
    return df.select(
        *topic_cols, F.col(key_col).cast("string").alias("key"), value.alias("value")
    )


def from_messages(messages: DataFrame, fields: str) -> DataFrame:
    """Parse each message's JSON object into the typed `fields`, skipping tombstones and malformed values."""
    parsed = parse_objects(
        messages.selectExpr("string(value) AS value"), "value", fields, into="record"
    )
    return parsed.filter("record IS NOT NULL").select("record.*")


def _with_position(records: DataFrame) -> DataFrame:
    """Add a unique `position` that increases within each Kafka partition. All changes to a row share a partition."""
    position = f"shiftleft(offset, {_PARTITION_BITS}) + partition AS position"
    return records.selectExpr(
        position, "string(key) AS key", "timestamp", "string(value) AS value"
    )


def decode_changes(records: DataFrame) -> DataFrame:
    """Decode Kafka records containing MySQL, PostgreSQL or SQL Server CDC envelopes into change feed rows."""
    return parse_objects(
        _with_position(records), "value", _ENVELOPE_SCHEMA, into="change"
    ).selectExpr(
        "position AS change_id",
        "change.op",
        "change.source['db'] AS source_db",
        "change.source['table'] AS source_table",
        "change.source['snapshot'] AS source_snapshot",
        "change.ts_ms",
        "change.before AS before_row",
        "change.after AS after_row",
    )


def decode_log(records: DataFrame) -> DataFrame:
    return _with_position(records).toDF(
        "log_id", "device_key", "received_at", "log_line"
    )


def decode_consultations(records: DataFrame) -> DataFrame:
    return _with_position(records).selectExpr(
        "position AS message_id", "value AS payload"
    )


_DECODERS = {
    "shop_changes": decode_changes,
    "freight_changes": decode_changes,
    "app_log": decode_log,
    "consult_events": decode_consultations,
}


@dataclass(frozen=True)
class KafkaInputs(Inputs):
    """Inputs that stream from Kafka. Requires the Spark Kafka connector on the classpath.

    `topics` maps input names to topics; `options` holds connector options such as `kafka.bootstrap.servers`.
    """

    topics: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self, name: str) -> DataFrame:
        if name not in self.topics:
            return super().stream(name)
        return _DECODERS[name](
            self.spark.readStream.format("kafka")
            .options(**self.reader_options(name))
            .load()
        )

    def reader_options(self, name: str) -> dict[str, str]:
        return {
            "startingOffsets": "earliest",
            **self.options,
            "subscribe": self.topics[name],
        }
