"""Keyed upsert logs: a message for each new state of a key, and a tombstone when the key is deleted."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.operators.latest import last_per_key
from cartload.sources.stream_table import StreamTable
from cartload.streaming.advancing import emit_newer_versions
from cartload.streaming.run import StreamRun

_KEEP_NULLS_JSON_OPTIONS = {"ignoreNullFields": "false"}


@dataclass(frozen=True)
class UpsertLog:
    """Published (`topic`, `key`, `value`) messages, ordered by `position`, with at most one per key and position."""

    messages: StreamTable

    def last_messages(self) -> DataFrame:
        """Return the latest message for each topic and key."""
        return last_per_key(self.messages.read(), ["topic", "key"], ["position"])


def publish(
    run: StreamRun,
    name: str,
    stream: DataFrame,
    *,
    topic: Column,
    key: str,
    version: Sequence[str],
    fields: Sequence[str],
    is_deleted: Column | None = None,
    memory_ms: int | None = None,
) -> UpsertLog:
    """Append each row's `fields` to the log `name` as JSON, and send them to Kafka if the run has a broker.

    A row is published only if its `version` exceeds every previous version of its key, so a late row never overwrites
    a newer value. `memory_ms` is the state TTL: a live run evicts keys that have been idle for that long.
    """
    value = F.to_json(F.struct(*fields), _KEEP_NULLS_JSON_OPTIONS)
    records = stream.select(
        topic.alias("topic"),
        F.to_json(F.struct(key), _KEEP_NULLS_JSON_OPTIONS).alias("key"),
        (
            value if is_deleted is None else F.when(is_deleted, None).otherwise(value)
        ).alias("value"),
        F.struct(*version).alias("version"),
    )
    updates = emit_newer_versions(
        records, ["topic", "key"], ["version"], memory_ms if run.live else None
    ).drop("version")
    messages = run.table(name, updates.selectExpr("*", "0L AS position").schema)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        stored = messages.write(
            batch.selectExpr("*", f"{batch_id}L AS position"), batch_id
        )
        if run.broker:
            stored.drop("position").write.format("kafka").options(**run.broker).save()

    run.each_batch(name, updates, publish_batch, "update")
    return UpsertLog(messages)
