"""Upsert tables for streaming output, and serving tables for metrics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame

from cartload.operators.latest import last_per_key
from cartload.sources.retries import with_retries
from cartload.streaming.run import StreamRun


class UpsertTable:
    """A table that keeps each key's row from the latest micro-batch, for running totals and recomputed rows."""

    def __init__(
        self,
        run: StreamRun,
        name: str,
        template_df: DataFrame,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        shard: Column | None = None,
    ):
        merge = partial(last_per_key, keys=keys, order=["revision"])
        self._table = run.table(
            name,
            self._revised(template_df, 0).schema,
            merge,
            partition_by,
            file_format,
            shard,
        )

    @staticmethod
    def _revised(df: DataFrame, batch_id: int) -> DataFrame:
        return df.selectExpr("*", f"{batch_id}L AS revision")

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert `df`, which must be unique by key, and return its rows as stored."""
        return self._table.write(
            self._revised(df, batch_id), batch_id, is_merged=True
        ).drop("revision")

    def read(
        self,
        before: int | None = None,
        among: DataFrame | None = None,
        shards: DataFrame | None = None,
    ) -> DataFrame:
        return self._table.read(before, among, shards).drop("revision")

    def stream(self) -> DataFrame:
        """Stream every row ever written, including the `revision` column that orders each key's versions."""
        return self._table.stream()


class KeyedServingTable:
    """Metrics upserted by key into both a JSON table and the run's serving database.

    A row that matches the SQL predicate `is_withdrawn` deletes its key.
    """

    def __init__(
        self,
        run: StreamRun,
        name: str,
        template_df: DataFrame,
        keys: Sequence[str],
        is_withdrawn: str = "false",
        shard: Column | None = None,
    ):
        self._run = run
        self._name = name
        self._keys = keys
        self._is_withdrawn = is_withdrawn
        self._table = UpsertTable(
            run, f"serving/{name}", template_df, keys, file_format="json", shard=shard
        )

    def load(self, df: DataFrame, batch_id: int) -> None:
        stored = with_retries(lambda: self._table.write(df, batch_id))
        if self._run.serving_database:
            self._run.serving_database.replace_by_key(
                self._name, stored, self._keys, self._is_withdrawn
            )

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        return self._table.read(before, among).filter(f"NOT ({self._is_withdrawn})")
