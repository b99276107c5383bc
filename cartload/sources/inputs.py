"""Batch and streaming readers for the directory of input tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartload.sources import storage
from cartload.sources.feed import ChangeFeed, Snapshot
from cartload.sources.master import BROADCAST_LIMIT_BYTES, MasterData
from cartload.sources.schemas import INPUT_SCHEMAS
from cartload.sources.stream_table import StreamTable


@dataclass(frozen=True)
class Inputs:
    """Reader for input tables, each a Parquet file or growing directory of files at `<folder>/<name>.parquet`.

    Files are listed again on every access, so a running stream picks up changes to master data and configuration.
    Partition large change feeds by `source_table` so that each job reads only the files of the tables it needs.
    """

    spark: SparkSession
    folder: str
    max_files_per_batch: int | None = None
    # Path of a typed replica of the shop tables, maintained by a stream so daily jobs need not scan the full feed.
    shop_copy: str | None = None

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))

    def read_files(self, name: str, files: Sequence[str]) -> DataFrame:
        """Read only the given files of a table."""
        if not files:
            return self.spark.createDataFrame([], INPUT_SCHEMAS[name]).limit(0)
        base_path = (
            self.path(name)
            if storage.is_folder(self.spark, self.path(name))
            else self.folder
        )
        return (
            self.spark.read.schema(INPUT_SCHEMAS[name])
            .option("basePath", base_path)
            .parquet(*files)
        )

    def stream(self, name: str) -> DataFrame:
        # A streaming read needs the columns in stored order, with partition columns last.
        reader = self.spark.readStream.schema(self.read(name).schema)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        if storage.is_folder(self.spark, self.path(name)):
            return reader.parquet(self.path(name))
        # The streaming file source accepts a single file only through a glob.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def master(self) -> MasterData:
        is_small = storage.is_small(
            self.spark, self.path("master_data"), BROADCAST_LIMIT_BYTES
        )
        return MasterData(self.read("master_data"), is_small)

    def shop(self) -> ChangeFeed:
        return ChangeFeed.of_shop(self.read("shop_changes"))

    def shop_tables(self, *tables: str) -> Snapshot:
        """Return a snapshot of several shop tables, read from the replica if one is configured."""
        if self.shop_copy is None:
            return self.shop().snapshot(*tables)
        return Snapshot(self.copied_shop().read())

    def copied_shop(self) -> StreamTable:
        if not storage.exists(self.spark, self.shop_copy):
            raise LookupError(
                f"there is no copy of the shop's tables at {self.shop_copy}"
            )
        return self.shop().stored_copy(self.shop_copy)

    def shop_stream(self) -> ChangeFeed:
        return ChangeFeed.of_shop(self.stream("shop_changes"))

    def freight(self) -> ChangeFeed:
        return ChangeFeed.of_freight(self.read("freight_changes"))

    def log(self) -> DataFrame:
        return self.read("app_log")

    def log_stream(self) -> DataFrame:
        return self.stream("app_log")
