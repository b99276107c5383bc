"""A file-based warehouse of Parquet tables that supports full and per-partition overwrites."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from itertools import takewhile

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartload.days import Days, is_in_dates
from cartload.session import run_concurrently
from cartload.sources import storage
from cartload.sources.stream_table import MergeFunction, StreamTable

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Partition dates, where None represents the null partition.
DaySet = Collection[date | None]


def collect_distinct_days(rows: DataFrame, by: str) -> set[date | None]:
    """Collect the distinct values of a date column. Dates have low cardinality, so the result fits on the driver."""
    return {row[by] for row in rows.select(by).distinct().collect()}


@dataclass(frozen=True)
class Warehouse:
    """A set of tables, each stored in a folder along with its schema so that empty tables remain readable.

    If `run_day` is set, merges record the dates they are about to modify, so later steps of the run can process them.
    """

    spark: SparkSession
    root: str
    file_format: str = "parquet"
    run_day: date | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty, temporary warehouse that is deleted when the application exits."""
        return cls(spark, storage.make_scratch_folder(spark, "warehouse"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def tables(self) -> list[str]:
        return sorted(
            path.split("/")[-2]
            for path in storage.matches_descending(self.spark, self._schema_path("*"))
        )

    def has(self, name: str) -> bool:
        return storage.exists(self.spark, self._schema_path(name))

    def declare(self, name: str, schema: StructType) -> None:
        """Create an empty table, or update the stored schema of an existing one."""
        storage.write_text(self.spark, self._schema_path(name), schema.json())

    def read(self, name: str, days: Days = Days()) -> DataFrame:
        """Read a table, or only its `dt` partitions within `days`. Files in earlier partitions are not listed."""
        recent_days = (
            takewhile(lambda day: day >= days.first, self._newest_days_first(name))
            if days.first
            else ()
        )
        folders = [
            self._folder(name, "dt", day)
            for day in recent_days
            if day <= (days.last or day)
        ]
        return self._load(name, folders if days.first else [self.path(name)]).filter(
            days.covers()
        )

    def partitions(self, name: str, days: DaySet, by: str = "dt") -> DataFrame:
        """Read the given partitions without listing the rest of the table."""
        return self._load(
            name, [self._folder(name, by, day) for day in self._stored(name, by, days)]
        )

    def state(
        self,
        name: str,
        schema: StructType,
        merge: MergeFunction,
        shard: Column | None = None,
        partition_by: Sequence[str] = (),
    ) -> StreamTable:
        """Return a keyed state table for daily jobs. Writes are incremental, so their cost scales with the new rows."""
        return StreamTable(
            self.spark,
            self.path(f"state/{name}"),
            schema,
            merge,
            partition_by,
            shard=shard,
        )

    def first_day(self, name: str) -> date | None:
        return min(self._newest_days_first(name), default=None)

    def last_day_before(self, name: str, day: date | None) -> date | None:
        """Return the latest `dt` partition date before `day`, using only folder names."""
        return day and next(
            (
                stored_day
                for stored_day in self._newest_days_first(name)
                if stored_day < day
            ),
            None,
        )

    def snapshot(self, name: str, day: date) -> DataFrame:
        """Read the latest daily snapshot of a dimension on or before `day`."""
        snapshot_day = self.last_day_before(name, day + timedelta(1))
        if snapshot_day is None and self.first_day(name):
            raise LookupError(f"{name} has no copy as old as {day}")
        return self.read(name, Days.only(snapshot_day or day)).drop("dt")

    def replace(self, name: str, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Overwrite a whole table, preserving the order of `rows`, and return the stored table."""
        self._overwrite(rows, "static").save(
            self.path(name), partitionBy=list(partition_by) or None
        )
        self.declare(name, rows.schema)
        return self.read(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite independent tables concurrently. A failure in one does not stop the others."""
        return run_concurrently(
            self.spark,
            {name: partial(self.replace, name, rows) for name, rows in tables.items()},
        )

    def replace_partitions(
        self, name: str, rows: DataFrame, by: str = "dt", range_key: str | None = None
    ) -> None:
        """Dynamically overwrite only the partitions present in `rows`. Empty input leaves the data unchanged.

        Rows are rebalanced by size, which splits large partitions but can coalesce hundreds of small ones into one
        task. For such tables, pass an evenly distributed `range_key` to range-partition on `by` and that key instead.
        """
        repartitioned_df = rows.hint("rebalance", by)
        if range_key:
            repartitioned_df = rows.repartitionByRange(
                self.spark.sparkContext.defaultParallelism, by, range_key
            )
        self._overwrite(repartitioned_df, "dynamic").partitionBy(by).save(
            self.path(name)
        )
        self.declare(name, rows.schema)

    def rewrite(
        self, name: str, rows: DataFrame, complete: DaySet, by: str = "dt"
    ) -> None:
        """Overwrite the partitions present in `rows` and truncate any others listed in `complete`."""
        existing_days = self._stored(name, by, complete)
        rows = storage.materialize(rows) if existing_days else rows
        self.replace_partitions(name, rows, by)
        for stale_day in existing_days and existing_days - collect_distinct_days(
            rows, by
        ):
            self._overwrite(rows.drop(by).limit(0), "static").save(
                self._folder(name, by, stale_day)
            )

    def replace_days(
        self,
        tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
        complete: DaySet = (),
    ) -> None:
        """Run `rewrite` on independent tables concurrently. Failing to build or write one does not stop the others."""

        def write_table(name: str, rows: DataFrame | Callable[[], DataFrame]) -> None:
            self.rewrite(name, rows() if callable(rows) else rows, complete)

        run_concurrently(
            self.spark,
            {name: partial(write_table, name, rows) for name, rows in tables.items()},
        )

    def append(self, name: str, rows: DataFrame) -> None:
        rows.write.format(self.file_format).mode("append").save(self.path(name))
        self.declare(name, rows.schema)

    def lookup(self, name: str, keys: DataFrame, by: str = "dt") -> DataFrame:
        """Return the rows matching `keys`. Scans the key columns first, then reads only the matching partitions."""
        days = collect_distinct_days(
            self.read(name).join(keys, keys.columns, "semi"), by
        )
        return self.partitions(name, days, by).join(keys, keys.columns, "semi")

    def swap(
        self,
        name: str,
        stale_df: DataFrame,
        rows: DataFrame,
        key: Sequence[str],
        by: str = "dt",
    ) -> None:
        """Replace `stale_df` (all stored rows for a set of keys) with `rows`, rewriting only changed partitions."""
        signed_df = stale_df.selectExpr("*", "-1 AS _sign").unionByName(
            rows.selectExpr("*", "1 AS _sign")
        )
        diff_df = signed_df.groupBy(*rows.columns).agg(F.sum("_sign").alias("_sign"))
        changed_days = collect_distinct_days(diff_df.filter("_sign <> 0"), by)
        if not changed_days:
            return
        if by == "dt":
            self.note_revised(changed_days)
        retained_df = self.partitions(name, changed_days, by).join(
            stale_df.select(*key), list(key), "anti"
        )
        self.rewrite(
            name,
            retained_df.unionByName(rows.filter(is_in_dates(by, changed_days))),
            changed_days,
            by,
        )

    def upsert(
        self, name: str, rows: DataFrame, key: Sequence[str], by: str = "dt"
    ) -> None:
        """Upsert rows by `key`, creating the table if needed. A key must never move between partitions."""
        if not self.has(name):
            self.replace_partitions(name, rows, by)
            return
        stale_df = self.partitions(name, collect_distinct_days(rows, by), by).join(
            rows.select(*key), list(key), "semi"
        )
        self.swap(name, stale_df, rows, key, by)

    def note_revised(self, days: DaySet) -> None:
        """Record that this run is about to modify the partitions in `days`. No-op if `run_day` is not set."""
        for day in days if self.run_day else ():
            storage.make_folder(
                self.spark, self._folder(f"state/revised_on_{self.run_day}", "dt", day)
            )

    def revised_days(self) -> set[date | None]:
        """Return the partition dates modified by merges for `run_day`, including those from interrupted attempts."""
        markers = storage.matches_descending(
            self.spark, f"{self.path(f'state/revised_on_{self.run_day}')}/dt=*"
        )
        days = (marker.rpartition("=")[2] for marker in markers)
        return {
            None if day == _NULL_PARTITION else date.fromisoformat(day) for day in days
        }

    def publish(self, *names: str) -> None:
        """Register stored tables as temporary views of the same name for `spark.sql`."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)

    def _load(self, name: str, folders: list[str]) -> DataFrame:
        if not self.has(name):
            raise LookupError(f"table {name} has not been loaded into {self.root}")
        schema = StructType.fromJson(
            json.loads(storage.read_text(self.spark, self._schema_path(name)))
        )
        return (
            self.spark.read.schema(schema)
            .format(self.file_format)
            .option("basePath", self.path(name))
            .load(folders)
        )

    def _folder(self, name: str, by: str, day: date | None) -> str:
        return f"{self.path(name)}/{by}={day or _NULL_PARTITION}"

    def _stored(self, name: str, by: str, days: DaySet) -> set[date | None]:
        return {
            day
            for day in days
            if storage.exists(self.spark, self._folder(name, by, day))
        }

    def _newest_days_first(self, name: str) -> Iterator[date]:
        folders = storage.matches_descending(
            self.spark, f"{self.path(name)}/dt=????-??-??"
        )
        return (date.fromisoformat(folder.rpartition("=")[2]) for folder in folders)

    def _schema_path(self, name: str) -> str:
        return f"{self.path(name)}/_schema.json"

    def _overwrite(self, rows: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        return (
            rows.write.format(self.file_format)
            .mode("overwrite")
            .option("partitionOverwriteMode", overwrite_mode)
        )
