"""File-based tables that support streaming appends and upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartload.operators.joins import enrich, union_by_name
from cartload.sources import storage

MergeFunction = Callable[[DataFrame], DataFrame]
# Consecutive micro-batches stored in one folder, as (batch count, last batch id).
BatchRange = tuple[int, int]

BATCHES_PER_COMPACTION = 10
KEY_BUCKETS = 64


def get_affected_keys(rows: DataFrame, batch_id: int, *keys: str) -> DataFrame | None:
    """Return a micro-batch's keys as an `among` filter, or None (no filter) for batch 0, which affects every key."""
    return rows.select(*keys) if batch_id else None


def shard_by_day(day: Column | str) -> Column:
    """Return an expression that shards a table by date."""
    return F.coalesce(F.unix_date(day), F.lit(0))


def shard_by_key(*keys: str) -> Column:
    """Return an expression that shards a table by a hash of its keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS))


@dataclass(frozen=True)
class StreamTable:
    """A table with one immutable folder per micro-batch, visible to readers only once it is complete.

    Writes are idempotent: replaying a batch after a crash neither loses nor duplicates rows. For a keyed table,
    provide a commutative and associative `merge` function that reduces rows to one per key.

    Compaction is tiered: every ten batches are compacted into one folder, every ten of those into another, and so on.
    A row is copied once per digit of the batch count, and readers derive the folders to open from those digits
    without listing. Compacted folders are partitioned by `shard`, a function of the key, so lookups can prune shards.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merge: MergeFunction | None = None
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    shard: Column | None = None

    def write(
        self, rows: DataFrame, batch_id: int, is_merged: bool = False
    ) -> DataFrame:
        """Write a micro-batch idempotently and return its stored rows."""
        folder = self._folder(1, batch_id)
        staging = self._pending(batch_id)
        is_committed = storage.exists(self.spark, self._marker(batch_id))
        # A non-atomic move can fail partway through. In that case, rewrite the batch in place.
        is_partial = storage.exists(self.spark, folder) and (
            not is_committed or storage.exists(self.spark, staging)
        )
        if is_committed and not is_partial:
            # A stateful stream only commits its state when its output is consumed.
            rows.write.format("noop").mode("overwrite").save()
        else:
            merged_df = self.merge(rows) if self.merge and not is_merged else rows
            self._save(
                merged_df.select(*self.schema.names), folder if is_partial else staging
            )
            storage.make_folder(self.spark, self._marker(batch_id))
        if not storage.exists(self.spark, folder):
            storage.move(self.spark, staging, folder)
        for size, last in self._stretches(batch_id + 1):
            if size > 1 and not self._is_complete(size, last):
                self._compact(size, last)
        return self._load([folder], "changes")

    def add(self, rows: DataFrame) -> DataFrame:
        """Write rows as the next batch from a non-streaming job. Requires an idempotent `merge`."""
        return self.write(rows, self.batch_count())

    def batch_count(self) -> int:
        folder = f"{self.path}/_committed"
        if not storage.exists(self.spark, folder):
            return 0
        for _ in range(3):
            folder = next(
                storage.matches_descending(self.spark, f"{folder}/*"), f"{folder}/000"
            )
        return int("".join(folder.split("/")[-3:])) + 1

    def read(
        self,
        before: int | None = None,
        among: DataFrame | None = None,
        shards: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current table, or its state prior to batch `before`, optionally filtered to the keys in `among`.

        `shards` is a single-column DataFrame that defaults to the shards of `among`. Other shards may be pruned.
        """
        if before is None:
            before = self.batch_count()
        elif before and not storage.exists(self.spark, self._marker(before - 1)):
            # Compaction has only run up to the last batch written to this table.
            before = min(before, self.batch_count())
        ranges = [
            stored
            for batch_range in self._stretches(before)
            for stored in self._cover(*batch_range)
        ]
        if shards is None and among is not None and self.shard is not None:
            shards = among.select(self.shard)
        df = self._rows(ranges, shards)
        if among is not None:
            keys = ", ".join(among.columns)
            keys_df = among.selectExpr(f"struct({keys}) AS _key").distinct()
            df = enrich(
                df.selectExpr("*", f"struct({keys}) AS _key"), keys_df, "_key", "semi"
            ).drop("_key")
        return self.merge(df) if self.merge and len(ranges) > 1 else df

    def unmerged(self) -> DataFrame:
        """Read all stored rows, including superseded ones, so candidate keys can be found without a shuffle."""
        return replace(self, merge=None).read()

    def stream(self) -> DataFrame:
        """Stream an unpartitioned table's full history to a downstream job. Fails if a committed batch is missing."""
        success_markers = set(
            storage.matches_descending(
                self.spark, f"{self.path}/changes/batch=*/_SUCCESS"
            )
        )
        stored_batch_ids = {
            int(marker.split("/")[-2].removeprefix("batch="))
            for marker in success_markers
        }
        for marker in storage.matches_descending(
            self.spark, f"{self.path}/_committed/*/*/*"
        ):
            if (
                batch_id := int("".join(marker.split("/")[-3:]))
            ) not in stored_batch_ids:
                self._cover(1, batch_id)
        reader = (
            self.spark.readStream.schema(self.schema)
            .format(self.file_format)
            .option("ignoreMissingFiles", False)
        )
        return reader.load(f"{self.path}/changes/batch=*")

    @staticmethod
    def _stretches(count: int) -> list[BatchRange]:
        """Split the first `count` batches into the fewest ranges aligned with compaction boundaries."""
        ranges, size = [], 1
        while count:
            while count % (size * BATCHES_PER_COMPACTION):
                ranges.append((size, count - 1))
                count -= size
            size *= BATCHES_PER_COMPACTION
        return ranges

    def _cover(self, size: int, last: int) -> list[BatchRange]:
        """Resolve a batch range to stored ranges, falling back to its subranges if it has not been compacted."""
        if self._is_complete(size, last):
            return [(size, last)]
        if size > 1:
            step = size // BATCHES_PER_COMPACTION
            return [
                subrange
                for end in range(last, last - size, -step)
                for subrange in self._cover(step, end)
            ]
        if not storage.exists(self.spark, self._marker(last)) or storage.exists(
            self.spark, self._pending(last)
        ):
            return []
        # Check again, as a concurrent writer may have just moved the batch into place.
        if not self._is_complete(size, last):
            raise FileNotFoundError(
                f"batch {last} of {self.path} was committed and is gone"
            )
        return [(size, last)]

    def _compact(self, size: int, last: int) -> None:
        df = self._rows(self._cover(size, last))
        df = self.merge(df) if self.merge else df
        df = df.withColumn("shard", F.lit(0) if self.shard is None else self.shard)
        self._save(
            df.hint("rebalance", "shard", *self.partition_by),
            self._folder(size, last),
            "shard",
        )

    def _rows(
        self, ranges: Sequence[BatchRange], shards: DataFrame | None = None
    ) -> DataFrame:
        batches = [self._folder(size, last) for size, last in ranges if size == 1]
        compacted = [self._folder(size, last) for size, last in ranges if size > 1]
        if compacted and shards is not None:
            candidates = (
                f"{folder}/shard={shard}"
                for (shard,) in shards.distinct().collect()
                for folder in compacted
            )
            compacted = [
                path for path in candidates if storage.exists(self.spark, path)
            ]
        dfs = [
            self._load(paths, kind)
            for kind, paths in (("changes", batches), ("compacted", compacted))
            if paths
        ]
        return (
            union_by_name(*dfs)
            if dfs
            else self.spark.createDataFrame([], self.schema).limit(0)
        )

    def _marker(self, batch_id: int) -> str:
        """Return the commit marker path. Markers nest by thousands, so three small listings find the latest."""
        return f"{self.path}/_committed/" + f"{batch_id:011,}".replace(",", "/")

    def _pending(self, batch_id: int) -> str:
        return f"{self.path}/_pending/{batch_id}"

    def _folder(self, size: int, last: int) -> str:
        return f"{self.path}/{'changes' if size == 1 else f'compacted/batches={size}'}/batch={last:09}"

    def _is_complete(self, size: int, last: int) -> bool:
        return storage.exists(self.spark, f"{self._folder(size, last)}/_SUCCESS")

    def _load(self, paths: list[str], kind: str) -> DataFrame:
        reader = (
            self.spark.read.schema(self.schema)
            .format(self.file_format)
            .option("basePath", f"{self.path}/{kind}")
        )
        return reader.load(paths).selectExpr(*self.schema.names)

    def _save(self, rows: DataFrame, folder: str, *outer_partitions: str) -> None:
        options = {
            "partitionOverwriteMode": "static",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
        writer = (
            rows.write.format(self.file_format).mode("overwrite").options(**options)
        )
        writer.save(folder, partitionBy=[*outer_partitions, *self.partition_by] or None)
