"""Incremental reads of the data that has arrived in an input table since a job's last run.

Event time does not indicate arrival time, so each job keeps a checkpoint of the files it has processed. The
checkpoint is updated only after the job's `with` block succeeds. A failed job therefore receives the same rows again,
and must merge them idempotently.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.days import Days
from cartload.functions.clock import DAY_MS, start_millis
from cartload.operators.joins import union_by_name
from cartload.sources.feed import ChangeFeed
from cartload.sources.inputs import Inputs
from cartload.sources.warehouse import Warehouse

_FILE_COLUMNS = ["path", "length", "modificationTime"]
_EARLIEST, _LATEST = -(2**63), 2**63 - 1
_FEED_FACTORIES = {
    "shop_changes": ChangeFeed.of_shop,
    "freight_changes": ChangeFeed.of_freight,
}


def _get_checkpoint_name(job: str) -> str:
    return f"state/taken_by_{job}"


def has_completed_run(warehouse: Warehouse, job: str) -> bool:
    """Return whether `job` has completed at least one run."""
    return warehouse.has(_get_checkpoint_name(job))


def _list_input_files(
    inputs: Inputs, table: str, warehouse: Warehouse, checkpoint: str
) -> DataFrame:
    """List the table's files. Processed ones have an exclusive watermark `until_ms` and max timestamp `newest_ms`."""
    reader = inputs.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(inputs.path(table)).select(*_FILE_COLUMNS)
    if not warehouse.has(checkpoint):
        return files.selectExpr(
            "*", "bigint(NULL) AS until_ms", "bigint(NULL) AS newest_ms"
        )
    watermarks = (F.max(name).alias(name) for name in ("until_ms", "newest_ms"))
    return files.join(
        warehouse.read(checkpoint).groupBy(*_FILE_COLUMNS).agg(*watermarks),
        _FILE_COLUMNS,
        "left",
    )


@contextmanager
def new_rows(
    inputs: Inputs, table: str, warehouse: Warehouse, job: str
) -> Iterator[DataFrame]:
    """Yield all rows from the files that `job` has not processed yet."""
    checkpoint = _get_checkpoint_name(job)
    files = (
        _list_input_files(inputs, table, warehouse, checkpoint)
        .filter("until_ms IS NULL")
        .fillna(_LATEST)
        .toArrow()
    )
    yield inputs.read_files(table, files["path"].to_pylist())
    warehouse.append(checkpoint, inputs.spark.createDataFrame(files))


@contextmanager
def new_changes(
    inputs: Inputs, table: str, warehouse: Warehouse, job: str, days: Days
) -> Iterator[ChangeFeed]:
    """Yield the changes captured on `days`, plus any earlier ones `job` has not processed, however late they arrived.

    Files that the checkpoint shows to contain neither are skipped.
    """
    checkpoint = _get_checkpoint_name(job)
    start_ms = start_millis(days.first) if days.first else _EARLIEST
    lower_bound = F.least(F.coalesce("until_ms", F.lit(_EARLIEST)), F.lit(start_ms))
    all_files = _list_input_files(inputs, table, warehouse, checkpoint).withColumn(
        "since_ms", lower_bound
    )
    files = (
        all_files.filter("(newest_ms < since_ms) IS NOT TRUE")
        .select(*_FILE_COLUMNS, "since_ms")
        .toArrow()
    )
    change_dfs = [
        inputs.read_files(table, group["path_list"]).filter(
            F.col("ts_ms") >= group["since_ms"]
        )
        for group in files.group_by("since_ms")
        .aggregate([("path", "list")])
        .to_pylist()
    ]
    yield _FEED_FACTORIES[table](
        union_by_name(*change_dfs or [inputs.read_files(table, [])])
    ).captured_in(Days(last=days.last))

    file_keys = (
        F.col("_metadata.file_size").alias(_FILE_COLUMNS[1]),
        F.col("_metadata.file_modification_time").alias(_FILE_COLUMNS[2]),
    )
    max_ts_by_file = (
        inputs.read_files(table, files["path"].to_pylist())
        .groupBy(*file_keys)
        .agg(F.max("ts_ms").alias("newest_ms"))
    )
    upper_bound = F.lit(
        start_millis(days.last) + DAY_MS if days.last else _LATEST
    ).cast("long")
    processed_files = (
        inputs.spark.createDataFrame(files)
        .join(max_ts_by_file, _FILE_COLUMNS[1:], "left")
        .fillna(_EARLIEST)
    )
    warehouse.append(
        checkpoint,
        processed_files.select(
            *_FILE_COLUMNS, upper_bound.alias("until_ms"), "newest_ms"
        ),
    )
