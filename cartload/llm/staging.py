"""Utilities for staging intermediate tables in shared storage and partitioning work into bounded-size groups."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartload.llm import arrays
from cartload.sources.storage import make_scratch_folder, temporary_folder

_STEP_SETTINGS = {
    # Shuffle files are never reused across steps, so cleaning them up limits local disk usage to the largest step.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join keys even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid shuffling a bucketed table when the join keys are a superset of its bucket columns.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}
_ROW_GROUP_BYTES = 16 << 20
_PART_BITS, _TASK_BITS = 25, 40
_MAX_BUCKETS = 100_000

_staging_dir: ContextVar[str | None] = ContextVar("workings", default=None)


@contextmanager
def _staging_writer(rows: DataFrame) -> Iterator[tuple[DataFrameWriter, str]]:
    """Yield a Parquet writer and a new staging path, temporarily applying any step settings not already set."""
    spark = rows.sparkSession
    unset_keys = [key for key in _STEP_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STEP_SETTINGS[key])
    try:
        writer = rows.write.format("parquet").options(
            **{"compression": "zstd", "parquet.block.size": _ROW_GROUP_BYTES}
        )
        yield writer, f"{_staging_dir.get() or make_scratch_folder(spark, 'corpus')}/{uuid.uuid4().hex}"
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def stage(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage and read them back, so the result survives executor loss.

    Also used to stage an aggregate before joining it back to its source rows: Spark only splits a skewed join key if
    neither side is already partitioned by it.
    """
    with _staging_writer(rows) as (writer, path):
        writer.save(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of `build_df`, then delete the intermediate tables it staged."""
    with temporary_folder(spark, "workings") as temp_dir:
        token = _staging_dir.set(temp_dir)
        try:
            result_df = build_df()
        finally:
            _staging_dir.reset(token)
        return stage(result_df)


def stage_with_row_ids(docs: DataFrame) -> DataFrame:
    """Stage documents in a bucketed table with row IDs, so results can be joined back without shuffling the text.

    `row` is unique regardless of document IDs: it combines the Spark partition ID with the text's cumulative byte
    offset in that partition. The table is bucketed by `part`, a 32 MiB range of row IDs, which also needs no shuffle.
    `size` is the text length in bytes. `doc` nests all input columns in a struct to avoid name collisions.
    """

    @F.arrow_udf("long")
    def compute_offsets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        base_offset = 0
        for sizes in batches:
            # Pad each row so that empty texts also get a unique offset.
            offsets = base_offset + arrays.lengths_to_offsets(
                sizes.to_numpy() + np.int64(64)
            )
            base_offset = offsets[-1]
            yield pa.array(offsets[:-1])

    spark = docs.sparkSession
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    row_id = F.shiftleft(
        F.spark_partition_id().cast("long"), _TASK_BITS
    ) + compute_offsets.asNondeterministic()(size)
    indexed_df = with_partition_id(
        docs.select(row_id.alias("row"), size.alias("size"), F.struct("*").alias("doc"))
    )
    # Parts are few and large, so use more buckets than tasks to make it less likely that several share a bucket.
    num_buckets = min(
        2 * int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_BUCKETS
    )
    table_name = f"corpus_{uuid.uuid4().hex}"
    with _staging_writer(indexed_df) as (writer, path):
        writer.bucketBy(num_buckets, "part").saveAsTable(table_name, path=path)
    # The DataFrame retains the file listing and bucket spec, so the catalog entry can be dropped.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def with_partition_id(rows: DataFrame, offset_col: str = "row") -> DataFrame:
    return rows.withColumn("part", F.shiftright(offset_col, _PART_BITS))


def join_to_corpus(corpus: DataFrame, rows: DataFrame) -> DataFrame:
    """Join the staged corpus to a DataFrame keyed by `row`."""
    return corpus.join(with_partition_id(rows), ["part", "row"])


def with_chunk_id(corpus: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split each part into ranges of `chunk_bytes` and add `chunk`, the start offset of the row's range."""
    return corpus.withColumn(
        "chunk", F.col("row") - F.col("row") % (1 << _PART_BITS) % chunk_bytes
    )


def cogroup_by_chunk(corpus: DataFrame, rows: DataFrame) -> PandasCogroupedOps:
    """Cogroup the corpus documents and `rows` by chunk."""
    return corpus.groupBy("part", "chunk").cogroup(
        with_partition_id(rows, "chunk").groupBy("part", "chunk")
    )


def select_output_columns(
    rows: DataFrame, result_cols: Mapping[str, Column]
) -> DataFrame:
    """Select the input columns from `doc`, followed by `result_cols`, which replace any with the same name."""
    input_cols = {
        name: F.col("doc")[name]
        for name in rows.schema["doc"].dataType.names
        if name.lower() not in result_cols
    }
    return rows.select(
        *(column.alias(name) for name, column in {**input_cols, **result_cols}.items())
    )


def transform_partitions(
    corpus: DataFrame,
    rows: DataFrame,
    transform: Callable[[pa.Table, pa.Table], pa.Table],
    result_schema: StructType,
) -> DataFrame:
    """Apply `transform` to each part's documents and matching `rows`, returning the input and result columns."""
    schema = StructType([corpus.schema["doc"], *result_schema])
    arrow_schema = to_arrow_schema(schema)
    cogrouped = corpus.groupBy("part").cogroup(with_partition_id(rows).groupBy("part"))
    result_df = cogrouped.applyInArrow(
        lambda docs, matches: transform(docs, matches)
        .select(arrow_schema.names)
        .cast(arrow_schema),
        schema,
    )
    return select_output_columns(
        result_df, {name: F.col(name) for name in result_schema.names}
    )


def split_batches_by_chunk(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split record batches at `chunk` boundaries. A chunk may span several output batches."""
    for batch in batches:
        chunk_ids = batch["chunk"].to_numpy()
        starts = arrays.run_starts(chunk_ids).tolist()
        for start, stop in zip(starts, [*starts[1:], len(chunk_ids)]):
            yield int(chunk_ids[start]), batch[start:stop]


def grand_total(rows: DataFrame, column: Column | str) -> int:
    return rows.agg(F.sum(column)).first()[0] or 0


def compute_group_count(spark: SparkSession, total_size: int, capacity: int) -> int:
    """Return the number of groups needed to keep each within `capacity` and every core busy."""
    return max(
        math.ceil(total_size / capacity), 2 * spark.sparkContext.defaultParallelism
    )


def hash_bucket(num_buckets: int, *keys: Column | str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))


def digest(column: Column | str) -> Column:
    """Return a SHA-256 digest truncated to 128 bits, for use as a compact join key."""
    return F.unhex(F.substring(F.sha2(column, 256), 1, 32))
