"""Forward raw log lines, archive them by day and bucket them by device, without modifying their content."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.functions.amounts import total
from cartload.functions.clock import day_of_millis
from cartload.functions.columns import first_match
from cartload.session import run_concurrently
from cartload.sources.inputs import Inputs
from cartload.sources.json_text import parse_objects
from cartload.sources.storage import cached
from cartload.sources.stream_table import StreamTable
from cartload.sources.warehouse import Warehouse
from cartload.streaming.run import StreamRun

ERROR_BUCKET = "error_bucket"
LINES_PER_ARCHIVE_FILE = 500_000

HASH_BUCKETS = 128
# All devices without an id send this placeholder, making it a hot key that needs a dedicated bucket.
HOT_KEY_BUCKETS = {"m00000000000": 9001}


def forward_files(run: StreamRun, log_folder: str) -> str:
    """Stream lines from text files in `log_folder` to the raw log exactly once and return the output path."""
    path = run.path("raw_log")
    run.start(
        "raw_log",
        run.spark.readStream.text(log_folder)
        .writeStream.format("parquet")
        .option("path", path),
    )
    return path


def count_lines_by_hash(raw_log_df: DataFrame) -> DataFrame:
    """Count forwarded lines by MD5 hash, for reconciliation with the sender."""
    return raw_log_df.groupBy(F.md5("value").alias("line_md5")).agg(
        F.count("*").alias("copies")
    )


def _with_event_day(log_df: DataFrame) -> DataFrame:
    """Return each line with its event `day` (yyyyMMdd, null if unparseable). Timestamps below 10^10 are in seconds."""
    parsed_df = parse_objects(
        log_df.filter("log_line IS NOT NULL"), "log_line", "ts:bigint", into="line"
    )
    millis = F.expr(
        "CASE WHEN line.ts < 0 THEN NULL WHEN line.ts < 1e10 THEN line.ts * 1000 WHEN line.ts < 1e13 THEN line.ts END"
    )
    return parsed_df.select(
        "log_line",
        F.translate(day_of_millis(millis).cast("string"), "-", "").alias("day"),
    )


def _bucket_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("bucket").agg(total("line_count"), total("byte_count"))


def archive_by_day(
    run: StreamRun, lines_per_file: int = LINES_PER_ARCHIVE_FILE
) -> StreamTable:
    """Archive lines as text under `log_archive/day=yyyyMMdd` or `log_archive/error_bucket`.

    Returns the archive manifest, which holds line and byte counts per bucket.
    """
    lines_df = _with_event_day(run.inputs.log_stream())

    def build_manifest_rows(df: DataFrame) -> DataFrame:
        bucket_expr = f"coalesce('day=' || day, '{ERROR_BUCKET}') AS bucket"
        return df.selectExpr(
            bucket_expr,
            "1L AS line_count",
            "bigint(octet_length(log_line)) AS byte_count",
        )

    def write_text(df: DataFrame, folder: str, *partition_by: str) -> None:
        options = {
            "partitionOverwriteMode": "dynamic",
            "maxRecordsPerFile": lines_per_file,
        }
        writer = (
            df.select("log_line", *partition_by)
            .hint("rebalance", *partition_by)
            .write.options(**options)
        )
        writer.mode("overwrite").partitionBy(*partition_by).text(run.path(folder))

    manifest = run.table(
        "log_archive_manifest", build_manifest_rows(lines_df).schema, _bucket_totals
    )

    def archive_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Partition by micro-batch so that a retry overwrites only its own files within each day.
        with cached(batch_df.withColumn("batch", F.lit(batch_id))) as df:
            manifest.write(build_manifest_rows(df), batch_id)
            writes = {
                "days": partial(
                    write_text,
                    df.filter("day IS NOT NULL"),
                    "log_archive",
                    "day",
                    "batch",
                ),
                "errors": partial(
                    write_text,
                    df.filter("day IS NULL"),
                    f"log_archive/{ERROR_BUCKET}",
                    "batch",
                ),
            }
            run_concurrently(run.spark, writes)

    run.each_batch("log_archive", lines_df, archive_batch)
    return manifest


def hash_bucket(
    key: str, buckets: int = HASH_BUCKETS, hot_keys: Mapping[str, int] = HOT_KEY_BUCKETS
) -> Column:
    """Compute a four-digit bucket from the last three hex digits of the key's MD5. Hot key overrides ignore case."""
    overrides = [
        (F.lower(key) == hot_key.lower(), bucket)
        for hot_key, bucket in hot_keys.items()
    ]
    default_bucket = F.conv(F.right(F.md5(key), F.lit(3)), 16, 10).cast("int") % buckets
    return F.lpad(
        first_match([*overrides, (F.lit(True), default_bucket)]).cast("string"), 4, "0"
    )


def store_bucketed(
    inputs: Inputs,
    warehouse: Warehouse,
    buckets: int = HASH_BUCKETS,
    hot_keys: Mapping[str, int] = HOT_KEY_BUCKETS,
) -> DataFrame:
    """Overwrite `log_by_device` with the log partitioned by bucket. Large buckets are split across tasks."""
    bucketed_df = inputs.read("app_log").withColumn(
        "bucket", hash_bucket("device_key", buckets, hot_keys)
    )
    return warehouse.replace(
        "log_by_device", bucketed_df.hint("rebalance", "bucket"), "bucket"
    )
