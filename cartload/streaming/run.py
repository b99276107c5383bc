"""Streaming job execution: query lifecycle, table locations and late data handling."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cartload.sources import storage
from cartload.sources.inputs import Inputs
from cartload.sources.jdbc import JdbcDatabase
from cartload.sources.stream_table import MergeFunction, StreamTable

BatchHandler = Callable[[DataFrame, int], object]
Transform = Callable[[DataFrame], DataFrame]

# Producer clocks are assumed to run at most one minute ahead.
_IS_FUTURE_EVENT = "event_time > current_timestamp() + INTERVAL 1 MINUTE"


@dataclass
class StreamRun:
    """Execution context for one or more streaming jobs. A job restarted on the same `folder` resumes from checkpoint.

    By default late rows are never dropped: a job produces the same tables however its input is batched and ordered.
    A `live` run instead applies a watermark to each job, drops rows that exceed the job's allowed lateness, and evicts
    state older than the watermark. A folder's mode cannot change after its first run.

    Without a trigger `interval`, a job processes the available data and returns. With one, such as "10 seconds", it
    keeps running in the background, and `queries` holds its handles. Metrics are also loaded into `serving_database`,
    and upsert logs are also sent to Kafka if `broker` holds the connector options.
    """

    inputs: Inputs
    folder: str
    live: bool = False
    interval: str | None = None
    serving_database: JdbcDatabase | None = None
    broker: Mapping[str, str] | None = field(default=None, repr=False)
    queries: dict[str, StreamingQuery] = field(default_factory=dict)

    @classmethod
    def scratch(
        cls, spark: SparkSession, data_dir: str, live: bool = False
    ) -> StreamRun:
        """Create a run over the current contents of `data_dir`, with tables that last until the application exits."""
        return cls(
            Inputs(spark, data_dir), storage.make_scratch_folder(spark, "stream"), live
        )

    @property
    def spark(self) -> SparkSession:
        return self.inputs.spark

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self,
        name: str,
        schema: StructType,
        merge: MergeFunction | None = None,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        shard: Column | None = None,
    ) -> StreamTable:
        return StreamTable(
            self.spark, self.path(name), schema, merge, partition_by, file_format, shard
        )

    def watermarked(self, name: str, stream: DataFrame, disorder_ms: int) -> DataFrame:
        """In a live run, apply a watermark on `event_time` with a delay of `disorder_ms`.

        A single future-dated row would advance the watermark past all other rows, so such rows are quarantined in
        `impossible_time/<name>`.
        """
        if not self.live:
            return stream
        quarantine = f"impossible_time/{name}"
        self.start(
            quarantine,
            stream.filter(_IS_FUTURE_EVENT)
            .writeStream.format("json")
            .option("path", self.path(quarantine)),
        )
        return stream.filter(f"NOT {_IS_FUTURE_EVENT}").withWatermark(
            "event_time", f"{disorder_ms} milliseconds"
        )

    def timed(
        self, name: str, stream: DataFrame, epoch_ms_col: str, disorder_ms: int
    ) -> DataFrame:
        """Add `event_time` from a column of epoch milliseconds, watermarked in a live run."""
        return self.watermarked(
            name,
            stream.withColumn("event_time", F.timestamp_millis(epoch_ms_col)),
            disorder_ms,
        )

    def start(
        self, name: str, writer: DataStreamWriter, has_timers: bool = False
    ) -> None:
        """Start the checkpointed query `name`, unless it is already active in this run.

        A query with `has_timers` never terminates on its own, so without an interval it runs exactly one micro-batch.
        """
        if name in self.queries and self.queries[name].isActive:
            return
        self._claim_folder()
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"once" if has_timers else "availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", self.path(f"checkpoints/{name}"))
            .trigger(**trigger)
            .start()
        )
        self.queries[name] = query
        if not self.interval:
            query.awaitTermination()

    def each_batch(
        self,
        name: str,
        stream: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> None:
        """Call `handler` on every micro-batch. A batch may be replayed after a failure."""
        self.start(
            name, stream.writeStream.outputMode(output_mode).foreachBatch(handler)
        )

    def upsert(
        self,
        name: str,
        stream: DataFrame,
        merge: MergeFunction,
        finish: Transform = lambda df: df,
        partition_by: Sequence[str] = (),
    ) -> StreamTable:
        """Upsert a stream into a keyed table. `finish` runs on each micro-batch, so its lookups are always fresh."""
        table = self.table(name, finish(stream).schema, merge, partition_by)
        self.each_batch(
            name, stream, lambda batch, batch_id: table.write(finish(batch), batch_id)
        )
        return table

    def with_small_state(self) -> StreamRun:
        """Return a copy of this run with a single state partition, for queries with very few keys."""
        session = self.spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "1")
        return replace(self, inputs=replace(self.inputs, spark=session))

    def wait(self) -> None:
        """Block until any query terminates, then stop the others. Raise the query's exception if it failed."""
        try:
            while self.queries and not any(
                query.awaitTermination(timeout=1) for query in self.queries.values()
            ):
                pass
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries.values():
            query.stop()

    def _claim_folder(self) -> None:
        """Record the run's mode in its folder, raising if the folder was started in the other mode.

        The two modes store state differently, so resuming in the other mode would silently lose it.
        """
        mode, other_mode = ("live", "unbounded") if self.live else ("unbounded", "live")
        if storage.exists(self.spark, self.path(f"checkpoints/_{other_mode}")):
            raise ValueError(
                f"{self.folder} was started with live={not self.live}; use a new folder to change the mode"
            )
        storage.make_folder(self.spark, self.path(f"checkpoints/_{mode}"))
