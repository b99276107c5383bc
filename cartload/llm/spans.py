"""Utilities for half-open [start, end) spans within a document."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartload.llm import arrays
from cartload.llm.staging import transform_partitions
from cartload.llm.texts import Columns, TextBatch, table

SPANS_TYPE = "array<struct<start: long, end: long>>"


def merged(spans: DataFrame, key: str) -> DataFrame:
    """Merge overlapping or adjacent (`start`, `end`) rows into a sorted `spans` array for each document `key`."""
    window = Window.partitionBy(key).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_run_starts = spans.withColumn(
        "opening",
        F.when(prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")),
    )
    run_start = F.max("opening").over(window)
    runs = (
        with_run_starts.select(key, run_start.alias("start"), "end")
        .groupBy(key, "start")
        .agg(F.max("end").alias("end"))
    )
    return runs.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def empty_spans() -> Column:
    return F.array().cast(SPANS_TYPE)


def to_batch_positions(
    column: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a column of span lists into start and end positions relative to the start of the batch."""
    spans, list_offsets = arrays.flat(column)
    base_offsets = np.repeat(offsets[:-1], np.diff(list_offsets))
    starts, ends = (field.to_numpy() for field in spans.flatten())
    return base_offsets + starts, base_offsets + ends


def mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert a boolean mask to a column of span lists, with one span per maximal run of true values in each sequence."""
    starts, ends = arrays.find_marked_runs(mask, offsets)
    base_offsets = offsets[arrays.sequence_index_at(offsets, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - base_offsets, ends - base_offsets], ["start", "end"]
    )
    return arrays.to_list_array(spans, np.searchsorted(starts, offsets))


def remove_spans(
    corpus: DataFrame,
    spans: DataFrame,
    remove_fn: Callable[[TextBatch, pa.Array], Columns],
    schema: str,
) -> DataFrame:
    """Apply `remove_fn` to the text and spans of each document in a corpus with row ids.

    Returns the input columns, the columns produced by `remove_fn` (described by `schema`) and `removed_spans`.
    """
    output_schema = StructType.fromDDL(f"{schema}, removed_spans {SPANS_TYPE}")
    arrow_schema = to_arrow_schema(output_schema)

    def remove_partition_spans(docs: pa.Table, doc_spans: pa.Table) -> pa.Table:
        span_lists = arrays.to_list_array(
            *arrays.flat(
                doc_spans["spans"].take(pc.index_in(docs["row"], doc_spans["row"]))
            )
        )
        slices = TextBatch.of(pc.struct_field(docs["doc"], "text")).slices()
        tables = (
            table(
                {
                    **remove_fn(texts, span_lists[rows]),
                    "removed_spans": span_lists[rows],
                },
                arrow_schema,
            )
            for rows, texts in slices
        )
        return pa.concat_tables(tables).append_column("doc", docs["doc"])

    return transform_partitions(corpus, spans, remove_partition_spans, output_schema)
