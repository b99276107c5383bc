"""Helpers for building small input tables row by row. All names, numbers and texts in the tests are synthetic."""

from __future__ import annotations

import itertools
import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartload.sources.inputs import Inputs
from cartload.sources.schemas import INPUT_SCHEMAS
from cartload.sources.warehouse import Warehouse
from cartload.streaming.run import StreamRun

_position_counter = itertools.count(1)


def epoch_ms(local_time: str) -> int:
    """Convert 'MM-DD' or 'MM-DD HH:MM[:SS[.fff]]' (2025, business time zone) to epoch milliseconds."""
    day, _, time = local_time.partition(" ")
    return round(
        datetime.fromisoformat(f"2025-{day}T{time or '12:00'}+08:00").timestamp() * 1000
    )


def _cells(values: dict) -> dict:
    return {
        name: None if value is None else str(value) for name, value in values.items()
    }


def make_change(
    table: str, row_id, ts_ms: int, op: str = "c", before: dict | None = None, **cells
) -> dict:
    """Build a CDC record. Passing `before` makes it an update; `change_id` increases with each call."""
    row_image = _cells({"id": row_id, **cells})
    return {
        "change_id": next(_position_counter),
        "op": "u" if before is not None else op,
        "source_db": "db",
        "source_table": table,
        "source_snapshot": "false",
        "ts_ms": ts_ms,
        "before_row": (
            row_image if op == "d" else before and _cells({"id": row_id, **before})
        ),
        "after_row": None if op == "d" else row_image,
    }


def make_freight_change(
    table: str, row_id, ts_ms: int, is_deleted: str = "0", **kwargs
) -> dict:
    return make_change(table, row_id, ts_ms, is_deleted=is_deleted, **kwargs)


def master(table: str, row_id, is_deleted: str = "0", **cells) -> dict:
    return {
        "id": str(row_id),
        "source_table": table,
        "is_deleted": is_deleted,
        "cells": _cells(cells),
    }


def raw_line(text: str | None) -> dict:
    return {"log_id": next(_position_counter), "log_line": text}


def view(
    ts: int, mid: str = "m1", page_id: str = "home", page: dict | None = None, **common
) -> dict:
    event = {
        "ts": ts,
        "common": {"mid": mid, **common},
        "page": {"page_id": page_id, **(page or {})},
    }
    return raw_line(json.dumps(event))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as tuples, sorted with nulls first."""
    rows = (
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


class World:
    """A test directory holding append-only input tables, a warehouse and streaming state."""

    def __init__(self, spark: SparkSession, root: Path):
        self.spark, self.root = spark, root
        self.folder = str(root / "inputs")
        self.inputs = Inputs(spark, self.folder)
        self.warehouse = Warehouse(spark, str(root / "warehouse"))
        for name in INPUT_SCHEMAS:
            self.add(name)

    def add(self, name: str, *rows: dict) -> None:
        schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
        table_dir = Path(self.inputs.path(name))
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and rename it atomically so a running stream never reads a partial file.
        temp_path = table_dir / f".{next(_position_counter)}"
        pq.write_table(pa.Table.from_pylist(list(rows), schema), temp_path)
        temp_path.rename(table_dir / f"part{temp_path.name}.parquet")

    def run(self, **settings) -> StreamRun:
        """Create a stream run that resumes from the state of earlier runs."""
        return StreamRun(self.inputs, str(self.root / "streams"), **settings)

    def query(self, query, **kwargs) -> DataFrame:
        return query(self.spark, self.folder, **kwargs)

    def stream(self, query, **settings) -> DataFrame:
        return self.query(query, run=self.run(**settings))
