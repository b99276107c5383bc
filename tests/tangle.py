"""Fuzz the sample tables with extra row versions, boundary timestamps and corrupted values.

All added data is synthetic.
"""

from __future__ import annotations

import itertools
import json
import os
import random
from functools import cache

import pyarrow.parquet as pq

from cartload.sources.schemas import INPUT_SCHEMAS

STREAMED_TABLES = ("shop_changes", "app_log", "consult_events", "vehicle_messages")

_BOUNDARY_OFFSETS_MS = (
    0,
    1,
    5_000,
    10_000,
    15_000,
    60_000,
    120_000,
    300_000,
    1_800_000,
    1_805_000,
    21_600_000,
    8 * 86_400_000,
)


def _random_offset_ms(rng: random.Random) -> int:
    return rng.choice((-1, 1)) * (
        rng.choice(_BOUNDARY_OFFSETS_MS) + rng.choice((0, 0, 1))
    )


def _fuzz_change_feed(rows: list[dict], rng: random.Random) -> list[dict]:
    change_ids = itertools.count(max(row["change_id"] for row in rows) + 1)
    versions = [row for row in rows if row["after_row"] and row["ts_ms"]]
    previous_by_table, fuzzed_rows = {}, []
    for row in rng.choices(versions, k=len(versions) // 2):
        after_row = dict(row["after_row"])
        previous_row, previous_by_table[row["source_table"]] = previous_by_table.get(
            row["source_table"], after_row
        ), dict(after_row)
        column = rng.choice(sorted(after_row))
        after_row[column] = rng.choice(
            (previous_row.get(column), previous_row.get(column), None, "n/a")
        )
        fuzzed_rows.append(
            row
            | {
                "change_id": next(change_ids),
                "ts_ms": row["ts_ms"] + _random_offset_ms(rng),
                "after_row": after_row,
            }
        )
    return rows + fuzzed_rows + rng.choices(rows, k=len(rows) // 10)


def _fuzz_log(rows: list[dict], rng: random.Random) -> list[dict]:
    log_ids = itertools.count(max(row["log_id"] for row in rows) + 1)
    fuzzed_rows = []
    for row in rng.choices(rows, k=len(rows) // 5):
        try:
            event = json.loads(row["log_line"])
            event["ts"] += _random_offset_ms(rng)
            event["common"][rng.choice(("is_new", "is_new", "uid", "os", "ch"))] = (
                rng.choice(("0", "1", "", None))
            )
        except (TypeError, ValueError, KeyError):
            continue
        fuzzed_rows.append(
            row | {"log_id": next(log_ids), "log_line": json.dumps(event)}
        )
    return rows + fuzzed_rows


@cache
def tangled_tables(data_dir: str, seed: int = 7) -> dict[str, list[dict]]:
    """Return each input table's rows in random order, with the shop and freight feeds and the app log fuzzed."""
    rng = random.Random(seed)
    tables = {
        name: pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()
        for name in INPUT_SCHEMAS
    }
    for feed in ("shop_changes", "freight_changes"):
        tables[feed] = _fuzz_change_feed(tables[feed], rng)
    tables["app_log"] = _fuzz_log(tables["app_log"], rng)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
