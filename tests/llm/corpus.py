"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cartload.llm.texts import TextBatch

Doc = tuple[int | None, str | None]

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "chunk",
    "size",
    "key",
    "node",
    "root",
    "spans",
    "given",
)
EDGE_CASE_TEXTS = (None, "", " \t\n", "x", "\x00", "?!", "Ünï 漢字 🙂    end ")


def make_random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 11))) for _ in range(num_words)
    )


def with_edge_case_rows(texts: Iterable[str]) -> list[Doc]:
    """Assign ids to the texts and append edge-case texts, a duplicate row, a duplicate id and rows with null ids."""
    docs = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *docs,
        docs[0],
        (1, docs[2][1]),
        (None, docs[1][1]),
        (None, make_random_text(-1, 40)),
        (None, None),
    ]


def make_docs_df(spark: SparkSession, docs: Sequence[Doc]) -> DataFrame:
    """Build a documents DataFrame with each row's input index (`place`) and the conflicting columns."""
    rows = [(*doc, index, *CONFLICTING_COLUMNS) for index, doc in enumerate(docs)]
    schema = "doc_id long, text string, place int, " + ", ".join(
        f"{name} string" for name in CONFLICTING_COLUMNS
    )
    return spark.createDataFrame(rows, schema).coalesce(3)


def collect_in_input_order(result_df: DataFrame, expected_count: int) -> list[dict]:
    """Collect rows in input order, asserting that none are missing and the extra columns are unchanged."""
    rows = sorted(result_df.toArrow().to_pylist(), key=lambda row: row["place"])
    assert [row["place"] for row in rows] == list(range(expected_count))
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    assert len(set(map(str.lower, result_df.columns))) == len(result_df.columns)
    return rows


def make_text_batch(texts: Sequence[str | bytes | None]) -> TextBatch:
    return TextBatch.of(pa.array(texts, pa.binary()))


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def positions_to_spans(positions: set[int]) -> list[dict]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[frozenset[int]]:
    """Return the connected component of each node."""
    components = [frozenset([node]) for node in range(num_nodes)]
    for left, right in edges:
        if right not in components[left]:
            for node in (merged := components[left] | components[right]):
                components[node] = merged
    return components


def min_id(ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)
