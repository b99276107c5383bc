"""Tests for the corpus pipeline on synthetic cases and for the built-in queries against their SQL definitions."""

from __future__ import annotations

import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cartload.llm import queries
from cartload.llm.substring_dedup import remove_repeated_words
from tests.comparison import assert_matches_sql_definition, get_queries_with_sql
from tests.llm.corpus import CONFLICTING_COLUMNS, make_docs_df, make_random_text

# Synthetic test data.
QUESTION = make_random_text(50, 30)
PASSAGE = make_random_text(51, 60)


def write_input_folder(spark, input_dir, docs) -> str:
    extra_columns = (
        "'xx' AS lang",
        "length(text) AS n_chars",
        "'mine' AS score",
        "'mine' AS kept",
    )
    make_docs_df(spark, docs).selectExpr("*", *extra_columns).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), input_dir / "benchmark.parquet"
    )
    return str(input_dir)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean = {
        1: make_random_text(1, 200),
        2: f"{make_random_text(2, 99)}\n\n{PASSAGE} ",
        3: make_random_text(3, 20_000),
        None: make_random_text(4, 50),
    }
    dropped = [
        (10, None),
        (11, ""),
        (12, "1234 ..."),
        (1, clean[1]),
        (13, clean[1]),
        (14, f"{clean[1]} and more"),
        (15, PASSAGE),
        (16, f"{make_random_text(5, 100)} {QUESTION}"),
    ]
    docs = [
        *clean.items(),
        *dropped,
        (20, f"{make_random_text(6, 70)}\n{PASSAGE} {make_random_text(7, 70)}"),
    ]
    rows = corpus_pipeline.run(
        spark, write_input_folder(spark, tmp_path, docs)
    ).collect()

    assert len(rows) == 5
    assert {row.doc_id: row.text for row in rows} == clean | {
        20: f"{make_random_text(6, 70)}\n{make_random_text(7, 70)}"
    }
    for row in rows:
        assert (row.n_chars, row.n_tokens) == (len(row.text), len(row.token_ids))
        assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()
        assert (row.score, row.kept, *(row[name] for name in CONFLICTING_COLUMNS)) == (
            "mine",
            "mine",
            *CONFLICTING_COLUMNS,
        )


def test_stages_preserve_schema_on_empty_input(spark, tmp_path):
    input_dir = write_input_folder(spark, tmp_path, [])
    docs_df = queries.read_table(spark, input_dir, "documents")
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, input_dir)
        assert result_df.collect() == []
        assert (
            result_df.dtypes == docs_df.dtypes or name == corpus_pipeline.STAGES[-1][0]
        )


@pytest.fixture(scope="module")
def harder_dir(small_data_dir, tmp_path_factory):
    """Copy the sample tables, setting some texts to null and adding a near-duplicate of every tenth vector."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    table_names = ("documents", "embeddings", "benchmark")
    docs, vectors, benchmark = (
        pq.read_table(f"{small_data_dir}/{name}.parquet") for name in table_names
    )
    texts = pa.array(docs["text"].to_pylist(), mask=np.arange(len(docs)) % 40 == 0)
    near_duplicates = [
        row
        | {
            "vec_id": -1 - row["vec_id"],
            "embedding": [value + 0.01 for value in row["embedding"]],
        }
        for row in vectors.to_pylist()[::10]
    ]
    docs = docs.drop_columns("text").append_column("text", texts)
    vectors = pa.concat_tables(
        [vectors, pa.Table.from_pylist(near_duplicates, vectors.schema)]
    )
    for name, table in zip(table_names, (docs, vectors, benchmark)):
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query", get_queries_with_sql(queries), ids=lambda query: query.__name__
)
def test_query_matches_sql_definition(spark, harder_dir, query):
    assert_matches_sql_definition(
        query(spark, harder_dir).toArrow(), query.__name__, harder_dir
    )


def test_operator_leaves_only_corpus_and_result_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    dirs_before = set(checkpoint_dir.glob("*"))
    conf_before = spark.conf.getAll
    tables_before = spark.catalog.listTables()
    cleaned_df = remove_repeated_words(
        make_docs_df(spark, [(1, PASSAGE), (2, PASSAGE)])
    )
    assert len(set(checkpoint_dir.glob("*")) - dirs_before) == 2
    assert (spark.conf.getAll, spark.catalog.listTables()) == (
        conf_before,
        tables_before,
    )
    # The texts are already bucketed, so only the spans are shuffled.
    assert (
        cleaned_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    assert sorted(cleaned_df.select("doc_id", "kept_text").collect()) == [
        (1, PASSAGE),
        (2, ""),
    ]
