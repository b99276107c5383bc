"""Tests that every batch query matches its SQL definition on the fuzzed sample tables."""

from __future__ import annotations

import pytest

from cartload.plans.customers import queries as customers
from cartload.plans.freight import queries as freight
from cartload.plans.merchandising import queries as merchandising
from cartload.plans.retail import queries as retail
from cartload.plans.reviews import queries as reviews
from cartload.streaming.ingest.queries import log_hash_buckets
from tests.builders import World
from tests.comparison import assert_matches_sql_definition, get_queries_with_sql
from tests.prefetch import prefetched
from tests.tangle import tangled_tables

QUERIES = [
    *(
        query
        for module in (retail, freight, merchandising, customers, reviews)
        for query in get_queries_with_sql(module)
    ),
    log_hash_buckets,
]


@pytest.fixture(scope="module")
def tangled(spark, data_dir, tmp_path_factory) -> World:
    workspace = World(spark, tmp_path_factory.mktemp("tangled"))
    for name, rows in tangled_tables(data_dir).items():
        workspace.add(name, *rows)
    return workspace


@pytest.fixture(scope="module")
def results(request, tangled):
    with prefetched(request, lambda query: tangled.query(query).toArrow()) as futures:
        yield futures


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_sql_definition(request, tangled, results, query):
    assert_matches_sql_definition(
        results[request.node.name].result(), query.__name__, tangled.folder
    )
