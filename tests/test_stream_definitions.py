"""Every streaming query ends up with what its SQL definition states, across a restart and a compaction."""

from __future__ import annotations

import inspect
import re
from unittest import mock

import pyarrow as pa
import pytest

from cartload.sources import stream_table
from cartload.streaming.ingest import queries as ingest
from cartload.streaming.labels import queries as labels
from cartload.streaming.service import queries as service
from cartload.streaming.trade import queries as trade
from cartload.streaming.traffic import queries as traffic
from tests.builders import World
from tests.comparison import assert_matches_sql_definition, get_queries_with_sql
from tests.prefetch import prefetched
from tests.tangle import STREAMED_TABLES, tangled_tables

QUERIES = [
    query
    for module in (ingest, trade, traffic, service, labels)
    for query in get_queries_with_sql(module)
    if "run" in inspect.signature(query).parameters
]
# One query for each use of a watermark; the first four also cover the jobs that feed them.
WATERMARKED_QUERIES = [
    trade.pay_success_stream,
    trade.sku_order_window_stream,
    labels.user_portrait_stream,
    labels.user_activity_profile_stream,
    trade.refund_success_stream,
    traffic.traffic_window_stream,
    traffic.login_window_stream,
    service.comment_order_stream,
    ingest.fact_routing_stream,
    traffic.keyword_window_stream,
]


def event_time(row: dict) -> str:
    """A text that sorts a table's rows by their event time."""
    found = re.findall(
        r'"(?:ts|consultTime)": ?("[^"]*"|\d+)',
        row.get("log_line") or row.get("payload") or "",
    )
    return found[-1] if found else str(row.get("ts_ms"))


def run_with_two_deliveries(
    world: World, query, tables: dict[str, list[dict]], live: bool
) -> pa.Table:
    for name in tables.keys() - STREAMED_TABLES:
        world.add(name, *tables[name])
    for wave in (0, 1):
        for name in STREAMED_TABLES:
            half = len(tables[name]) // 2
            world.add(name, *(tables[name][half:] if wave else tables[name][:half]))
        result = world.stream(query, live=live)
    return result.toArrow()


@pytest.fixture(scope="module")
def results(request, spark, data_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")
    shuffled = tangled_tables(data_dir)
    in_time_order = {
        name: sorted(rows, key=event_time) for name, rows in shuffled.items()
    }

    def deliver(query, live: bool) -> tuple[pa.Table, str]:
        world = World(spark, root / f"{query.__name__}-{live}")
        return (
            run_with_two_deliveries(
                world, query, in_time_order if live else shuffled, live
            ),
            world.folder,
        )

    with mock.patch.object(stream_table, "BATCHES_PER_COMPACTION", 2), prefetched(
        request, deliver
    ) as futures:
        yield futures


@pytest.mark.parametrize(
    ("query", "live"),
    [
        *(
            pytest.param(query, False, id=f"{query.__name__}-in-any-order")
            for query in QUERIES
        ),
        *(
            pytest.param(query, True, id=f"{query.__name__}-live-in-time-order")
            for query in WATERMARKED_QUERIES
        ),
    ],
)
def test_stream_matches_its_definition(request, results, query, live):
    result, folder = results[request.node.name].result()
    assert_matches_sql_definition(result, query.__name__, folder)
