"""Route CDC changes to fact sinks and dimension tables based on a dynamic routing config."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.operators.joins import enrich, union_by_name
from cartload.operators.latest import last_per_key
from cartload.sources.feed import CHANGE_ORDER, ChangeFeed
from cartload.sources.stream_table import StreamTable
from cartload.streaming.lookback import foreach_deduplicated_batch
from cartload.streaming.run import StreamRun

_FILTER_LISTED_COLUMNS_SQL = (
    "map_filter(after_row, (name, value) -> array_contains(listed, name) IS TRUE)"
)


def _parse_route_configs(config_df: DataFrame, route_kind: str) -> DataFrame:
    return config_df.filter(F.col("route_kind") == route_kind).selectExpr(
        "source_table",
        "ts_ms AS since_ms",
        "config_id",
        "op <> 'd' AS is_routed",
        "sink_table",
        "split(sink_columns, ',') AS listed",
        "sink_family",
        "sink_row_key",
    )


def routed_facts(versions_df: DataFrame, config_df: DataFrame) -> DataFrame:
    """Route each row version using the config in effect at its event time.

    The output `record` map holds the configured columns, plus the event time as 'ts'.
    """
    valid_until_sql = "lead(since_ms) OVER (PARTITION BY source_table ORDER BY since_ms, config_id) AS until_ms"
    routes_df = (
        _parse_route_configs(config_df, "fact")
        .selectExpr("*", valid_until_sql)
        .filter("is_routed")
    )
    routes_df = routes_df.withColumn("listed", F.array_remove("listed", "ts"))
    matched_df = enrich(versions_df, routes_df, "source_table", "inner").filter(
        "ts_ms >= since_ms AND (ts_ms < until_ms) IS NOT FALSE"
    )
    return matched_df.selectExpr(
        "sink_table",
        *CHANGE_ORDER,
        f"map_concat({_FILTER_LISTED_COLUMNS_SQL}, map('ts', string(ts_ms))) AS record",
    )


def route_facts(run: StreamRun) -> StreamTable:
    """Deduplicate routed row versions and write them as JSON, partitioned by sink table."""
    changes_df = run.inputs.shop_stream().changes()
    versions_df = changes_df.filter("op <> 'd'").select(
        "source_table", *CHANGE_ORDER, "after_row"
    )

    def apply_routes(df: DataFrame) -> DataFrame:
        return routed_facts(df, run.inputs.read("route_config"))

    fact_table = run.table(
        "routed_fact",
        apply_routes(versions_df).schema,
        partition_by=["sink_table"],
        file_format="json",
    )
    foreach_deduplicated_batch(
        run,
        "routed_fact",
        versions_df,
        ["change_id"],
        fact_table.write,
        prepare=apply_routes,
    )
    return fact_table


def route_dimension_changes(changes_df: DataFrame, routes_df: DataFrame) -> DataFrame:
    """Return the changes each route covers, keyed by the MD5 of its key column and limited to its columns."""
    matched_df = enrich(
        changes_df, routes_df.filter("is_routed"), "source_table", "inner"
    ).filter("ts_ms >= since_ms")
    keyed_df = matched_df.selectExpr(
        "generation",
        "md5(image[sink_row_key]) AS row_key",
        f"if(op = 'd', NULL, {_FILTER_LISTED_COLUMNS_SQL}) AS cells",
        *CHANGE_ORDER,
    )
    return keyed_df.filter("row_key IS NOT NULL")


@dataclass(frozen=True)
class DimensionStore:
    """Key-value dimension tables.

    Each config version writes to its own `generation` partition, and readers see only the latest generation of each
    source table. Creating, recreating or dropping a table therefore only takes a new config version, and is atomic.
    """

    forwarded: StreamTable
    settings: StreamTable
    rows: StreamTable

    def read(self) -> DataFrame:
        """Return the current rows of all dimension tables. Filter on `sink_table` to select one."""
        active_routes_df = (
            self.settings.read()
            .filter("is_routed")
            .select("generation", "source_table", "sink_table", "sink_family")
        )
        current_df = enrich(
            self.rows.read().filter("cells IS NOT NULL"),
            active_routes_df,
            "generation",
            "inner",
        )
        return current_df.select(
            "source_table", "sink_table", "sink_family", "row_key", "cells"
        )


def sync_dimensions(run: StreamRun) -> DimensionStore:
    """Forward all changes and apply those from configured source tables to their dimension tables."""
    feed_df = run.inputs.shop_stream().rows

    def load_routes() -> DataFrame:
        routes_df = _parse_route_configs(run.inputs.read("route_config"), "dim")
        return routes_df.withColumn(
            "generation",
            F.concat_ws("-v", F.coalesce("sink_table", "source_table"), "config_id"),
        )

    def apply_routes(forwarded_df: DataFrame, routes_df: DataFrame) -> DataFrame:
        return route_dimension_changes(
            ChangeFeed.of_shop(forwarded_df).changes(), routes_df
        )

    get_latest_routes = partial(
        last_per_key, keys=["source_table"], order=["since_ms", "config_id"]
    )
    get_latest_rows = partial(
        last_per_key, keys=["generation", "row_key"], order=CHANGE_ORDER
    )
    store = DimensionStore(
        forwarded=run.table("forwarded_change", feed_df.schema),
        settings=run.table(
            "dimension_setting", load_routes().schema, get_latest_routes
        ),
        rows=run.table(
            "dimension",
            apply_routes(feed_df, load_routes()).schema,
            get_latest_rows,
            partition_by=["generation"],
        ),
    )

    def sync_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = store.forwarded.write(
            ChangeFeed.of_shop(batch_df).changes(), batch_id
        )
        routes_df = store.settings.write(load_routes(), batch_id)
        updates_df = apply_routes(changes_df, routes_df)
        # A route can arrive after the changes it covers, so backfill those from earlier batches.
        new_routes_df = routes_df.join(
            store.settings.read(before=batch_id), "generation", "anti"
        )
        if (
            batch_id
            and (since_ms := new_routes_df.agg(F.min("since_ms")).first()[0])
            is not None
        ):
            updates_df = union_by_name(
                updates_df,
                apply_routes(
                    store.forwarded.read(before=batch_id).filter(
                        f"ts_ms >= {since_ms}"
                    ),
                    new_routes_df,
                ),
            )
        store.rows.write(updates_df, batch_id)

    # Union config rows into the feed as tombstones so a config change triggers a batch even when the feed is idle.
    run.each_batch(
        "dimension",
        union_by_name(feed_df, run.inputs.stream("route_config").select("ts_ms")),
        sync_batch,
    )
    return store
