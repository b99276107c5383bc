"""The scheduled jobs of the carrier warehouse.

Run `load_first_day` once and `load_landed_days` from then on, or their three layers one by one. A daily load takes from
the feed only its own days and what has landed late. All else that it needs it has stored, and it rewrites only the days
whose rows change, so any load can be repeated or resumed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from contextlib import AbstractContextManager
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.days import Days
from cartload.functions.amounts import money_total, total
from cartload.operators.history import merge_history
from cartload.operators.joins import union_by_name
from cartload.operators.latest import last_per_key
from cartload.operators.rollup import REPORT_SPANS, trailing_totals
from cartload.plans.freight import dimensions, facts, summaries
from cartload.plans.freight.order_process import merge_order_process
from cartload.session import run_concurrently
from cartload.sources.arrivals import new_changes
from cartload.sources.feed import ChangeFeed, Snapshot, last_changes
from cartload.sources.inputs import Inputs
from cartload.sources.storage import materialize
from cartload.sources.stream_table import StreamTable, shard_by_key
from cartload.sources.warehouse import Warehouse

_DIMENSION_SOURCES = (
    "express_courier_complex",
    "express_courier",
    "line_base_shift",
    "truck_driver",
    "truck_info",
)
# Later facts look up the rows of the first two. Of the others only the position of each row's last change is kept.
_LOOKUP_TABLES = ("order_cargo", "line_base_shift")
_EVENT_SOURCES = ("order_org_bound", "transport_task")


def _read_new_changes(
    inputs: Inputs, warehouse: Warehouse, job: str, days: Days
) -> AbstractContextManager[ChangeFeed]:
    return new_changes(inputs, "freight_changes", warehouse, job, days)


def load_user_history(inputs: Inputs, warehouse: Warehouse, days: Days) -> None:
    with _read_new_changes(inputs, warehouse, "user_history", days) as news:
        merge_history(
            warehouse, "dim_user_history", dimensions.build_hashed_user_versions(news)
        )


def load_address_history(inputs: Inputs, warehouse: Warehouse, days: Days) -> None:
    with _read_new_changes(inputs, warehouse, "address_history", days) as news:
        merge_history(
            warehouse,
            "dim_address_history",
            dimensions.build_hashed_address_versions(news),
        )


def load_order_process(inputs: Inputs, warehouse: Warehouse, days: Days) -> None:
    with _read_new_changes(inputs, warehouse, "order_process", days) as news:
        merge_order_process(warehouse, news, inputs.master())


def load_dimension_copies(inputs: Inputs, warehouse: Warehouse, days: Days) -> None:
    """Write a copy of each dimension, as it is at present, under each of the run days."""
    with _read_new_changes(
        inputs, warehouse, "dimensions", Days(first=days.first)
    ) as news:
        changes = dimensions.hash_pii_columns(news.typed_together(*_DIMENSION_SOURCES))
        stored = warehouse.state("dimension_source", changes.schema, last_changes)
        stored.add(changes)
    freight = Snapshot(stored.read())
    master = inputs.master()
    copies = {
        "dim_region": dimensions.build_regions(master),
        "dim_depot": dimensions.build_depots(master),
        "dim_code": master.freight_codes(),
        "dim_complex": dimensions.build_complexes(freight, master),
        "dim_courier": dimensions.build_couriers(freight, master, is_hashed=True),
        "dim_shift": dimensions.shifts(freight, master),
        "dim_truck_driver": dimensions.build_truck_drivers(freight, master),
        "dim_truck": dimensions.build_trucks(freight, master, is_hashed=True),
    }
    warehouse.replace_days({name: days.copies(rows) for name, rows in copies.items()})


def load_dimensions(inputs: Inputs, warehouse: Warehouse, days: Days) -> None:
    """Write the dimension copies and merge both histories."""
    steps = (load_dimension_copies, load_user_history, load_address_history)
    run_concurrently(
        inputs.spark,
        {step.__name__: partial(step, inputs, warehouse, days) for step in steps},
    )


def read_facts(
    warehouse: Warehouse, kinds: Iterable[str], days: Days = Days()
) -> DataFrame:
    """The stored facts of several milestones, or of several depot events, as one table."""
    reads = {kind: partial(warehouse.read, f"fact_{kind}", days) for kind in kinds}
    return union_by_name(*run_concurrently(warehouse.spark, reads).values())


def _upsert_and_get_affected_rows(
    stored: StreamTable, arrived: DataFrame, new_steps: DataFrame
) -> DataFrame:
    """Remember the arrived changes. Return those that no stored one supersedes, and the stored rows they concern."""
    earlier_loads = stored.batch_count()
    stored.write(arrived, earlier_loads, is_merged=True)
    if not earlier_loads:
        return arrived
    key = ["source_table", "id"]
    orders = new_steps.select(F.col("id").alias("order_id")).distinct()
    ever_stored = stored.unmerged()
    their_cargo = ever_stored.select(*key, "order_cargo.order_id").join(
        orders, "order_id", "semi"
    )
    wanted = union_by_name(
        arrived, their_cargo, ever_stored.filter("source_table = 'line_base_shift'")
    )
    present = stored.read(among=materialize(wanted.select(*key)))
    is_looked_up = F.col("source_table").isin(*_LOOKUP_TABLES)
    events = arrived.filter(~is_looked_up).join(present, "change_id", "semi")
    return materialize(
        union_by_name(events, present.filter(is_looked_up)), "source_table"
    )


def _split_by_kind(
    rows: DataFrame, column: str, kinds: Iterable[str]
) -> dict[str, DataFrame]:
    """Compute `rows` once, as one table `fact_<kind>` per value of `column`."""
    staged = materialize(rows, column)
    return {f"fact_{kind}": staged.filter(F.col(column) == kind) for kind in kinds}


def _merge_facts(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    keys: DataFrame,
    implied: bool | None,
) -> None:
    """Replace the facts of `keys`, on whatever days they lie.

    Milestones say whether they are `implied`. They replace only their own kind, and an implied one always stands.
    """

    def merge(name: str, rows: DataFrame) -> None:
        if not warehouse.has(name):
            warehouse.replace_partitions(name, rows)
            return
        stale = warehouse.lookup(name, keys)
        if implied is not None:
            rows = last_per_key(
                union_by_name(rows, stale.filter(F.col("is_implied") != implied)),
                keys.columns,
                ["is_implied"],
            )
        warehouse.swap(name, stale, rows, keys.columns)

    run_concurrently(
        warehouse.spark,
        {name: partial(merge, name, rows) for name, rows in tables.items()},
    )


def _load_events(
    inputs: Inputs, warehouse: Warehouse, days: Days, implied: bool
) -> None:
    master = inputs.master()
    with _read_new_changes(inputs, warehouse, "facts", days) as news:
        stored = warehouse.state(
            "fact_source",
            news.typed_together(*_LOOKUP_TABLES).schema,
            last_changes,
            shard_by_key("id"),
        )
        sources = (
            *_LOOKUP_TABLES,
            *_EVENT_SOURCES,
            *(["order_info"] if implied else []),
        )
        arrived = Snapshot(
            materialize(last_changes(news.typed_together(*sources)), "source_table")
        )
        new_steps = facts.extract_order_transitions(news)
        freight = Snapshot(
            _upsert_and_get_affected_rows(
                stored, arrived.rows.filter("source_table <> 'order_info'"), new_steps
            )
        )

        def ids(table: str, snapshot: Snapshot = freight) -> DataFrame:
            return snapshot.rows.filter(F.col("source_table") == table).select("id")

        def observed_milestones() -> DataFrame:
            steps = warehouse.state(
                "order_step", new_steps.schema, facts.first_steps, shard_by_key("id")
            )
            steps.add(new_steps)
            orders = freight.current("order_cargo").select(
                F.col("order_id").alias("id")
            )
            return facts.build_transition_milestones(
                steps.read(among=orders), freight, master
            )

        def load_milestones() -> None:
            rows = (
                facts.infer_milestones(arrived, master)
                if implied
                else observed_milestones()
            )
            tables = _split_by_kind(
                rows.withColumn("is_implied", F.lit(implied)),
                "milestone",
                facts.MILESTONES,
            )
            cargo_ids = ids("order_cargo", arrived if implied else freight).toDF(
                "cargo_id"
            )
            _merge_facts(warehouse, tables, cargo_ids, implied)

        def load_depot_events() -> None:
            tables = _split_by_kind(
                facts.get_depot_events(freight), "event_kind", facts.DEPOT_EVENTS
            )
            _merge_facts(warehouse, tables, ids("order_org_bound"), None)

        def load_trips() -> None:
            _merge_facts(
                warehouse,
                {"fact_trip": facts.get_finished_trips(freight, master)},
                ids("transport_task"),
                None,
            )

        run_concurrently(
            inputs.spark,
            {
                step.__name__: step
                for step in (load_milestones, load_depot_events, load_trips)
            },
        )


def _load_facts(
    inputs: Inputs, warehouse: Warehouse, days: Days, implied: bool
) -> None:
    steps = {
        "events": partial(
            _load_events,
            inputs,
            replace(warehouse, run_day=days.last or days.first),
            days,
            implied,
        ),
        "order process": partial(load_order_process, inputs, warehouse, days),
    }
    run_concurrently(inputs.spark, steps)


def load_first_facts(
    inputs: Inputs, warehouse: Warehouse, run_day: date | None = None
) -> None:
    """Write the facts of all changes captured through `run_day`, inferring milestones from each order's status then."""
    _load_facts(inputs, warehouse, Days(last=run_day), implied=True)


def load_daily_facts(inputs: Inputs, warehouse: Warehouse, days: Days) -> None:
    """Merge the changes of `days`, and those that landed late, into the facts of the days they belong to.

    Milestones are captured transitions, with cargo of any day. One that the first load implied is never replaced.
    """
    _load_facts(inputs, warehouse, days, implied=False)


def load_network_totals(warehouse: Warehouse, days: Days) -> None:
    """Add `days` to the last totals stored before them, so a rerun never counts a day twice."""
    as_of = warehouse.last_day_before("sum_network_order_td", days.first)
    stored = warehouse.read("sum_network_order_td", Days.only(as_of)) if as_of else None
    totals = summaries.compute_network_totals(
        warehouse.read("sum_network_order_1d"), days, stored, as_of
    )
    warehouse.replace_partitions("sum_network_order_td", totals)


def load_summaries(warehouse: Warehouse, days: Days) -> None:
    """Write the one-day summaries from the stored facts, then the trailing and to-date ones from those.

    Other days whose facts this day's load has revised are summed again, and so are the stored totals that span them.
    """
    revised, run_days = (
        replace(warehouse, run_day=days.last).revised_days(),
        days.run_days(),
    )
    if revised - {None} and (
        first_total := warehouse.first_day("sum_network_order_td")
    ):
        run_days = Days(
            min(run_days.first, max(first_total, min(revised - {None}))), days.last
        )
    dimension = partial(warehouse.snapshot, day=days.last)
    recent = partial(warehouse.read, days=run_days.with_history(max(REPORT_SPANS)))
    depots = dimension("dim_depot")
    is_other_day = ~days.covers().eqNullSafe(True)
    cargo_names = partial(
        summaries.with_cargo_names,
        depots=depots,
        regions=dimension("dim_region"),
        dictionary=dimension("dim_code"),
    )

    def fact(*kinds: str) -> DataFrame:
        of_other_days = (
            warehouse.partitions(f"fact_{kind}", revised).filter(is_other_day)
            for kind in kinds
        )
        return union_by_name(read_facts(warehouse, kinds, days), *of_other_days)

    def trailing(
        table: str,
        keys: Iterable[str],
        measures: Iterable[str] = summaries.ORDER_MEASURES,
    ) -> DataFrame:
        return trailing_totals(recent(table), list(keys), list(measures), run_days)

    depot_orders = summaries.aggregate_depot_orders(
        fact(*summaries.DEPOT_MILESTONES), depots
    )
    warehouse.replace_days(
        {
            "sum_cargo_order_1d": cargo_names(
                summaries.aggregate_cargo_orders(fact("ordered"), depots)
            ),
            "sum_depot_order_1d": summaries.with_station_names(depot_orders, depots),
            "sum_network_order_1d": summaries.aggregate_network_orders(
                fact(*summaries.NETWORK_MILESTONES)
            ),
            "sum_depot_sort_1d": summaries.with_depot_names(
                summaries.count_depot_sorts(fact("sort")), depots
            ),
            "sum_truck_type_trip_1d": summaries.aggregate_trips_by_truck_type(
                fact("trip"), dimension("dim_truck")
            ),
            "sum_shift_trip_nd": summaries.compute_shift_performance(
                recent("fact_trip"), depots, run_days
            ),
        },
        complete=revised,
    )
    trailing_depot_orders = trailing("sum_depot_order_1d", ["milestone", "org_id"])
    trailing_sorts = trailing("sum_depot_sort_1d", ["org_id"], ["sort_count"])
    warehouse.replace_days(
        {
            "sum_cargo_order_nd": cargo_names(
                trailing("sum_cargo_order_1d", summaries.CARGO_KEYS)
            ),
            "sum_depot_order_nd": summaries.with_station_names(
                trailing_depot_orders, depots
            ),
            "sum_depot_sort_nd": summaries.with_depot_names(trailing_sorts, depots),
        }
    )
    load_network_totals(warehouse, run_days)


def load_first_day(inputs: Inputs, warehouse: Warehouse, run_day: date) -> None:
    """Start the warehouse: dimensions, facts and summaries of all that was captured through `run_day`."""
    load_dimensions(inputs, warehouse, Days(last=run_day))
    load_first_facts(inputs, warehouse, run_day)
    load_summaries(warehouse, Days(last=run_day))


def load_landed_days(inputs: Inputs, warehouse: Warehouse, days: Days) -> None:
    """Bring all three layers up to date with the changes of `days` and those that landed late.

    Without a last day, all that has landed is taken and reported on the first.
    """
    run_days = Days(days.first, days.last or days.first)
    steps = {
        "copies": partial(load_dimension_copies, inputs, warehouse, run_days),
        "users": partial(load_user_history, inputs, warehouse, days),
        "addresses": partial(load_address_history, inputs, warehouse, days),
    }
    run_concurrently(inputs.spark, steps)
    load_daily_facts(inputs, warehouse, days)
    load_summaries(warehouse, run_days)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """The stored milestones per day by origin, with their orders and amount, for checking a load against its source."""
    orders = (
        read_facts(warehouse, facts.MILESTONES)
        .groupBy("milestone", "dt", "order_id")
        .agg(
            F.count_if("is_implied").alias("first_load_rows"),
            F.count_if(~F.col("is_implied")).alias("daily_rows"),
            F.max("amount").alias("order_amount"),
        )
    )
    counts = (
        total("first_load_rows"),
        total("daily_rows"),
        F.count("*").alias("order_count"),
    )
    return orders.groupBy("milestone", "dt").agg(*counts, money_total("order_amount"))
