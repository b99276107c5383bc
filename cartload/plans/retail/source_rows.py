"""Retail source table state, persisted between daily loads so that each load reads only new change feed files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.functions.clock import day_of, start_millis
from cartload.operators.joins import enrich, union_by_name
from cartload.sources.arrivals import new_rows
from cartload.sources.feed import ChangeFeed, Snapshot, last_changes
from cartload.sources.inputs import Inputs
from cartload.sources.storage import materialize
from cartload.sources.stream_table import StreamTable
from cartload.sources.warehouse import Warehouse, collect_distinct_days

_PII_FIELDS = {
    "order_info": ("consignee",),
    "user_info": ("login_name", "name", "phone_num", "email"),
}

# Maps each trade table to the timestamp field that determines its fact date.
_FACT_TIME_FIELDS = {
    "order_info": "create_time",
    "order_detail": "create_time",
    "cart_info": "create_time",
    "favor_info": "create_time",
    "order_status_log": "operate_time",
    "payment_info": "callback_time",
    "coupon_use": "used_time",
}
_PROMOTION_TABLES = ("order_detail_activity", "order_detail_coupon")
_ORDER_ID = """coalesce(if(source_table = 'order_info', id, NULL),
                        order_detail.order_id, order_status_log.order_id, payment_info.order_id)"""


def sync_source_tables(
    inputs: Inputs, warehouse: Warehouse, name: str, *tables: str
) -> StreamTable:
    """Return the latest changes for `tables`: the streaming replica if configured, else the updated state table."""
    if inputs.shop_copy:
        return inputs.copied_shop()
    with new_rows(inputs, "shop_changes", warehouse, name) as raw_changes:
        changes = ChangeFeed.of_shop(raw_changes).typed_together(
            *tables, without=_PII_FIELDS
        )
        state_table = warehouse.state(
            name, changes.schema, last_changes, partition_by=["source_table"]
        )
        state_table.add(changes)
    return state_table


def sync_trade_tables(inputs: Inputs, warehouse: Warehouse) -> StreamTable:
    return sync_source_tables(
        inputs, warehouse, "trade_source", *_FACT_TIME_FIELDS, *_PROMOTION_TABLES
    )


def _resolve_trade_keys(versions: DataFrame) -> DataFrame:
    """Resolve the fact date, order ID and order line ID for each version of a trade row."""
    return versions.select(
        "source_table",
        "id",
        "ts_ms",
        day_of(
            F.coalesce(
                *(f"{table}.{field}" for table, field in _FACT_TIME_FIELDS.items())
            )
        ).alias("dt"),
        F.expr("cart_info.is_ordered = '0' AS is_waiting"),
        F.expr(_ORDER_ID).alias("order_id"),
        F.coalesce(*(f"{table}.order_detail_id" for table in _PROMOTION_TABLES)).alias(
            "line_id"
        ),
    )


def _field_changed_sql(table: str, field: str) -> str:
    return f"(source_table = '{table}' AND op <> 'd' AND NOT before_row['{field}'] <=> after_row['{field}'])"


def find_days_with_late_changes(
    new_changes: DataFrame, state_table: StreamTable, first_day: date
) -> set[date]:
    """Return the dates before `first_day` whose facts are stale because of late-arriving changes.

    A change counts if it was captured before `first_day`, or moves its row into or out of an earlier date. Dates of
    other rows in the same order are included. Ordinary updates and deletes of old rows do not trigger reprocessing.
    """
    is_late = F.col("ts_ms") < start_millis(first_day)
    is_earlier = F.col("dt") < first_day
    fact_time_changed = F.expr(
        " OR ".join(
            _field_changed_sql(table, field)
            for table, field in _FACT_TIME_FIELDS.items()
        )
    )

    def explode_row_images(condition: Column | str) -> ChangeFeed:
        # Also emit each change as a delete, which yields the row's before image.
        return ChangeFeed.of_shop(
            new_changes.filter(condition).withColumn(
                "op", F.explode(F.array("op", F.lit("d")))
            )
        )

    changes = _resolve_trade_keys(
        explode_row_images(is_late | fact_time_changed).typed_together(
            *_FACT_TIME_FIELDS, *_PROMOTION_TABLES
        )
    )
    users = explode_row_images(_field_changed_sql("user_info", "create_time")).typed(
        "user_info"
    )
    sign_ups = users.select(day_of("create_time").alias("dt"))
    late_changes = materialize(
        union_by_name(changes.filter(is_late | is_earlier), sign_ups.filter(is_earlier))
    )
    if late_changes.isEmpty():
        return set()
    versions = _resolve_trade_keys(state_table.unmerged())
    promotion_line_ids = late_changes.selectExpr("line_id AS id").distinct()
    affected_rows = union_by_name(
        late_changes,
        enrich(
            versions.filter("source_table = 'order_detail'"),
            promotion_line_ids,
            "id",
            "semi",
        ),
    )
    order_rows = enrich(
        versions, affected_rows.select("order_id").distinct(), "order_id", "semi"
    )
    return collect_distinct_days(
        union_by_name(affected_rows, order_rows).filter(is_earlier), "dt"
    )


def build_trade_snapshot(state_table: StreamTable, date_filter: Column) -> Snapshot:
    """Snapshot the current source rows for trade facts matching `date_filter`, undated facts and pending carts.

    A row is a candidate if any stored version matches. Only candidates and other rows in their orders are deduplicated.
    """
    if state_table.batch_count() == 1:
        return Snapshot(state_table.read())
    versions = _resolve_trade_keys(state_table.unmerged())
    uses_create_time = F.col("source_table").isin(
        [table for table, field in _FACT_TIME_FIELDS.items() if field == "create_time"]
    )
    candidates = versions.filter(
        date_filter | (F.isnull("dt") & uses_create_time) | F.col("is_waiting")
    )
    order_rows = materialize(
        enrich(versions, candidates.select("order_id").distinct(), "order_id", "semi")
    )
    line_ids = order_rows.filter("source_table = 'order_detail'").select(
        F.col("id").alias("line_id")
    )
    required_rows = union_by_name(
        candidates, order_rows, enrich(versions, line_ids, "line_id", "semi")
    )
    return Snapshot(
        materialize(
            state_table.read(among=required_rows.select("source_table", "id")),
            "source_table",
        )
    )
