"""Add-to-cart facts, and windowed counts of users making their first cart add of the day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartload.functions.clock import SECOND_MS
from cartload.sources.feed import ChangeFeed
from cartload.sources.messages import to_messages
from cartload.sources.stream_table import StreamTable
from cartload.streaming.lookback import foreach_deduplicated_batch
from cartload.streaming.run import StreamRun
from cartload.streaming.tables import KeyedServingTable
from cartload.streaming.windows import count_firsts, first_of_day

CART_ADD_FIELDS = "change_id:bigint, id:string, user_id:string, sku_id:string, sku_num:int, ts_ms:bigint"


def extract_cart_adds(feed: ChangeFeed) -> DataFrame:
    """Return add-to-cart events with the quantity added: the full quantity of a new row, or an update's increase."""
    added_qty = "if(op = 'u', try_subtract(sku_num, try_cast(before_row['sku_num'] AS bigint)), sku_num)"
    adds = feed.versions("cart_info").filter(f"op <> 'u' OR {added_qty} > 0")
    return adds.selectExpr(
        "change_id",
        "id",
        "user_id",
        "sku_id",
        f"try_cast({added_qty} AS int) AS sku_num",
        "ts_ms",
    )


def publish_cart_adds(run: StreamRun) -> StreamTable:
    """Deduplicate cart adds and write each as a JSON message of `CART_ADD_FIELDS`, keyed by cart id."""
    adds = extract_cart_adds(run.inputs.shop_stream())
    messages = run.table("cart_add", to_messages(adds, "id").schema)
    foreach_deduplicated_batch(
        run,
        "cart_add",
        adds,
        ["change_id"],
        lambda batch, batch_id: messages.write(to_messages(batch, "id"), batch_id),
    )
    return messages


def count_cart_users(
    run: StreamRun, window_ms: int = 5 * SECOND_MS, disorder_ms: int = 5 * SECOND_MS
) -> KeyedServingTable:
    """Count users in the window of their first cart add of the day."""
    adds = extract_cart_adds(run.inputs.shop_stream()).filter("user_id IS NOT NULL")
    first_adds = first_of_day(
        run, "cart_user_window", adds, ["user_id"], "ts_ms", disorder_ms
    )
    return count_firsts(run, first_adds, window_ms, cart_add_users="true")
