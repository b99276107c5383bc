"""Offers that customer service sends as coupons: how many went out, were redeemed and led to a payment."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.amounts import extended_price, total
from cartload.functions.clock import day_of
from cartload.operators.joins import enrich, union_by_name
from cartload.plans.retail import codes
from cartload.plans.retail.facts import get_paid_order_ids
from cartload.sources.inputs import Inputs
from cartload.sources.storage import materialize
from cartload.sources.warehouse import Warehouse

SEND_WINDOWS = (1, 7, 30)


@dataclass(frozen=True)
class OfferTables:
    """The six tables behind the dashboard."""

    offers: DataFrame
    rules: DataFrame
    links: DataFrame
    coupons: DataFrame
    paid_orders: DataFrame
    prices: DataFrame

    @classmethod
    def of(cls, inputs: Inputs) -> OfferTables:
        shop = inputs.shop_tables(
            "activity_info",
            "activity_rule",
            "activity_sku",
            "coupon_use",
            "payment_info",
        )
        activities = shop.current("activity_info").filter(
            F.col("activity_type") == codes.SERVICE_OFFER
        )
        return cls(
            offers=activities.selectExpr(
                "id AS activity_id", "activity_name", "start_time", "end_time"
            ),
            rules=shop.current("activity_rule").selectExpr(
                "id AS rule_id", "activity_id", "benefit_amount"
            ),
            links=shop.current("activity_sku").selectExpr(
                "id AS link_id", "activity_id", "sku_id"
            ),
            coupons=shop.current("coupon_use").selectExpr(
                "id AS coupon_use_id",
                "activity_id",
                "user_id",
                "order_id",
                "coupon_status",
                "get_time",
            ),
            paid_orders=get_paid_order_ids(shop),
            prices=inputs.read("sku_info").select("sku_id", "price"),
        )

    def stored_in(self, warehouse: Warehouse) -> OfferTables:
        stored = warehouse.replace_all(
            {f"service_{name}": rows for name, rows in vars(self).items()}
        )
        warehouse.publish(*stored)
        return OfferTables(*stored.values())


def _get_offer_statuses(tables: OfferTables, as_of: date) -> DataFrame:
    is_running = F.lit(as_of).between(day_of("start_time"), day_of("end_time"))
    status = F.when(is_running, "running").otherwise("ended")
    return tables.offers.select(
        "activity_id", "activity_name", status.alias("activity_status")
    )


def _get_sent_coupons(tables: OfferTables) -> DataFrame:
    coupons = tables.coupons.filter("activity_id IS NOT NULL")
    return enrich(
        coupons,
        tables.paid_orders.withColumn("is_paid", F.lit(True)),
        "order_id",
        defaults={"is_paid": False},
    )


def _with_days_since_send(coupons: DataFrame, as_of: date) -> DataFrame:
    return coupons.withColumn(
        "days_since_send", F.datediff(F.lit(as_of), day_of("get_time"))
    )


def _pad_missing_offers(entries: DataFrame, offers: DataFrame) -> DataFrame:
    """Add one null entry for each offer that has none. Inner joins then keep every offer and split on either side."""
    return union_by_name(
        entries,
        offers.select("activity_id").subtract(entries.select("activity_id").distinct()),
    )


def _join_coupons_to_terms(
    coupons: DataFrame, terms: DataFrame, rows_per_task: int
) -> DataFrame:
    """Every coupon with all terms of its offer, dealt to tasks by the size of the result rather than of the input."""
    coupons = materialize(coupons)
    terms = materialize(terms)
    entries = union_by_name(
        coupons.selectExpr("activity_id", "1 AS coupon"),
        terms.selectExpr("activity_id", "1 AS term"),
    )
    sizes = entries.groupBy("activity_id").agg(
        F.expr("sum(coupon) * sum(term) AS result_rows"), total("coupon")
    )
    shares = sizes.selectExpr(
        "activity_id", f"least(coupon, ceil(result_rows / {rows_per_task})) AS shares"
    )
    shares = shares.filter("result_rows IS NOT NULL")
    cores = coupons.sparkSession.sparkContext.defaultParallelism
    tasks = max(cores, sizes.agg(total("result_rows")).first()[0] // rows_per_task)
    key = ["activity_id", "share"]
    own_share = F.expr("pmod(xxhash64(coupon_use_id), shares)")
    every_share = F.expr("explode(sequence(0, shares - 1))")
    coupons = enrich(coupons, shares, "activity_id", "inner").withColumn(
        "share", own_share
    )
    terms = enrich(terms, shares, "activity_id", "inner").withColumn(
        "share", every_share
    )
    return coupons.repartition(tasks, *key).join(terms.repartition(tasks, *key), key)


def build_offer_detail(
    tables: OfferTables, as_of: date, rows_per_task: int = 1_000_000
) -> DataFrame:
    """Every offer's rules, SKUs and coupons in combination: the net price of each thing a coupon could buy."""
    priced_links = enrich(tables.links, tables.prices, "sku_id")
    terms = (
        _get_offer_statuses(tables, as_of)
        .join(_pad_missing_offers(tables.rules, tables.offers), "activity_id")
        .join(_pad_missing_offers(priced_links, tables.offers), "activity_id")
    )
    coupons = _pad_missing_offers(
        _with_days_since_send(_get_sent_coupons(tables), as_of), tables.offers
    )
    return _join_coupons_to_terms(coupons, terms, rows_per_task).selectExpr(
        "activity_id",
        "rule_id",
        "link_id",
        "coupon_use_id",
        "sku_id",
        "try_cast(price - benefit_amount AS decimal(16,2)) AS net_price",
        "user_id",
        "coupon_status",
        "is_paid IS TRUE AS is_paid",
        "days_since_send",
        "activity_status",
    )


def build_offer_overview(tables: OfferTables, as_of: date) -> DataFrame:
    """Coupons sent, redeemed and paid per offer. Each coupon is valued once, at the offer's largest benefit."""
    sends = {
        f"send_count_{span}d": f"count_if(days_since_send BETWEEN 0 AND {span})"
        for span in SEND_WINDOWS
    }
    counts = {
        **sends,
        "sent": "count(*)",
        "verify_count": f"count_if(coupon_status = '{codes.COUPON_REDEEMED}')",
        "pay_count": "count(DISTINCT if(is_paid, order_id, NULL))",
    }
    per_offer = (
        _with_days_since_send(_get_sent_coupons(tables), as_of)
        .groupBy("activity_id")
        .agg(*(F.expr(count).alias(name) for name, count in counts.items()))
    )
    benefits = tables.rules.groupBy("activity_id").agg(
        F.max("benefit_amount").alias("benefit")
    )
    return (
        _get_offer_statuses(tables, as_of)
        .join(per_offer, "activity_id", "left")
        .join(benefits, "activity_id", "left")
        .fillna(0, [*counts, "benefit"])
        .withColumn("total_send_amount", extended_price("sent", "benefit"))
        .select(
            "activity_id",
            "activity_name",
            "activity_status",
            *sends,
            "total_send_amount",
            "verify_count",
            "pay_count",
        )
    )


def reconcile_offers(overview: DataFrame, tables: OfferTables) -> DataFrame:
    """Check the overview's 30-day sends against all-time totals taken straight from the base tables."""
    direct = (
        _get_sent_coupons(tables)
        .groupBy("activity_id")
        .agg(
            F.count("*").alias("total_send_count"),
            F.expr("count(DISTINCT if(is_paid, order_id, NULL)) AS total_pay_count"),
        )
    )
    return (
        overview.selectExpr("activity_id", "send_count_30d AS layered_send_count")
        .join(direct, "activity_id", "left")
        .fillna(0)
        .selectExpr(
            "*",
            "layered_send_count = total_send_count AS is_consistent",
            "total_pay_count > total_send_count AS pay_over_send",
        )
    )


def load_board(inputs: Inputs, warehouse: Warehouse, as_of: date) -> None:
    """Replace the dashboard's tables and publish them to SQL under their names."""
    tables = OfferTables.of(inputs).stored_in(warehouse)
    stored = warehouse.replace_all(
        {
            "service_offer_detail": build_offer_detail(tables, as_of),
            "service_offer_overview": build_offer_overview(tables, as_of),
        }
    )
    warehouse.replace(
        "service_offer_reconciliation",
        reconcile_offers(stored["service_offer_overview"], tables),
    )
    warehouse.publish(*stored, "service_offer_reconciliation")
