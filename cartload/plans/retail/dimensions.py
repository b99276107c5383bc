"""Retail dimension tables: SKU, coupon, activity, province, date and user."""

from __future__ import annotations

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.days import Days
from cartload.functions.columns import first_match
from cartload.functions.privacy import mask_email, mask_name, mask_phone
from cartload.operators.history import with_version_dates
from cartload.operators.joins import decode_codes, enrich
from cartload.plans.retail import codes
from cartload.sources.feed import CHANGE_ORDER, ChangeFeed, Database
from cartload.sources.master import MasterData

CATEGORY_NAMES = ("category3_name", "category2_name", "category1_name")

# Benefit description templates, keyed by coupon or activity type code.
COUPON_RULE_TEMPLATES = {
    "3201": "spend {condition_amount}, save {benefit_amount}",
    "3202": "buy {condition_num}, discount {benefit_discount}",
    "3203": "save {benefit_amount}",
}
ACTIVITY_RULE_TEMPLATES = {
    "3101": "spend {condition_amount}, save {benefit_amount}",
    "3102": "buy {condition_num}, discount {benefit_discount}",
    "3103": "discount {benefit_discount}",
}


def build_category_hierarchy(master: MasterData) -> DataFrame:
    """Flatten the three-level category hierarchy to one row per leaf category.

    If a parent is missing, both the IDs and the names are null at that level and above.
    """
    level3 = master.table(
        "base_category3",
        "id AS category3_id",
        "name AS category3_name",
        "category2_id AS parent",
    )
    level2 = master.table(
        "base_category2",
        "id AS category2_id",
        "name AS category2_name",
        "category1_id AS top",
    )
    level1 = master.table(
        "base_category1", "id AS category1_id", "name AS category1_name"
    )
    hierarchy = level3.join(level2, F.expr("parent = category2_id"), "left").join(
        level1, F.expr("top = category1_id"), "left"
    )
    return master.broadcast_if_small(hierarchy.drop("parent", "top"))


def get_brands(master: MasterData) -> DataFrame:
    return master.table("base_trademark", "id AS tm_id", "tm_name")


def build_catalogue(sku_info: DataFrame, master: MasterData) -> DataFrame:
    """Join each SKU to its brand and categories. This part of the SKU dimension does not need the change feed."""
    return sku_info.join(build_category_hierarchy(master), "category3_id", "left").join(
        get_brands(master), "tm_id", "left"
    )


def _collect_attributes(df: DataFrame, output_col: str) -> DataFrame:
    attrs = df.toDF("sku_id", "attr_id", "value_id", "attr_name", "value_name")
    return attrs.groupBy("sku_id").agg(
        F.sort_array(F.collect_set(F.struct(*attrs.columns[1:]))).alias(output_col)
    )


def build_sku_dimension(
    sku_info: DataFrame, shop: Database, master: MasterData
) -> DataFrame:
    """Enrich the catalogue with product names and each SKU's sorted, deduplicated platform and sale attributes."""
    products = shop.current("spu_info").selectExpr("id AS spu_id", "spu_name")
    attrs = shop.current("sku_attr_value").select(
        "sku_id", "attr_id", "value_id", "attr_name", "value_name"
    )
    sale_attrs = shop.current("sku_sale_attr_value").select(
        "sku_id",
        "sale_attr_id",
        "sale_attr_value_id",
        "sale_attr_name",
        "sale_attr_value_name",
    )
    skus_with_attrs = (
        build_catalogue(sku_info, master)
        .join(_collect_attributes(attrs, "attrs"), "sku_id", "left")
        .join(_collect_attributes(sale_attrs, "sale_attrs"), "sku_id", "left")
    )
    return enrich(skus_with_attrs, products, "spu_id")


def _format_benefit_rule(type_column: str, templates: Mapping[str, str]) -> Column:
    """Render the template for each row's type. Return null if the type is unknown or a referenced column is null."""

    def render(template: str) -> Column:
        segments = (
            (F.lit(text), F.col(field).cast("string"))
            for text, field, _, _ in Formatter().parse(template)
        )
        return F.concat(*(part for segment in segments for part in segment))

    return first_match(
        (F.col(type_column) == code, render(template))
        for code, template in templates.items()
    )


def coupons(shop: Database, master: MasterData) -> DataFrame:
    """Build the coupon dimension with decoded type and range codes and a benefit description."""
    df = (
        shop.current("coupon_info")
        .withColumnRenamed("id", "coupon_id")
        .drop("op", *CHANGE_ORDER)
    )
    df = decode_codes(df, master.shop_codes(codes.COUPON_TYPES), "coupon_type")
    df = decode_codes(df, master.shop_codes(codes.COUPON_RANGES), "range_type")
    return df.withColumn(
        "benefit_rule", _format_benefit_rule("coupon_type", COUPON_RULE_TEMPLATES)
    )


def build_activity_dimension(shop: Database, master: MasterData) -> DataFrame:
    """Return one row per activity rule, with activity attributes, the decoded type and a benefit description."""
    rules = (
        shop.current("activity_rule")
        .withColumnRenamed("id", "activity_rule_id")
        .drop("op", *CHANGE_ORDER)
    )
    activities = shop.current("activity_info").selectExpr(
        "id AS activity_id", "activity_name", "start_time", "end_time"
    )
    df = decode_codes(
        enrich(rules, activities, "activity_id"),
        master.shop_codes(codes.ACTIVITY_TYPES),
        "activity_type",
    )
    return df.withColumn(
        "benefit_rule", _format_benefit_rule("activity_type", ACTIVITY_RULE_TEMPLATES)
    )


def build_province_dimension(master: MasterData) -> DataFrame:
    provinces = master.table("base_province").withColumnsRenamed(
        {"id": "province_id", "name": "province_name"}
    )
    regions = master.table("base_region", "id AS region_id", "region_name")
    return master.broadcast_if_small(provinces.join(regions, "region_id", "left"))


def calendar(spark: SparkSession, days: Days) -> DataFrame:
    """Build the date dimension with one row per day. Weeks are ISO weeks and Monday is day 1."""
    return days.calendar(spark).selectExpr(
        "dt",
        "date_format(dt, 'yyyyMMdd') AS day_key",
        "year(dt) AS year",
        "quarter(dt) AS quarter",
        "month(dt) AS month",
        "day(dt) AS day",
        "weekofyear(dt) AS week",
        "weekday(dt) + 1 AS week_day",
        "weekday(dt) >= 5 AS is_weekend",
    )


def get_masked_user_versions(feed: ChangeFeed) -> DataFrame:
    """Return user versions with effective dates, masking PII before any shuffle or write."""
    masked = feed.versions("user_info").select(
        "id",
        mask_name("name").alias("name"),
        mask_phone("phone_num").alias("phone_num"),
        mask_email("email").alias("email"),
        "user_level",
        "birthday",
        "gender",
        "create_time",
        *CHANGE_ORDER,
    )
    return with_version_dates(masked)
