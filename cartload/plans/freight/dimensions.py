"""Freight dimension tables for locations, people and vehicles. Soft-deleted rows are always excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.privacy import FREIGHT_EMAIL, FREIGHT_PHONE, pseudonymize
from cartload.operators.history import with_version_dates
from cartload.operators.joins import decode_codes, enrich
from cartload.sources.feed import CHANGE_ORDER, ChangeFeed, Database
from cartload.sources.master import MasterData


def _get_current_records(freight: Database, table: str) -> DataFrame:
    return freight.current(table).drop("op", *CHANGE_ORDER)


def _get_depot_names(
    master: MasterData, id_column: str = "org_id", name_column: str = "org_name"
) -> DataFrame:
    return master.table(
        "base_organ", f"id AS {id_column}", f"org_name AS {name_column}"
    )


def build_regions(master: MasterData) -> DataFrame:
    """Return the region hierarchy of provinces, cities and districts."""
    return master.table("base_region_info")


def build_depots(master: MasterData) -> DataFrame:
    """Return depots with their parent depot and three region levels. A missing region and its ancestors are null."""
    regions = build_regions(master)
    depot_regions = regions.selectExpr(
        "id AS region_id",
        "name AS region_name",
        "dict_code",
        "parent_id AS parent_region_id",
    )
    parent_regions = regions.selectExpr(
        "id AS parent_region_id",
        "name AS parent_region_name",
        "parent_id AS top_region_id",
    )
    top_regions = regions.selectExpr("id AS top_region_id", "name AS top_region_name")
    return master.broadcast_if_small(
        master.table("base_organ")
        .withColumnRenamed("id", "org_id")
        .join(
            _get_depot_names(master, "org_parent_id", "org_parent_name"),
            "org_parent_id",
            "left",
        )
        .join(depot_regions, "region_id", "left")
        .join(parent_regions, "parent_region_id", "left")
        .join(top_regions, "top_region_id", "left")
    )


def build_complexes(freight: Database, master: MasterData) -> DataFrame:
    """Return residential complexes with a matching province and city, one row per assigned courier.

    A complex with no courier gets a single row with a null `courier_emp_id`.
    """
    regions = build_regions(master)
    complexes = (
        master.table("base_complex")
        .withColumnRenamed("id", "complex_id")
        .join(
            regions.selectExpr("id AS province_id", "name AS province_name"),
            "province_id",
        )
        .join(regions.selectExpr("id AS city_id", "name AS city_name"), "city_id")
    )
    assignments = freight.current("express_courier_complex").select(
        "complex_id", "courier_emp_id"
    )
    # An outer join cannot split skewed partitions on the courier side, so union an inner join with an anti join.
    unassigned_complexes = complexes.join(
        assignments.select("complex_id").distinct(), "complex_id", "anti"
    )
    assigned_complexes = enrich(
        assignments, master.broadcast_if_small(complexes), "complex_id", "inner"
    )
    return assigned_complexes.unionByName(
        unassigned_complexes, allowMissingColumns=True
    )


def hash_pii_columns(typed_changes: DataFrame) -> DataFrame:
    """Hash courier phone numbers and truck plates in typed change records so that the records can be persisted."""
    pii_fields = {"express_courier": "working_phone", "truck_info": "truck_no"}
    return typed_changes.withColumns(
        {
            table: F.col(table).withField(field, pseudonymize(f"{table}.{field}"))
            for table, field in pii_fields.items()
        }
    )


def build_couriers(
    freight: Database, master: MasterData, is_hashed: bool = False
) -> DataFrame:
    """Return couriers that have a matching depot and type, with hashed phone numbers."""
    hashed_phone = (
        F.col("working_phone") if is_hashed else pseudonymize("working_phone")
    )
    couriers = _get_current_records(freight, "express_courier").withColumn(
        "working_phone", hashed_phone
    )
    return decode_codes(
        couriers.join(_get_depot_names(master), "org_id"),
        master.freight_codes(),
        "express_type",
        how="inner",
    )


def shifts(freight: Database, master: MasterData) -> DataFrame:
    """Return shifts that have a matching line and line type, with endpoints, distance, cost and estimated minutes."""
    column_mapping = {
        "id": "line_id",
        "name": "line_name",
        "transport_line_type_id": "line_type",
    }
    line_shifts = _get_current_records(freight, "line_base_shift").join(
        master.table("line_base_info").withColumnsRenamed(column_mapping), "line_id"
    )
    return decode_codes(line_shifts, master.freight_codes(), "line_type", how="inner")


def build_truck_drivers(freight: Database, master: MasterData) -> DataFrame:
    """Return truck drivers that have a matching depot and team, with their licence details."""
    teams = master.table("truck_team", "id AS team_id", "name AS team_name")
    return (
        _get_current_records(freight, "truck_driver")
        .join(_get_depot_names(master), "org_id")
        .join(teams, "team_id")
    )


def build_trucks(
    freight: Database, master: MasterData, is_hashed: bool = False
) -> DataFrame:
    """Return trucks that have a matching team, depot, model, type and brand, with hashed plates."""
    trucks = (
        _get_current_records(freight, "truck_info")
        .withColumnRenamed("id", "truck_id")
        .withColumn(
            "truck_no", F.col("truck_no") if is_hashed else pseudonymize("truck_no")
        )
        .join(
            master.table("truck_team", "id AS team_id", "name AS team_name", "org_id"),
            "team_id",
        )
        .join(_get_depot_names(master), "org_id")
        .join(
            master.table("truck_model").withColumnRenamed("id", "truck_model_id"),
            "truck_model_id",
        )
    )
    return decode_codes(
        trucks, master.freight_codes(), "model_type", "brand", how="inner"
    )


def build_hashed_user_versions(feed: ChangeFeed) -> DataFrame:
    """Return effective-dated user versions, with PII hashed before any shuffle or write."""
    hashed_columns = {
        "passwd": pseudonymize("passwd"),
        "real_name": pseudonymize("real_name"),
        "phone_num": pseudonymize("phone_num", valid=FREIGHT_PHONE),
        "email": pseudonymize("email", valid=FREIGHT_EMAIL),
    }
    versions = feed.versions("user_info").drop("op", "before_row")
    return with_version_dates(
        versions.withColumns(hashed_columns), created="create_time"
    )


def build_hashed_address_versions(feed: ChangeFeed) -> DataFrame:
    """Return effective-dated address versions, with phone numbers hashed before any shuffle or write."""
    versions = feed.versions("user_address").drop("op", "before_row")
    return with_version_dates(
        versions.withColumn("phone", pseudonymize("phone", valid=FREIGHT_PHONE)),
        created="create_time",
    )
