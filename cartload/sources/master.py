"""Manually maintained lookup tables (master data) for the shop and the carrier."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.sources.schemas import (
    MASTER_TABLES,
    parse_field_types,
    build_cast_expressions,
)

BROADCAST_LIMIT_BYTES = 8 << 20


@dataclass(frozen=True)
class MasterData:
    """Typed access to the active rows of each lookup table."""

    rows: DataFrame
    # Whether the measured total size of the master data is within `BROADCAST_LIMIT_BYTES`.
    is_small: bool = False

    def table(self, name: str, *columns: str) -> DataFrame:
        """Return a lookup table, unique by `id`, optionally projected to the SQL expressions in `columns`."""
        active = self.rows.filter(f"source_table = '{name}' AND is_deleted = '0'")
        typed = active.selectExpr(
            "id",
            *build_cast_expressions("cells", parse_field_types(MASTER_TABLES[name])),
        )
        return typed.selectExpr(*columns) if columns else typed

    def shop_codes(self, parent_code: str | None = None) -> DataFrame:
        """Return the shop's code lookup table as (code, name), optionally filtered by `parent_code`."""
        codes = self.table("base_dic")
        if parent_code is not None:
            codes = codes.filter(F.col("parent_code") == parent_code)
        return codes.selectExpr("id AS code", "dic_name AS name")

    def freight_codes(self) -> DataFrame:
        """Return the carrier's code lookup table as (code, name)."""
        return self.table("freight_dic", "id AS code", "name")

    def words(self, word_list: str) -> DataFrame:
        return self.table(word_list, "id AS word")

    def broadcast_if_small(self, lookup: DataFrame) -> DataFrame:
        """Add a broadcast hint to a many-to-one join of lookup tables, if the master data is small enough.

        Spark estimates a join's size as the product of its inputs, so it would otherwise shuffle the fact table. The
        result actually has no more rows than one lookup table. Above the size limit, a regular shuffle join is used.
        """
        return F.broadcast(lookup) if self.is_small else lookup
