"""Change data capture (CDC) feeds: a single log of before and after images for all tables in a database."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.days import Days
from cartload.functions.clock import DAY_MS, start_millis
from cartload.operators.latest import last_per_key
from cartload.sources.schemas import (
    FREIGHT_TABLES,
    SHOP_TABLES,
    parse_field_types,
    build_cast_expressions,
)
from cartload.sources.storage import materialize
from cartload.sources.stream_table import StreamTable

# Changes are ordered by capture time and log position, never by arrival time.
CHANGE_ORDER = ("ts_ms", "change_id")

_ROW_IMAGE = "if(op = 'd', before_row, after_row)"
_IS_CHANGE = f"op IN ('r', 'c', 'u', 'd') AND source_table IS NOT NULL AND ts_ms IS NOT NULL AND {_ROW_IMAGE}['id'] IS NOT NULL"
_IS_TOMBSTONE = "op IS NULL AND before_row IS NULL AND after_row IS NULL"


class Database(Protocol):
    """Interface for reading the current rows of a source table, implemented by feeds and their snapshots."""

    def current(self, table: str) -> DataFrame: ...


@dataclass(frozen=True)
class ChangeFeed:
    """Typed views of a change feed. `rows` may be a streaming DataFrame, except for `current` and `snapshot`."""

    rows: DataFrame
    tables: Mapping[str, str]
    # SQL predicate that a row version must satisfy, used to support soft deletes.
    is_active: str = "true"

    @classmethod
    def of_shop(cls, df: DataFrame) -> ChangeFeed:
        return cls(df, SHOP_TABLES)

    @classmethod
    def of_freight(cls, df: DataFrame) -> ChangeFeed:
        return cls(df, FREIGHT_TABLES, is_active="after_row['is_deleted'] <=> '0'")

    def captured_in(self, days: Days) -> ChangeFeed:
        """Filter the feed to changes captured on `days`, using predicates that can be pushed down to the file scan."""
        df = self.rows
        if days.first:
            df = df.filter(f"ts_ms >= {start_millis(days.first)}")
        if days.last:
            df = df.filter(f"ts_ms < {start_millis(days.last) + DAY_MS}")
        return replace(self, rows=df)

    def changes(self, *tables: str) -> DataFrame:
        """Return valid changes to `tables` (default: all) with their row `image` and `id`. Duplicates are kept."""
        df = (
            self.rows.filter(F.col("source_table").isin(*tables))
            if tables
            else self.rows
        )
        return df.filter(_IS_CHANGE).selectExpr(
            "*", f"{_ROW_IMAGE} AS image", f"{_ROW_IMAGE}['id'] AS id"
        )

    def unusable(self) -> DataFrame:
        """Return malformed rows (neither valid changes nor tombstones), which indicate an upstream problem."""
        return self.rows.filter(f"({_IS_CHANGE}) IS NOT TRUE AND NOT ({_IS_TOMBSTONE})")

    def typed(self, table: str) -> DataFrame:
        """Return a table's changes with one typed column per field. `is_version` is false for hard and soft deletes."""
        return self.changes(table).selectExpr(
            "id", *self._cells(table), "before_row", *self._envelope()
        )

    def versions(self, table: str) -> DataFrame:
        """Return every version of a table's rows, excluding deletes. Duplicates are kept."""
        return self.typed(table).filter("is_version").drop("is_version")

    def current(self, table: str) -> DataFrame:
        """Return the latest change for each id, excluding rows whose latest change is a delete."""
        latest = last_per_key(self.typed(table), ["id"], CHANGE_ORDER)
        return latest.filter("is_version").drop("before_row", "is_version")

    def typed_together(
        self, *tables: str, without: Mapping[str, Collection[str]] | None = None
    ) -> DataFrame:
        """Return changes to several tables in one scan. Each table has a struct column, null in other tables' rows.

        `without` maps table names to the fields to exclude.
        """

        def build_struct_expr(table: str) -> str:
            cast_exprs = ", ".join(self._cells(table, (without or {}).get(table, ())))
            # Without the lambda, Spark generates all tables' casts in one method, too large for the JVM to compile.
            struct_expr = f"transform(array(image), image -> struct({cast_exprs}))[0]"
            return f"if(source_table = '{table}', {struct_expr}, NULL) AS {table}"

        return self.changes(*tables).selectExpr(
            "source_table", "id", *map(build_struct_expr, tables), *self._envelope()
        )

    def snapshot(self, *tables: str) -> Snapshot:
        """Materialize the current rows of several tables with one scan and one shuffle of the feed."""
        return Snapshot(
            materialize(
                last_changes(self.typed_together(*tables)).filter("is_version"),
                "source_table",
            )
        )

    def stored_copy(self, path: str) -> StreamTable:
        """Return the keyed table at `path` that stores all tables' `last_changes`, partitioned by source table."""
        schema = self.typed_together(*self.tables).schema
        return StreamTable(
            self.rows.sparkSession, path, schema, last_changes, ["source_table"]
        )

    def _cells(self, table: str, without: Collection[str] = ()) -> list[str]:
        field_types = parse_field_types(self.tables[table])
        return build_cast_expressions(
            "image",
            {
                name: field_type
                for name, field_type in field_types.items()
                if name not in without
            },
        )

    def _envelope(self) -> list[str]:
        return ["op", *CHANGE_ORDER, f"op <> 'd' AND {self.is_active} AS is_version"]


@dataclass(frozen=True)
class Snapshot:
    """The latest state of a set of source tables, as produced by `last_changes`."""

    rows: DataFrame

    def current(self, table: str) -> DataFrame:
        active = self.rows.filter(f"source_table = '{table}' AND is_version")
        return active.selectExpr("id", f"{table}.*", "op", *CHANGE_ORDER)


def last_changes(typed_together: DataFrame) -> DataFrame:
    """Return the latest change per table and id. Deletes are kept so an older change cannot restore a deleted row."""
    return last_per_key(typed_together, ["id", "source_table"], CHANGE_ORDER)


def is_transition(column: str, to: str, origin: str | None = None) -> Column:
    """Return whether a typed change set `column` to `to` from `origin` (default: from any non-null value)."""
    before = F.col("before_row")[column]
    return (before.isNotNull() if origin is None else before == origin) & (
        F.col(column) == to
    )
