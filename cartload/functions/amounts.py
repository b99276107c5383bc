"""Exact arithmetic on monetary amounts and counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cartload.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(16,2)"


def total(expression: str, name: str | None = None, kind: str = "bigint") -> Column:
    """Sum a SQL expression, ignoring nulls. Return 0 if there are no non-null values."""
    return F.expr(
        f"CAST(coalesce(sum({expression}), 0) AS {kind}) AS {name or expression}"
    )


def money_total(expression: str, name: str | None = None) -> Column:
    return total(expression, name, MONEY_TYPE)


def sum_type(df: DataFrame, name: str) -> str:
    """Return the SQL type to use for the sum of a column of `df`."""
    return MONEY_TYPE if isinstance(df.schema[name].dataType, DecimalType) else "bigint"


def sum_columns(df: DataFrame, *names: str) -> list[Column]:
    """Build sum expressions for monetary and count columns of `df`, preserving the column names."""
    return [total(name, kind=sum_type(df, name)) for name in names]


def extended_price(quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Multiply quantity by price. Return null if either is null or the product does not fit `MONEY_TYPE`."""
    return (as_column(quantity) * as_column(price)).try_cast(MONEY_TYPE)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Divide two counts and round half up. Return null if the denominator is 0.

    Decimal arithmetic avoids floating-point errors such as 0.285 rounding to 0.28.
    """
    ratio = F.try_divide(
        as_column(numerator).cast("decimal(19,0)"),
        as_column(denominator).cast("decimal(19,0)"),
    )
    return ratio.cast(f"decimal(16,{scale})")
