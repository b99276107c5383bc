"""String-based operations on unsigned numbers that exceed Spark's 38-digit decimal precision."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from cartload.functions.columns import ColumnOrName, as_column


def hex_to_decimal(digits: ColumnOrName) -> Column:
    """Convert a hex string to an exact decimal string. Spark's `conv` is limited to 64 bits."""

    @F.pandas_udf("string")
    def hex_to_decimal_udf(hex_strings: pd.Series) -> pd.Series:
        return hex_strings.map(lambda value: str(int(value, 16)), na_action="ignore")

    return hex_to_decimal_udf(digits)


def shift_decimal_point(digits: ColumnOrName, places: int) -> Column:
    """Divide a digit string by 10^`places`. Return a plain decimal string with no trailing zeros or trailing point."""
    digits = as_column(digits)
    padded = F.lpad(digits, F.greatest(F.length(digits), F.lit(places + 1)), "0")
    decimal_str = F.concat(
        F.left(padded, F.length(padded) - places),
        F.lit("."),
        F.right(padded, F.lit(places)),
    )
    return F.rtrim(F.rtrim(decimal_str, F.lit("0")), F.lit("."))
