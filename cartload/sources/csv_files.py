"""Reader and writer for UTF-8 CSV files with a header and spreadsheet-style quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

_CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a directory of CSV files, preserving strings exactly and serializing nested columns as JSON."""
    nested_cols = (
        field.name
        for field in df.schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    )
    flat_df = df.withColumns({name: F.to_json(name) for name in nested_cols})
    flat_df.write.mode(mode).options(
        **_CSV_OPTIONS, **_PRESERVE_WHITESPACE_OPTIONS
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: str, multiline: bool = True
) -> DataFrame:
    """Read CSV files whose header must match `schema`.

    With `multiline`, fields may contain line breaks, but Spark reads each file in a single task, so keep files small.
    """
    # The default `nullValue` is the empty string, which would also turn a quoted "" into null.
    options = {
        **_CSV_OPTIONS,
        "multiLine": multiline,
        "enforceSchema": False,
        "nullValue": "\0",
    }
    return spark.read.schema(schema).options(**options).csv(path)
