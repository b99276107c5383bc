"""Strict parsing of string columns that should contain one JSON object per row."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.columns import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}
# A random field name, so that input data cannot forge the end of the envelope.
_SENTINEL = f"s{secrets.token_hex(8)}"


def parse_objects(df: DataFrame, json_col: str, fields: str, into: str) -> DataFrame:
    """Parse `json_col` into the struct column `into`, which is null unless the input is exactly one valid JSON object.

    `fields` is the struct's DDL field list. A field with the wrong type becomes null without affecting the others.
    """
    # Spark stops parsing after the first JSON value. Wrapping it in an envelope makes trailing text a syntax error.
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}":['),
        F.col(json_col),
        F.lit(f',{{"{_SENTINEL}":true}}]}}'),
    )
    parsed = F.from_json(
        envelope,
        f"{_SENTINEL} array<struct<{fields}, {_SENTINEL}:boolean>>, flawed string",
        _STRICT_JSON_OPTIONS,
    )
    # `flawed` is set for both type mismatches and syntax errors; only those few rows are reparsed to tell them apart.
    record = F.expr(f"""
        CASE WHEN size(_envelope.{_SENTINEL}) = 2 AND get(_envelope.{_SENTINEL}, 1).{_SENTINEL}
                  AND (_envelope.flawed IS NULL OR try_parse_json(_envelope.flawed) IS NOT NULL)
             THEN get(_envelope.{_SENTINEL}, 0) END""").dropFields(_SENTINEL)
    return (
        df.withColumn("_envelope", evaluate_once(parsed))
        .withColumn(into, record)
        .drop("_envelope")
    )
