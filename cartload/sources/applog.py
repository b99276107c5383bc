"""Parsing of the app's clickstream log, which has one JSON object per app launch or page view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.functions.clock import day_of_millis
from cartload.sources.json_text import parse_objects

# Lines are ordered by event time and log position, never by arrival time.
LINE_ORDER = ("ts", "log_id")

_SECTION_FIELDS = {
    "common": dict.fromkeys(
        ("mid", "uid", "sid", "vc", "ch", "ar", "is_new", "os", "md", "ba"), "string"
    ),
    "page": {
        "page_id": "string",
        "last_page_id": "string",
        "item": "string",
        "item_type": "string",
        "during_time": "bigint",
    },
    "start": {"entry": "string", "loading_time": "bigint"},
}
_SECTION_BY_FIELD = {
    field: section for section, fields in _SECTION_FIELDS.items() for field in fields
}
_ERROR_TYPE = "struct<error_code:string, msg:string>"
_ARRAY_TYPES = {
    "displays": "array<struct<item:string, item_type:string, pos_id:bigint, pos_seq:bigint>>",
    "actions": "array<struct<action_id:string, item:string, item_type:string, ts:bigint>>",
}

_IS_VALID = "coalesce(line.common.mid <> '' AND line.ts >= 1000000000000 AND line.ts <= 9999999999999, false)"


def _build_line_schema(selected_fields: set[str]) -> str:
    sections = {
        section: ", ".join(
            f"{name}:{data_type}"
            for name, data_type in fields.items()
            if name in selected_fields
        )
        for section, fields in _SECTION_FIELDS.items()
    }
    return ", ".join(
        [
            "ts:bigint",
            *(f"{section}:struct<{ddl}>" for section, ddl in sections.items() if ddl),
        ]
    )


def prefilter_by_keyword(log: DataFrame, keyword: str) -> DataFrame:
    """Drop lines that cannot contain the alphanumeric `keyword`, even Unicode-escaped, without parsing them."""
    return log.filter(
        F.col("log_line").contains(keyword) | F.col("log_line").contains(r"\u")
    )


def parse_log(log: DataFrame) -> DataFrame:
    """Add the fully parsed `line` struct and `is_valid` (a JSON object with a device ID and millisecond timestamp)."""
    fields = [
        _build_line_schema(set(_SECTION_BY_FIELD)),
        f"err:{_ERROR_TYPE}",
        *(f"{name}:{data_type}" for name, data_type in _ARRAY_TYPES.items()),
    ]
    parsed = parse_objects(log, "log_line", ", ".join(fields), into="line").withColumn(
        "is_valid", F.expr(_IS_VALID)
    )
    # Spark nulls the whole array if any element is not an object. Reparse those arrays element by element.
    line = F.col("line")
    for name, data_type in _ARRAY_TYPES.items():
        needs_reparse = f"""line.{name} IS NULL AND contains(log_line, '"{name}"')"""
        fallback_expr = (
            f"try_variant_get(try_parse_json(log_line), '$.{name}', '{data_type}')"
        )
        line = line.withField(
            name, F.expr(f"if({needs_reparse}, {fallback_expr}, line.{name})")
        )
    return parsed.withColumn("line", line)


def parse_valid_lines(log: DataFrame, *fields: str) -> DataFrame:
    """Return valid lines with `ts`, its date `dt`, `mid`, `is_view` and the requested `fields` as flat columns.

    The parser skips fields that are not requested, which nearly halves its cost for jobs that need only a few.
    """
    parsed = parse_objects(
        log, "log_line", _build_line_schema({"mid", "entry", *fields}), into="line"
    )
    field_paths = [
        f"line.{_SECTION_BY_FIELD[field]}.{field}"
        for field in dict.fromkeys(("mid", *fields))
    ]
    lines = parsed.filter(_IS_VALID).selectExpr(
        *log.columns, "line.ts", "line.start IS NULL AS is_view", *field_paths
    )
    return lines.withColumn("dt", day_of_millis("ts"))


def get_invalid_lines(log: DataFrame) -> DataFrame:
    return (
        parse_objects(log, "log_line", _build_line_schema({"mid"}), into="line")
        .filter(f"NOT {_IS_VALID}")
        .drop("line")
    )


def parse_page_views(log: DataFrame, *fields: str) -> DataFrame:
    """Return valid lines, excluding app launches."""
    return parse_valid_lines(log, *fields).filter("is_view").drop("is_view")


def is_login(user_col: str = "uid") -> Column:
    """Return whether a page view is an identified user's first in a session, or their first after logging in."""
    return F.expr(f"{user_col} <> '' AND coalesce(last_page_id, '') IN ('', 'login')")
