"""Validation and decoding of JSON message payloads as column expressions.

A payload is valid when it is UTF-8 text holding one JSON object. The object
is parsed with each field kept as a VARIANT, so the JSON type of every field
is known exactly: a measure sent as text (``"151.2"``) is told apart from the
number ``151.2``, and ``NaN`` or ``Infinity`` tokens from text. Text after the
closing brace is ignored; single-quoted JSON is refused.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickflow.constants import SYMBOL_MAX_CHARS
from tickflow.functions.times import has_zone

_CORRUPT = "_corrupt"
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": _CORRUPT,
}


def payload_text(value: Column) -> Column:
    """The payload as text, or null when it is null or not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def parse_object(text: Column, fields: Sequence[str]) -> Column:
    """Parse text as one JSON object, keeping ``fields`` as VARIANT values.

    The result is null for empty text; its ``_corrupt`` field is set when the
    text is not a single JSON object.
    """
    schema = ", ".join([f"`{f}` variant" for f in fields] + [f"{_CORRUPT} string"])
    return F.from_json(text, schema, _JSON_OPTIONS)


def is_object(parsed: Column) -> Column:
    """True when the text parsed as one JSON object."""
    return parsed.isNotNull() & parsed[_CORRUPT].isNull()


def finite(x: Column) -> Column:
    """The value, or null when it is NaN (larger than any number) or infinite."""
    return F.when(F.abs(x) < float("inf"), x)


def failed_check(measures: Sequence[str]) -> Column:
    """The first check a decoded message fails, or null when it is valid.

    Reads the columns that ``decode_feed`` makes. The expression is kept short:
    the JVM does not compile very long methods, and generated code that grows
    past its limit runs many times slower.
    """
    zoned = F.col("timestamp").isNull() & has_zone(F.col("timestamp_text"))
    reason = (
        F.when(F.col("value").isNull(), "null payload")
        .when(F.length("value") == 0, "empty payload")
        .when(F.col("_text").isNull(), "payload is not UTF-8")
        .when(~F.col("is_object"), "payload is not one JSON object")
        .when(F.coalesce("_t_symbol", F.lit("VOID")) == "VOID", "symbol missing or null")
        .when(F.col("symbol").isNull(), "symbol is not a string")
        .when(F.char_length("symbol") > SYMBOL_MAX_CHARS, "symbol over 6 characters")
        .when(F.coalesce("_t_timestamp", F.lit("VOID")) == "VOID", "timestamp missing or null")
        .when(F.col("timestamp_text").isNull(), "timestamp is not a string")
        .when(zoned, "timestamp has a zone")
        .when(F.col("timestamp").isNull(), "timestamp unparseable")
    )
    for m in measures:
        reason = reason.when(F.col(f"_bad_{m}"), f"{m} is not a number")
    return reason


FIELDS = "array<struct<field:string,type:string>>"


def json_type(value: object) -> str:
    if value is None:
        return "null"
    kinds = {bool: "boolean", int: "number", float: "number", str: "string", dict: "object", list: "array"}
    return kinds[type(value)]


def fields_in_python(text: str | None) -> list[dict[str, str]] | None:
    """The fields of one JSON object, of repeated names the last."""
    try:
        found, _ = json.JSONDecoder(parse_int=float).raw_decode((text or "").lstrip(" \t\r\n"))
    except (ValueError, RecursionError):
        return None
    return [{"field": k, "type": json_type(v)} for k, v in found.items()] if isinstance(found, dict) else None


def object_fields(text: Column) -> Column:
    """Name and JSON type of each field of the object that a text holds; null
    where it holds none.

    Spark's parser does not read objects that repeat a name inside a nested one,
    and lists repeated names of the outer one several times. These few texts, and
    those that are no object, get a second look in Python.
    """
    entries = F.map_entries(F.from_json(text, "map<string,variant>", _JSON_OPTIONS))
    names = F.transform(entries, lambda e: e["key"])

    def typed(entry: Column) -> Column:
        kind = F.schema_of_variant(entry["value"])
        name = (
            F.when(entry["value"].isNull() | (kind == "VOID"), "null").when(kind == "STRING", "string")
            .when(kind == "BOOLEAN", "boolean").when(kind.startswith("OBJECT"), "object")
            .when(kind.startswith("ARRAY"), "array").otherwise("number")
        )
        return F.struct(entry["key"].alias("field"), name.alias("type"))

    plain = F.coalesce(F.size(F.array_distinct(names)) == F.size(names), F.lit(False))

    @F.pandas_udf(FIELDS)
    def second_look(texts: pd.Series) -> pd.Series:
        return texts.map(fields_in_python)

    return F.when(plain, F.transform(entries, typed)).otherwise(second_look(F.when(~plain, text)))
