"""Typed reads of one field of a parsed JSON object (a VARIANT).

A field is read by its exact name.  A missing field, or one whose JSON type
is not the one asked for, gives null: these readers never coerce a number
into text or text into a number unless the function says so.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _path(field: str) -> str:
    return "$['" + field.replace("'", "\\'") + "']"


def field_type(obj: Column, field: str) -> Column:
    """The variant type name of a field: 'STRING', 'BIGINT', 'DECIMAL(6,2)', ..."""
    return F.schema_of_variant(F.variant_get(obj, _path(field), "variant"))


def json_string(obj: Column, field: str) -> Column:
    """A JSON string field as given, untrimmed; null for any other type."""
    return F.when(field_type(obj, field) == "STRING",
                  F.variant_get(obj, _path(field), "string"))


def json_integer(obj: Column, field: str) -> Column:
    """A JSON integer field that fits in bigint; null otherwise."""
    return F.when(field_type(obj, field) == "BIGINT",
                  F.variant_get(obj, _path(field), "bigint"))


def json_number(obj: Column, field: str, decimal_type: str = "decimal(18,2)") -> Column:
    """A JSON number field rounded to the scale of ``decimal_type``; text gives null."""
    kind = field_type(obj, field)
    is_number = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(obj, _path(field), decimal_type))


def number_or_grouped_text(obj: Column, field: str, decimal_type: str = "decimal(18,2)") -> Column:
    """A JSON number, or text such as '1,234.50' with its thousands commas removed."""
    text = json_string(obj, field)
    parsed_text = F.when(text.rlike(r"^\s*[-+]?[0-9][0-9,]*(\.[0-9]+)?\s*$"),
                         F.regexp_replace(text, ",", "").try_cast(decimal_type))
    return F.coalesce(json_number(obj, field, decimal_type), parsed_text)


def iso_date(obj: Column, field: str) -> Column:
    """A 'YYYY-MM-DD' string field as a date; null when it has another shape."""
    text = json_string(obj, field)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(text, "yyyy-MM-dd"))


def iso_instant(obj: Column, field: str) -> Column:
    """An ISO-8601 instant string field (such as '2026-01-23T19:04:04Z') as a timestamp."""
    text = json_string(obj, field)
    return F.try_to_timestamp(text)


def json_value_text(obj: Column, field: str) -> Column:
    """A JSON string as given or a JSON number as its digits; null for any other type."""
    kind = field_type(obj, field)
    is_number = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(is_number, F.to_json(F.variant_get(obj, _path(field), "variant"))).otherwise(json_string(obj, field))
