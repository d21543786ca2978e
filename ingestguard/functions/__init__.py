"""Column expressions shared by the operators."""

from ingestguard.functions.text import (
    java_string_hash,
    json_kind,
    strict_json,
    strip_null_members,
    utc_date,
    utc_hour,
    utc_month,
    utf8_text,
)

__all__ = [
    "java_string_hash",
    "json_kind",
    "strict_json",
    "strip_null_members",
    "utc_date",
    "utc_hour",
    "utc_month",
    "utf8_text",
]
