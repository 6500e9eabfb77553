"""Column expressions shared by the operators. All are JVM-side built-ins."""

from orgscope.functions.columns import (
    HANDLE_STRIP,
    derive_handle,
    format_timestamp,
    homepage_host,
    is_json_array,
    license_name,
    month_label,
    month_start,
    name_family,
    name_words,
    parse_timestamp,
    topics_from_text,
    topics_text,
    whole_word_pattern,
)

__all__ = [
    "HANDLE_STRIP",
    "derive_handle",
    "format_timestamp",
    "homepage_host",
    "is_json_array",
    "license_name",
    "month_label",
    "month_start",
    "name_family",
    "name_words",
    "parse_timestamp",
    "topics_from_text",
    "topics_text",
    "whole_word_pattern",
]
