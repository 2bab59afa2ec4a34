"""Extract named fields from free-form event metadata that has already been stripped of padding.

Producers write JSON, ``name=value`` pairs or a bare token, and the text is often truncated. Extraction therefore
uses regex searches rather than parsing: it works at any depth and on malformed JSON, and does not unescape values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    create_map,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    transform,
    when,
)

from tagtrail.functions.text import literal_pattern

# The two field formats. %s is the placeholder for the field name; the group captures the value.
JSON_FIELD_PATTERN = r'"%s"\s*:\s*"?([^",}]+)"?'
KEY_VALUE_FIELD_PATTERN = r"(?i)(?:^|[&;,\s])%s\s*[:=]\s*([^&;,\s]+)"

# The same two formats for any field; the group captures the name.
JSON_NAME_PATTERN = r'"([A-Za-z_][A-Za-z0-9_]*)"\s*:'
KEY_VALUE_NAME_PATTERN = r"(?:^|[&;,\s])([A-Za-z_][A-Za-z0-9_]*)\s*[:=]"


def json_match(text: Column, name: str) -> Column:
    """Extract the raw value of the first ``"name": value`` (case-sensitive); null or empty if absent."""
    return when(
        text.contains(f'"{name}"'),
        regexp_extract(text, JSON_FIELD_PATTERN % literal_pattern(name), 1),
    )


def pair_match(text: Column, name: str) -> Column:
    """Extract the raw value of the first ``name=value`` or ``name:value`` (ASCII case-insensitive); empty if absent."""
    return regexp_extract(text, KEY_VALUE_FIELD_PATTERN % literal_pattern(name), 1)


def extract_bare_value(text: Column) -> Column:
    """Return the text if it is a bare token with no field name. Such a token is used as the value of every field."""
    return when((text != "") & ~text.contains("=") & ~text.contains(":"), text)


def extract_field_names(text: Column) -> Column:
    """Return a map from each format (``json``, ``pair``) to its distinct field names. Pair names are lowercased."""
    json_names = regexp_extract_all(text, lit(JSON_NAME_PATTERN))
    pair_names = transform(regexp_extract_all(text, lit(KEY_VALUE_NAME_PATTERN)), lower)
    return create_map(
        lit("json"), array_distinct(json_names), lit("pair"), array_distinct(pair_names)
    )
