"""Filters and projections of session events. All are stateless and shuffle-free, so they also work on streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from tagtrail.functions import metadata
from tagtrail.functions.event_types import LOOKUP, has_type, matched_type
from tagtrail.functions.text import strip_padding, strip_unless_blank
from tagtrail.sources.schemas import ENVELOPE_COLUMNS

LOOKUP_COLUMNS = ("session_id", "customer_id", "event_time")

# Supported metadata field formats, in order of precedence.
METADATA_FORMATS = ("json", "pair", "bare")
FORMAT_MATCHERS = {"json": metadata.json_match, "pair": metadata.pair_match}


def filter_by_type(events: DataFrame, *event_types: str) -> DataFrame:
    """Return the events of the given types, unchanged."""
    return events.filter(has_type(*event_types))


def route_by_type(events: DataFrame, event_types: Sequence[str]) -> DataFrame:
    """Filter events to the given types and add the matched type as ``route``."""
    return filter_by_type(events, *event_types).withColumn(
        "route", matched_type(event_types)
    )


def drop_key(records: DataFrame) -> DataFrame:
    """Set the record key to null so that a broker can distribute the records across partitions."""
    return records.withColumn(
        "record_key", lit(None).cast(records.schema["record_key"].dataType)
    )


def with_metadata_fields(
    events: DataFrame,
    fields: Sequence[str],
    formats: Sequence[str] = METADATA_FORMATS,
    wanted: Column | None = None,
) -> DataFrame:
    """Add two columns per metadata field: its value in the first matching format, and that format as ``<name>_form``.

    Only the first match for each format is used; if its value is blank, the next format is tried. If the ``wanted``
    predicate is given, metadata is parsed only for rows that satisfy it. The new columns overwrite any that Spark
    resolves to the same name, so use ``select_metadata_fields`` for externally supplied field names.
    """
    extracted = _extract_fields(events, fields, formats, wanted)
    aliases = _field_column_aliases(fields)
    return extracted.withColumns(
        {alias: col(column) for column, alias in aliases.items()}
    ).drop(*aliases)


def select_metadata_fields(
    events: DataFrame,
    columns: Sequence[str],
    fields: Sequence[str],
    formats: Sequence[str] = METADATA_FORMATS,
) -> DataFrame:
    """Select ``columns`` followed by the columns that ``with_metadata_fields`` adds.

    All of them are kept, even if their names collide or differ only in case.
    """
    field_cols = [
        col(column).alias(alias)
        for column, alias in _field_column_aliases(fields).items()
    ]
    return _extract_fields(events, fields, formats, None).select(*columns, *field_cols)


def _field_column_aliases(fields: Sequence[str]) -> dict[str, str]:
    return {
        f"_field{index}{suffix}": field + suffix
        for index, field in enumerate(fields)
        for suffix in ("", "_form")
    }


def _extract_fields(
    df: DataFrame, fields: Sequence[str], formats: Sequence[str], wanted: Column | None
) -> DataFrame:
    """Extract each field's value and format into temporary columns named by field index."""
    stripped = strip_padding(col("metadata"))
    text = col("_text")
    parsed = df.withColumn(
        "_text", stripped if wanted is None else when(wanted, stripped)
    )
    for index, field in enumerate(fields):
        is_unmatched = lit(True)
        for fmt in formats:
            candidate = col(f"_{fmt}")
            if fmt in FORMAT_MATCHERS:
                parsed = parsed.withColumn(
                    f"_{fmt}", when(is_unmatched, FORMAT_MATCHERS[fmt](text, field))
                )
                parsed = parsed.withColumn(f"_{fmt}", strip_unless_blank(candidate))
            else:
                parsed = parsed.withColumn(f"_{fmt}", metadata.extract_bare_value(text))
            is_unmatched &= candidate.isNull()
        value = coalesce(*[f"_{fmt}" for fmt in formats])
        matched_format = coalesce(
            *[when(col(f"_{fmt}").isNotNull(), fmt) for fmt in formats]
        )
        # A single-row generator blocks predicate pushdown on the field, which would parse the metadata again.
        field_struct = struct(
            value.alias(f"_field{index}"), matched_format.alias(f"_field{index}_form")
        )
        parsed = parsed.select("*", inline(array(field_struct)))
    return parsed.drop("_text", *[f"_{fmt}" for fmt in formats])


def with_product_id(events: DataFrame, wanted: Column | None = None) -> DataFrame:
    """Add ``product_id`` from the metadata, or null if absent. See ``with_metadata_fields`` for ``wanted``."""
    return with_metadata_fields(events, ["product_id"], wanted=wanted).drop(
        "product_id_form"
    )


def with_session_id(events: DataFrame, wanted: Column | None = None) -> DataFrame:
    """Add ``session_id`` from the metadata, falling back to the customer id and then to the empty string."""
    extracted = with_metadata_fields(events, ["session_id"], wanted=wanted).drop(
        "session_id_form"
    )
    return extracted.withColumn(
        "session_id", coalesce("session_id", "customer_id", lit(""))
    )


def rekey_by_product(
    events: DataFrame,
    columns: Sequence[str] = LOOKUP_COLUMNS,
    event_types: Sequence[str] = (LOOKUP,),
) -> DataFrame:
    """Select log position, timestamp, ``product_id`` and ``columns`` for events of the given types with a product id.

    The metadata is parsed a second time only if ``columns`` includes ``session_id``.
    """
    keyed_events = with_product_id(filter_by_type(events, *event_types)).filter(
        col("product_id").isNotNull()
    )
    if "session_id" in columns:
        keyed_events = with_session_id(keyed_events)
    return keyed_events.select(*ENVELOPE_COLUMNS, "product_id", *columns)


def with_lookup_flags(events: DataFrame) -> DataFrame:
    """Add ``is_lookup``, ``product_id`` (lookups only) and ``is_lost`` (lookup with no product id) to every row."""
    flagged = with_product_id(
        events.withColumn("is_lookup", has_type(LOOKUP)), wanted=col("is_lookup")
    )
    return flagged.withColumn("is_lost", col("is_lookup") & col("product_id").isNull())
