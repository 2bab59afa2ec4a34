"""Column expressions and conventions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64


def text_bytes(text: Column | str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def valid_text(text: Column | str = "text") -> Column:
    """Replace malformed UTF-8 with U+FFFD so that Python can decode the text, treating null as empty."""
    return make_valid_utf8(coalesce(text, lit("")))


def row_key() -> Column:
    """Build a null-safe join key that identifies a document even when ids are null or duplicated."""
    return struct("doc_id", xxhash64(text_bytes()).alias("digest"))


def unused_column_name(df: DataFrame) -> str:
    """Return a name that does not collide with any column of ``df``."""
    name = "_"
    while name in df.columns:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any existing column of the same name."""
    temp_name = unused_column_name(df)
    with_struct = df.withColumn(temp_name, struct_col)
    return with_struct.withColumns(
        {
            field: col(temp_name)[field]
            for field in with_struct.schema[temp_name].dataType.names
        }
    ).drop(temp_name)
