"""Two representations of a product's tags: the published list and the deduplicated set used in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, array_except, coalesce, explode, lit


def tag_list(tags: Column | str = "tags") -> Column:
    """Return the tags, preserving order, duplicates and null elements. A null list becomes empty."""
    return coalesce(tags, array().cast("array<string>"))


def tag_set(tags: Column | str = "tags") -> Column:
    """Return the non-null tags, deduplicated by exact match. The result is never null."""
    return array_except(tag_list(tags), array(lit(None).cast("string")))


def explode_tags(tags: Column | str = "tags") -> Column:
    """Explode the tag set into a ``tag`` column, with one row per distinct non-null tag."""
    return explode(tag_set(tags)).alias("tag")
