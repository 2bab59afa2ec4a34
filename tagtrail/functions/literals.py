"""Literals of nested types."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a single constant from nested lists and dicts; ``lit`` would build one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)
