"""Embed small lookup tables in a query plan as literals.

Each is passed to Spark as one JSON string, which Catalyst constant-folds into a single value. `lit` would
build and analyse one expression per element.
"""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, map_from_entries, try_element_at


def constant_array(values: Sequence[Any], element_type: str) -> Column:
    """Return the values as an array literal of `element_type`."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def map_lookup(key: Column, mapping: Mapping[str, Any], value_type: str) -> Column:
    """Look up `key` in `mapping`, returning null if it is missing."""
    entries = [{"key": name, "value": value} for name, value in mapping.items()]
    map_col = map_from_entries(
        constant_array(entries, f"struct<key: string, value: {value_type}>")
    )
    return try_element_at(map_col, key.cast("string"))
