"""Embed small Python lists and mappings in a query plan as literals.

A lookup in a map literal needs no join or Spark job, and the optimizer constant-folds it when
the key is also a literal. Each literal is passed to Spark as a single JSON string.
"""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(items: Iterable, element_type: str) -> Column:
    """Build an array literal with elements of SQL type `element_type`. Pass structs as dicts."""
    json_str = json.dumps(list(items), default=lambda dt: dt.isoformat())
    return F.from_json(F.lit(json_str), f"array<{element_type}>", {"mode": "FAILFAST"})


def map_literal(mapping: Mapping, key_type: str, value_type: str) -> Column:
    """Build a map literal that returns null for missing keys. Lookups are linear scans, so keep it small."""
    entries = ({"key": key, "value": value} for key, value in mapping.items())
    return F.map_from_entries(
        array_literal(entries, f"struct<key: {key_type}, value: {value_type}>")
    )
