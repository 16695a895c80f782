"""Literal array and map lookup expressions built from small Python collections."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, map_from_arrays, try_element_at


def array_literal(values: Iterable[Any], element_type: str) -> Column:
    """Create an array literal that has the given element type even when it is empty."""
    return array(*map(lit, values)).cast(f"array<{element_type}>")


def lookup(key: Column | str, mapping: Mapping[Any, Any], value_type: str) -> Column:
    """Look up `key` in a small mapping, returning null if it is missing."""
    if not mapping:
        return lit(None).cast(value_type)
    keys = array(*map(lit, mapping))
    return try_element_at(
        map_from_arrays(keys, array_literal(mapping.values(), value_type)), key
    )
