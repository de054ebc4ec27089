"""The packed backlog format: a list of payloads joined by ``;;`` without escaping.

The format is lossy and is only for exchanging data with stores that use it. The gate itself
stores one row per held record.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_position,
    coalesce,
    split,
    transform,
    when,
    zip_with,
)

SEPARATOR = ";;"


def empty_payload_array() -> Column:
    """Return an empty array of payloads."""
    return array().cast("array<string>")


def non_null_items(items: Column) -> Column:
    """Remove nulls from an array; a null array becomes empty."""
    return coalesce(array_compact(items), empty_payload_array())


def pack(items: Column) -> Column:
    """Join the non-null items into one string; a null array returns null."""
    return array_join(items, SEPARATOR)


def unpack(packed: Column) -> Column:
    """Split a packed string, dropping trailing empty items; null or empty input returns ``[]``."""
    items = split(packed, SEPARATOR)
    last_non_empty_pos = array_max(
        transform(items, lambda item, index: when(item != "", index + 1).otherwise(0))
    )
    return (
        when(packed.isNull() | (packed == ""), empty_payload_array())
        .when(packed.endswith(SEPARATOR), F.slice(items, 1, last_non_empty_pos))
        .otherwise(items)
    )


def first_mismatch_position(left: Column, right: Column) -> Column:
    """Return the first 1-based position where two arrays differ or one has ended; 0 if equal."""
    return array_position(zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False)
