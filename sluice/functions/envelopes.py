"""The envelope format: a flag and a payload joined by ``::``, without escaping."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, get, lit, split

from sluice.functions.flags import coalesce_inactive

SEPARATOR = "::"


def build_envelope(flag: Column, payload: Column) -> Column:
    """Build ``flag::payload``, defaulting a null flag to ``INACTIVE``."""
    return concat(coalesce_inactive(flag), lit(SEPARATOR), payload)


def has_separator(envelope: Column) -> Column:
    """Return whether the envelope contains the separator."""
    return envelope.contains(SEPARATOR)


def split_envelope(envelope: Column) -> tuple[Column, Column]:
    """Split on the first separator; the second part is null if there is no separator."""
    parts = split(envelope, SEPARATOR, 2)
    return get(parts, 0), get(parts, 1)
