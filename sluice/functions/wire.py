"""The log wire format: UTF-8 encoded keys and values, hash-partitioned into shards by key."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, make_valid_utf8, pmod, xxhash64


def to_bytes(text: Column) -> Column:
    """Encode a string as UTF-8, preserving null and empty values."""
    return text.cast("binary")


def to_text(data: Column) -> Column:
    """Decode UTF-8 bytes, replacing each maximal ill-formed subpart with one U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def is_valid_utf8(data: Column) -> Column:
    """Return whether the bytes are valid UTF-8. Null is considered valid."""
    return data.isNull() | F.is_valid_utf8(data.cast("string"))


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Hash a key to its zero-based shard number."""
    return pmod(xxhash64(key), lit(num_shards))
