"""Joins on low-cardinality keys (shards) or skewed keys (accounts)."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from sluice.plans.sampling import compute_table_stats

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 16 << 20


def collect_if_small(summary: DataFrame) -> pa.Table | None:
    """Collect a narrow DataFrame as an Arrow table, or return None if too large to broadcast."""
    head = summary.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    is_small = (
        head.num_rows <= MAX_BROADCAST_ROWS and head.nbytes <= MAX_BROADCAST_BYTES
    )
    return head if is_small else None


def broadcast_if_small(summary: DataFrame) -> DataFrame:
    """Compute a narrow DataFrame once and broadcast it if it is within the broadcast limits.

    A larger DataFrame is returned unchanged: it has enough keys for a balanced shuffle join.
    """
    arrow_table = collect_if_small(summary)
    if arrow_table is None:
        return summary
    return broadcast(summary.sparkSession.createDataFrame(arrow_table, summary.schema))


def join_matching(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    strictly_on: Sequence[str] = (),
) -> DataFrame:
    """Join with null-safe equality for ``on`` and regular equality for ``strictly_on``.

    Supports inner, left, semi and anti joins.
    """
    right_aliases = {name: f"_their_{name}" for name in [*strictly_on, *on]}
    condition = " AND ".join(
        f"{name} {'<=>' if name in on else '='} {alias}"
        for name, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), expr(condition), how)
    return joined.drop(*right_aliases.values())


def salted_join(
    records: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    source: DataFrame,
    table_source: DataFrame | None = None,
) -> DataFrame:
    """Join log records to a table (inner, left or anti), salting hot keys to avoid skew.

    Hot keys are detected in ``source``, the stored log, and their rows in ``table`` are replicated
    once per salt value. For an inner join, ``table_source`` enables the same handling for skew in
    ``table``. Spark still broadcasts a table that it measures as small.
    """
    salt_cols = []
    if (buckets := _salt_bucket_count(source, on)) is not None:
        records, table = _salt(records, table, "_salt", buckets)
        salt_cols.append("_salt")
    if (
        table_source is not None
        and (buckets := _salt_bucket_count(table_source, on)) is not None
    ):
        table, records = _salt(table, records, "_table_salt", buckets)
        salt_cols.append("_table_salt")
    return records.join(table, [*on, *salt_cols], how).drop(*salt_cols)


def _salt_bucket_count(source: DataFrame, on: Sequence[str]) -> Column | None:
    key_hash = xxhash64(*on)
    stats = compute_table_stats(source)
    if stats.tasks == 1:
        return None
    hot_keys = stats.hot(
        row[0] for row in stats.sample(source).select(key_hash).collect()
    )
    return (
        when(key_hash.isin(*hot_keys), 4 * stats.tasks).otherwise(1)
        if hot_keys
        else None
    )


def _salt(
    skewed: DataFrame, other: DataFrame, salt_col: str, buckets: Column
) -> tuple[DataFrame, DataFrame]:
    # Hashing the partition ID also spreads duplicates. Unlike a random salt, it is stable on retry.
    bigint_cols = [column for column, dtype in skewed.dtypes if dtype == "bigint"]
    return (
        skewed.withColumn(
            salt_col, pmod(F.hash(*bigint_cols, spark_partition_id()), buckets)
        ),
        other.withColumn(salt_col, explode(sequence(lit(0), buckets - 1))),
    )
