"""DataFrame helpers shared by the operators. Only built-in Spark functions are used."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from sluice.plans.joins import join_matching
from sluice.plans.scratch import materialize

# Broadcast threshold for narrow tables (a few numbers and digests per row).
MAX_BROADCAST_ROWS = 100_000

# Keys with more rows than this are salted. Any key outside the top 1,000 has under 0.1% of rows.
HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 1_000

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def set_aside(df: DataFrame, *required_columns: str) -> DataFrame:
    """Rename all but the required columns by position, to avoid clashes with temporary columns."""
    names = [name.lower() for name in df.columns]
    return df.toDF(
        *(name if name in required_columns else f"_{i}" for i, name in enumerate(names))
    )


def restore(df: DataFrame, original_df: DataFrame, *result_columns: str) -> DataFrame:
    """Undo ``set_aside`` and append the result columns, replacing any of the same name."""
    restored_columns = [
        col(f"_{i}" if f"_{i}" in df.columns else name.lower()).alias(name)
        for i, name in enumerate(original_df.columns)
        if name.lower() not in result_columns
    ]
    return df.select(*restored_columns, *result_columns)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, so that lambdas in ``body`` do not recompute it per element."""
    return transform(array(value), body)[0]


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def valid_text() -> Column:
    """Return ``text`` with invalid UTF-8, which libraries would reject, replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty())


def hash_columns(*columns: str, seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns' values and null flags."""
    return xxhash64(lit(seed), *(isnull(name) for name in columns), *columns)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and have Spark clean up its shuffle files immediately.

    Spark would otherwise keep them until the query plan is garbage collected.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_FREE_SHUFFLES)
    conf.set(_FREE_SHUFFLES, True)
    try:
        return materialize(df)
    finally:
        conf.set(_FREE_SHUFFLES, previous_value)


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    uses: str | None = None,
) -> DataFrame:
    """Join ``df`` to a narrow, materialized lookup table using null-safe equality.

    The lookup table is broadcast if it is small enough. Otherwise hot keys are salted. They are
    detected from the lookup column named by ``uses``, which holds the row count for each join key.
    """
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return join_matching(df, broadcast(lookup_df), on, how)
    hot_key_hashes = []
    if uses:
        hot_keys_df = (
            lookup_df.where(col(uses) > HOT_KEY_ROWS)
            .orderBy(desc(uses))
            .limit(MAX_HOT_KEYS)
        )
        hot_key_hashes = [
            row[0] for row in hot_keys_df.select(hash_columns(*on)).collect()
        ]
    if not hot_key_hashes:
        return join_matching(df, lookup_df, on, how)

    num_salts = when(
        hash_columns(*on).isin(hot_key_hashes), shuffle_partitions(df.sparkSession)
    ).otherwise(1)
    salted_df = df.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *df.columns), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return join_matching(salted_df, replicated_df, on, how, strictly_on=["_salt"]).drop(
        "_salt"
    )
