"""Latest-value lookups, as-of joins and interval joins between records and flag updates."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, max_by, sequence, struct

from sluice.functions.times import micros, micros_between, period_index, shift_timestamp
from sluice.operators.records import drop_null_payloads
from sluice.plans.joins import salted_join
from sluice.plans.ordered import Ordered, order_within_groups
from sluice.plans.periods import join_periods
from sluice.plans.scans import latest

INTERVAL_JOIN_TOLERANCE = timedelta(seconds=30)


def latest_per_key(log: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``seq`` for each key, including tombstones."""
    value_cols = [name for name in log.columns if name not in key_cols]
    latest_rows = log.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), "seq").alias("_newest")
    )
    return latest_rows.select(*key_cols, "_newest.*")


def compact(log: DataFrame, key_cols: Sequence[str], value_col: str) -> DataFrame:
    """Compact a changelog to the latest row per key, treating null values as deletes."""
    return latest_per_key(log, key_cols).where(col(value_col).isNotNull())


def asof_join(
    records: DataFrame,
    updates: DataFrame,
    at: str = "ts",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join each record to the latest update (by ``ts``, then ``seq``) at or before ``at``.

    Adds all columns of ``updates`` except ``ts`` and ``seq``, or nulls if no update precedes the
    record. Duplicate updates do not produce extra rows. ``source`` is the stored log the records
    come from; see ``order_within_groups``.
    """
    joined = join_periods(records, updates, at)
    if joined is None:
        joined = _forward_fill(_build_timeline(records, updates, [], at, source))
    return joined.select(*records.columns, *updates.drop("ts", "seq").columns)


def keyed_asof_join(
    records: DataFrame,
    updates: DataFrame,
    join_keys: Sequence[str],
    at: str = "ts",
    source: DataFrame | None = None,
) -> DataFrame:
    """Like ``asof_join``, but also match on ``join_keys`` (null-safe) and deduplicate records."""
    joined = _forward_fill(
        _build_timeline(records, updates, join_keys, at, source).distinct()
    )
    return joined.select(
        *records.columns, *updates.drop(*join_keys, "ts", "seq").columns
    )


def _build_timeline(
    records: DataFrame,
    updates: DataFrame,
    join_keys: Sequence[str],
    at: str,
    source: DataFrame | None,
) -> Ordered:
    """Union records and updates in time order, sorting updates first on ties."""
    update_rows = updates.select(
        *join_keys,
        col("ts").alias(at),
        lit(False).alias("_is_record"),
        "seq",
        struct(*updates.drop(*join_keys, "ts", "seq").columns).alias("_update"),
    )

    def union_updates(df: DataFrame) -> DataFrame:
        tagged = df.withColumn("_is_record", lit(True))
        return tagged.unionByName(update_rows, allowMissingColumns=True)

    if source is None or not {*join_keys, at, "seq"} <= {*source.columns}:
        source = records
    return order_within_groups(
        union_updates(records),
        join_keys,
        [at, "_is_record", "seq"],
        union_updates(source),
    )


def _forward_fill(timeline: Ordered) -> DataFrame:
    filled = timeline.scan(_in_force=latest(col("_update"))).rows
    return filled.where("_is_record").select("*", "_in_force.*")


def interval_join(
    transactions: DataFrame,
    account_flags: DataFrame,
    tolerance: timedelta = INTERVAL_JOIN_TOLERANCE,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Join each transaction to every flag event for its account within ``tolerance``, inclusive.

    The join key includes a time bucket, which spreads a hot account across tasks and limits
    comparisons to nearby flags. Rows with a null account, payload or flag never match. Adds
    ``flag``, ``flag_seq``, ``flag_ts``, ``pair_ts`` (the later of the two timestamps) and the
    flag columns listed in ``carried``.
    """
    bucket_size = max(2 * tolerance, timedelta(seconds=1))
    ts, flag_ts = col("ts"), col("flag_ts")
    bucket_bounds = [
        period_index(shift_timestamp(flag_ts, offset), bucket_size)
        for offset in (-tolerance, tolerance)
    ]
    events = account_flags.where(col("flag").isNotNull()).selectExpr(
        "shard", "account", "flag", "seq AS flag_seq", "ts AS flag_ts", *carried
    )
    flag_log = events.withColumn("_slot", explode(sequence(*bucket_bounds)))
    flags = events.distinct().withColumn("_slot", explode(sequence(*bucket_bounds)))
    log = transactions.withColumn("_slot", period_index(ts, bucket_size))
    records = drop_null_payloads(log).where(col("account").isNotNull())
    return (
        salted_join(
            records, flags, ["_slot", "account", "shard"], "inner", log, flag_log
        )
        .where(F.abs(micros_between(ts, flag_ts)) <= micros(tolerance))
        .drop("_slot")
        .distinct()
        .withColumn("pair_ts", greatest(ts, flag_ts))
    )
