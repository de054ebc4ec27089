"""Assign sequence numbers, split logs into incremental loads and track reader positions."""

from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import batched, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, max_by, when

from sluice.plans.joins import broadcast_if_small, collect_if_small
from sluice.plans.ordered import Ordered, order_within_groups
from sluice.plans.scans import position, previous

_MAX_FILTER_TERMS = 16


def number_per_account(log: DataFrame) -> DataFrame:
    """Add a 1-based ``account_pos`` and the ``previous_seq`` within each shard and account."""
    ordered = order_within_groups(log, ["shard", "account"], ["seq"]).distinct()
    return ordered.scan(account_pos=position(), previous_seq=previous(col("seq"))).rows


def end_positions(log: DataFrame, seq_col: str = "seq") -> DataFrame:
    """Return each shard's ``next_seq``: its maximum sequence number plus one."""
    return log.groupBy("shard").agg((F.max(seq_col) + 1).alias("next_seq"))


def assign_next_seq(ordered: Ordered, positions: DataFrame) -> DataFrame:
    """Assign ``seq`` to records ordered within each shard, continuing from ``positions``."""
    numbered = ordered.scan(_number=position()).rows
    seq = coalesce("next_seq", lit(0)) + col("_number") - 1
    sequenced = numbered.join(
        broadcast_if_small(positions), "shard", "left"
    ).withColumn("seq", seq)
    return sequenced.drop("_number", "next_seq")


def with_load_number(log: DataFrame, cutoffs: Sequence[datetime]) -> DataFrame:
    """Add a 1-based ``load`` that increments at each shard's first record at or after a cutoff.

    Unlike filtering on ``ts``, this keeps each load contiguous in arrival order.
    """
    bounds = _find_load_boundaries(log, cutoffs)
    start_cols = bounds.columns[1:]
    boundary_flags = [(col("seq") >= col(name)).cast("int") for name in start_cols]
    with_bounds = log.join(broadcast_if_small(bounds), "shard")
    return with_bounds.withColumn("load", sum(boundary_flags, lit(0))).drop(*start_cols)


def split_into_loads(log: DataFrame, cutoffs: Sequence[datetime]) -> list[DataFrame]:
    """Split the log as in ``with_load_number``, pushing ``seq`` bounds down to the Parquet scan."""
    bounds = _find_load_boundaries(log, cutoffs)
    if (local_bounds := collect_if_small(bounds)) is None:
        numbered = with_load_number(log, cutoffs)
        return [
            numbered.where(f"load = {n + 1}").drop("load")
            for n in range(len(cutoffs) + 1)
        ]
    rows = local_bounds.sort_by("shard").to_pylist()
    loads = []
    for start, end in pairwise(bounds.columns[1:]):
        load = log.where(_seq_filter(rows, start, ">=", min))
        load = load.where(_seq_filter(rows, end, "<", max))
        if len(rows) >= _MAX_FILTER_TERMS:
            exact_bounds = broadcast(
                log.sparkSession.createDataFrame(local_bounds, bounds.schema)
            )
            load = load.join(exact_bounds, "shard").where(
                f"seq >= {start} AND seq < {end}"
            )
        loads.append(load.select(*log.columns))
    return loads


def _find_load_boundaries(log: DataFrame, cutoffs: Sequence[datetime]) -> DataFrame:
    """Return each load's starting ``seq`` and the last load's exclusive end, per shard."""
    end = F.max("seq") + 1
    cutoff_seqs = [
        coalesce(F.min(when(col("ts") >= cutoff, col("seq"))), end)
        for cutoff in cutoffs
    ]
    starts = enumerate([F.min("seq"), *cutoff_seqs, end])
    return log.groupBy("shard").agg(
        *(start.alias(f"_start_{index}") for index, start in starts)
    )


def current_positions(saved_positions: DataFrame) -> DataFrame:
    """Return the last committed ``next_seq`` per reader and shard, even if rewound or expired."""
    latest_position = max_by("next_seq", "commit_id").alias("next_seq")
    return saved_positions.groupBy("reader", "shard").agg(latest_position)


def get_reader_positions(saved_positions: DataFrame, reader: str) -> DataFrame:
    """Return the given reader's ``next_seq`` for each shard."""
    return current_positions(saved_positions.where(col("reader") == reader)).drop(
        "reader"
    )


def filter_unread(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Return records at or after their shard's position.

    Shards without a position are read in full and flagged ``from_earliest``.
    """
    if (local_positions := collect_if_small(positions)) is not None:
        positions = broadcast(
            log.sparkSession.createDataFrame(local_positions, positions.schema)
        )
        rows = local_positions.drop_null().sort_by("shard").to_pylist()
        log = log.where(_seq_filter(rows, "next_seq", ">=", min))
    from_earliest = col("next_seq").isNull()
    return (
        log.join(positions, "shard", "left")
        .where(from_earliest | (col("seq") >= col("next_seq")))
        .select(*log.columns, from_earliest.alias("from_earliest"))
    )


def _seq_filter(
    positions: list[dict], bound_col: str, operator: str, loosest_bound: Callable
) -> str:
    """Build a ``seq`` predicate that, unlike a join, can be pushed down to the Parquet scan.

    It has one term covering all shards, since files may mix them, and one term per shard range.
    With many shards, a range covers several of them and the predicate may match extra rows.
    """
    shard_ranges = [
        positions,
        *batched(positions, len(positions) // _MAX_FILTER_TERMS + 1),
    ]
    terms = [
        f"(shard NOT BETWEEN {rows[0]['shard']} AND {rows[-1]['shard']}"
        f" OR seq {operator} {loosest_bound(row[bound_col] for row in rows)})"
        for rows in shard_ranges
        if rows and rows[-1]["shard"] - rows[0]["shard"] == len(rows) - 1
    ]
    return " AND ".join(terms) or "true"


def advance_positions(positions: DataFrame, records: DataFrame) -> DataFrame:
    """Advance each shard's position past the given records."""
    combined = positions.unionByName(end_positions(records))
    return combined.groupBy("shard").agg(F.max("next_seq").alias("next_seq"))
