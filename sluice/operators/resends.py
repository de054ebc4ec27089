"""Detect resends: records that duplicate an *accepted* record's content within a time window.

Acceptance depends on the previous accepted record, so the rule is sequential. A gap longer than
the window resets it, splitting records with the same content into independent chains. Most chains
end within the window of their head (first record) and need no further work. Most others are short
enough to scan in one pass. Weeks of continuous resends produce a chain too large for one task, so
long chains are kept as rows and resolved by pointer doubling.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    least,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from sluice.functions.times import floor_div, micros, micros_between
from sluice.operators.delivery import CONTENT_COLUMNS
from sluice.operators.joins import keyed_asof_join
from sluice.operators.records import drop_null_payloads
from sluice.plans.ordered import order_within_groups
from sluice.plans.sampling import compute_table_stats
from sluice.plans.scans import following, latest, previous
from sluice.plans.scratch import materialize

RESEND_WINDOW = timedelta(minutes=1)

_CHAIN_KEY = ["shard", "head_seq"]

# Chains with at most this many distinct timestamps past the head's window are scanned as one array.
_MAX_SCAN_LENGTH = 1000


def mark_settled(
    transactions: DataFrame, window: timedelta = RESEND_WINDOW
) -> DataFrame:
    """Drop null payloads and flag records that need no further resend check as ``is_settled``.

    A settled record has no duplicate row and no record with the same content within the window, so
    ``find_resends`` can skip it. Hash collisions only leave more records unsettled. Pre-filtering
    is not worth the cost on a small log, so all of its records are left unsettled.
    """
    records = drop_null_payloads(transactions)
    if compute_table_stats(transactions).tasks == 1:
        return records.withColumn("is_settled", lit(False))

    ts = col("ts")
    content_hash = {"_content": xxhash64(*CONTENT_COLUMNS)}
    hashed = records.withColumns(content_hash)
    source = transactions.withColumns(content_hash)
    timeline = order_within_groups(
        hashed, ["_content", "shard"], ["ts", "seq"], source
    ).thinned()
    with_adjacent_ts = timeline.scan(
        ts_before=previous(ts), ts_after=following(ts)
    ).rows
    min_gap_us = least(
        micros_between(col("ts_before"), ts), micros_between(ts, col("ts_after"))
    )
    is_settled = coalesce(min_gap_us > micros(window), ts.isNotNull())
    return with_adjacent_ts.select(
        *transactions.columns, is_settled.alias("is_settled")
    )


def find_resends(
    transactions: DataFrame, window: timedelta = RESEND_WINDOW
) -> DataFrame:
    """Return one row per resend, with the original's ``accepted_seq`` and the ``gap_ms`` to it."""
    window_us = micros(window)
    if window_us <= 0:
        raise ValueError("the resend window must be positive")
    chains = materialize(_build_resend_chains(transactions, window_us))
    offset, seq = col("at"), col("seq")
    head_cols = {"accepted_seq": col("head_seq"), "accepted_at": lit(0)}
    resolved = chains.where(offset <= window_us).withColumns(head_cols)

    max_span = chains.agg(F.max(offset)).first()[0] or 0
    if max_span > window_us:
        unresolved = chains.where(offset > window_us)
        instants = materialize(
            unresolved.groupBy(*_CHAIN_KEY, offset).agg(F.min(seq).alias("seq"))
        )
        accepted_cols = {"ts": offset, "accepted_seq": seq, "accepted_at": offset}
        updates = (
            _find_accepted_instants(instants, window_us)
            .withColumns(accepted_cols)
            .drop("at")
        )
        resolved = resolved.unionByName(
            keyed_asof_join(unresolved, materialize(updates), _CHAIN_KEY, "at")
        )

    gap_ms = floor_div(offset - col("accepted_at"), 1000).alias("gap_ms")
    resends = resolved.where(seq != col("accepted_seq"))
    return resends.select("shard", "seq", "account", "accepted_seq", gap_ms)


def _build_resend_chains(transactions: DataFrame, window_us: int) -> DataFrame:
    """Sessionize records with the same content into chains, dropping single-record chains.

    ``head_seq`` identifies the chain and ``at`` is the offset from its head in microseconds.
    """
    ts = col("ts")
    prev_in_window = coalesce(
        micros_between(col("ts_before"), ts) <= window_us, lit(False)
    )
    next_in_window = micros_between(ts, col("ts_after")) <= window_us
    return (
        order_within_groups(
            drop_null_payloads(transactions),
            CONTENT_COLUMNS,
            ["ts", "seq"],
            transactions,
        )
        .distinct()
        .scan(ts_before=previous(ts), ts_after=following(ts))
        .where(prev_in_window | next_in_window)
        .scan(head=latest(when(~prev_in_window, struct("seq", "ts"))))
        .rows.select(
            "shard",
            "seq",
            "account",
            col("head.seq").alias("head_seq"),
            micros_between(col("head.ts"), ts).alias("at"),
        )
    )


def _find_accepted_instants(instants: DataFrame, window_us: int) -> DataFrame:
    """Return the instants past each chain head's window at which a record is accepted."""
    chain_stats = instants.groupBy(*_CHAIN_KEY).agg(
        count("*").alias("size"), F.max("at").alias("span")
    )
    long_chains = materialize(chain_stats.where(col("size") > _MAX_SCAN_LENGTH))
    max_span = long_chains.agg(F.max("span")).first()[0]
    if max_span is None:
        return _scan_short_chains(instants, window_us)
    long_chain_rows = materialize(instants.join(long_chains, _CHAIN_KEY, "semi"))
    accepted_times = _resolve_accepted_times(
        _init_next_pointers(long_chain_rows, window_us), window_us, window_us, max_span
    )
    short_accepted = _scan_short_chains(
        instants.join(long_chains, _CHAIN_KEY, "anti"), window_us
    )
    return short_accepted.unionByName(
        long_chain_rows.join(accepted_times, [*_CHAIN_KEY, "at"], "semi")
    )


def _scan_short_chains(instants: DataFrame, window_us: int) -> DataFrame:
    """Scan each chain, accepting instants more than ``window_us`` after the last accepted one."""

    def append_if_accepted(acc: Column, instant: Column) -> Column:
        last_accepted_at = coalesce(try_element_at(acc, lit(-1))["at"], lit(0))
        is_accepted = instant["at"] - last_accepted_at > window_us
        return when(is_accepted, concat(acc, array(instant))).otherwise(acc)

    sorted_instants = sort_array(collect_list(struct("at", "seq")))
    empty_array = array().cast("array<struct<at: bigint, seq: bigint>>")
    chains = instants.groupBy(*_CHAIN_KEY).agg(sorted_instants.alias("instants"))
    return chains.select(
        *_CHAIN_KEY, inline(aggregate("instants", empty_array, append_if_accepted))
    )


def _init_next_pointers(instants: DataFrame, window_us: int) -> DataFrame:
    """Return each chain's head and instants as nodes with a ``next`` pointer.

    ``next`` is the next accepted time, assuming the node itself is accepted.
    """
    heads = instants.selectExpr(*_CHAIN_KEY, "0L AS at", "head_seq AS seq").distinct()
    timeline = order_within_groups(
        instants.unionByName(heads), _CHAIN_KEY, ["at"], instants
    )
    nodes = materialize(timeline.scan(next=following(col("at"))).rows)
    return _advance_pointers(nodes.withColumn("next", col("at") + window_us), nodes)


def _advance_pointers(pointers: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace each ``next`` with that of the last node at or before it.

    The previous pointer is kept as ``via``.
    """
    successors = nodes.select(*_CHAIN_KEY, col("at").alias("ts"), "seq", "next")
    lookups = pointers.select(*_CHAIN_KEY, "at", "seq", col("next").alias("via"))
    return keyed_asof_join(lookups, successors, _CHAIN_KEY, "via")


def _resolve_accepted_times(
    nodes: DataFrame, window_us: int, block_size: int, max_span: int
) -> DataFrame:
    """Return the times on the path from each chain's head, using pointer doubling.

    Every pointer must lead out of its block of ``block_size`` microseconds. Each level merges
    blocks in pairs and advances the pointers that stay within a merged block. Gaps in a chain are
    at most ``window_us``, so a path enters a block within its first ``2 * window_us``, and only
    those nodes are passed to the recursive call. Adding the skipped nodes back to its result gives
    the full path.
    """
    offset, merged_size = col("at"), 2 * block_size
    if max_span < block_size:
        return nodes.where(offset == 0).select(*_CHAIN_KEY, "at")
    nodes = materialize(nodes.drop("via"))
    entry_nodes = nodes.where(offset % merged_size <= 2 * window_us)
    in_same_block = floor_div(col("next"), merged_size).eqNullSafe(
        floor_div(offset, merged_size)
    )
    advanced = materialize(_advance_pointers(entry_nodes.where(in_same_block), nodes))
    next_level = advanced.unionByName(
        entry_nodes.where(~in_same_block), allowMissingColumns=True
    )
    path = _resolve_accepted_times(next_level, window_us, merged_size, max_span).join(
        advanced, [*_CHAIN_KEY, "at"], "left"
    )
    return path.select(
        *_CHAIN_KEY, explode(array_compact(array(offset, "via"))).alias("at")
    )
