"""Edge case tests for joins, routing operators and resend detection."""

import random
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import col, pandas_udf

from sluice.operators import joins, records
from sluice.operators.resends import find_resends
from sluice.operators.sequencing import filter_unread
from sluice.sources.logs import read_transactions
from sluice.sources.schemas import ACCOUNT_FLAGS, POSITIONS, TRANSACTIONS
from tests.awkward import EdgeCaseGenerator
from tests.support import (
    control,
    make_dataframe,
    get_physical_plan,
    record,
    at_second,
    transactions,
    update,
    values,
    write_log,
)


@pytest.fixture(
    params=[
        None,
        "joins.MAX_BROADCAST_ROWS",
        "periods.MAX_BROADCAST_BYTES",
        "periods.MAX_PERIODS_PER_SLOT",
    ]
)
def any_history_size(request, monkeypatch):
    """Run with a broadcastable flag history, then with each broadcast limit exceeded."""
    if request.param:
        monkeypatch.setattr(f"sluice.plans.{request.param}", 1)


def test_as_of_flag_join_handles_ties_and_tombstones(spark, any_history_size):
    flag_history = control(
        spark,
        update(2, "first"),
        update(2, "first"),
        update(4, "loses the tie"),
        update(5, "wins the tie", ts=at_second(4)),
        update(6, None),
        update(7, "other key", flag_key="Gate"),
        update(9, "late", ts=at_second(3)),
    )
    log_df = transactions(spark, *map(record, [1, 2, 2, 3, 4, 8]))
    assert values(flag_history.attach(log_df), "seq", "flag", "flag_seq") == [
        (1, None, None),
        (2, "first", 2),
        (2, "first", 2),
        (3, "late", 9),
        (4, "wins the tie", 5),
        (8, None, 6),
    ]


def test_flag_join_matches_with_and_without_broadcast(
    spark, split_everything, monkeypatch
):
    generator = EdgeCaseGenerator(seed=6)
    log_df = transactions(spark, *generator.transactions(400))
    flag_history = control(spark, *generator.control(200))
    broadcast_df = flag_history.attach(log_df)
    monkeypatch.setattr("sluice.plans.joins.MAX_BROADCAST_ROWS", 100)
    shuffled_df = flag_history.attach(log_df)
    assert (
        get_physical_plan(broadcast_df).count("Exchange")
        == get_physical_plan(broadcast_df).count("BroadcastHashJoin")
        == 1
    )
    assert "Broadcast" not in get_physical_plan(shuffled_df)
    assert values(shuffled_df, *shuffled_df.columns) == values(
        broadcast_df, *shuffled_df.columns
    )


def test_flag_join_handles_outlier_timestamps(spark):
    times = [-(10**10), -(10**9), *range(0, 300, 10), 10**10]
    flag_history = control(spark, *[update(time, str(time)) for time in times])
    log_df = transactions(
        spark, *[record(time + offset) for time in times for offset in (-1, 0)]
    )
    expected = [flag_seq for pair in zip([None, *times], times) for flag_seq in pair]
    assert [
        flag_seq
        for _, flag_seq in values(flag_history.attach(log_df), "seq", "flag_seq")
    ] == expected


@pytest.mark.parametrize("shards", [range(3), [0, 2], range(-20, 30)])
def test_filter_unread_uses_predicate_pushdown(spark, tmp_path, shards):
    rows = [record(seq, shard=shard) for shard in range(-21, 31) for seq in range(8)]
    log_df = read_transactions(
        spark, write_log(rows, TRANSACTIONS, tmp_path / "log.parquet")
    )
    next_seqs = {shard: None if shard == 9 else shard % 9 + 1 for shard in shards}
    positions_df = make_dataframe(
        spark, [{"shard": k, "next_seq": v} for k, v in next_seqs.items()], POSITIONS
    )
    unread_df = filter_unread(log_df, positions_df)
    expected = [row for row in rows if row["seq"] >= (next_seqs.get(row["shard"]) or 0)]
    assert values(unread_df, "shard", "seq") == [
        (row["shard"], row["seq"]) for row in expected
    ]
    assert "PushedFilters: [Or(Or(LessThan(shard" in get_physical_plan(unread_df)


def test_outages_ignore_redundant_and_superseded_updates(spark):
    flag_history = control(
        spark,
        update(1, "ACTIVE"),
        update(2, "PAUSED"),
        update(3, "INACTIVE"),
        update(4, "ACTIVE", ts=at_second(3)),
        update(5, None),
        update(6, ""),
    )
    expected = [(at_second(1), at_second(5)), (at_second(6), None)]
    assert values(flag_history.outages(), "outage_start", "outage_end") == expected


def test_interval_join_includes_bounds_and_requires_same_account(spark):
    offsets = [-30.000001, -30, 0, 30, 30.000001]
    flags = [
        record(n, ts=at_second(100 + offset), flag="F")
        for n, offset in enumerate(offsets)
    ]
    mismatches = [{"account": "b"}, {"account": None}, {"shard": 1}, {"flag": None}]
    flags += [
        flags[2] | {"seq": n} | override for n, override in enumerate(mismatches, 10)
    ]
    log_df = transactions(
        spark, record(100), record(100), record(101, None), record(99, payload=None)
    )
    joined_df = joins.interval_join(
        log_df, make_dataframe(spark, flags * 2, ACCOUNT_FLAGS)
    )
    expected = [
        (100, 1, at_second(100)),
        (100, 2, at_second(100)),
        (100, 3, at_second(130)),
    ]
    assert values(joined_df, "seq", "flag_seq", "pair_ts") == expected


def test_compaction_drops_keys_whose_latest_record_is_a_tombstone(spark):
    log_df = transactions(
        spark, *map(record, [1, 2, 3, 4], "aabb", ["p", None, None, ""])
    )
    assert values(
        joins.compact(log_df, ["account"], "payload"), "account", "payload"
    ) == [("b", "")]


def test_branch_accepts_any_list_of_conditions(spark):
    log_df = transactions(spark, record(1), record(2), record(3, payload=None))
    conditions = [col("seq") == 2, col("payload") == "p"]
    assert values(records.branch(log_df, conditions), "seq", "branch") == [
        (1, 1),
        (2, 0),
    ]
    assert records.branch(log_df, []).isEmpty()


def test_transform_values_accepts_pandas_udf(spark):
    @pandas_udf("string")
    def reverse_if_odd(pdf: pd.DataFrame) -> pd.Series:
        return pdf["payload"].str[::-1].where(pdf["seq"] % 2 == 1)

    log_df = transactions(spark, record(1, payload="abc"), record(2, payload="def"))
    transformed_df = records.transform_values(log_df, reverse_if_odd)
    assert values(transformed_df, "seq", "out_value") == [(1, "cba")]


def test_resends_do_not_extend_the_window(spark):
    log_df = transactions(
        spark, *map(record, [0, 40, 60, 61, 121, 200]), record(1, payload="other")
    )
    expected = [(40, 0, 40_000), (60, 0, 60_000), (121, 61, 60_000)]
    assert values(find_resends(log_df), "seq", "accepted_seq", "gap_ms") == expected


def test_find_resends_handles_continuous_duplicates(spark, split_everything):
    rng = random.Random(7)
    now = 0
    last_accepted = None
    rows = []
    expected = []
    for seq in range(6000):
        now += rng.choice([0, 1, 3, 4, 10])
        rows.append(record(seq, ts=at_second(now)))
        if last_accepted and now - last_accepted[1] <= 10:
            expected.append((seq, last_accepted[0], 1000 * (now - last_accepted[1])))
        else:
            last_accepted = seq, now
    resends_df = find_resends(transactions(spark, *rows), timedelta(seconds=10))
    assert values(resends_df, "seq", "accepted_seq", "gap_ms") == expected


def test_find_resends_handles_mixed_short_and_long_chains(spark, split_everything):
    long_chain = [
        record(1000 + n, payload="flood", ts=at_second(n / 10)) for n in range(1700)
    ]
    log_df = transactions(spark, *long_chain, *map(record, [0, 40, 80, 140, 141]))
    expected = [(1000 + n, 1000 + n - n % 601) for n in range(1700) if n % 601]
    assert values(find_resends(log_df), "seq", "accepted_seq") == [
        (40, 0),
        (140, 80),
        *expected,
    ]


def test_find_resends_handles_hot_key_with_microsecond_timestamps(spark):
    times = [seq * 97 + seq % 7 * 11 for seq in range(2_000_000)]
    accepted_seqs = [0]
    for seq, time in enumerate(times):
        if time - times[accepted_seqs[-1]] > 60_000_000:
            accepted_seqs.append(seq)
    columns = "0L AS shard", "id AS seq", "'a' AS account", "'p' AS payload"
    log_df = spark.range(len(times)).selectExpr(
        *columns, "timestamp_micros(id * 97 + id % 7 * 11) ts"
    )
    counts_df = find_resends(log_df).groupBy("accepted_seq").count()
    end_seqs = [*accepted_seqs[1:], len(times)]
    assert values(counts_df, *counts_df.columns) == [
        (seq, end - seq - 1) for seq, end in zip(accepted_seqs, end_seqs)
    ]
