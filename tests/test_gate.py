"""Tests for release policies against a hand-computed trace and a sequential reference model."""

from collections import defaultdict
from datetime import timedelta

import pytest

from sluice.operators.gate import POLICIES, hold_and_release
from sluice.operators.output import rate_limit_output
from tests.awkward import EdgeCaseGenerator
from tests.support import (
    control,
    collect_dicts,
    get_physical_plan,
    record,
    at_second,
    transactions,
    update,
    values,
)

TRACE = [
    record(1, "account-2"),
    record(3, "account-2"),
    record(4, "account-10"),
    record(5, "account-3", shard=1),
    record(6, "account-2"),
    record(8, "account-10"),
    record(9, "account-2"),
    record(11, "account-10"),
    record(13, "account-2"),
]
TWO_OUTAGES = [*map(update, [2, 7, 10, 12], ["ACTIVE", "INACTIVE"] * 2)]


def run_gate(spark, records, updates, policy="level"):
    log_df = transactions(spark, *records)
    return hold_and_release(
        control(spark, *updates).admit(log_df), POLICIES[policy], log_df
    )


@pytest.mark.parametrize(
    "policy, releases, pending",
    [
        ("level", {1: [1], 8: [4, 3, 6, 8], 9: [9], 13: [11, 13]}, [5]),
        ("append_all", {1: [1], 8: [4, 8, 3, 6], 9: [9], 13: [11, 13]}, [5]),
        ("per_key", {1: [1], 8: [4, 8], 9: [3, 6, 9], 13: [13]}, [5, 11]),
        ("edge_pass", {1: [1], 8: [4, 3, 6, 8], 13: [11, 9, 13]}, [5]),
        ("edge_hold", {8: [4, 1, 3, 6], 13: [8, 11, 9]}, [5, 13]),
    ],
)
def test_policy_matches_hand_computed_trace(spark, policy, releases, pending):
    actual = defaultdict(list)
    result_df = run_gate(spark, TRACE, TWO_OUTAGES, policy)
    for release_seq, _, seq in values(result_df, "release_seq", "emit_pos", "seq"):
        actual[release_seq].append(seq)
    assert actual == {**releases, None: pending}


def simulate_gate(records: list[dict], updates: list[dict], policy: str) -> list[tuple]:
    """Simulate the gate in memory and return the emitted ``(shard, release_seq, emit_pos, seq)``."""
    flag_history = sorted(
        (u["ts"], u["seq"], u["flag"]) for u in updates if u["flag_key"] == "gate"
    )
    backlogs = defaultdict(list)
    was_closed = defaultdict(lambda: True)
    emitted = []
    for (shard, seq), row in sorted(
        {(row["shard"], row["seq"]): row for row in records}.items()
    ):
        if row["payload"] is None:
            continue
        flag = [None, *[flag for ts, _, flag in flag_history if ts <= row["ts"]]][-1]
        is_closed = flag is not None and "INACTIVE" not in flag
        should_release = not is_closed and (
            was_closed[shard] or not policy.startswith("edge")
        )
        was_closed[shard] = is_closed
        backlog_key = (shard, row["account"]) if policy == "per_key" else shard
        if not should_release:
            backlogs[backlog_key].append(row)
            continue
        released = backlogs.pop(backlog_key, []) + [row] * (policy == "append_all")
        released.sort(
            key=lambda rec: [] if rec["account"] is None else [rec["account"].encode()]
        )
        if policy == "edge_hold":
            backlogs[backlog_key].append(row)
        elif policy != "append_all":
            released.append(row)
        emitted += [
            (shard, seq, emit_pos, rec["seq"])
            for emit_pos, rec in enumerate(released, 1)
        ]
    return emitted


@pytest.mark.parametrize("policy", POLICIES)
def test_policy_matches_reference_model_across_long_outages(
    spark, split_everything, policy
):
    generator = EdgeCaseGenerator(seed=4)
    records = generator.transactions(600)
    updates = generator.control(14)
    released_df = run_gate(spark, records, updates, policy).where("status != 'pending'")
    actual = values(released_df, "shard", "release_seq", "emit_pos", "seq")
    assert actual == simulate_gate(records, updates, policy)


def test_skewed_release_is_split_and_preserves_order(spark, split_everything):
    records = [record(seq, f"account-{seq % 3 and seq}") for seq in range(300)]
    updates = [update(0, "ACTIVE"), update(299, "INACTIVE")]
    result_df = run_gate(spark, records, updates)
    assert "Join" in get_physical_plan(result_df)
    actual = values(result_df, "shard", "release_seq", "emit_pos", "seq")
    assert actual == simulate_gate(records, updates, "level")


def test_held_payloads_are_released_unchanged(spark):
    payloads = ["x;;y", "", "same", "same", "a::b"]
    held = [
        record(seq, None, text, ts=at_second(3)) for seq, text in enumerate(payloads)
    ]
    result_df = run_gate(spark, [*held, record(8, payload="trigger")], TWO_OUTAGES)
    assert values(result_df, "emit_pos", "payload") == [
        *enumerate([*payloads, "trigger"], 1)
    ]


def test_null_payload_does_not_trigger_release(spark):
    result_df = run_gate(spark, [record(3), record(8, payload=None)], TWO_OUTAGES)
    assert values(result_df, "seq", "status") == [(3, "pending")]


def test_all_records_pass_through_without_flag_updates(spark):
    assert set(values(run_gate(spark, TRACE, []), "status")) == {"direct"}


def test_rate_limit_carries_delay_across_releases(spark, split_everything):
    generator = EdgeCaseGenerator(seed=5)
    min_interval = timedelta(seconds=9)
    log_df = transactions(spark, *generator.transactions(400))
    schedule_df = rate_limit_output(
        control(spark, *generator.control(30)).admit(log_df), min_interval, log_df
    )
    next_send_ts = {}
    for row in collect_dicts(schedule_df.orderBy("shard", "out_pos")):
        assert row["send_ts"] == max(
            row["ready_ts"], next_send_ts.get(row["shard"], row["ready_ts"])
        )
        next_send_ts[row["shard"]] = row["send_ts"] + min_interval
    assert next_send_ts
