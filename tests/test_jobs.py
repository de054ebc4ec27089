"""Tests for batch job output, idempotency and crash recovery."""

from dataclasses import asdict, replace
from pathlib import Path

import pytest

from sluice.jobs import buffer, gate, logs, screening, stores
from sluice.sources import schemas
from sluice.sources.logs import read_log
from sluice.sources.tables import load
from sluice.streaming.ingest import TapJob
from tests.feeds import (
    crashes_enabled,
    append_to_log,
    run_with_injected_crashes,
    publish_flag_updates,
    send,
)
from tests.support import record, at_second, update, values, write_log

VALID_PAYLOAD = '{"amount":"1.00"}'


@pytest.fixture(autouse=True)
def crashes():
    with crashes_enabled():
        yield


def saved_positions(folder, next_seq):
    commit = {
        "commit_id": 1,
        "reader": "relay",
        "shard": 0,
        "next_seq": next_seq,
        "ts": at_second(0),
    }
    return write_log([commit], schemas.SAVED_POSITIONS, folder / "saved.parquet")


def test_gate_history_is_idempotent(spark, at):
    send(at, record(1), record(3), record(3))
    publish_flag_updates(at, update(2, "ACTIVE"))
    for _ in range(3):
        gate.gate_history(spark, at.input, at.control, at.output)
        assert values(load(spark, f"{at.output}/output"), "seq", "status") == [
            (1, "direct")
        ]
        assert values(load(spark, f"{at.output}/backlog"), "seq", "status") == [
            (3, "pending")
        ]
    assert [path.name for path in Path(at.output).glob("*/*")] == ["batch=0"] * 2


def test_downstream_job_reads_only_current_table_rows(spark, at, tmp_path):
    schema = f"{schemas.TRANSACTIONS}, packed string"
    for seq in range(3):
        append_to_log(
            [record(seq, "account-1", VALID_PAYLOAD, packed="x")], schema, at.input
        )
        stores.compact_changelog(spark, at.input, f"{at.output}/compacted")
        logs.validate_log(spark, at.input, at.output)
        gate.gate_history(spark, at.input, at.control, at.output)
    expected = {
        "compacted": [2],
        "clean": [0, 1, 2],
        "quarantine": [],
        "output": [0, 1, 2],
    }
    for table, seqs in expected.items():
        assert (
            values(read_log(spark, f"{at.output}/{table}", "seq bigint"), "seq") == seqs
        )
    tap = TapJob(
        spark, replace(at, input=f"{at.output}/clean", output=f"{tmp_path}/tapped")
    )
    assert values(tap.catch_up().output.read(), "seq") == [0, 1, 2]


def test_screening_rerun_leaves_files_unchanged(spark, at, tmp_path):
    send(
        at,
        record(0),
        *(record(seq, "account-1", VALID_PAYLOAD) for seq in (1, 2, 100, 200, 300)),
    )
    publish_flag_updates(
        at, update(50, "ACTIVE"), update(150, "INACTIVE"), update(250, "ACTIVE")
    )

    def run():
        status_df = screening.screen_and_relay(spark, **asdict(at), max_rows=2)
        return [status for _, status in values(status_df, "seq", "fate")], {
            *tmp_path.rglob("*.parquet")
        }

    first_result = run()
    assert first_result[0] == [
        "quarantined",
        "direct",
        "resend",
        "replayed",
        "direct",
        "pending",
    ]
    assert len([*Path(at.output).glob("released/batch=*")]) == 2
    assert run() == first_result


def test_incremental_loads_carry_over_backlog_and_apply_exactly_once(
    spark, at, tmp_path
):
    publish_flag_updates(at, update(0, "ACTIVE"), update(5, "INACTIVE"))

    def run(load_id, *records):
        path = write_log(
            list(records), schemas.TRANSACTIONS, tmp_path / f"{load_id}.parquet"
        )
        status_df = gate.gate_load(
            spark, path, at.control, at.output, at.state, load_id
        )
        return values(status_df, "seq", "status", "first_load", "release_load")

    assert run(1, record(1)) == [(1, "pending", 1, None)]
    with pytest.raises(ValueError, match="load 2 has to be applied before load 3"):
        run(3, record(9))
    assert run_with_injected_crashes(lambda: run(2, record(6)), tmp_path) > 1
    assert run(1, record(1)) == [(1, "replayed", 1, 2), (6, "direct", 2, 2)]


def test_restatement_updates_only_rows_affected_by_late_flag(spark, at, tmp_path):
    send(at, record(1), record(3), record(5), record(7))
    publish_flag_updates(at, update(2, "ACTIVE"), update(6, "INACTIVE"))

    def run():
        result_df = gate.restate_results(spark, at.input, at.control, at.output)
        return values(result_df, "seq", "release_seq")

    assert run() == [(1, 1), (3, 7), (5, 7), (7, 7)]
    publish_flag_updates(at, update(9, "INACTIVE", ts=at_second(4)))
    run_with_injected_crashes(run, tmp_path, at_most=1)
    assert run() == [(1, 1), (3, 5), (5, 5), (7, 7)]
    corrections_df = gate.GateResults(spark, at.output).corrections.read()
    assert values(corrections_df, "seq", "old_release_seq") == [(3, 7), (5, 7)]


def test_takeover_persists_backlog_and_offsets_across_restarts(spark, at, tmp_path):
    versions = [record(1, "b", packed="gone"), record(2, "b", packed="x;;y;;")]
    changelog_path = write_log(
        versions, schemas.STORE_CHANGES, tmp_path / "changelog.parquet"
    )
    legacy_args = changelog_path, saved_positions(tmp_path, 2), "relay"
    publish_flag_updates(at, update(0, "ACTIVE"), update(5, "INACTIVE"))

    def run():
        return gate.take_over(
            spark, at.input, at.control, at.output, at.state, *legacy_args
        )

    send(at, record(1, payload="read before"), record(2, "b", "z"), record(3, "a", "w"))
    assert run().isEmpty()
    assert values(gate.Takeover(spark, at.output, at.state).held(), "payload") == [
        *"wxyz"
    ]
    send(at, record(6, payload="trigger"))
    run_with_injected_crashes(run, at.output, at_most=1)
    assert run().isEmpty()
    assert values(load(spark, at.output), "emit_pos", "payload", "seq") == [
        (1, "w", 3),
        (2, "x", None),
        (3, "y", None),
        (4, "z", 2),
        (5, "trigger", 6),
    ]


def test_resumed_read_loses_no_records_when_log_grows_after_crash(spark, at, tmp_path):
    offsets_path = saved_positions(tmp_path, 2)
    pending_batches = [[record(1), record(2)], [record(3)]]

    def run():
        if pending_batches:
            send(at, *pending_batches.pop(0))
        return values(
            logs.read_on(spark, at.input, offsets_path, "relay", at.output, at.state),
            "seq",
        )

    run_with_injected_crashes(run, at.output, at_most=1)
    assert [run(), run()] == [[3], []]
    assert values(load(spark, at.output), "seq") == [2, 3]


def test_publish_rerun_appends_only_new_payments(spark, at):
    def run(*id_amount_pairs):
        payments = [
            {
                "payment_id": payment_id,
                "account_no": 7,
                "amount": amount,
                "ts": at_second(0),
            }
            for payment_id, amount in id_amount_pairs
        ]
        append_to_log(payments, schemas.PAYMENTS, at.input)
        return values(
            logs.publish_payments(spark, at.input, at.output), "seq", "value_bytes"
        )

    assert run((5, -1), (6, None)) == [(0, b'{"amount":"-1.00"}')]
    assert run((2, 9)) == [(1, b'{"amount":"9.00"}')]
    assert values(load(spark, f"{at.output}/set_aside"), "payment_id") == [6]


def test_append_continues_sequence_numbers_across_runs(spark, at, tmp_path):
    existing_path = write_log(
        [record(40)], schemas.TRANSACTIONS, tmp_path / "existing.parquet"
    )

    def run(*records):
        send(at, *records)
        return values(
            logs.append_to_log(spark, at.input, existing_path, at.output),
            "source_seq",
            "seq",
        )

    assert run(record(3), record(3), record(4, shard=1)) == [(3, 41), (4, 0)]
    assert run() == []
    assert run(record(8)) == [(8, 42)]


def test_redrive_is_idempotent(spark, at, tmp_path):
    send(at, record(1), record(2), record(3, None))
    delivered_path = write_log(
        [record(70)], schemas.TRANSACTIONS, tmp_path / "delivered.parquet"
    )
    resent = [
        values(logs.redrive(spark, at.input, delivered_path, at.output), "seq")
        for _ in range(2)
    ]
    assert resent == [[2, 3], []]


def test_cleaned_log_contains_each_accepted_record_once(spark, at):
    send(at, record(1), record(1), record(2), record(3, payload=None), record(90))
    logs.suppress_resends(spark, at.input, at.output)
    assert values(load(spark, f"{at.output}/cleaned"), "seq") == [1, 90]


@pytest.mark.parametrize("copies", [2, 500])
def test_large_log_is_deduplicated_on_write(spark, at, split_everything, copies):
    valid_records = [record(seq, f"account-{seq}", VALID_PAYLOAD) for seq in range(100)]
    send(
        at,
        *valid_records,
        *[valid_records[0], record(100, None, None), record(101, None)] * copies,
    )
    logs.validate_log(spark, at.input, at.output)
    logs.suppress_resends(spark, at.input, at.output)
    expected = {
        "clean": [*range(100)],
        "quarantine": [100, 101],
        "cleaned": [*range(100), 101],
    }
    for table, seqs in expected.items():
        assert values(load(spark, f"{at.output}/{table}"), "seq") == seqs


def test_invalid_records_are_quarantined_unchanged(spark, at):
    send(at, record(1, "account-1", VALID_PAYLOAD), record(2, "account-1", " x "))
    logs.validate_log(spark, at.input, at.output)
    for table, row in {
        "clean": (VALID_PAYLOAD, "ok"),
        "quarantine": (" x ", "no_amount"),
    }.items():
        assert values(load(spark, f"{at.output}/{table}"), "payload", "verdict") == [
            row
        ]


def test_buffer_is_replayed_once_on_exact_inactive_flag(spark, at):
    send(at, record(0))

    def run(seq, flag):
        publish_flag_updates(at, update(seq, flag))
        result_df = buffer.replay_buffer(
            spark, at.input, at.control, at.output, at.state
        )
        return values(result_df, "replayed", "out_value")

    assert run(1, "inactive") == [(False, "p")]
    assert (
        run(2, "INACTIVE")
        == run(3, "INACTIVE")
        == [(True, "P | processed at 1740960000000")]
    )


def test_later_retry_processes_remaining_buffered_records(spark, at):
    send(at, record(0), record(100))

    def run(*updates):
        publish_flag_updates(at, *updates)
        result_df = buffer.retry_buffer(spark, at.input, at.control, at.output)
        return values(result_df, "seq", "attempts", "out_ts")

    assert run(update(30, "INACTIVE"), update(31, None)) == [
        (0, 1, at_second(30)),
        (100, 10, None),
    ]
    assert run(update(200, "INACTIVE")) == [
        (0, 1, at_second(30)),
        (100, 3, at_second(310)),
    ]


def test_append_to_backlog_is_idempotent(spark, at, tmp_path):
    changelog_path = write_log(
        [record(1, packed="x")], schemas.STORE_CHANGES, tmp_path / "old.parquet"
    )
    stores.import_backlog(spark, changelog_path, at.output)
    send(at, record(5, payload="y;;z"), record(6, None, ""))
    expected = [
        (None, 1, "", "inserted"),
        ("a", 1, "x", "updated"),
        ("a", 2, "y;;z", "updated"),
    ]
    for _ in range(2):
        backlog_df = stores.append_to_backlog(spark, at.input, at.output)
        assert (
            values(backlog_df, "account", "item_pos", "payload", "outcome") == expected
        )


def test_drain_backlog_removes_only_drained_entries(spark, at):
    dumps = [record(n, entry_id=n, shard=n, payloads=[str(n), None]) for n in (0, 1)]
    append_to_log(dumps, schemas.BACKLOG_DUMPS, at.input)

    def run(only_shards=None):
        emitted_df = stores.drain_backlog(
            spark, at.input, at.output, at.state, only_shards
        )
        return values(emitted_df, "payload")

    run_with_injected_crashes(lambda: run([1]), at.output, at_most=1)
    assert [run(), run()] == [["0"], []]
    assert values(load(spark, at.output), "payload") == ["0", "1"]
