"""Tests for streaming behaviour that cannot be expressed as batch SQL over the full logs."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from threading import Event

import pytest

from sluice.operators.gate import PER_KEY
from sluice.sources import schemas
from sluice.sources.broker import to_kafka
from sluice.sources.logs import stream_log
from sluice.streaming.forwarding import BufferGate
from sluice.streaming.gate import GateJob, ReopeningGateJob, WallClockGateJob
from sluice.streaming.ingest import IngestJob, TapJob
from sluice.streaming.job import Locations
from sluice.streaming.monitors import (
    BacklogAlertJob,
    DeliveryTimeoutJob,
    HeavyAccountsJob,
)
from sluice.streaming.pairs import IntervalJoinJob, WindowedGateJob
from sluice.streaming.relay import ConsumeJob, LiveRelayJob, RelayJob, SendJob
from tests.feeds import append_to_log, publish_flag_updates, send
from tests.support import (
    collect_dicts,
    make_dataframe,
    record,
    at_second,
    update,
    values,
)


def make_wire_record(
    topic: str, seq: int, key: bytes | None, value: bytes | None
) -> dict:
    return record(seq, topic=topic, key_bytes=key, value_bytes=value)


class FakeBroker:
    """Fake Kafka broker that streams wire records from a directory and captures sent records."""

    def __init__(self, folder: str):
        self.folder = folder
        self.sent = []

    def stream(self, spark, *topics):
        return stream_log(spark, self.folder, schemas.WIRE_RECORDS)

    def send(self, df):
        self.sent += values(df, "topic", "seq", "key_bytes")


def test_live_gate_stops_on_request_and_resumes_with_backlog(spark, at):
    publish_flag_updates(at, update(0, "ACTIVE"), update(5, "INACTIVE"))
    job, stop_event = GateJob(spark, at), Event()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.run_until, stop_event, timedelta(milliseconds=200))
        send(at, record(1))
        deadline = time.monotonic() + 120
        while not (job.audit.batches() or future.done() or time.monotonic() > deadline):
            time.sleep(0.1)
        stop_event.set()
        future.result()
    assert not spark.streams.active

    send(at, record(6))
    output_df = GateJob(spark, at).catch_up().output.read()
    assert values(output_df, "seq", "release_seq") == [(1, 6), (6, 6)]


def test_backlog_release_is_ordered_across_large_batches(spark, at, split_everything):
    publish_flag_updates(at, update(0, "ACTIVE"), update(149, "INACTIVE"))
    records = [record(seq, f"account-{seq % 3 and seq}") for seq in range(150)]
    for start in (0, 50, 100):
        send(at, *records[start : start + 50])
    output_df = GateJob(spark, at).catch_up(max_files=1).output.read()
    backlog = sorted(records[:-1], key=lambda row: row["account"])
    expected_seqs = [*(row["seq"] for row in backlog), 149]
    assert values(output_df, "emit_pos", "seq") == [*enumerate(expected_seqs, 1)]


def test_ledger_reconciles_row_counts_for_overlapping_files(spark, at):
    publish_flag_updates(at, update(4, "ACTIVE"), update(9, "x", flag_key="other"))
    send(at, record(1), record(2, payload=None), record(5))
    send(at, record(1), record(3))
    job = GateJob(spark, at).catch_up(max_files=1)
    expected_counts = {
        "copies": 1,
        "skipped": 1,
        "emitted": 2,
        "held": 1,
        "unaccounted": 0,
    }
    assert collect_dicts(job.ledger()) == [
        {"shard": 0, "received": 5, **expected_counts}
    ]
    assert values(job.audit.read(), "seq") == [1, 1, 2, 3, 5]
    assert values(job.flag_audit.read(), "seq", "received_batch") == [(4, 0), (9, 0)]


def test_old_state_versions_are_pruned_within_a_run(spark, at):
    for seq in range(4):
        send(at, record(seq))
    GateJob(spark, at).catch_up(max_files=1)
    version_counts = Counter(
        path.parent.name for path in Path(at.state).rglob("batch=*")
    )
    assert version_counts == {
        "audit": 4,
        "flag_audit": 2,
        "ends": 2,
        "index": 2,
        "records": 1,
    }


def test_rejects_state_from_different_policy(spark, at):
    send(at, record(1))
    GateJob(spark, at).catch_up()
    with pytest.raises(ValueError, match="not that of the per_key policy"):
        GateJob(spark, at, PER_KEY)


def test_rejects_existing_output_with_new_state_dir(spark, at):
    send(at, record(1))
    TapJob(spark, at).catch_up()
    with pytest.raises(FileExistsError):
        TapJob(spark, replace(at, state=f"{at.state}-new")).catch_up()


def test_wall_clock_gate_uses_latest_loaded_flag(spark, at):
    start_time = datetime.now(UTC)
    publish_flag_updates(at, update(100, "ACTIVE"))
    send(at, record(1))
    assert WallClockGateJob(spark, at).catch_up().output.read().isEmpty()

    publish_flag_updates(at, update(101, "INACTIVE"))
    send(at, record(2))
    out_ts = dict(
        values(WallClockGateJob(spark, at).catch_up().output.read(), "seq", "out_ts")
    )
    assert start_time <= out_ts[1] <= datetime.now(UTC)
    assert out_ts[2] == at_second(2)


def test_reopening_releases_idle_shard_and_stores_late_rows_separately(spark, at):
    publish_flag_updates(at, update(0, "ACTIVE"), update(3, "ACTIVE"))
    send(at, record(1))
    job = ReopeningGateJob(spark, at).catch_up()
    assert values(job.backlog.read(), "seq") == [1]

    publish_flag_updates(at, update(5, "INACTIVE"))
    send(at, record(2))
    assert values(job.finish().output.read(), "seq", "out_ts") == [(1, at_second(5))]
    assert values(job.frontier.late.read(), "seq") == [2]
    with pytest.raises(RuntimeError, match="finished"):
        job.catch_up()


def test_buffer_is_replayed_on_reopening_without_new_traffic(spark, at):
    publish_flag_updates(at, update(0, "ACTIVE"))
    send(at, record(1))
    assert values(BufferGate(spark, at).catch_up().routes(), "route") == ["buffered"]
    publish_flag_updates(at, update(2, "INACTIVE"))
    assert values(BufferGate(spark, at).catch_up().routes(), "route") == ["replayed"]
    send(at, record(3))
    BufferGate(spark, at).catch_up()
    assert values(spark.read.parquet(at.output), "seq", "route") == [
        (1, "replayed"),
        (3, "direct"),
    ]


def test_ingest_preserves_null_values_and_quarantines_raw_bytes(spark, at):
    # The invalid UTF-8 key is intentional test data.
    rows = [
        make_wire_record("input", 1, b"a", None),
        make_wire_record("control", 1, b"gate", None),
    ]
    rows += [
        make_wire_record("input", 2, b"\xff", b"x"),
        make_wire_record("Input", 1, b"a", b"y"),
    ]
    append_to_log(rows * 2, schemas.WIRE_RECORDS, at.input)
    job = IngestJob(spark, at).catch_up()
    assert values(job.transactions.read(), "account", "payload") == [("a", None)]
    assert values(job.control.read(), "flag_key", "flag") == [("gate", None)]
    quarantined = values(job.quarantine.read(), "topic", "key_bytes")
    assert quarantined == [("Input", b"a"), ("input", b"\xff")]


def test_relay_continues_sequence_across_runs_and_sends_stored_output(spark, at):
    broker = FakeBroker(at.input)
    close_update = make_wire_record("control", 2, b"gate", b"ACTIVE")
    tombstone = make_wire_record("control", 5, b"gate", None)
    first_batch = [
        make_wire_record("input", 1, b"c", b""),
        close_update,
        make_wire_record("input", 3, b"b", b""),
    ]
    second_batch = [
        make_wire_record("input", 4, b"a", b""),
        tombstone,
        make_wire_record("input", 6, b"A", b""),
    ]
    for rows in (first_batch, [*second_batch, make_wire_record("stray", 7, b"x", b"")]):
        append_to_log(rows, schemas.WIRE_RECORDS, at.input)
        job = RelayJob(spark, replace(at, input=None), broker).catch_up()
    expected = [
        ("output", seq, key) for seq, key in enumerate([b"c", b"a", b"b", b"A"])
    ]
    assert (
        broker.sent
        == values(job.output.read(), "topic", "seq", "key_bytes")
        == expected
    )


def test_live_relay_decodes_wire_files_and_preserves_passthrough_timestamps(spark, at):
    def run_relay(seq: int, flag: bytes) -> list:
        append_to_log(
            [make_wire_record("flags", seq + 100, b"gate", flag)],
            schemas.WIRE_RECORDS,
            at.control,
        )
        append_to_log(
            [make_wire_record("in", seq, "é".encode(), b"")],
            schemas.WIRE_RECORDS,
            at.input,
        )
        return values(
            LiveRelayJob(spark, at).catch_up().output.read(), "seq", "key_bytes", "ts"
        )

    assert run_relay(1, b"ACTIVE") == []
    start_time = datetime.now(UTC)
    replayed, direct = run_relay(2, b"INACTIVE")
    assert start_time <= replayed[2] <= datetime.now(UTC)
    assert direct == (1, "é".encode(), at_second(2))


def test_consumer_deduplicates_records_and_preserves_event_time(spark, at):
    offsets = count()

    def consume(*seqs: int) -> list:
        records = [
            make_wire_record("output", seq, None, b"") | {"ts": at_second(seq + 1e-6)}
            for seq in seqs
        ]
        kafka_rows = collect_dicts(
            to_kafka(make_dataframe(spark, records, schemas.WIRE_RECORDS))
        )
        messages = [
            row | {"offset": next(offsets), "timestamp": at_second(99)}
            for row in kafka_rows
        ]
        append_to_log(messages, schemas.MESSAGES, at.input)
        return values(
            ConsumeJob(spark, at).catch_up().output.read(), "seq", "ts", "first_offset"
        )

    assert (
        consume(1, 5, 5)
        == consume(1, 5)
        == [(1, at_second(1.000001), 0), (5, at_second(5.000001), 1)]
    )
    assert [row[::2] for row in consume(3, 5, 6)] == [(1, 0), (3, 5), (5, 1), (6, 7)]


def test_ingest_windowed_gate_and_send_run_end_to_end(spark, at, tmp_path):
    def make_locations(stage: str, **inputs: str) -> Locations:
        return Locations(
            **inputs, output=f"{tmp_path}/{stage}", state=f"{at.state}/{stage}"
        )

    rows = [
        make_wire_record("input", 1, b"b", b""),
        make_wire_record("control", 2, b"b", b"ACTIVE"),
    ]
    rows += [
        make_wire_record("input", 3, b"a", b""),
        make_wire_record("control", 4, b"a", b"ACTIVE"),
    ]
    append_to_log(
        [*rows, make_wire_record("control", 5, b"a", b"INACTIVE")],
        schemas.WIRE_RECORDS,
        at.input,
    )
    broker = FakeBroker(at.input)
    ingest_job = IngestJob(spark, make_locations("landed"), broker).catch_up()
    log_paths = {
        "input": ingest_job.transactions.path,
        "control": ingest_job.control.path,
    }
    gate_job = WindowedGateJob(spark, make_locations("gated", **log_paths)).finish()
    send_locations = make_locations("sent", input=gate_job.output.path)
    SendJob(spark, send_locations, broker, order=["release_no", "emit_pos"]).catch_up()
    assert broker.sent == [("output", 0, b"a"), ("output", 1, b"b")]


def test_backlog_alert_is_emitted_once_in_triggering_batch(spark, at):
    publish_flag_updates(at, update(0, "ACTIVE"))
    for seqs in (range(9), [9], [], range(10, 120)):
        send(at, *map(record, seqs))
        output = BacklogAlertJob(spark, at).catch_up().output
    alerts = values(
        output.read_batches(output.batches()), "batch", "seq", "depth", "first_seq"
    )
    assert alerts == [(1, 9, 10, 0), (3, 99, 100, 0)]


def test_interval_join_evicts_expired_rows_from_state(spark, at):
    send(at, *map(record, [0, 500, 950, 1000]))
    append_to_log(
        [record(seq, flag="F") for seq in (10, 990)], schemas.ACCOUNT_FLAGS, at.control
    )
    job = IntervalJoinJob(spark, at).catch_up()
    assert values(job.output.read(), "seq", "flag_seq") == [(0, 10), (1000, 990)]
    assert values(job.recent.read(), "seq") == [950, 990, 1000]


def test_timeout_job_retains_only_pending_transactions(spark, at):
    send(at, *map(record, [0, 1, 2], "aaa", ["lost", "on time", "undecided"]))
    append_to_log([record(301, payload="on time")], schemas.TRANSACTIONS, at.control)
    job = DeliveryTimeoutJob(spark, at).finish()
    assert values(job.output.read(), "seq", "deadline") == [(0, at_second(300))]
    assert values(job.undecided(), "payload") == ["undecided"]


def test_finds_heavy_hitters_with_fixed_number_of_counters(spark, at):
    batches = [
        ["steady"] * 30 + [f"rare-{n}-{k}" for k in range(150)] for n in range(4)
    ]
    batches[2] += ["bursty"] * 100
    for accounts in batches:
        send(at, *[record(0, account) for account in [*accounts, None]])
    job = HeavyAccountsJob(spark, at, counters=40).catch_up(max_files=1)
    exact_counts = Counter(sum(batches, []))
    heavy_hitters = values(
        job.heavy(share=0.1), "account", "estimated_count", "total_count"
    )
    assert job.output.read().count() <= 40
    assert [account for account, _, _ in heavy_hitters] == ["bursty", "steady"]
    for account, estimate, total in heavy_hitters:
        assert total == exact_counts.total()
        assert exact_counts[account] - total / 40 <= estimate <= exact_counts[account]
