"""Test that batch boundaries, restarts and crashes do not change a streaming job's output.

Each job receives edge case logs in five chunks. It restarts after the first, crashes after every
write of the second, reprocesses that chunk in full, and processes the last three in one run.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import Future
from dataclasses import dataclass
from functools import partial

import pandas as pd
import pytest
from pyspark.sql import DataFrame

from sluice.operators.gate import APPEND_ALL, EDGE_HOLD, EDGE_PASS, PER_KEY
from sluice.queries import streams
from sluice.queries.gate import HOLD_RELEASE_EDGE_HOLD_SQL
from sluice.queries.inputs import LOG_SCHEMAS
from sluice.streaming.forwarding import BufferGate, DropGateJob
from sluice.streaming.gate import ArrivalGateJob, GateJob, ReopeningGateJob
from sluice.streaming.ingest import ControlTotalsJob, FlagTableJob, IngestJob, TapJob
from sluice.streaming.keyed import (
    BundlingLogic,
    PandasChunkLogic,
    KeyedStateJob,
    PerRecordLogic,
)
from sluice.streaming.monitors import (
    BacklogAlertJob,
    DeliveryTimeoutJob,
    GateMetricsJob,
)
from sluice.streaming.pairs import IntervalJoinJob, WindowedGateJob
from tests.awkward import EdgeCaseGenerator, write_dataset
from tests.feeds import (
    crashes_enabled,
    append_to_log,
    run_with_injected_crashes,
    delete_last_commits,
    in_any_order,
    in_arrival_order,
    in_seq_order,
    in_time_order,
    create_locations,
)
from tests.oracle import assert_matches_sql, fetch_columns
from tests.support import side_by_side


@dataclass(frozen=True)
class RecoveryCase:
    job: Callable
    sql: str
    streamed: tuple[str, ...] = ("txn_log",)
    cut: Callable = in_seq_order
    result: Callable[..., DataFrame] = lambda job: job.output.read()


def make_bundling_logic() -> PerRecordLogic:
    def add_to_bundle(state: dict | None, record: dict) -> tuple[dict, list[dict]]:
        state = state or {"done": 0, "stored": []}
        buffered = [
            *state["stored"],
            {"seq": record["seq"], "payload": record["payload"]},
        ]
        if len(buffered) < 3:
            return state | {"stored": buffered}, []
        bundle_fields = {"bundle_no": state["done"] + 1, "release_seq": record["seq"]}
        emitted = [
            row | bundle_fields | {"bundle_pos": pos}
            for pos, row in enumerate(buffered, 1)
        ]
        return {"done": state["done"] + 1, "stored": []}, emitted

    state_schema = "done bigint, stored array<struct<seq: bigint, payload: string>>"
    return PerRecordLogic(
        add_to_bundle, state_schema, BundlingLogic.emitted_schema, chunk_rows=7
    )


def make_numbering_logic() -> PandasChunkLogic:
    def add_row_numbers(
        state: dict | None, pdf: pd.DataFrame
    ) -> tuple[dict, pd.DataFrame]:
        seen_count = state["seen"] if state else 0
        return {"seen": seen_count + len(pdf)}, pdf.assign(
            number=seen_count + 1 + pdf.index
        )

    return PandasChunkLogic(add_row_numbers, "seen bigint", "seq bigint, number bigint")


NUMBERED_SQL = """
SELECT DISTINCT shard, account, seq, dense_rank() OVER (PARTITION BY shard, account ORDER BY seq)
    AS number
FROM txn_log WHERE payload IS NOT NULL
"""

WITH_FLAGS = ("txn_log", "flag_log")
WITH_ACCOUNT_FLAGS = ("txn_log", "account_flags")

CASES = {
    "windowed": RecoveryCase(
        WindowedGateJob,
        streams.WINDOWED_HOLD_RELEASE_SQL,
        WITH_ACCOUNT_FLAGS,
        in_time_order,
    ),
    "level": RecoveryCase(GateJob, streams.HOLD_RELEASE_STREAM_SQL),
    "held": RecoveryCase(
        GateJob, streams.STREAM_BACKLOG_STATE_SQL, result=GateJob.held
    ),
    "append_all": RecoveryCase(
        partial(GateJob, policy=APPEND_ALL), streams.HOLD_RELEASE_APPEND_ALL_SQL
    ),
    "per_key": RecoveryCase(
        partial(GateJob, policy=PER_KEY), streams.HOLD_RELEASE_PER_KEY_SQL
    ),
    "edge_pass": RecoveryCase(
        partial(GateJob, policy=EDGE_PASS), streams.HOLD_RELEASE_EDGE_PASS_SQL
    ),
    "edge_hold": RecoveryCase(
        partial(GateJob, policy=EDGE_HOLD),
        f"SELECT * EXCLUDE (status) FROM ({HOLD_RELEASE_EDGE_HOLD_SQL}) WHERE status = 'replayed'",
    ),
    "arrival": RecoveryCase(
        ArrivalGateJob,
        streams.HOLD_RELEASE_TWO_STREAMS_SQL,
        WITH_FLAGS,
        in_arrival_order,
    ),
    "reopening": RecoveryCase(
        ReopeningGateJob, streams.RELEASE_ON_REOPEN_SQL, WITH_FLAGS, in_time_order
    ),
    "drop": RecoveryCase(
        DropGateJob, streams.GATE_DROP_ACTIVE_SQL.replace("AS stamped", "AS out_value")
    ),
    "buffer": RecoveryCase(
        BufferGate, streams.GATE_BUFFER_ROUNDTRIP_SQL, result=BufferGate.routes
    ),
    "interval": RecoveryCase(
        IntervalJoinJob, streams.STREAM_INTERVAL_NO_GRACE_SQL, WITH_ACCOUNT_FLAGS
    ),
    "timeouts": RecoveryCase(
        DeliveryTimeoutJob,
        streams.STREAM_DELIVERY_TIMEOUTS_SQL,
        ("txn_log", "sink_log"),
        in_time_order,
    ),
    "bundles": RecoveryCase(
        partial(KeyedStateJob, logic=BundlingLogic(3)),
        streams.CALLER_STATEFUL_PROCESSOR_SQL,
    ),
    "python_logic": RecoveryCase(
        partial(KeyedStateJob, logic=make_bundling_logic()),
        streams.CALLER_STATEFUL_PROCESSOR_SQL,
    ),
    "pandas_logic": RecoveryCase(
        partial(KeyedStateJob, logic=make_numbering_logic()), NUMBERED_SQL
    ),
    "metrics": RecoveryCase(GateMetricsJob, streams.STREAM_GATE_METRICS_SQL),
    "alerts": RecoveryCase(BacklogAlertJob, streams.STREAM_BACKLOG_ALERTS_SQL),
    "flag_table": RecoveryCase(
        FlagTableJob, streams.FLAG_TABLE_UPSERT_SQL, ("account_flags",)
    ),
    "tap": RecoveryCase(TapJob, "FROM txn_log", cut=in_any_order),
    "control_totals": RecoveryCase(
        ControlTotalsJob, streams.TAP_AUDIT_SQL, cut=in_any_order
    ),
    "ingest": RecoveryCase(
        IngestJob,
        "SELECT DISTINCT topic, shard, seq, ts FROM wire_records",
        ("wire_records",),
        result=IngestJob.landed,
    ),
}


@pytest.fixture(scope="module")
def recoveries(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    logs = EdgeCaseGenerator(seed=2).logs(900)
    data_dir = write_dataset(logs, tmp_path_factory.mktemp("whole"))
    case_dirs = {name: tmp_path_factory.mktemp(name) for name in CASES}

    def run_recovery_case(name: str) -> None:
        case = CASES[name]
        locations = create_locations(case_dirs[name])
        log_chunks = case.cut([logs[log_name] for log_name in case.streamed], 5)
        if len(case.streamed) == 1:
            append_to_log(logs["flag_log"], LOG_SCHEMAS["flag_log"], locations.control)

        def append_chunks(*indices: int) -> None:
            for log_name, chunks, source_dir in zip(
                case.streamed, log_chunks, (locations.input, locations.control)
            ):
                for index in indices:
                    append_to_log(chunks[index], LOG_SCHEMAS[log_name], source_dir)

        append_chunks(0)
        case.job(spark, locations).catch_up()
        append_chunks(1)
        assert (
            run_with_injected_crashes(
                lambda: case.job(spark, locations).catch_up(), case_dirs[name]
            )
            > 0
        )
        delete_last_commits(locations.state)
        append_chunks(2, 3, 4)
        job = case.job(spark, locations).catch_up(max_files=1)
        result_df = case.result(job.finish() if case.cut is in_time_order else job)
        assert not result_df.isEmpty()
        assert_matches_sql(
            result_df.select(fetch_columns(case.sql, data_dir)), case.sql, data_dir
        )

    with crashes_enabled(), side_by_side(request, run_recovery_case) as futures:
        yield futures


@pytest.mark.parametrize("name", CASES)
def test_recovered_job_matches_uninterrupted_run(recoveries, name):
    recoveries[name].result()
