"""Tests that batch size limits do not affect results, regardless of the input file layout."""

from collections.abc import Iterator
from concurrent.futures import Future
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from sluice.jobs.logs import suppress_resends
from sluice.queries.inputs import LOG_SCHEMAS
from sluice.sources import schemas
from sluice.state.progress import OUT_OF_ORDER_CONF
from sluice.streaming.forwarding import DropGateJob
from sluice.streaming.gate import GateJob
from sluice.streaming.ingest import IngestJob
from sluice.streaming.job import Locations
from sluice.streaming.relay import RelayJob
from tests.awkward import EdgeCaseGenerator, write_dataset
from tests.feeds import (
    crashes_enabled,
    append_to_log,
    run_with_injected_crashes,
    create_locations,
    publish_flag_updates,
    send,
)
from tests.oracle import assert_matches_sql, fetch_columns
from tests.support import record, side_by_side, update, values
from tests.test_stream_recovery import CASES

# Each layout is (job name, number of input files, number of control files).
LAYOUTS = {
    f"{job}-{input_files}+{control_files}": (job, input_files, control_files)
    for job in ("windowed", "arrival", "reopening", "timeouts")
    for input_files, control_files in ((3, 2), (1, 5), (5, 1))
}


def append_in_parts(rows: list[dict], schema: str, folder: str, num_parts: int) -> None:
    for part in range(num_parts):
        append_to_log(
            rows[part * len(rows) // num_parts : (part + 1) * len(rows) // num_parts],
            schema,
            folder,
        )


def with_location_suffix(
    locations: Locations, suffix: str, **overrides: str | None
) -> Locations:
    return replace(
        locations,
        output=f"{locations.output}-{suffix}",
        state=f"{locations.state}-{suffix}",
        **overrides,
    )


@pytest.fixture(scope="module")
def bounded_runs(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    logs = EdgeCaseGenerator(seed=3).logs(600)
    folder = write_dataset(logs, tmp_path_factory.mktemp("whole"))
    roots = {name: tmp_path_factory.mktemp("layout") for name in LAYOUTS}

    def run_layout(name: str) -> None:
        job_name, *file_counts = LAYOUTS[name]
        case = CASES[job_name]
        locations = create_locations(roots[name])
        for log, log_dir, num_parts in zip(
            case.streamed, (locations.input, locations.control), file_counts
        ):
            append_in_parts(
                sorted(logs[log], key=lambda row: row["ts"]),
                LOG_SCHEMAS[log],
                log_dir,
                num_parts,
            )
        run_with_injected_crashes(
            lambda: case.job(spark, locations).finish(max_files=1),
            locations.output,
            at_most=2,
        )
        job = case.job(spark, locations)
        assert len(job.output.batches()) >= 4
        assert not job.waits_for_end or not job.frontier.late.batches()
        assert_matches_sql(
            job.output.read().select(fetch_columns(case.sql, folder)), case.sql, folder
        )

    with crashes_enabled(), side_by_side(request, run_layout) as futures:
        yield futures


@pytest.mark.parametrize("name", LAYOUTS)
def test_independently_split_logs_match_reference_sql(bounded_runs, name):
    bounded_runs[name].result()


def test_bounded_relay_matches_unbounded_on_unordered_files(spark, at):
    append_in_parts(
        EdgeCaseGenerator(seed=4).wire_records(200), schemas.WIRE_RECORDS, at.input, 3
    )
    unbounded_df, bounded_df = (
        RelayJob(spark, with_location_suffix(at, str(limit), control=None))
        .catch_up(limit)
        .output.read()
        for limit in (None, 1)
    )
    assert (
        values(bounded_df, *bounded_df.columns)
        == values(unbounded_df, *unbounded_df.columns)
        != []
    )


@pytest.mark.parametrize("upstream", ["suppress-resends", "ingest"])
def test_bounded_gate_matches_unbounded_on_upstream_output(spark, at, upstream):
    generator = EdgeCaseGenerator(seed=5)
    upstream_locations = with_location_suffix(at, "before")
    publish_flag_updates(at, *generator.control(30))
    writer_session = spark.newSession()
    writer_session.conf.set("spark.sql.adaptive.enabled", False)
    writer_session.conf.set("spark.sql.shuffle.partitions", 3)
    if upstream == "ingest":
        append_to_log(generator.wire_records(300), schemas.WIRE_RECORDS, at.input)
        log_path = (
            IngestJob(writer_session, upstream_locations).catch_up().transactions.path
        )
    else:
        send(at, *generator.transactions(300))
        suppress_resends(writer_session, at.input, upstream_locations.output)
        log_path = f"{upstream_locations.output}/cleaned"

    unbounded, bounded = (
        GateJob(spark, with_location_suffix(at, str(limit), input=log_path)).catch_up(
            limit
        )
        for limit in (None, 1)
    )
    columns = "shard", "seq", "payload", "release_seq", "emit_pos", "out_ts"
    assert bounded.output.batches() == [0, 1, 2]
    assert (
        values(bounded.output.read(), *columns)
        == values(unbounded.output.read(), *columns)
        != []
    )
    assert {*values(bounded.ledger(), "unaccounted")} == {0}


def test_retry_preserves_batch_boundaries_when_limit_changes(spark, at):
    publish_flag_updates(at, update(2, "ACTIVE"), update(7, "INACTIVE"))
    send(at, *map(record, range(9)))
    row_limits = iter([3, None, 1])
    with crashes_enabled():
        run_with_injected_crashes(
            lambda: GateJob(spark, at).catch_up(None, next(row_limits)), at.output, 2
        )
    output = GateJob(spark, at).output
    emitted = values(output.read_batches(output.batches()), "seq", "batch")
    assert emitted == [(seq, 0 if seq < 2 else 2) for seq in range(9)]


def test_new_out_of_order_record_fails_job_by_default(spark, at):
    send(at, record(-70), record(1), record(5))
    DropGateJob(spark, at).catch_up()
    send(at, record(-70), record(3), record(6))
    with pytest.raises(StreamingQueryException, match="'seq': 3} is new"):
        DropGateJob(spark, at).catch_up()

    lenient_session = spark.newSession()
    lenient_session.conf.set(OUT_OF_ORDER_CONF, "set_aside")
    assert values(DropGateJob(lenient_session, at).catch_up().output.read(), "seq") == [
        -70,
        1,
        5,
        6,
    ]
    assert values(spark.read.parquet(f"{at.state}/cursor/strays"), "seq") == [3]
