"""Processing-time gate queries that restart the job for each increment of the stored logs."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, left, length, lit, substring_index

from sluice.functions.payloads import PROCESSED_MARKER
from sluice.operators.sequencing import split_into_loads
from sluice.plans.scratch import create_scratch_folder
from sluice.queries import shared_sql as sql
from sluice.queries.inputs import FIRST_CUTOFF, SECOND_CUTOFF, Inputs
from sluice.sources import schemas
from sluice.sources.tables import Table
from sluice.streaming.forwarding import WALL_CLOCK, BufferGate, DropGateJob
from sluice.streaming.gate import WallClockGateJob
from sluice.streaming.job import Locations
from sluice.streaming.relay import LiveRelayJob

RUN_CUTS = (datetime(2025, 3, 10, 8, tzinfo=UTC), SECOND_CUTOFF)


def _write_input_increments(
    spark: SparkSession, sf_dir: str, cuts: Sequence[datetime]
) -> Iterator[Locations]:
    """Append both input logs one increment at a time, yielding the job's locations after each."""
    inputs = Inputs(spark, sf_dir)
    input_table = Table(spark, create_scratch_folder(spark), schemas.TRANSACTIONS)
    control_table = Table(spark, create_scratch_folder(spark), schemas.CONTROL)
    locations = replace(
        inputs.locations(), input=input_table.path, control=control_table.path
    )
    flag_increments = split_into_loads(
        inputs.read("flag_log").withColumn("shard", lit(0)), cuts
    )
    for flags_df, transactions_df in zip(
        flag_increments, split_into_loads(inputs.read("txn_log"), cuts)
    ):
        control_table.append(flags_df)
        input_table.append(transactions_df)
        yield locations


def _with_emitted_run(output: Table, ends: Sequence[int]) -> DataFrame:
    """Read a table and add ``emitted_run``, given each run's exclusive end batch ID."""
    run_ended_flags = [(col("batch") >= end).cast("int") for end in ends]
    return output.read_batches(output.batches()).withColumn(
        "emitted_run", sum(run_ended_flags, lit(1))
    )


def _run_in_three_increments(
    spark: SparkSession, sf_dir: str, job: Callable
) -> DataFrame:
    end_batches = []
    for locations in _write_input_increments(spark, sf_dir, RUN_CUTS):
        output = job(locations).catch_up().output
        end_batches.append(output.next_batch())
    return _with_emitted_run(output, end_batches)


def _stamp_columns() -> tuple[Column, Column]:
    millis = substring_index("out_value", PROCESSED_MARKER, -1)
    text = left(col("out_value"), length("out_value") - length(millis))
    return text.alias("stamp_text"), millis.cast("bigint").alias("processed_ms")


def _build_runs_sql(cuts: Sequence[datetime]) -> str:
    """Build CTEs giving each transaction its ``run`` and that run's ``flag`` and ``closed``."""
    run_expr = " + ".join(
        ["1", *(f"(max(ts) OVER so_far >= '{cutoff}')::INTEGER" for cutoff in cuts)]
    )
    return f"""
updates AS (SELECT *, {run_expr} AS since FROM flag_log WINDOW so_far AS (ORDER BY seq)),
runs AS (
    SELECT run::INTEGER AS run, arg_max_null(flag, seq) AS flag
    FROM range(1, {len(cuts) + 2}) t(run) LEFT JOIN updates ON since <= run AND flag_key = 'gate'
    GROUP BY ALL
),
judged AS (
    SELECT DISTINCT *, coalesce(NOT contains(flag, 'INACTIVE'), false) AS closed
    FROM (SELECT *, {run_expr} AS run FROM txn_log WINDOW so_far AS (PARTITION BY shard ORDER BY seq))
    JOIN runs USING (run) WHERE payload IS NOT NULL
)"""


def hold_release_wall_clock(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the processing-time gate once during an outage and once at the end of both logs."""
    for locations in _write_input_increments(spark, sf_dir, [FIRST_CUTOFF]):
        job = WallClockGateJob(spark, locations).catch_up()
    return job.output.read()


# This query and the ones below omit the wall-clock timestamp columns.
WALL_CLOCK_RELEASES_SQL = f"""
WITH {_build_runs_sql([FIRST_CUTOFF])}, {sql.LEVEL_RELEASES}
SELECT shard, seq, account, payload, release_seq, emit_pos FROM gated WHERE release_seq IS NOT NULL
"""


def live_topic_relay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the relay's output topic after three runs, each using the current flag."""
    output_df = _run_in_three_increments(
        spark, sf_dir, lambda locations: LiveRelayJob(spark, locations)
    )
    return output_df.selectExpr(
        "shard",
        "seq AS out_seq",
        "source_seq",
        "emitted_run",
        "key_bytes",
        "value_bytes",
        "if(was_held, NULL, ts) AS direct_ts",
        "if(was_held, ts, NULL) AS replay_ts",
    )


LIVE_TOPIC_RECORDS_SQL = f"""
WITH {_build_runs_sql(RUN_CUTS)}, {sql.LEVEL_RELEASES}
SELECT shard, row_number() OVER (PARTITION BY shard ORDER BY release_seq, emit_pos) - 1 AS out_seq,
    seq AS source_seq, max(run) OVER (PARTITION BY shard, release_seq) AS emitted_run,
    encode(account) AS key_bytes, encode(payload) AS value_bytes, if(closed, NULL, ts) AS direct_ts
FROM gated WHERE release_seq IS NOT NULL
"""


def live_drop_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop records while the current flag is ACTIVE and stamp the rest with processing time."""
    output_df = _run_in_three_increments(
        spark, sf_dir, lambda locations: DropGateJob(spark, locations, clock=WALL_CLOCK)
    )
    return output_df.select(
        "shard", "seq", "ts", "account", "emitted_run", *_stamp_columns()
    )


LIVE_PASSED_RECORDS_SQL = f"""
WITH {_build_runs_sql(RUN_CUTS)}
SELECT shard, seq, ts, account, run AS emitted_run, {sql.STAMP_TEXT} AS stamp_text
FROM judged WHERE flag IS DISTINCT FROM 'ACTIVE'
"""


def live_buffer_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Buffer transactions while the current flag closes the gate and return each one's route."""
    direct_end_batches, replay_end_batches = [], []
    for locations in _write_input_increments(spark, sf_dir, RUN_CUTS):
        gate = BufferGate(spark, locations, clock=WALL_CLOCK).catch_up()
        direct_end_batches.append(gate.divert.output.next_batch())
        replay_end_batches.append(gate.replay.output.next_batch())
    buffered_df = gate.replay.waiting.read().withColumn("route", lit("buffered"))
    return (
        _with_emitted_run(gate.divert.output, direct_end_batches)
        .withColumn("route", lit("direct"))
        .union(
            _with_emitted_run(gate.replay.output, replay_end_batches).withColumn(
                "route", lit("replayed")
            )
        )
        .unionByName(buffered_df, allowMissingColumns=True)
        .select("shard", "seq", "account", "route", "emitted_run", *_stamp_columns())
    )


LIVE_ROUTES_SQL = f"""
WITH {_build_runs_sql(RUN_CUTS)},
routed AS (
    SELECT *, if(closed, (SELECT min(run) FROM runs WHERE run > j.run AND flag = 'INACTIVE'), run)
        AS emitted_run
    FROM judged j
)
SELECT shard, seq, account,
    CASE WHEN NOT closed THEN 'direct' WHEN emitted_run > 0 THEN 'replayed' ELSE 'buffered' END
        AS route,
    emitted_run, CASE WHEN emitted_run > 0 THEN {sql.STAMP_TEXT} END AS stamp_text
FROM routed
"""
