"""Queries that run each streaming job until it has processed all stored input."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from sluice.operators.gate import APPEND_ALL, EDGE_PASS, LEVEL, PER_KEY, ReleasePolicy
from sluice.operators.records import drop_null_payloads
from sluice.operators.sequencing import split_into_loads
from sluice.plans.scratch import create_scratch_folder
from sluice.queries import shared_sql as sql
from sluice.queries.inputs import FIRST_CUTOFF, Inputs
from sluice.sources import schemas
from sluice.sources.tables import Table
from sluice.streaming.forwarding import BufferGate, DropGateJob
from sluice.streaming.gate import ArrivalGateJob, GateJob, ReopeningGateJob
from sluice.streaming.ingest import ControlTotalsJob, FlagTableJob, IngestJob, TapJob
from sluice.streaming.keyed import BundlingLogic, KeyedStateJob
from sluice.streaming.monitors import (
    BacklogAlertJob,
    DeliveryTimeoutJob,
    GateMetricsJob,
    HeavyAccountsJob,
)
from sluice.streaming.pairs import IntervalJoinJob, WindowedGateJob
from sluice.streaming.relay import RelayJob, SendJob


def _run_gate_job(spark: SparkSession, sf_dir: str, policy: ReleasePolicy) -> DataFrame:
    job = GateJob(spark, Inputs(spark, sf_dir).locations(), policy)
    return job.catch_up().output.read().drop("received_batch")


def hold_release_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the main gate: hold records while closed and release on the next open-gate record."""
    return _run_gate_job(spark, sf_dir, LEVEL)


HOLD_RELEASE_STREAM_SQL = f"""
WITH {sql.GATED}
SELECT shard, seq, account, payload, release_seq, emit_pos, release_ts AS out_ts
FROM gated WHERE release_seq IS NOT NULL
"""


def release_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main gate's output as encoded topic records with per-shard offsets."""
    inputs = Inputs(spark, sf_dir)
    gate_job = GateJob(spark, inputs.locations()).catch_up()
    send_job = SendJob(
        spark, replace(inputs.locations(), input=gate_job.output.path)
    ).catch_up()
    return send_job.output.read().drop("topic")


RELEASE_ORDER_SQL = f"""
WITH {sql.GATED}
SELECT shard, row_number() OVER (PARTITION BY shard ORDER BY release_seq, emit_pos) - 1 AS seq,
    release_ts AS ts, encode(account) AS key_bytes, encode(payload) AS value_bytes,
    gated.seq AS source_seq
FROM gated WHERE release_seq IS NOT NULL
"""


def hold_release_append_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the gate, emitting the trigger record with its account's records instead of last."""
    return _run_gate_job(spark, sf_dir, APPEND_ALL).drop("out_ts")


HOLD_RELEASE_APPEND_ALL_SQL = f"""
WITH {sql.GATED}
SELECT shard, seq, account, payload, release_seq, row_number() OVER (
    PARTITION BY shard, release_seq ORDER BY account NULLS FIRST, seq) AS emit_pos
FROM gated WHERE release_seq IS NOT NULL
"""


def hold_release_per_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the gate, with each open-gate record releasing only its own account's backlog."""
    return _run_gate_job(spark, sf_dir, PER_KEY).drop("out_ts")


HOLD_RELEASE_PER_KEY_SQL = f"""
WITH {sql.FLAGGED_RECORDS},
triggered AS (
    SELECT shard, seq, account, payload, min(seq) FILTER (NOT closed)
        OVER (PARTITION BY shard, account ORDER BY seq DESC) AS release_seq
    FROM judged
)
SELECT *, row_number() OVER (PARTITION BY shard, release_seq ORDER BY seq) AS emit_pos
FROM triggered WHERE release_seq IS NOT NULL
"""


def hold_release_edge_pass(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the gate, emitting records only on a shard's closed-to-open transitions."""
    return _run_gate_job(spark, sf_dir, EDGE_PASS).drop("out_ts")


HOLD_RELEASE_EDGE_PASS_SQL = f"""
WITH {sql.EDGES},
triggered AS (
    SELECT *, min(seq) FILTER (edge) OVER (PARTITION BY shard ORDER BY seq DESC) AS release_seq
    FROM edges
)
SELECT shard, seq, account, payload, release_seq, row_number() OVER (
    PARTITION BY shard, release_seq ORDER BY edge, account NULLS FIRST, seq) AS emit_pos
FROM triggered WHERE release_seq IS NOT NULL
"""


def stream_backlog_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the pending records from a stopped gate job's persisted state."""
    locations = Inputs(spark, sf_dir).locations()
    GateJob(spark, locations).catch_up()
    return GateJob(spark, locations).held().drop("received_batch")


STREAM_BACKLOG_STATE_SQL = f"""
WITH {sql.GATED}
SELECT shard, seq, ts, account, payload,
    row_number() OVER (PARTITION BY shard, account ORDER BY seq) AS queue_pos
FROM gated WHERE release_seq IS NULL
"""


def gate_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each shard's received count with its record outcomes after the gate job stops."""
    return GateJob(spark, Inputs(spark, sf_dir).locations()).catch_up().ledger()


GATE_LEDGER_SQL = f"""
WITH {sql.GATED}
SELECT shard, count(*) AS received, count(*) - count(DISTINCT seq) AS copies,
    count(DISTINCT seq) FILTER (t.payload IS NULL) AS skipped,
    count(DISTINCT seq) FILTER (release_seq IS NOT NULL) AS emitted,
    count(DISTINCT seq) FILTER (closed AND release_seq IS NULL) AS held, 0::BIGINT AS unaccounted
FROM txn_log t LEFT JOIN gated USING (shard, seq) GROUP BY shard
"""


def stream_resume_exactly_once(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restart the gate mid-outage and tag records with the runs that received and emitted them."""
    inputs = Inputs(spark, sf_dir)
    first_load, second_load = split_into_loads(
        drop_null_payloads(inputs.read("txn_log")), [FIRST_CUTOFF]
    )
    input_table = Table(spark, create_scratch_folder(spark), schemas.TRANSACTIONS)
    locations = replace(inputs.locations(), input=input_table.path)

    input_table.append(first_load)
    resume_batch_id = GateJob(spark, locations).catch_up().output.next_batch()
    input_table.append(second_load)
    output = GateJob(spark, locations).catch_up().output

    run_cols = [
        when(col(batch_col) < resume_batch_id, 1).otherwise(2).alias(run_col)
        for batch_col, run_col in (
            ("received_batch", "received_run"),
            ("batch", "emitted_run"),
        )
    ]
    emitted = output.read_batches(output.batches())
    return emitted.select(
        "shard", "seq", "account", "payload", "release_seq", *run_cols
    )


STREAM_RESUME_EXACTLY_ONCE_SQL = f"""
WITH {sql.GATED},
cut AS (SELECT *, min(seq) FILTER (ts >= '{FIRST_CUTOFF}') OVER (PARTITION BY shard) AS cut FROM gated)
SELECT shard, seq, account, payload, release_seq,
    CASE WHEN seq >= cut THEN 2 ELSE 1 END AS received_run,
    CASE WHEN release_seq >= cut THEN 2 ELSE 1 END AS emitted_run
FROM cut WHERE release_seq IS NOT NULL
"""


def hold_release_two_streams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the gate on two live streams, applying late flags only from their arrival time."""
    job = ArrivalGateJob(spark, Inputs(spark, sf_dir).locations())
    return job.catch_up().output.read().drop("emit_pos", "received_batch")


HOLD_RELEASE_TWO_STREAMS_SQL = f"""
WITH flags AS (
    SELECT arrival, NOT contains(arg_max_null(flag, seq), 'INACTIVE') AS closed
    FROM (SELECT *, max(ts) OVER (ORDER BY seq) AS arrival FROM flag_log)
    WHERE flag_key = 'gate' GROUP BY arrival
),
arrived AS (
    SELECT DISTINCT *, max(ts) OVER (PARTITION BY shard ORDER BY seq) AS arrival FROM txn_log
),
judged AS (
    SELECT shard, seq, account, payload, t.ts AS record_ts, t.arrival AS ts,
        coalesce(f.closed, false) AS closed
    FROM arrived t ASOF LEFT JOIN flags f ON t.arrival >= f.arrival WHERE payload IS NOT NULL
), {sql.LEVEL_RELEASES}
SELECT shard, seq, account, payload, release_seq,
    CASE WHEN closed THEN release_ts ELSE record_ts END AS out_ts
FROM gated WHERE release_seq IS NOT NULL
"""


def release_on_reopen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the gate, releasing every shard's backlog as soon as it reopens."""
    return (
        ReopeningGateJob(spark, Inputs(spark, sf_dir).locations())
        .finish()
        .output.read()
    )


RELEASE_ON_REOPEN_SQL = f"""
WITH {sql.OUTAGES}
SELECT shard, seq, account, payload, coalesce(outage_end, ts) AS out_ts,
    CASE WHEN outage_end IS NOT NULL THEN row_number() OVER (
        PARTITION BY shard, outage_end ORDER BY account NULLS FIRST, seq
    ) END AS emit_pos
FROM placed WHERE outage_start IS NULL OR outage_end IS NOT NULL
"""


def broker_to_broker_relay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the gate on a broker's input and control topics and return the output topic."""
    locations = replace(Inputs(spark, sf_dir).locations("wire_records"), control=None)
    return RelayJob(spark, locations).catch_up().output.read()


def gate_drop_active(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop transactions while the flag is ACTIVE and return the rest with stamped payloads."""
    job = DropGateJob(spark, Inputs(spark, sf_dir).locations())
    return job.catch_up().output.read().withColumnRenamed("out_value", "stamped")


GATE_DROP_ACTIVE_SQL = f"""
WITH {sql.FLAGGED_RECORDS}
SELECT shard, seq, ts, account, {sql.STAMPED} AS stamped
FROM judged WHERE flag IS DISTINCT FROM 'ACTIVE'
"""


def gate_buffer_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each transaction's route through a gate that buffers and replays records."""
    gate = BufferGate(spark, Inputs(spark, sf_dir).locations())
    return (
        gate.catch_up().routes().select("shard", "seq", "account", "route", "out_value")
    )


GATE_BUFFER_ROUNDTRIP_SQL = f"""
WITH {sql.FLAGGED_RECORDS},
routed AS (
    SELECT *, CASE WHEN NOT closed THEN 'direct'
        WHEN {sql.CURRENT_FLAG} = 'INACTIVE' THEN 'replayed' ELSE 'buffered' END AS route
    FROM judged
)
SELECT shard, seq, account, route,
    CASE WHEN route = 'buffered' THEN payload ELSE {sql.STAMPED} END AS out_value
FROM routed
"""


def windowed_hold_release(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interval-join transactions to account flags and release pairs on per-shard falling edges."""
    locations = Inputs(spark, sf_dir).locations(control="account_flags")
    return WindowedGateJob(spark, locations).finish().output.read()


WINDOWED_HOLD_RELEASE_SQL = f"""
WITH {sql.PAIRS},
numbered AS (
    SELECT *, row_number() OVER arrival AS pair_no,
        NOT active AND lag(active, 1, true) OVER arrival AS edge
    FROM (SELECT *, regexp_full_match(flag, '[Aa][Cc][Tt][Ii][Vv][Ee]') AS active FROM pairs)
    WINDOW arrival AS (PARTITION BY shard ORDER BY pair_ts, earlier_ts, seq, flag_seq)
)
SELECT p.shard, p.seq, p.flag_seq, p.account, p.payload, p.pair_no, e.pair_no AS release_no,
    row_number() OVER (PARTITION BY p.shard, e.pair_no ORDER BY p.account, p.pair_no) AS emit_pos
FROM numbered p ASOF JOIN (FROM numbered WHERE edge) e
ON p.shard = e.shard AND p.pair_no < e.pair_no
"""


def stream_interval_no_grace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join the transaction and account flag streams within 30 seconds, dropping late rows."""
    locations = Inputs(spark, sf_dir).locations(control="account_flags")
    return IntervalJoinJob(spark, locations).catch_up().output.read()


STREAM_INTERVAL_NO_GRACE_SQL = f"""
WITH {sql.PAIRS},
late_records AS (
    SELECT shard, seq FROM txn_log
    QUALIFY max(ts) OVER (PARTITION BY shard ORDER BY seq) > ts + INTERVAL 30 SECOND
),
late_flags AS (
    SELECT shard, seq AS flag_seq FROM account_flags
    QUALIFY max(ts) OVER (PARTITION BY shard ORDER BY seq) > ts + INTERVAL 30 SECOND
)
SELECT shard, seq, flag_seq, account, pair_ts, flag || '::' || payload AS envelope
FROM pairs ANTI JOIN late_records USING (shard, seq) ANTI JOIN late_flags USING (shard, flag_seq)
"""


def ingest_wire_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest raw records into tables by kind and return them decoded as text."""
    ingested = (
        IngestJob(spark, Inputs(spark, sf_dir).locations("wire_records"))
        .catch_up()
        .landed()
    )
    return ingested.select(
        "topic",
        "shard",
        "seq",
        "ts",
        "kind",
        "record_key",
        "record_value",
        "well_formed",
    )


def flag_table_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply a stream of upserts and deletes and return the current account flags."""
    job = FlagTableJob(spark, Inputs(spark, sf_dir).locations("account_flags"))
    return job.catch_up().output.read().select("shard", "account", "flag", "seq", "ts")


FLAG_TABLE_UPSERT_SQL = """
SELECT DISTINCT shard, account, flag, seq, ts FROM account_flags WHERE account IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY shard, account) AND flag IS NOT NULL
"""


def tap_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tap the input stream into an audit trail and compute its hourly control totals."""
    inputs = Inputs(spark, sf_dir)
    tap_job = TapJob(spark, inputs.locations()).catch_up()
    totals_job = ControlTotalsJob(
        spark, replace(inputs.locations(), input=tap_job.audit.path)
    )
    return totals_job.catch_up().output.read()


TAP_AUDIT_SQL = """
SELECT shard, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, count(*) AS received,
    count(*) - count(account) AS null_accounts, count(*) - count(payload) AS null_payloads,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
    min(seq) AS first_seq, max(seq) AS last_seq
FROM txn_log GROUP BY ALL
"""


def caller_stateful_processor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a custom stateful processor that emits each account's records in bundles of three."""
    job = KeyedStateJob(spark, Inputs(spark, sf_dir).locations(), BundlingLogic(3))
    return (
        job.catch_up()
        .output.read()
        .select(
            "shard",
            "seq",
            "account",
            "payload",
            "bundle_no",
            "bundle_pos",
            "release_seq",
        )
    )


CALLER_STATEFUL_PROCESSOR_SQL = f"""
WITH {sql.INPUT_RECORDS},
counted AS (
    SELECT *, row_number() OVER (PARTITION BY shard, account ORDER BY seq) - 1 AS n FROM taken
)
SELECT shard, seq, account, payload, n // 3 + 1 AS bundle_no, (n % 3 + 1)::INTEGER AS bundle_pos,
    max(seq) OVER bundle AS release_seq
FROM counted WINDOW bundle AS (PARTITION BY shard, account, n // 3)
QUALIFY count(*) OVER bundle = 3
"""


def stream_gate_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count passed and held records per shard in five-minute windows."""
    return (
        GateMetricsJob(spark, Inputs(spark, sf_dir).locations())
        .catch_up()
        .output.read()
    )


STREAM_GATE_METRICS_SQL = f"""
WITH {sql.FLAGGED_RECORDS}
SELECT shard, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
    count(*) FILTER (NOT closed) AS passed, count(*) FILTER (closed) AS held,
    coalesce(sum(strlen(payload)) FILTER (closed), 0)::BIGINT AS held_bytes
FROM judged GROUP BY ALL
"""


def stream_backlog_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit an alert each time a shard's backlog depth reaches the next power of ten."""
    return (
        BacklogAlertJob(spark, Inputs(spark, sf_dir).locations())
        .catch_up()
        .output.read()
    )


STREAM_BACKLOG_ALERTS_SQL = f"""
WITH {sql.GATED}
SELECT shard, seq, ts, count(*) OVER so_far AS depth, min(seq) OVER so_far AS first_seq,
    (sum(strlen(payload)) OVER so_far)::BIGINT AS backlog_bytes
FROM gated WHERE closed WINDOW so_far AS (PARTITION BY shard, release_seq ORDER BY seq)
QUALIFY regexp_full_match(depth::VARCHAR, '10+')
"""


def stream_delivery_timeouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the transactions that were not delivered within five minutes."""
    locations = Inputs(spark, sf_dir).locations(control="sink_log")
    return DeliveryTimeoutJob(spark, locations).catch_up().output.read()


STREAM_DELIVERY_TIMEOUTS_SQL = f"""
WITH {sql.INPUT_RECORDS}
SELECT shard, seq, ts, account, ts + INTERVAL 5 MINUTE AS deadline
FROM taken t ANTI JOIN sink_log s
ON s.shard = t.shard AND s.account IS NOT DISTINCT FROM t.account AND s.payload = t.payload
    AND s.ts BETWEEN t.ts AND t.ts + INTERVAL 5 MINUTE
WHERE deadline < (SELECT max(ts) FROM sink_log)
"""


def approx_heavy_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy-hitter accounts (about 1% of records or more) with a fixed number of counters."""
    return (
        HeavyAccountsJob(spark, Inputs(spark, sf_dir).locations())
        .catch_up()
        .heavy(share=0.01)
    )
