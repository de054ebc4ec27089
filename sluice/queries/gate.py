"""Batch queries that run the gate over historical logs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sluice.jobs.buffer import replay_buffer, retry_buffer
from sluice.jobs.gate import IncrementalGateLoader, GateResults, gate_history, take_over
from sluice.operators.gate import (
    EDGE_HOLD,
    gate_by_account,
    gate_envelopes,
    hold_and_release,
)
from sluice.operators.output import drain_globally, rate_limit_output
from sluice.operators.records import drop_null_payloads
from sluice.operators.sequencing import split_into_loads
from sluice.plans.scratch import create_scratch_folder
from sluice.queries import shared_sql as sql
from sluice.queries.inputs import FIRST_CUTOFF, READER, SECOND_CUTOFF, Inputs

_OUTCOME = ["shard", "seq", "account", "payload", "status", "release_seq", "emit_pos"]


def hold_release_level(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each transaction as passed directly, held and replayed, or still held."""
    paths = Inputs(spark, sf_dir).locations()
    return gate_history(spark, paths.input, paths.control, paths.output)


HOLD_RELEASE_LEVEL_SQL = f"""
WITH {sql.GATED}
SELECT shard, seq, ts, account, payload, coalesce(flag, 'INACTIVE') AS flag,
    {sql.STATUS} AS status, release_seq, release_ts AS out_ts, emit_pos
FROM gated
"""


def hold_release_edge_hold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hold every transaction until its shard's next falling edge and return the outcomes."""
    transactions, control = Inputs(spark, sf_dir).traffic()
    return hold_and_release(
        control.admit(transactions), EDGE_HOLD, transactions
    ).select(*_OUTCOME)


HOLD_RELEASE_EDGE_HOLD_SQL = f"""
WITH {sql.EDGES},
triggered AS (
    SELECT r.*, e.seq AS release_seq
    FROM edges r ASOF LEFT JOIN (FROM edges WHERE edge) e ON r.shard = e.shard AND r.seq < e.seq
)
SELECT shard, seq, account, payload, {sql.STATUS} AS status, release_seq,
    CASE WHEN release_seq IS NOT NULL THEN row_number() OVER (
        PARTITION BY shard, release_seq ORDER BY account NULLS FIRST, seq
    ) END AS emit_pos
FROM triggered
"""


def envelope_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hold and release records based on the flag in each record's envelope."""
    return gate_envelopes(Inputs(spark, sf_dir).read("envelope_log")).select(*_OUTCOME)


ENVELOPE_GATE_SQL = f"""
WITH judged AS (
    SELECT DISTINCT shard, seq, ts, account, envelope[strpos(envelope, '::') + 2:] AS payload,
        NOT contains(split_part(envelope, '::', 1), 'INACTIVE') AS closed
    FROM envelope_log WHERE contains(envelope, '::')
), {sql.LEVEL_RELEASES}
SELECT shard, seq, account, payload, {sql.STATUS} AS status, release_seq, emit_pos FROM gated
"""


def account_level_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hold records while the global or account flag is closed, and release them per account."""
    inputs = Inputs(spark, sf_dir)
    gated = gate_by_account(*inputs.traffic(), inputs.read("account_flags"))
    return gated.select("shard", "seq", "account", "closed_by", "release_seq")


ACCOUNT_LEVEL_GATE_SQL = f"""
WITH {sql.FLAGGED_RECORDS},
own AS (
    SELECT shard, account, ts, NOT contains(arg_max_null(flag, seq), 'INACTIVE') AS closed
    FROM account_flags GROUP BY ALL
),
causes AS (
    SELECT j.shard, j.seq, j.account, CASE WHEN j.closed AND o.closed THEN 'both'
        WHEN j.closed THEN 'gate' WHEN o.closed THEN 'account' END AS closed_by
    FROM judged j ASOF LEFT JOIN own o
    ON j.shard = o.shard AND j.account = o.account AND j.ts >= o.ts
)
SELECT *, min(seq) FILTER (closed_by IS NULL)
    OVER (PARTITION BY shard, account ORDER BY seq DESC) AS release_seq
FROM causes
"""


def global_drain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the gate's output in one total order, as if all accounts shared one shard."""
    transactions, control = Inputs(spark, sf_dir).traffic()
    drained = drain_globally(control.admit(transactions), transactions)
    return drained.select(
        "shard", "seq", "account", "release_shard", "release_seq", "out_pos"
    )


GLOBAL_DRAIN_SQL = f"""
WITH {sql.FLAGGED_RECORDS},
merged AS (SELECT *, row_number() OVER (ORDER BY ts, shard, seq) AS place FROM judged)
SELECT r.shard, r.seq, r.account, t.shard AS release_shard, t.seq AS release_seq,
    row_number() OVER (ORDER BY t.place, NOT r.closed, r.account NULLS FIRST, r.place) AS out_pos
FROM merged r ASOF JOIN (FROM merged WHERE NOT closed) t ON r.place <= t.place
"""


def paced_release_schedule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each record's send time under a rate limit of 100 records per second per shard."""
    transactions, control = Inputs(spark, sf_dir).traffic()
    return rate_limit_output(
        control.admit(transactions), timedelta(milliseconds=10), transactions
    )


PACED_RELEASE_SCHEDULE_SQL = f"""
WITH {sql.GATED},
queued AS (
    SELECT shard, seq, row_number() OVER (PARTITION BY shard ORDER BY release_seq, emit_pos)
        AS out_pos, release_ts AS ready_ts
    FROM gated WHERE release_seq IS NOT NULL
)
SELECT *, max(ready_ts - to_milliseconds(10 * out_pos)) OVER (PARTITION BY shard ORDER BY out_pos)
    + to_milliseconds(10 * out_pos) AS send_ts
FROM queued
"""


def incremental_gate_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the history through the gate in three incremental loads and return the status table."""
    inputs = Inputs(spark, sf_dir)
    (transactions, control), paths = inputs.traffic(), inputs.locations()
    loads = split_into_loads(
        drop_null_payloads(transactions), [FIRST_CUTOFF, SECOND_CUTOFF]
    )
    loader = IncrementalGateLoader(spark, paths.output, paths.state)
    for load_number, load_df in enumerate(loads, 1):
        loader.apply(load_number, load_df, control)
    return loader.statuses.read()


INCREMENTAL_GATE_MERGE_SQL = f"""
WITH {sql.GATED},
loaded AS (
    SELECT *, max(ts) OVER (PARTITION BY shard ORDER BY seq) AS clock,
        CASE WHEN clock < '{FIRST_CUTOFF}' THEN 1 WHEN clock < '{SECOND_CUTOFF}' THEN 2 ELSE 3 END
        AS first_load
    FROM gated
)
SELECT shard, seq, account, {sql.STATUS} AS status, first_load, release_seq, release_load
FROM loaded LEFT JOIN (SELECT shard, seq AS release_seq, first_load AS release_load FROM loaded)
USING (shard, release_seq)
"""


def late_flag_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find transactions whose release changes once late-arriving flag updates are applied."""
    transactions, control = Inputs(spark, sf_dir).traffic()
    results = GateResults(spark, create_scratch_folder(spark))
    results.compute(transactions, control.without_late_updates())
    return results.restate(control).select(
        "shard",
        "seq",
        "account",
        "old_release_seq",
        col("release_seq").alias("new_release_seq"),
    )


LATE_FLAG_RESTATEMENT_SQL = f"""
WITH {sql.GATED},
timely AS (
    SELECT ts, NOT contains(arg_max_null(flag, seq), 'INACTIVE') AS closed
    FROM (FROM flag_log WHERE flag_key = 'gate' QUALIFY ts = max(ts) OVER (ORDER BY seq))
    GROUP BY ts
)
SELECT shard, seq, account,
    min(seq) FILTER (t.closed IS NOT TRUE) OVER (PARTITION BY shard ORDER BY seq DESC)
        AS old_release_seq,
    release_seq AS new_release_seq
FROM gated g ASOF LEFT JOIN timely t ON g.ts >= t.ts
QUALIFY old_release_seq IS DISTINCT FROM new_release_seq
"""


def restore_store_and_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resume from a stopped deployment's backlog and saved positions, and return the output."""
    inputs = Inputs(spark, sf_dir)
    paths = inputs.locations()
    restore_args = (
        inputs.path("store_changelog"),
        inputs.path("saved_positions"),
        READER,
    )
    return take_over(
        spark, paths.input, paths.control, paths.output, paths.state, *restore_args
    )


RESTORE_STORE_AND_RESUME_SQL = f"""
WITH {sql.GATED}, {sql.STORED_ITEMS}, {sql.RELAY_POSITIONS},
resumed AS (
    FROM gated LEFT JOIN positions USING (shard)
    WHERE release_seq IS NOT NULL AND (next_seq IS NULL OR seq >= next_seq)
),
emitted AS (
    FROM resumed
    UNION ALL BY NAME
    SELECT *, true AS closed FROM stored
    JOIN (SELECT shard, min(release_seq) AS release_seq FROM resumed GROUP BY shard) USING (shard)
)
SELECT shard, release_seq, row_number() OVER (
        PARTITION BY shard, release_seq
        ORDER BY NOT closed, account NULLS FIRST, seq NULLS FIRST, item_pos
    ) AS emit_pos, account, payload, seq
FROM emitted
"""


def gate_replay_buffer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay and stamp the buffer log's records if the current flag is exactly INACTIVE."""
    paths = Inputs(spark, sf_dir).locations("buffer_log")
    result = replay_buffer(spark, paths.input, paths.control, paths.output, paths.state)
    return result.select("shard", "seq", "account", "replayed", "out_value")


GATE_REPLAY_BUFFER_SQL = f"""
SELECT DISTINCT shard, seq, account, is_open AS replayed,
    CASE WHEN is_open THEN {sql.STAMPED} ELSE payload END AS out_value
FROM (SELECT *, {sql.CURRENT_FLAG} IS NOT DISTINCT FROM 'INACTIVE' AS is_open FROM buffer_log)
WHERE payload IS NOT NULL
"""


def buffer_retry_rounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the attempts each buffered record needs to pass the gate with exponential backoff."""
    paths = Inputs(spark, sf_dir).locations("buffer_log")
    result = retry_buffer(spark, paths.input, paths.control, paths.output)
    return result.select("shard", "seq", "account", "attempts", "status", "out_ts")


BUFFER_RETRY_ROUNDS_SQL = f"""
WITH {sql.GATE},
tries AS (
    SELECT shard, seq, account, k, ts + to_seconds(30 * ((1 << k) - 1)) AS tried_at
    FROM (SELECT *, unnest(range(1, 11)) AS k FROM buffer_log WHERE payload IS NOT NULL)
),
firsts AS (
    SELECT shard, t.seq, account, min(k) FILTER (flag = 'INACTIVE') AS success,
        min(tried_at) FILTER (flag = 'INACTIVE') AS out_ts
    FROM tries t ASOF LEFT JOIN gate g ON tried_at >= g.ts GROUP BY ALL
)
SELECT shard, seq, account, coalesce(success, 10)::INTEGER AS attempts,
    CASE WHEN success IS NULL THEN 'buffered' ELSE 'replayed' END AS status, out_ts
FROM firsts
"""
