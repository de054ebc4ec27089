"""Queries that read, append to, clean and reshard the input log."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sluice.jobs import logs, screening
from sluice.operators.records import as_transactions, decode
from sluice.operators.sequencing import number_per_account
from sluice.operators.sharding import plan_rebalance
from sluice.plans.scratch import create_scratch_folder
from sluice.queries import shared_sql as sql
from sluice.queries.inputs import READER, Inputs

NEW_SHARDS = 48


def publish_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish payments to a six-shard log, keyed by account, and return the appended records."""
    source_path = Inputs(spark, sf_dir).path("payment_rows")
    published_df = as_transactions(
        decode(logs.publish_payments(spark, source_path, create_scratch_folder(spark)))
    )
    return published_df.select("payment_id", "ts", "account", "payload", "shard", "seq")


def source_start_position(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read each shard from the relay's saved offset, or from the earliest if none was saved."""
    inputs = Inputs(spark, sf_dir)
    locations = inputs.locations()
    positions_path = inputs.path("saved_positions")
    return logs.read_on(
        spark,
        locations.input,
        positions_path,
        READER,
        locations.output,
        locations.state,
    )


SOURCE_START_POSITION_SQL = f"""
WITH {sql.RELAY_POSITIONS}
SELECT DISTINCT shard, seq, ts, account, payload, next_seq IS NULL AS from_earliest
FROM txn_log LEFT JOIN positions USING (shard) WHERE next_seq IS NULL OR seq >= next_seq
"""


def sink_keyed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the input and append it to the output log after each shard's last offset."""
    inputs = Inputs(spark, sf_dir)
    appended_df = logs.append_to_log(
        spark,
        inputs.path("txn_log"),
        inputs.path("sink_log"),
        create_scratch_folder(spark),
    )
    out_seq = col("seq").alias("out_seq")
    return appended_df.select(
        "shard", "source_seq", out_seq, "ts", "key_bytes", "value_bytes"
    )


SINK_KEYED_SQL = """
SELECT shard, seq AS source_seq,
    coalesce(last_seq, -1) + row_number() OVER (PARTITION BY shard ORDER BY seq) AS out_seq,
    ts, encode(account) AS key_bytes, encode(payload) AS value_bytes
FROM (SELECT DISTINCT * FROM txn_log)
LEFT JOIN (SELECT shard, max(seq) AS last_seq FROM sink_log GROUP BY shard) USING (shard)
"""


def account_sequence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number each account's records in arrival order so gaps and reordering can be detected."""
    return number_per_account(Inputs(spark, sf_dir).read("txn_log")).drop(
        "ts", "payload"
    )


ACCOUNT_SEQUENCE_SQL = """
SELECT *, row_number() OVER arrival AS account_pos, lag(seq) OVER arrival AS previous_seq
FROM (SELECT DISTINCT shard, seq, account FROM txn_log)
WINDOW arrival AS (PARTITION BY shard, account ORDER BY seq)
"""


def resend_suppression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the records dropped for duplicating an accepted record within one minute."""
    source_path = Inputs(spark, sf_dir).path("txn_log")
    return logs.suppress_resends(spark, source_path, create_scratch_folder(spark))


_ACCEPTANCE_SQL = """lined_up AS (
    SELECT shard, seq, account, epoch_us(ts) AS us,
        dense_rank() OVER (ORDER BY shard, account, payload) AS content,
        row_number() OVER (PARTITION BY shard, account, payload ORDER BY ts, seq) AS n
    FROM taken
),
walk AS (
    SELECT *, seq AS accepted_seq, us AS accepted_us FROM lined_up WHERE n = 1
    UNION ALL
    SELECT r.*, if(r.us - w.accepted_us > 60000000, r.seq, w.accepted_seq),
        if(r.us - w.accepted_us > 60000000, r.us, w.accepted_us)
    FROM walk w JOIN lined_up r ON r.content = w.content AND r.n = w.n + 1
)"""

RESEND_SUPPRESSION_SQL = f"""
WITH RECURSIVE {sql.INPUT_RECORDS}, {_ACCEPTANCE_SQL}
SELECT shard, seq, account, accepted_seq, (us - accepted_us) // 1000 AS gap_ms
FROM walk WHERE seq <> accepted_seq
"""


def screen_and_relay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each record's outcome after validation, deduplication and gating, in that order."""
    locations = Inputs(spark, sf_dir).locations()
    return screening.screen_and_relay(spark, **asdict(locations), min_batches=2)


SCREEN_AND_RELAY_SQL = f"""
WITH RECURSIVE records AS (SELECT DISTINCT * FROM txn_log),
taken AS (
    FROM records WHERE regexp_full_match(account, 'account-[0-9]+')
        AND {sql.AMOUNT} IS NOT NULL AND NOT contains(payload || ';', ';;')
), {_ACCEPTANCE_SQL}, {sql.GATE},
judged AS (
    SELECT t.*, coalesce(g.closed, false) AS closed
    FROM (FROM taken SEMI JOIN (FROM walk WHERE seq = accepted_seq) USING (shard, seq)) t
    ASOF LEFT JOIN gate g ON t.ts >= g.ts
), {sql.LEVEL_RELEASES}
SELECT shard, seq, r.account,
    CASE WHEN w.n IS NULL THEN 'quarantined' WHEN closed IS NULL THEN 'resend' ELSE {sql.STATUS} END
        AS fate,
    release_seq
FROM records r LEFT JOIN walk w USING (shard, seq) LEFT JOIN gated USING (shard, seq)
"""


def reshard_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reshard the input log into 48 shards, keeping each account on one shard and in order."""
    source_path = Inputs(spark, sf_dir).path("txn_log")
    return logs.reshard_log(
        spark, source_path, create_scratch_folder(spark), NEW_SHARDS
    ).drop("ts")


def shard_rebalance_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign accounts to 48 shards by volume, giving hot accounts dedicated shards."""
    return plan_rebalance(Inputs(spark, sf_dir).read("txn_log"), NEW_SHARDS)
